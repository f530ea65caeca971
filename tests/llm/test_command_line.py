from tallymark.llm.__main__ import main
from tests.support import read_table_rows


def test_job_writes_output_and_saves_report(spark, sample_dir, tmp_path):
    shards_dir = tmp_path / "shards"
    report_dir = tmp_path / "report"
    options = [f"--data={sample_dir}", f"--output={shards_dir}", f"--save={report_dir}"]
    main(["document_shards", *options], spark)
    assert len(list(shards_dir.glob("shard=*"))) == 8
    assert spark.read.parquet(str(report_dir)).count() == len(
        read_table_rows(sample_dir, "documents")
    )
