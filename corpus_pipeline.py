"""Training data pipeline: filter, deduplicate, mix and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.folders import resolve_output_folder
from tallymark.llm import stages
from tallymark.llm.tables import read_corpus_table

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("mixing", stages.mix_to_weights),
    ("bpe", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is written as Parquet to `<output>/<stage>` and read back as the next stage's input.
    `output` defaults to a new folder under `spark.checkpoint.dir`.
    """
    output_folder = resolve_output_folder(spark, output, "corpus")
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs_df, sf_dir)
        stage_df.write.parquet((output_folder / name).path)
        docs_df = spark.read.schema(stage_df.schema).parquet(
            (output_folder / name).path
        )
    return docs_df
