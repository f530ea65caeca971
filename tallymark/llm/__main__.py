"""Command-line interface: `python -m tallymark.llm JOB --data FOLDER --save FOLDER`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymark.llm import jobs
from tallymark.session import session_builder

JOBS = [
    jobs.near_duplicate_classes,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.token_shards,
    jobs.nearest_vectors,
    jobs.document_licenses,
    jobs.embedding_duplicates,
    jobs.bpe_round_trip,
    jobs.url_verdicts,
    jobs.document_shards,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="tallymark.llm", description="Prepare training data.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, dest="data_dir", help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for param_name in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(
                f"--{param_name.replace('_', '-')}", metavar="FOLDER"
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(spark or session_builder().getOrCreate(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
