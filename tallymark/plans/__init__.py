"""Predefined jobs over a directory of Parquet tables, each a function of `(spark, data_dir)`.

Jobs that write data take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. If a job can be expressed in SQL, a constant named after the job holds the
equivalent DuckDB query, and the tests compare the two results.
"""

from datetime import UTC, datetime

# Default cutoff for jobs that split history at a point in time: a subscription, an interruption,
# a reset or the end of the training data.
DEFAULT_TIMESTAMP = datetime(2025, 3, 11, tzinfo=UTC)
