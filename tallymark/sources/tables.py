"""Batch and streaming readers for Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymark.folders import Folder
from tallymark.schemas import TABLE_SCHEMAS

# By default, Spark ignores new files modified more than a week before the latest file.
_ANY_FILE_AGE = "36500d"

# Cap the micro-batch size per core to limit reprocessing after a failure during a backlog.
BATCH_BYTES_PER_CORE = 2**29


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path; `<name>.parquet` may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table registered in `TABLE_SCHEMAS` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Replay a table registered in `TABLE_SCHEMAS` as a stream."""
    return stream_parquet(
        spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a folder."""
    if Folder(spark, path).is_file():
        # The file source rejects a single file path, so use a glob that matches only that file.
        escaped = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path[:-1])
        path = f"{escaped}[{path[-1]}]"
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a recursive stream reader that processes each file once, regardless of age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_ANY_FILE_AGE
    )
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
