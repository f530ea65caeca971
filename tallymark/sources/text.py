"""Text sources: line and whole-file readers, file streams and socket streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit, xxhash64

from tallymark.functions.text import utf8_text
from tallymark.sources.tables import file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder recursively, as rows of `line_text`. Large files are split."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(utf8_text("value").alias("line_text"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whole text files, one row per file, with the `text_files` schema."""
    return _as_text_files(spark.read.load(path, "binaryFile", recursiveFileLookup=True))


def watch_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files as they arrive under a folder, with the `text_files` schema."""
    reader = file_stream_reader(spark, files_per_batch)
    return _as_text_files(reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA))


def _as_text_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        utf8_text("content").alias("file_text"),
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server, with the `socket_lines` schema.

    The socket source is not replayable, so in-flight lines are lost if the job fails.
    """
    return to_socket_lines(spark.readStream.load(format="socket", host=host, port=port))


def to_socket_lines(raw_lines: DataFrame) -> DataFrame:
    """Map `value` rows to the `socket_lines` schema, adding a line ID and micro-batch timestamp."""
    now = current_timestamp()
    return raw_lines.select(
        xxhash64(now, expr("uuid()")).alias("line_id"),
        lit(0).cast("long").alias("conn_id"),
        now.alias("arrived_at"),
        col("value").alias("line_text"),
    )
