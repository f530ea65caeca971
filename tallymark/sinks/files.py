"""File sinks for batch jobs. Existing data is never overwritten."""

from pyspark.sql import DataFrame

from tallymark.folders import Folder


def write_and_reload(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Write `df` as a new Parquet table and return it reloaded from storage."""
    df.write.partitionBy(*partition_by).parquet(folder.path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder.path).select(*df.columns)
    )


def write_if_absent(df: DataFrame, folder: Folder) -> None:
    """Write `df` as a Parquet table, unless a previous attempt already wrote it."""
    if not folder.names():
        df.write.mode("append").parquet(folder.path)


def write_text_lines(lines: DataFrame, folder: Folder) -> None:
    """Write `line_text` to a new folder of text files."""
    lines.select("line_text").write.text(folder.path)
