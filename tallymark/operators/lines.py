"""Line operations on text files: numbering, filtering, counting and per-folder totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count_if,
    explode,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
)

from tallymark.functions.text import byte_size, split_nonempty_words, split_lines

# Output format for the two letter counts.
LETTER_REPORT_FORMAT = "Lines with a: %d, Lines with b: %d"


def file_lines(files: DataFrame) -> DataFrame:
    """Split files into one row per line with `file_id`, `line_no` (1-based) and `line_text`."""
    lines = files.select(
        "file_id", posexplode(split_lines("file_text")).alias("at", "line_text")
    )
    return lines.select(
        "file_id", (col("at").cast("long") + 1).alias("line_no"), "line_text"
    )


def find_matching_lines(files: DataFrame, substring: str) -> DataFrame:
    """Return lines containing the literal `substring`, filtering files before splitting them."""
    matching_files = files.filter(col("file_text").contains(substring))
    return file_lines(matching_files).filter(col("line_text").contains(substring))


def letter_count_aggs() -> list[Column]:
    """Count lines containing "a" and lines containing "b"; one line may count in both."""
    line = col("line_text")
    return [
        count_if(line.contains("a")).alias("num_as"),
        count_if(line.contains("b")).alias("num_bs"),
    ]


def build_letter_report(lines: DataFrame) -> DataFrame:
    """Return one row with both letter counts and a formatted summary, computed in a single scan."""
    counts = lines.agg(*letter_count_aggs())
    return counts.withColumn(
        "report", format_string(LETTER_REPORT_FORMAT, "num_as", "num_bs")
    )


def compute_folder_totals(files: DataFrame) -> DataFrame:
    """Count files, lines, blank lines, words and bytes per folder, including subfolders.

    Files are pre-aggregated by parent folder, so the root receives one row per folder and task
    rather than one per file.
    """
    lines = col("lines")
    file_metrics = {
        "n_files": lit(1),
        "n_lines": size(lines),
        "n_blank": size(lines) - size(array_remove(lines, "")),
        "n_words": size(split_nonempty_words(array_join(lines, " "))),
        "n_bytes": byte_size("file_text"),
    }
    parent_folder = regexp_extract("file_path", r"(?s)\A.*/", 0)
    folder_totals = (
        files.filter(col("file_path").contains("/"))
        .withColumn("lines", split_lines("file_text"))
        .groupBy(parent_folder.alias("folder"))
        .agg(*(F.sum(value).alias(name) for name, value in file_metrics.items()))
    )
    path_parts = regexp_extract_all("folder", lit("[^/]*/"), 0)
    path_prefixes = transform(
        path_parts, lambda _, i: array_join(F.slice(path_parts, 1, i + 1), "")
    )
    return (
        folder_totals.withColumn("folder", explode(path_prefixes))
        .groupBy("folder")
        .agg(*(F.sum(name).alias(name) for name in file_metrics))
    )
