"""Corpus table loading and column normalization shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, make_valid_utf8

from tallymark.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `pages` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def identified_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, so other columns cannot collide or be shuffled."""
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(all_finite, lit(False))
