"""Pipeline stages from raw documents to training tokens. Each takes (spark, docs, data_dir).

Every stage except the last preserves the input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, inline, min_by, struct, xxhash64

from tallymark.folders import materialize
from tallymark.llm.jaccard import JaccardJoin
from tallymark.llm.jobs import (
    encode_with_digests,
    build_standard_mix,
    train_quality_classifier,
)
from tallymark.llm.tables import sanitize_text
from tallymark.operators.joins import lookup_join


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null or empty texts, and those rejected by a classifier trained on `data_dir` labels."""
    return train_quality_classifier(spark, data_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Texts without words are not clustered and are retained. Rows with a null id are dropped, and
    the rest are deduplicated by id.
    """
    duplicate_ids = materialize(
        JaccardJoin().classes(docs).filter("NOT kept").select("doc_id")
    )
    return lookup_join(
        _deduplicate_by_id(docs), duplicate_ids, ["doc_id"], "anti"
    ).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents to the standard mix, returning zero, one or two copies of each.

    Copies keep the original id. Texts without words and rows with a null id are never sampled, and
    rows with the same id count as one document.
    """
    copy_counts = materialize(build_standard_mix(docs).whole_copies())
    sampled = lookup_join(_deduplicate_by_id(docs), copy_counts, ["doc_id"], "inner")
    return sampled.select(inline(array_repeat("row", "copies")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token `ids`, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one `row` struct per non-null `doc_id`. Only rows with duplicate ids are shuffled."""
    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        struct("*").alias("row"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )
    duplicate_ids = materialize(
        rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return rows.drop("text_hash")
    deduplicated = (
        lookup_join(rows, duplicate_ids, ["doc_id"], "semi")
        .groupBy("doc_id")
        .agg(min_by("row", "text_hash").alias("row"))
    )
    return (
        lookup_join(rows, duplicate_ids, ["doc_id"], "anti")
        .drop("text_hash")
        .union(deduplicated)
    )
