"""Tests for shuffles and edge-case files when building the word index. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string

from tallymark.operators.search import build_word_postings
from tests.support import make_df, collect_plan_metrics, has_same_rows


@pytest.mark.parametrize("splits_per_core", [1, 4])
def test_files_are_shuffled_once_into_more_partitions_than_input_splits(
    spark, splits_per_core
):
    n_splits = splits_per_core * spark.sparkContext.defaultParallelism
    files = spark.range(50, numPartitions=n_splits).select(
        col("id").alias("file_id"),
        format_string("a b a\nc %d", "id").alias("file_text"),
    )
    postings = build_word_postings(files)
    assert collect_plan_metrics(postings, "Exchange", "shuffleRecordsWritten") == [50]
    assert postings.rdd.getNumPartitions() >= 2 * n_splits


def test_postings_aggregate_by_file_id_and_skip_null_or_blank_text(spark):
    rows = [
        (1, "a b a\r\nb"),
        (1, "a b a\r\nb"),
        (1, "\n\na"),
        (None, "a"),
        (None, "\ra  c "),
    ]
    rows += [(2, None), (3, ""), (4, "  \n ")]
    postings = build_word_postings(
        make_df(spark, rows, "file_id long, file_text string")
    )
    expected = [("a", 1, 5, [1, 3]), ("b", 1, 4, [1, 2])]
    assert has_same_rows(
        postings, [*expected, ("a", None, 2, [1, 2]), ("c", None, 1, [2])]
    )
