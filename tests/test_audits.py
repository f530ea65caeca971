"""Test shuffle volume and edge-case handling in the delivery audits. All data is synthetic."""

import pytest
from pyspark.sql.functions import col, format_string, lit

from tallymark.folders import materialize
from tallymark.functions.offsets import MAX_OFFSET, MIN_OFFSET
from tallymark.operators import audits
from tallymark.operators.ordered import SLICE_OFFSET_BITS
from tallymark.operators.skew import HOT_KEY_SETTING
from tallymark.schemas import CONSUMED_RANGES_SCHEMA, TOPIC_RECORDS_SCHEMA
from tests.odd_tables import make_timestamp, make_record
from tests.support import (
    LARGE_INPUT_SETTINGS,
    make_df,
    collect_plan_metrics,
    has_same_rows,
    settings,
)


def logged(run_id, seconds, start, stop, topic="t") -> tuple:
    return (
        run_id,
        None if seconds is None else make_timestamp(seconds),
        topic,
        0,
        start,
        stop,
        None,
    )


def make_audit_inputs(spark, records, ranges, runs=((1, "g"),)) -> tuple:
    return (
        make_df(spark, records, TOPIC_RECORDS_SCHEMA),
        make_df(spark, ranges, CONSUMED_RANGES_SCHEMA),
        make_df(spark, runs, "run_id long, group_name string"),
    )


def count_shuffled_rows(df) -> int:
    return sum(collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten"))


def make_twice_consumed_inputs(spark, value_col) -> tuple:
    """Return 100 records in two Spark partitions and a consumer group that read them all twice."""
    records_df = spark.range(100, numPartitions=2).select(
        lit("t").alias("topic"),
        lit(0).cast("long").alias("partition_id"),
        col("id").alias("record_offset"),
        value_col.cast("binary").alias("record_value"),
    )
    return (
        records_df,
        *make_audit_inputs(spark, [], [logged(1, 0, 0, 100), logged(1, 5, 0, 100)])[1:],
    )


def test_small_group_shuffles_records_instead_of_words(spark):
    inputs = make_twice_consumed_inputs(
        spark, format_string("a%d b%d c%d", "id", "id", "id")
    )
    assert count_shuffled_rows(audits.compute_word_corrections(*inputs)) == 100


def test_large_group_shuffles_each_word_once_per_partition(spark):
    with settings(spark, {HOT_KEY_SETTING: "100"}):
        assert (
            count_shuffled_rows(
                audits.compute_word_corrections(
                    *make_twice_consumed_inputs(spark, lit("a b c"))
                )
            )
            == 6
        )


def test_small_groups_with_low_record_share_skip_separate_pass(spark):
    records_df = make_twice_consumed_inputs(spark, lit("a b c"))[0]
    _, ranges_df, runs_df = make_audit_inputs(
        spark, [], [logged(1, 0, 0, 20), logged(1, 5, 0, 20)]
    )
    assert (
        count_shuffled_rows(
            audits.compute_word_corrections(records_df, ranges_df, runs_df)
        )
        == 3
    )


@pytest.mark.parametrize("routing", [{}, {HOT_KEY_SETTING: "3"}, LARGE_INPUT_SETTINGS])
def test_word_corrections_handle_nulls_duplicates_and_extreme_offsets(spark, routing):
    records = [
        make_record(0, value=b"a b"),
        make_record(1, value=b"a"),
        make_record(1, value=b"a"),
    ]
    records += [
        make_record(2, value=None),
        make_record(3, value=b""),
        make_record(None),
        make_record(1, topic=None),
    ]
    ranges = [logged(1, 0, 0, 2), logged(1, 0, 0, 2), logged(1, None, 1, 2)]
    ranges += [logged(2, 0, 0, 1), logged(2, 5, 9, 4), logged(2, 10, None, None)]
    ranges += [logged(3, 0, MIN_OFFSET, MAX_OFFSET), logged(3, 5, 0, 1)]
    ranges += [
        logged(4, 0, 0, 4),
        logged(None, 0, 0, 4),
        logged(1, 0, 0, 4, topic=None),
    ]
    runs = [
        (1, "replays"),
        (1, "replays"),
        (2, "skips"),
        (3, "wide"),
        (4, None),
        (None, "lost"),
    ]
    expected = [
        ("replays", "a", 5, 3, -2),
        ("skips", "a", 1, 3, 2),
        ("skips", "", 0, 1, 1),
    ]
    expected += [("wide", "a", 4, 3, -1), ("wide", "b", 2, 1, -1)]
    with settings(spark, routing):
        assert has_same_rows(
            audits.compute_word_corrections(
                *make_audit_inputs(spark, records, ranges, runs)
            ),
            expected,
        )


def test_contiguous_ranges_of_a_run_are_shuffled_once(spark, monkeypatch):
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(audits, "materialize", materialize_spy)
    ranges = [logged(1, 5 * n, n, n + 1) for n in range(200)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        audits.count_deliveries(*make_audit_inputs(spark, [], ranges))
    assert 200 <= sum(shuffled_row_counts) < 220


def test_count_deliveries_reads_shuffled_records_once(spark):
    deliveries_df = audits.count_deliveries(
        *make_twice_consumed_inputs(spark, lit("a"))
    )
    assert (
        100 <= sum(collect_plan_metrics(deliveries_df, "Exchange", "recordsRead")) < 200
    )


@pytest.mark.parametrize("routing", [{}, LARGE_INPUT_SETTINGS])
def test_count_deliveries_handles_nulls_duplicates_retries_and_cross_slice_ranges(
    spark, routing
):
    boundary = 2**SLICE_OFFSET_BITS
    records = [
        make_record(offset)
        for offset in (0, 1, 1, 2, 3, boundary - 1, boundary, 3 * boundary, None)
    ]
    records += [make_record(1, topic=None)]
    ranges = [logged(1, 0, 0, 1), logged(1, 5, 1, 2), logged(1, None, 2, 3)] * 2
    ranges += [
        logged(2, 0, 0, 1),
        logged(2, 5, 1, 2),
        logged(2, 10, 1, 2),
        logged(2, 10, 1, 3),
    ]
    ranges += [
        logged(3, 0, 2, boundary),
        logged(3, 5, boundary, boundary + 1),
        logged(4, 0, 2, boundary),
    ]
    ranges += [logged(5, 0, 9, 2), logged(5, 5, None, 3), logged(5, 10, 1, None)]
    ranges += [
        logged(6, 0, 0, 4),
        logged(None, 0, 0, 4),
        logged(1, 0, 0, 4, topic=None),
    ]
    ranges += [logged(1, 0, 7, 7, topic="idle")]
    runs = [
        (1, "copies"),
        (1, "copies"),
        (2, "retries"),
        (3, "far"),
        (4, "far"),
        (5, "odd"),
    ]
    runs += [(6, None)]
    expected = [
        ("copies", "t", 0, 4, 0, 0, 4, 1),
        ("copies", "idle", 0, 0, 0, 0, 0, 0),
        ("retries", "t", 0, 2, 2, 0, 4, 3),
        ("far", "t", 0, 1, 3, 3, 1, 2),
        ("odd", "t", 0, 0, 0, 4, 4, 0),
    ]
    with settings(spark, routing):
        assert has_same_rows(
            audits.count_deliveries(*make_audit_inputs(spark, records, ranges, runs)),
            expected,
        )
