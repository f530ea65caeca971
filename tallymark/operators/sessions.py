"""Sessionization and inactivity gap detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead

from tallymark.functions.clock import MICROS_PER_SECOND, micros_between, to_period_index

_SESSION_BOUND_COLUMNS = ("session_start", "session_end")


def sessionize(
    df: DataFrame, keys: Sequence[str], gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Group each key's rows into sessions, splitting on `arrived_at` gaps over `gap_seconds`.

    `agg_exprs` must be additive. Rows in the same `gap_seconds` time bucket always share a session,
    so they are pre-aggregated before the shuffle, reducing even a hot key to one row per bucket.
    """
    partial_sessions = df.groupBy(
        *keys, to_period_index("arrived_at", gap_seconds).alias("period")
    ).agg(
        F.min("arrived_at").alias("session_start"),
        F.max("arrived_at").alias("session_end"),
        *agg_exprs,
    )
    return merge_sessions(partial_sessions.drop("period"), keys, gap_seconds)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge sessions that overlap or are at most `gap_seconds` apart, summing the other columns."""
    sum_cols = [
        column
        for column in sessions.columns
        if column not in (*keys, *_SESSION_BOUND_COLUMNS)
    ]
    window = Window.partitionBy(*keys).orderBy(*_SESSION_BOUND_COLUMNS)
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(prev_max_end, "session_start") > gap_seconds * MICROS_PER_SECOND
    )
    return (
        sessions.withColumn("opens", is_new_session)
        .withColumn("session_no", count_if("opens").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("session_no")
    )


def find_inactivity_gaps(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return the inactivity gaps longer than `gap_seconds` that follow merged sessions.

    The gap after a key's last session extends to the latest activity across all keys, and its
    `resumed_at` is null.
    """
    latest_activity = sessions.agg(F.max("session_end")).scalar()
    resumed_at = lead("session_start").over(
        Window.partitionBy(*keys).orderBy("session_start")
    )
    return (
        sessions.select(
            *keys,
            col("session_end").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .withColumn(
            "silence_us",
            micros_between("silent_from", coalesce("resumed_at", latest_activity)),
        )
        .filter(col("silence_us") > gap_seconds * MICROS_PER_SECOND)
    )
