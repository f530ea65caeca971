"""Model each consumer group's batch duration as a function of batch size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    RECORD_BATCH_SECONDS,
    micros_between,
)
from tallymark.operators.audits import BATCH
from tallymark.operators.joins import lookup_join


def get_committed_batches(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the group, `size` (offsets) and `duration` (seconds) of each fully committed batch."""
    n_offsets = greatest(col("until_offset") - col("from_offset"), lit(0))
    batches = (
        ranges.distinct()
        .groupBy(*BATCH)
        .agg(
            F.sum(n_offsets).alias("size"),
            F.max("stored_at").alias("finished_at"),
            every(col("stored_at").isNotNull()).alias("finished"),
        )
        .filter("finished")
    )
    runs_with_group = runs.filter(col("group_name").isNotNull())
    duration = (
        micros_between(greatest("batch_at", "started_at"), "finished_at")
        / MICROS_PER_SECOND
    )
    return lookup_join(
        batches,
        runs_with_group.select("run_id", "group_name", "started_at"),
        ["run_id"],
        "inner",
    ).select("group_name", "size", duration.alias("duration"))


def fit_batch_time(
    batches: DataFrame, interval_seconds: int = RECORD_BATCH_SECONDS
) -> DataFrame:
    """Fit a linear regression per group and estimate its capacity in offsets per batch interval."""
    sizes_differ = F.min("size") < F.max("size")
    slope = col("slope")
    intercept = col("intercept")
    has_valid_capacity = (slope > 0) & (intercept < interval_seconds)
    return (
        batches.groupBy("group_name")
        .agg(
            count("*").alias("n_batches"),
            when(sizes_differ, regr_slope("duration", "size")).alias("slope"),
            when(sizes_differ, regr_intercept("duration", "size")).alias("intercept"),
        )
        .withColumn(
            "capacity", when(has_valid_capacity, (interval_seconds - intercept) / slope)
        )
    )
