"""Skew-resistant running aggregates over ordered rows.

A window partitioned by key sorts all of a key's rows in one task, which fails when a single topic
partition holds a third of the data. This module splits such hot keys into ordered slices. One
window aggregates rows within each slice; a second window, over one summary row per slice, provides
the aggregate of all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.operators.skew import hot_key_condition, get_num_shuffle_partitions

SLICE_OFFSET_BITS = 14
_SLICE_COLUMN = "_slice"
_SLICES_PER_CORE = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows preceding the current row.

    `aggregate` reduces the values, and `combine` merges the results from the current slice and the
    preceding slices; either may be null. An `order_sensitive` aggregate keeps the last value.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    order_sensitive: bool = False


def preceding_sum(value: Column) -> RunningAggregate:
    """Return the sum of `value` over all preceding rows, or zero if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda current, preceding: zeroifnull(current) + zeroifnull(preceding),
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum `value` over all preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def preceding_last(value: Column) -> RunningAggregate:
    """Return the last non-null `value` among the preceding rows, or null if there is none."""
    return RunningAggregate(
        value, lambda values: last(values, ignorenulls=True), coalesce, True
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by non-null `keys` for computing running aggregates sorted by `order`.

    A key's rows are either all in `whole`, or all in `sliced` with their slice ID.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        dfs = (
            df.drop(_SLICE_COLUMN) for df in (self.whole, self.sliced) if df is not None
        )
        return reduce(DataFrame.unionByName, dfs)

    def scan(self, **aggs: RunningAggregate) -> OrderedRows:
        """Add one column per running aggregate. Subsequent scans need no additional shuffle."""
        return replace(
            self,
            whole=None if self.whole is None else self._scan_whole(aggs),
            sliced=None if self.sliced is None else self._scan_sliced(aggs),
        )

    def _scan_whole(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        df = self._scan_within(self.whole, self.keys, aggs)
        return df.withColumns(
            {name: agg.combine(col(name), lit(None)) for name, agg in aggs.items()}
        )

    def _scan_sliced(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        partition_cols = [*self.keys, _SLICE_COLUMN]
        combined_cols = {
            name: agg.combine(col(name), col("_earlier")[name])
            for name, agg in aggs.items()
        }
        # The rows are already partitioned and sorted by slice, so a sort-merge join won't shuffle them.
        return (
            self._scan_within(self.sliced, partition_cols, aggs)
            .join(self._earlier_slices(aggs).hint("merge"), partition_cols, "left")
            .withColumns(combined_cols)
            .drop("_earlier")
        )

    def _scan_within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = _preceding_rows_window(partition_cols, self.order)
        return df.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )

    def _earlier_slices(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        window = _preceding_rows_window(self.keys, [_SLICE_COLUMN])
        preceding_cols = (
            agg.aggregate(col(name)).over(window).alias(name)
            for name, agg in aggs.items()
        )
        return (
            self.sliced.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(self._summary(agg).alias(name) for name, agg in aggs.items()))
            .select(
                *self.keys, _SLICE_COLUMN, struct(*preceding_cols).alias("_earlier")
            )
        )

    def _summary(self, agg: RunningAggregate) -> Column:
        if agg.order_sensitive:
            return max_by(agg.value, when(agg.value.isNotNull(), struct(*self.order)))
        return agg.aggregate(agg.value)


def _preceding_rows_window(
    keys: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def partition_for_scan(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> OrderedRows:
    """Deduplicate and partition `df` for scanning, handling skew in `keys` and `order_cols`.

    Each regular key is processed by a single task. Hot keys are range-partitioned into equal-sized
    slices. The range bounds come from a sample, so the slices are materialized to keep them stable
    across readers and retries.
    """
    is_hot = hot_key_condition(df, keys)
    if is_hot is None:
        return OrderedRows(keys, order_cols, whole=df.repartition(*keys).distinct())

    spark = df.sparkSession
    n_slices = max(
        get_num_shuffle_partitions(spark),
        _SLICES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    tie_break_cols = [
        column for column in df.columns if column not in (*keys, *order_cols)
    ]
    hot_df = materialize(
        df.filter(is_hot)
        .distinct()
        .repartitionByRange(n_slices, *keys, *order_cols, *tie_break_cols)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    return OrderedRows(
        keys,
        order_cols,
        whole=df.filter(~is_hot).repartition(*keys).distinct(),
        sliced=hot_df.repartition(n_slices, *keys, _SLICE_COLUMN),
    )


def partition_by_slices(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], slice_id: Column
) -> OrderedRows:
    """Partition `df` for scanning by `slice_id`, which must be non-decreasing in sort order.

    Nothing is sampled or materialized, so use this when the slices already bound the rows per task.
    """
    # Spark would infer these filters only for the slice summaries, which prevents shuffle reuse.
    for key in (*map(col, keys), slice_id):
        df = df.filter(key.isNotNull())
    sliced_df = df.repartition(*keys, slice_id).withColumn(_SLICE_COLUMN, slice_id)
    return OrderedRows(keys, order_cols, sliced=sliced_df)


def offset_slices(offset_col: str) -> Column:
    """Return the slice ID for each offset. A slice spans a fixed number of offsets."""
    return shiftright(offset_col, SLICE_OFFSET_BITS)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    tie_break_cols: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """Join each distinct probe row to the latest event for its key at or before its timestamp.

    Events with equal timestamps are ordered by `tie_break_cols` and the last is used. With
    `forward`, a probe matches the nearest event at or after it instead. Event columns are null when
    there is no match. Both sides are unioned into one timeline, which avoids a pairwise join.
    """
    direction = -1 if forward else 1

    def to_timeline(
        df: DataFrame, time_col: str, payload_name: str, *extra_cols: Column
    ) -> DataFrame:
        payload = struct(*(column for column in df.columns if column not in keys))
        sort_key = unix_micros(time_col) * direction
        return df.select(
            *keys, sort_key.alias("_at"), payload.alias(payload_name), *extra_cols
        )

    timeline = to_timeline(
        events,
        event_time_col,
        "_event",
        lit(False).alias("_is_probe"),
        *map(col, tie_break_cols),
    ).unionByName(
        to_timeline(probes, probe_time_col, "_probe", lit(True).alias("_is_probe")),
        allowMissingColumns=True,
    )
    ordered = partition_for_scan(timeline, keys, ["_at", "_is_probe", *tie_break_cols])
    with_last_event = ordered.scan(_found=preceding_last(col("_event"))).rows
    return with_last_event.filter("_is_probe").select(*keys, "_probe.*", "_found.*")
