"""Ranking within groups: latest row per key, top N and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallymark.folders import materialize
from tallymark.operators.joins import lookup_join

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SHARDS = 256
_PERCENTILE_BIN_BITS = 20


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Map-side aggregation limits hot-key skew."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top `n` rows per group by `order_by`, ranked from 1.

    Spark pushes a small limit down to the map tasks, so a reducer receives at most `n` rows per
    group from each task. If `n` exceeds the pushdown threshold, a sharded pre-pass does the same.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        shard = pmod(xxhash64(*df.columns), lit(_NUM_SHARDS))
        df = take_top_n(df, *keys, shard).drop(rank_col)
    return take_top_n(df, *keys)


def compute_exact_percentiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of integer `value_col`, one named column for each.

    `frequencies` has one row per group and value, with its count in `n`, and is scanned twice. A
    coarse histogram locates the bin containing each target rank, and only those bins are sorted.
    Bins have a fixed width, which bounds the work per task.
    """

    def cumulative_count(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*partition_cols).orderBy(order_col))

    def contains_rank(rank: Column) -> Column:
        return (col("up_to") - col("n") < rank) & (rank <= col("up_to"))

    binned = frequencies.withColumn("bin", shiftright(value_col, _PERCENTILE_BIN_BITS))
    rank = expr("(total * percent + 99) div 100")
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("up_to", cumulative_count(keys, "bin"))
        .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .filter(contains_rank(rank))
        .select(
            *keys,
            "bin",
            "percent",
            (rank - col("up_to") + col("n")).alias("rank_in_bin")
        )
    )
    percentile_aggs = [
        F.max(when(col("percent") == percent, col(value_col))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        lookup_join(binned, materialize(target_bins), [*keys, "bin"], "inner")
        .withColumn("up_to", cumulative_count([*keys, "percent"], value_col))
        .filter(contains_rank(col("rank_in_bin")))
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )
