"""Data skew handling: hot key detection and repartitioning of input with few splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

# Minimum row count for a hot key; smaller keys are not worth splitting.
HOT_KEY_SETTING = "spark.tallymark.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

_MIN_TASKS = 8
_SAMPLES_PER_HOT_KEY = 100


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of `_MIN_TASKS`."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS)


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows with a hot key, or None if there are no hot keys.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions. Detection uses a sample, which affects only how rows are routed and never the
    results.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    n_partitions = get_num_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    top_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(sample_fraction, seed=0)
        .rollup("key_hash")
        .count()
        .filter(col("count") >= min_rows * sample_fraction)
        .orderBy(desc("count"))
    )
    key_counts = dict(top_keys.take(n_partitions + 1))
    avg_partition_rows = key_counts.pop(None, 0) / n_partitions
    hot_hashes = [
        key for key, count in key_counts.items() if count > avg_partition_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def rebalance_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition freshly read input evenly across all cores before expensive per-row work.

    A few unevenly sized files or row groups would leave most cores idle. Input that already has
    several splits per core, as any large table does, is returned unchanged.

    With `keys`, the input is always hash-partitioned by them, so a later groupBy on them needs no
    shuffle. Each split then gets two tasks, since a task runs both partial and final aggregation.
    """
    spark = df.sparkSession
    n_splits = df.rdd.getNumPartitions()
    n_cores = spark.sparkContext.defaultParallelism
    if keys:
        return df.repartition(
            max(2 * n_splits, 2 * n_cores, get_num_shuffle_partitions(spark)), *keys
        )
    return df if n_splits >= 2 * n_cores else df.repartition(n_cores)
