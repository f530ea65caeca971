"""Distributed row numbering and prefix sums that avoid moving a whole group to one partition.

Rows are split into ordered buckets that are summed independently. Only the totals, one row per
bucket, are combined to compute the bucket offsets. Everything uses DataFrame operations.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    when,
)

from tallymark.folders import materialize
from tallymark.operators.joins import lookup_join
from tallymark.operators.skew import get_num_shuffle_partitions

ROWS_PER_BUCKET = 100_000
_MIN_ROWS = 64
_BUCKETS_PER_TASK = 32
# `monotonically_increasing_id` stores the row index within a partition in the lower 33 bits.
_ROW_BITS = 33


def hash_bucket(
    spark: SparkSession, hash_col: Column, n_rows: int, n_groups: int = 1
) -> Column:
    """Bucket a 64-bit hash by its leading bits, preserving the sort order of the hashes.

    `n_rows` is the size of the largest group and `n_groups` is the number of such groups. The
    bucket count is chosen to keep buckets small and tasks balanced. It never affects results.
    """
    buckets_for_balance = min(
        _BUCKETS_PER_TASK * get_num_shuffle_partitions(spark) // n_groups,
        n_rows // _MIN_ROWS,
    )
    target_buckets = max(n_rows // ROWS_PER_BUCKET, buckets_for_balance, 1)
    return shiftright(hash_col, 64 - target_buckets.bit_length())


def repartition_by_key_range(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition rows by a 64-bit key in ascending order, nulls first.

    Only the key is read to compute the bounds; `repartitionByRange` would rescan every column.
    """
    n_partitions = get_num_shuffle_partitions(rows.sparkSession)
    probabilities = [i / n_partitions for i in range(1, n_partitions)]
    quantiles = rows.agg(
        percentile_approx(key, probabilities, max(10_000, 20 * n_partitions))
    ).first()[0]
    bounds = from_json(lit(json.dumps(quantiles or [])), "array<long>")

    def bisect_step(acc: Column, step: Column) -> Column:
        return acc + when(get(bounds, acc + step - 1) < col(key), step).otherwise(0)

    steps = lit([2**power for power in reversed(range(n_partitions.bit_length()))])
    return rows.repartitionById(n_partitions, aggregate(steps, lit(0), bisect_step))


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each group of non-null `keys`.

    `rows` is scanned twice. Its `bucket` column must be non-decreasing when sorted by `order_by`.
    """
    window = Window.partitionBy(*keys, "bucket").orderBy(*order_by)
    bucket_prefix_sum = (
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
    )
    return (
        lookup_join(
            rows, _compute_bucket_offsets(rows, keys, value), [*keys, "bucket"], "inner"
        )
        .withColumn(output_col, col("bucket_start") + bucket_prefix_sum)
        .drop("bucket", "bucket_start")
    )


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global zero-based row index sorted by `order_by`, which must have no ties.

    Range bounds are sampled, so the partitioned rows are materialized to keep them consistent
    across reads and retries.
    """
    row_id = col("place")
    partitioned_rows = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("place", monotonically_increasing_id())
    ).withColumn("bucket", shiftright(row_id, _ROW_BITS))
    row_index = col("bucket_start") + row_id % (1 << _ROW_BITS)
    offsets = _compute_bucket_offsets(partitioned_rows, [], lit(1))
    return lookup_join(partitioned_rows, offsets, ["bucket"], "inner").select(
        *rows.columns, row_index.alias(output_col)
    )


def _compute_bucket_offsets(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    totals = rows.groupBy(*keys, "bucket").agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(*keys).orderBy("bucket"))
    offset = (running_total - col("total")).alias("bucket_start")
    return materialize(totals.select(*keys, "bucket", offset))
