"""Join strategies for skewed data.

Join keys are hashed, so each key must have the same type on both sides.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallymark.folders import materialize
from tallymark.functions.text import byte_size
from tallymark.operators.skew import hot_key_condition, get_num_shuffle_partitions

BROADCAST_LIMIT_KEY = "spark.tallymark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
STREAM_SALT_BUCKETS = 16
_FIELD_BYTES = 16


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_sizes = [
        byte_size(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    return sum(variable_sizes, lit(_FIELD_BYTES * len(df.columns)))


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of a DataFrame with a flat schema."""
    return df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast limit."""
    return estimate_table_bytes(df) <= _get_broadcast_limit(df)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large `df` to a much smaller `lookup_df` with an inner, left, semi or anti join.

    The size of `lookup_df` is estimated first. If it is small enough, it is broadcast to avoid
    shuffling `df`; otherwise this falls back to `salted_join`.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def tiered_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Left-join a large `df` with Zipf-like key skew to a `lookup_df` of any size.

    The most frequent keys are broadcast, up to the broadcast limit, and only rows with other keys
    are shuffled. `frequency_col` holds each key's approximate frequency and must be positive. It
    only affects the join strategy and is dropped from the result.
    """
    keys = list(keys)
    tier = F.max(floor(log2(frequency_col))).over(Window.partitionBy(keys))
    lookup_df = materialize(lookup_df.withColumn("_tier", tier).drop(frequency_col))
    tiers = sorted(
        lookup_df.groupBy("_tier").agg(F.sum(_estimate_row_bytes(lookup_df))).collect(),
        reverse=True,
    )
    limit = _get_broadcast_limit(lookup_df)
    n_broadcast_tiers = sum(
        total <= limit for total in accumulate(size for _, size in tiers)
    )
    if n_broadcast_tiers == len(tiers):
        return df.join(broadcast(lookup_df.drop("_tier")), keys, "left")

    is_frequent = col("_tier") > tiers[n_broadcast_tiers]["_tier"]
    frequent_df, rare_df = (
        lookup_df.filter(condition).drop("_tier")
        for condition in (is_frequent, ~is_frequent)
    )
    unmatched_df = df.join(broadcast(frequent_df), keys, "left_anti")
    return df.join(broadcast(frequent_df), keys).unionByName(
        adaptive_skew_join(unmatched_df, rare_df.hint("merge"), keys, "left")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with the hot keys of `df` salted across all tasks, replicating only their lookup rows.

    `df` is sampled first, so it should be cheap to read. A streaming DataFrame cannot be sampled,
    so all of its keys get a fixed number of salt buckets.
    """
    if df.isStreaming:
        n_salts = lit(STREAM_SALT_BUCKETS)
    elif (is_hot := hot_key_condition(df, keys)) is not None:
        n_salts = when(is_hot, get_num_shuffle_partitions(df.sparkSession)).otherwise(1)
    else:
        return df.join(lookup_df, list(keys), how)
    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def adaptive_skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large DataFrames so that adaptive query execution (AQE) can split hot keys.

    Spark skips its skew join optimization if a side comes directly from an aggregate on the join
    keys, or if the next step reuses the join's partitioning. Adding a hash of the keys to the join
    prevents both cases and, unlike salting, replicates neither side.
    """
    key_hash = xxhash64(*keys)
    joined_df = left_df.withColumn("_key_hash", key_hash).join(
        right_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined_df.drop("_key_hash")
