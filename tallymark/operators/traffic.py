"""Traffic metrics by topic, partition, key and minute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.functions.clock import (
    MINUTE,
    RECORD_BATCH_SECONDS,
    minute_start,
    to_period_index,
)
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.operators.records import key_text, record_size, filter_keyed_records
from tallymark.schemas import PARTITION


def grain() -> Column:
    """Label a row's aggregation grain; a null `topic` or `minute_start` means it is rolled up."""
    by_topic = col("topic").isNotNull()
    by_minute = col("minute_start").isNotNull()
    return (
        when(by_topic & by_minute, "topic_minute")
        .when(by_topic, "topic")
        .when(by_minute, "minute")
        .otherwise("all")
        .alias("grain")
    )


def compute_throughput(records: DataFrame) -> DataFrame:
    """Compute record count, bytes, active partitions and peak batch size at four grains.

    Records are scanned once, producing one row per partition and minute with a count per batch.
    """
    batch_cols = [f"batch_{i}" for i in range(MINUTE // RECORD_BATCH_SECONDS)]
    partition_stats = materialize(
        records.withColumn(
            "batch_no",
            pmod(to_period_index("arrived_at", RECORD_BATCH_SECONDS), len(batch_cols)),
        )
        .groupBy(*PARTITION, minute_start())
        .agg(
            count("*").alias("n_records"),
            F.sum(record_size()).alias("n_bytes"),
            *(
                count_if(col("batch_no") == i).alias(name)
                for i, name in enumerate(batch_cols)
            ),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_records", "n_bytes")]
    per_minute = partition_stats.groupingSets(
        [["topic", "minute_start"], ["minute_start"]], "topic", "minute_start"
    ).agg(
        *sum_exprs,
        count("*").alias("n_partitions"),
        greatest(*map(F.sum, batch_cols)).alias("peak_batch_records"),
    )
    # Only the partition count cannot be rolled up: a partition may be active in several minutes.
    active_counts = (
        partition_stats.select(*PARTITION).distinct().rollup("topic").count()
    )
    all_time = (
        per_minute.unionByName(active_counts, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            *sum_exprs,
            F.max("count").alias("n_partitions"),
            F.max("peak_batch_records").alias("peak_batch_records"),
        )
    )
    return per_minute.unionByName(all_time, allowMissingColumns=True).select(
        grain(), "*"
    )


def compute_partition_skew(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Compute each topic's skew as the ratio of maximum to mean records per partition."""
    partition_counts = (
        records.groupBy(*PARTITION)
        .agg(count("*").alias("n"))
        .join(partitions.select(*PARTITION), PARTITION, "full")
        .withColumn("n", zeroifnull("n"))
    )
    busiest_first = struct(-col("n"), "partition_id")
    return (
        partition_counts.groupBy("topic")
        .agg(
            count("*").alias("n_partitions"),
            count_if(col("n") == 0).alias("n_empty"),
            F.sum("n").alias("n_records"),
            min_by("partition_id", busiest_first).alias("busiest_partition"),
            F.max("n").alias("busiest_records"),
        )
        .filter(col("n_records") > 0)
        .withColumn(
            "skew", col("busiest_records") * col("n_partitions") / col("n_records")
        )
    )


def get_top_keys(records: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent keys per topic, with their share of the topic's records."""
    counts = materialize(
        records.groupBy(*PARTITION, key_text()).agg(count("*").alias("n"))
    )
    per_key = (
        counts.filter(col("key_text").isNotNull())
        .groupBy("topic", "key_text")
        .agg(F.sum("n").alias("n_records"), count("*").alias("n_partitions"))
    )
    topic_totals = counts.groupBy("topic").agg(F.sum("n").alias("total"))
    return (
        get_top_n_per_group(per_key, ["topic"], [desc("n_records"), "key_text"], n)
        .join(topic_totals, "topic")
        .withColumn("share", col("n_records") / col("total"))
        .select("topic", "rank_no", "key_text", "n_records", "n_partitions", "share")
    )


def compute_broker_load(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Aggregate traffic by leader broker; a null host means the leader is missing or unknown."""
    partition_stats = records.groupBy(*PARTITION).agg(
        count("*").alias("n"), F.sum(record_size()).alias("size")
    )
    return (
        partitions.join(partition_stats, PARTITION, "full")
        .groupBy("leader_host")
        .agg(
            count("*").alias("n_partitions"),
            count("n").alias("n_active"),
            zeroifnull(F.sum("n")).alias("n_records"),
            zeroifnull(F.sum("size")).alias("n_bytes"),
            zeroifnull(F.max("size")).alias("largest_partition_bytes"),
        )
    )


def compute_compaction_stats(records: DataFrame) -> DataFrame:
    """Compute how many keyed records and bytes log compaction would retain per topic.

    A broker compares keys as bytes within a partition and retains the latest record per key. It
    eventually deletes that record too if it is a tombstone (null value).
    """
    size_if_live = when(col("record_value").isNotNull(), record_size())
    return (
        filter_keyed_records(records)
        .groupBy(*PARTITION, "record_key")
        .agg(
            count("*").alias("n"),
            F.sum(record_size()).alias("size"),
            max_by(size_if_live, "record_offset").alias("kept_size"),
        )
        .groupBy("topic")
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("size").alias("n_bytes"),
            count("kept_size").alias("kept_records"),
            zeroifnull(F.sum("kept_size")).alias("kept_bytes"),
        )
    )
