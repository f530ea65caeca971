"""Offset ledger operations: parsing, write history and consumer lag.

A ledger has one row per partition: `topic`, `partition_id` and `ledger_offset`, the next offset to
read. A write is a logged range whose `until_offset` was committed to the ledger at `stored_at`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallymark.functions.offsets import parse_offset
from tallymark.operators.joins import lookup_join
from tallymark.operators.ordered import (
    RunningAggregate,
    as_of_join,
    preceding_max,
    partition_for_scan,
    preceding_last,
    preceding_sum,
)
from tallymark.schemas import PARTITION

WRITE_ORDER = ["stored_at", "run_id", "batch_at"]

# The line logged for an update: topic, partition, old offset, new offset.
UPDATE_LOG_FORMAT = "~~~update %s.part_%d from %d to %d"


def parse_ledger(raw_ledger: DataFrame) -> DataFrame:
    """Parse `offset_text` rows into a ledger, keeping the highest parsable offset per partition."""
    return (
        raw_ledger.groupBy(*PARTITION)
        .agg(F.max(parse_offset("offset_text")).alias("ledger_offset"))
        .filter(col("ledger_offset").isNotNull())
    )


def find_unparsable_rows(raw_ledger: DataFrame) -> DataFrame:
    """Return the raw rows whose `offset_text` is not a valid 64-bit integer."""
    return raw_ledger.filter(parse_offset("offset_text").isNull())


def diagnose_ledger(raw_ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Validate each key of a raw ledger, setting `status` to its most severe issue or "ok"."""
    parsed = raw_ledger.select(*PARTITION, parse_offset("offset_text").alias("parsed"))
    per_key = parsed.groupBy(*PARTITION).agg(
        count("*").alias("n_rows"),
        count_if(col("parsed").isNull()).alias("n_unparsable"),
        F.max("parsed").alias("stored_offset"),
        F.min("parsed").alias("lowest"),
    )
    status = (
        when(col("known").isNull(), "unknown_partition")
        .when(col("n_unparsable") > 0, "unparsable")
        .when(col("lowest") != col("stored_offset"), "conflict")
        .when(col("stored_offset") < 0, "negative")
        .when(col("n_rows") > 1, "repeated")
        .otherwise("ok")
    )
    known_partitions = partitions.select(*PARTITION, lit(True).alias("known"))
    return per_key.join(known_partitions, PARTITION, "left").select(
        *PARTITION, "n_rows", "n_unparsable", "stored_offset", status.alias("status")
    )


def writes(ranges: DataFrame) -> DataFrame:
    """Return the logged ranges that were committed to the ledger, without deduplicating them."""
    committed = ranges.filter(col("stored_at").isNotNull())
    return committed.select(*PARTITION, *WRITE_ORDER, "until_offset")


def get_latest_writes(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest offset written per `group_cols` and partition, even if not the highest."""
    latest_offset = max_by("until_offset", struct(*WRITE_ORDER))
    committed = ranges.filter(col("stored_at").isNotNull())
    return committed.groupBy(*group_cols, *PARTITION).agg(
        latest_offset.alias("ledger_offset")
    )


def get_max_written_offsets(ranges: DataFrame) -> DataFrame:
    """Return the highest offset that was ever written for each partition."""
    return (
        writes(ranges)
        .groupBy(*PARTITION)
        .agg(F.max("until_offset").alias("ledger_offset"))
    )


def _replay_writes(
    ledger: DataFrame, ranges: DataFrame, offset_agg: RunningAggregate
) -> DataFrame:
    """Add the ledger offset before each write, computed by `offset_agg` over the preceding rows."""
    # The initial ledger rows have a null timestamp, so they sort before all writes.
    initial_ledger = ledger.withColumnRenamed("ledger_offset", "until_offset")
    timeline = writes(ranges).unionByName(initial_ledger, allowMissingColumns=True)
    replayed = (
        partition_for_scan(timeline, PARTITION, WRITE_ORDER)
        .scan(last_offset=offset_agg)
        .rows
    )
    return replayed.filter(col("stored_at").isNotNull())


def list_changes(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Classify each write as an insert or an update, and include the offset it replaced."""
    last_offset = col("last_offset")
    until_offset = col("until_offset")
    is_update = last_offset.isNotNull()
    log_line = format_string(UPDATE_LOG_FORMAT, *PARTITION, last_offset, until_offset)
    return _replay_writes(ledger, ranges, preceding_last(until_offset)).select(
        "run_id",
        "batch_at",
        *PARTITION,
        last_offset,
        until_offset,
        when(is_update, "update").otherwise("insert").alias("action"),
        (is_update & (until_offset < last_offset)).alias("rewound"),
        when(is_update, log_line).alias("log_line"),
    )


def build_journal_entries(
    ranges: DataFrame, initial_ledger: DataFrame, stored_at: Column, monotonic: bool
) -> DataFrame:
    """Build a journal entry for each of a run's consecutive ranges, starting from `initial_ledger`."""
    until_offset = col("until_offset")
    initial_offset = col("ledger_offset")
    previous_end = when(~col("opens"), col("from_offset"))
    last_offset = (
        greatest(previous_end, initial_offset)
        if monotonic
        else coalesce(previous_end, initial_offset)
    )
    is_applied = (
        last_offset.isNull() | (until_offset > last_offset) if monotonic else lit(True)
    )
    log_line = format_string(UPDATE_LOG_FORMAT, *PARTITION, last_offset, until_offset)
    journal_cols = {
        "stored_at": when(is_applied, stored_at),
        "last_offset": last_offset,
        "log_line": when(is_applied & last_offset.isNotNull(), log_line),
    }
    return (
        lookup_join(ranges, initial_ledger, PARTITION)
        .withColumns(journal_cols)
        .withColumnRenamed("batch_start", "batch_at")
        .drop("opens", "ledger_offset")
    )


def get_initial_ledger(journal: DataFrame) -> DataFrame:
    """Reconstruct the ledger as it was before each partition's first write in the journal."""
    initial_offset = min_by("last_offset", struct(*WRITE_ORDER)).alias("ledger_offset")
    return (
        journal.filter(col("stored_at").isNotNull())
        .groupBy(*PARTITION)
        .agg(initial_offset)
        .dropna()
    )


def count_guard_outcomes(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the writes applied and rejected per partition when offsets must strictly increase."""
    last_offset = col("last_offset")
    until_offset = col("until_offset")
    is_applied = last_offset.isNull() | (until_offset > last_offset)
    return (
        _replay_writes(ledger, ranges, preceding_max(until_offset))
        .groupBy(*PARTITION)
        .agg(
            count_if(is_applied).alias("n_applied"),
            count_if(~is_applied).alias("n_refused"),
        )
    )


def build_version_history(ranges: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from writes, starting a new version only when the offset changes."""
    until_offset = col("until_offset")
    is_new_version = ~until_offset.eqNullSafe(col("last_offset"))
    numbered_writes = (
        partition_for_scan(writes(ranges), PARTITION, WRITE_ORDER)
        .scan(last_offset=preceding_last(until_offset))
        .scan(opened_before=preceding_sum(is_new_version.cast("long")))
        .rows
    )

    # Each write belongs to one version. A write that starts a version also closes the previous one.
    write_version = col("opened_before") + is_new_version.cast("long")
    affected_versions = sequence(greatest("opened_before", lit(1)), write_version)
    is_write_version = col("version_no") == write_version
    return (
        numbered_writes.withColumn("version_no", explode(affected_versions))
        .groupBy(*PARTITION, "version_no")
        .agg(
            F.max(when(is_write_version, until_offset)).alias("ledger_offset"),
            F.min(when(is_write_version, col("stored_at"))).alias("valid_from"),
            F.min(when(~is_write_version, col("stored_at"))).alias("valid_to"),
            count_if(is_write_version).alias("n_writes"),
        )
    )


def get_ledger_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the ledger snapshot as of `timestamp` from a version history."""
    still_valid = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return history.filter((col("valid_from") <= timestamp) & still_valid)


def plan_rollback(
    ledger: DataFrame, initial_ledger: DataFrame, ranges: DataFrame, timestamp: Column
) -> DataFrame:
    """List the partitions written after `timestamp`, with their current and rollback offsets.

    `initial_ledger` is the ledger before any of `ranges` were written.
    """
    is_later = col("stored_at") > timestamp
    write_order = struct(*WRITE_ORDER)
    affected_partitions = (
        writes(ranges)
        .distinct()
        .groupBy(*PARTITION)
        .agg(
            max_by("until_offset", when(~is_later, write_order)).alias(
                "written_by_then"
            ),
            count_if(is_later).alias("n_undone"),
        )
        .filter(col("n_undone") > 0)
    )
    restored_offset = coalesce("written_by_then", "ledger_offset").alias(
        "ledger_offset"
    )
    return (
        affected_partitions.join(
            ledger.withColumnRenamed("ledger_offset", "previous_offset"),
            PARTITION,
            "left",
        )
        .join(initial_ledger, PARTITION, "left")
        .select(*PARTITION, "previous_offset", restored_offset, "n_undone")
    )


def get_latest_watermarks(watermarks: DataFrame, *offset_cols: str) -> DataFrame:
    """Return `offset_cols` from each partition's latest poll in which all of them are non-null."""
    complete_polls = watermarks.dropna(subset=list(offset_cols))
    return complete_polls.groupBy(*PARTITION).agg(
        *(max_by(name, "polled_at").alias(name) for name in offset_cols)
    )


def compute_current_lag(ledger: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Compute consumer lag and offsets lost to retention from the latest broker watermarks.

    A consumer whose offset is missing or out of range would reset to the earliest offset, so its
    lag is the entire retained log.
    """
    stored_offsets = ledger.withColumnRenamed("ledger_offset", "stored_offset")
    latest_watermarks = get_latest_watermarks(
        watermarks, "earliest_offset", "latest_offset"
    )
    return _with_lag(latest_watermarks.join(stored_offsets, PARTITION, "left"))


def compute_lag_at_polls(watermarks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the ledger offset and consumer lag as of each broker poll."""
    polls = watermarks.select(*PARTITION, "polled_at", "latest_offset")
    joined = as_of_join(
        polls, writes(ranges), PARTITION, "polled_at", "stored_at", WRITE_ORDER[1:]
    )
    return joined.select(
        *PARTITION,
        "polled_at",
        col("until_offset").alias("ledger_offset"),
        "stored_at",
        (col("latest_offset") - col("until_offset")).alias("lag_offsets"),
    )


def plan_sync(
    ledger: DataFrame, partitions: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Decide per key whether to keep, insert or delete it, so the ledger matches the partitions.

    A new partition starts at the earliest offset its broker last reported, defaulting to zero.
    """
    previous_offset = col("previous_offset")
    existing_offsets = ledger.withColumnRenamed("ledger_offset", "previous_offset")
    known_partitions = (
        partitions.select(*PARTITION)
        .join(get_latest_watermarks(watermarks, "earliest_offset"), PARTITION, "left")
        .select(*PARTITION, zeroifnull("earliest_offset").alias("first_offset"))
    )
    is_known = col("first_offset").isNotNull()
    action = (
        when(~is_known, "delete")
        .when(previous_offset.isNotNull(), "keep")
        .otherwise("insert")
    )
    return existing_offsets.join(known_partitions, PARTITION, "full").select(
        *PARTITION,
        action.alias("action"),
        previous_offset,
        when(is_known, coalesce(previous_offset, "first_offset")).alias(
            "ledger_offset"
        ),
    )


def compute_lag_by_group(group_ledgers: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Sum each consumer group's lag per topic and identify the partition with the highest lag."""
    lags = _with_lag(
        lookup_join(
            group_ledgers.withColumnRenamed("ledger_offset", "stored_offset"),
            get_latest_watermarks(watermarks, "earliest_offset", "latest_offset"),
            PARTITION,
            "inner",
        )
    )
    lag_desc_order = struct(-col("lag_offsets"), "partition_id")
    return lags.groupBy("group_name", "topic").agg(
        count("*").alias("n_partitions"),
        F.sum("lag_offsets").alias("lag_offsets"),
        F.sum("lost_offsets").alias("lost_offsets"),
        min_by("partition_id", lag_desc_order).alias("slowest_partition"),
    )


def _with_lag(offsets: DataFrame) -> DataFrame:
    stored, earliest, latest = map(
        col, ("stored_offset", "earliest_offset", "latest_offset")
    )
    status = (
        when(stored.isNull() | (stored < 0), "missing")
        .when(stored < earliest, "expired")
        .when(stored > latest, "ahead")
        .otherwise("ok")
    )
    return offsets.withColumns(
        {
            "status": status,
            "lag_offsets": latest - when(status == "ok", stored).otherwise(earliest),
            "lost_offsets": when(status == "expired", earliest - stored).otherwise(0),
        }
    )
