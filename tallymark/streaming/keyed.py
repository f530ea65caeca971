"""Streaming jobs with per-key state: latest values, sessions, inactivity gaps, group offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from tallymark.folders import Folder
from tallymark.functions.clock import MICROS_PER_SECOND
from tallymark.functions.text import byte_size
from tallymark.operators.audits import GROUP_PARTITION, with_consumer_group
from tallymark.operators.ledger import WRITE_ORDER, writes
from tallymark.operators.ranking import get_latest_per_key
from tallymark.operators.records import decode, key_text, filter_keyed_records
from tallymark.operators.sessions import (
    merge_sessions,
    sessionize,
    find_inactivity_gaps,
)
from tallymark.schemas import PARTITION, POSITION_COLUMNS
from tallymark.sinks.batch_tables import AppendTable
from tallymark.streaming.job import IncrementalAggregationJob

_KEY_COLUMNS = ["topic", "key_text"]
_INACTIVITY_KEY_COLUMNS = [*PARTITION, "silent_from"]


class LatestValues(IncrementalAggregationJob):
    """Tracks each key's latest value; a null value deletes its key.

    Deletes stay in the state table as tombstones, so replaying an older record cannot restore a
    deleted key.
    """

    columns = (*POSITION_COLUMNS, "record_key", "record_value", "arrived_at")
    schema = (
        "topic string, key_text string, value_text string, "
        "partition_id bigint, record_offset bigint, arrived_at timestamp"
    )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return self.merge(decode(filter_keyed_records(batch_df), "arrived_at"))

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            aggregates_df, _KEY_COLUMNS, ["arrived_at", "partition_id", "record_offset"]
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(col("value_text").isNotNull())


class KeySessions(IncrementalAggregationJob):
    """Sessionizes records by key; a late record may merge two existing sessions."""

    columns = ("topic", "record_key", "record_value", "arrived_at")
    schema = (
        "topic string, key_text string, session_start timestamp, session_end timestamp, "
        "n_records bigint, value_bytes bigint"
    )

    def __init__(self, folder: Folder, gap_seconds: int = 30):
        super().__init__(folder)
        self._gap_seconds = gap_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return sessionize(
            filter_keyed_records(batch_df).select("*", key_text()),
            _KEY_COLUMNS,
            self._gap_seconds,
            count("*").alias("n_records"),
            F.sum(byte_size("record_value")).alias("value_bytes"),
        )

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return merge_sessions(aggregates_df, _KEY_COLUMNS, self._gap_seconds)


class InactivityAlerts(IncrementalAggregationJob):
    """Alerts on previously active partitions that exceed an inactivity threshold.

    The current time is taken to be the latest arrival time across all partitions. Whenever the job
    has caught up, each new inactivity gap is appended to `alerts`, even if the partition has since
    resumed. If a late record invalidates a gap, a row with `retracted` set is appended.
    """

    columns = (*PARTITION, "arrived_at")
    schema = "topic string, partition_id bigint, session_start timestamp, session_end timestamp"

    def __init__(self, folder: Folder, threshold_seconds: int = 60):
        super().__init__(folder)
        self.alerts = AppendTable(
            folder / "alerts",
            "topic string, partition_id bigint, silent_from timestamp, resumed_at timestamp, "
            "silence_us bigint, retracted boolean, micro_batch bigint",
        )
        self._limit_seconds = threshold_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return sessionize(batch_df, PARTITION, self._limit_seconds)

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return merge_sessions(aggregates_df, PARTITION, self._limit_seconds)

    def settle(self, quiet: bool) -> None:
        first_batch_id = self.alerts.next_batch_id()
        last_batch_id = self.table.next_batch_id() - 1
        if first_batch_id > last_batch_id:
            return
        since = (
            self._earliest_affected(last_batch_id)
            if first_batch_id == last_batch_id > 0
            else None
        )
        sessions_df = self.table.read(
            where=None if since is None else col("session_end") >= since
        )
        gaps_df = find_inactivity_gaps(sessions_df, PARTITION, self._limit_seconds)
        active_alerts_df = self.standing(since)
        new_alerts_df = gaps_df.join(
            active_alerts_df, _INACTIVITY_KEY_COLUMNS, "left_anti"
        ).withColumn("retracted", lit(False))
        retractions_df = active_alerts_df.join(
            gaps_df, _INACTIVITY_KEY_COLUMNS, "left_anti"
        ).withColumn("retracted", lit(True))
        changes_df = new_alerts_df.unionByName(retractions_df).withColumn(
            "micro_batch", lit(last_batch_id).cast("long")
        )
        self.alerts.add(changes_df, last_batch_id)

    def result(self) -> DataFrame:
        return find_inactivity_gaps(self.table.read(), PARTITION, self._limit_seconds)

    def standing(self, since: Column | None = None) -> DataFrame:
        """Return the alerts that have not been retracted, with their values as raised."""
        alerts_df = self.alerts.read(
            where=None if since is None else col("silent_from") >= since
        )
        latest_df = get_latest_per_key(
            alerts_df, _INACTIVITY_KEY_COLUMNS, ["micro_batch"]
        )
        return latest_df.filter("NOT retracted").drop("retracted", "micro_batch")

    def _earliest_affected(self, batch_id: int) -> Column | None:
        """Return the earliest start time of a gap that a micro-batch can create or invalidate.

        This is the earlier of its first arrival and the latest arrival in previous micro-batches,
        minus the inactivity threshold. Older state does not need to be reread.
        """
        previous_df, current_df = (
            self.table.read_newest(end_id) for end_id in (batch_id, batch_id + 1)
        )
        previous_max_us = previous_df.agg(F.max(unix_micros("session_end"))).first()[0]
        current_min_us = current_df.agg(F.min(unix_micros("session_start"))).first()[0]
        if None in (previous_max_us, current_min_us):
            return None
        return timestamp_micros(
            lit(
                min(previous_max_us, current_min_us)
                - self._limit_seconds * MICROS_PER_SECOND
            )
        )


class GroupLedger(IncrementalAggregationJob):
    """Streams the offset range log and tracks each consumer group's latest commit per partition."""

    schema = (
        "group_name string, topic string, partition_id bigint, until_offset bigint, "
        "run_id bigint, stored_at timestamp, batch_at timestamp"
    )

    def __init__(self, folder: Folder, runs_df: DataFrame):
        super().__init__(folder)
        self._runs = runs_df

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return self.merge(with_consumer_group(writes(batch_df), self._runs))

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return get_latest_per_key(aggregates_df, GROUP_PARTITION, WRITE_ORDER)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumnRenamed("until_offset", "ledger_offset")
            .drop("batch_at")
        )
