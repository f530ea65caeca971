"""Streaming jobs that deduplicate or match rows within an arrival-time window."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    rtrim,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallymark.folders import Folder, materialize
from tallymark.functions.clock import MICROS_PER_SECOND
from tallymark.functions.text import fingerprint, utf8_text
from tallymark.operators.joins import lookup_join
from tallymark.operators.records import find_resent_duplicates, match_first_relays
from tallymark.schemas import POSITION_COLUMNS, TOPIC_RECORDS_SCHEMA
from tallymark.sinks.batch_tables import AppendTable, BatchLog, MergeTable
from tallymark.streaming.job import MicroBatchJob
from tallymark.streaming.records import POSITION_SCHEMA


class ArrivalStateStore:
    """Stores narrow rows with a digest column and looks up match candidates for new rows.

    State never expires, since a replay may deliver a row of any age. Parquet statistics let
    lookups skip files outside the time window.
    """

    def __init__(
        self, folder: Folder, schema: str, digest_column: str, within_seconds: int
    ):
        self._table = AppendTable(
            folder, f"{schema}, arrived_us bigint, micro_batch bigint"
        )
        self._digest = digest_column
        self._reach = within_seconds * MICROS_PER_SECOND

    def remember(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "arrived_us": unix_micros("arrived_at"),
            "micro_batch": lit(batch_id).cast("long"),
        }
        self._table.add(
            batch_df.withColumns(metadata_columns).drop("arrived_at"), batch_id
        )

    def last_batch_id(self) -> int:
        return self._table.next_batch_id() - 1

    def since(self, batch_id: int) -> DataFrame:
        """Return the rows from micro-batch `batch_id` onward."""
        return self._read(col("micro_batch") >= batch_id, is_new=True)

    def recall(self, batch_id: int) -> DataFrame:
        """Return rows from `batch_id` onward, plus earlier in-window rows with matching digests."""
        new_df = self.since(batch_id)
        if batch_id == 0:
            return new_df
        arrived_us = unix_micros("arrived_at")
        min_us, max_us = new_df.agg(F.min(arrived_us), F.max(arrived_us)).first()
        if min_us is None:
            return new_df
        in_window = col("arrived_us").between(
            min_us - self._reach, max_us + self._reach
        )
        earlier_df = self._read(
            (col("micro_batch") < batch_id) & in_window, is_new=False
        )
        digests_df = new_df.select(self._digest).distinct()
        return new_df.unionByName(
            materialize(
                lookup_join(earlier_df, digests_df, [self._digest], "left_semi")
            )
        )

    def _read(self, predicate: Column, is_new: bool) -> DataFrame:
        derived_columns = {
            "arrived_at": timestamp_micros("arrived_us"),
            "is_new": lit(is_new),
        }
        return (
            self._table.read(where=predicate)
            .withColumns(derived_columns)
            .drop("arrived_us", "micro_batch")
        )


class MatchingJob(MicroBatchJob):
    """A job that buffers backlog rows in a state store and matches them once it has caught up."""

    memory: ArrivalStateStore
    findings: MergeTable

    @abstractmethod
    def compare(self, candidates_df: DataFrame) -> DataFrame:
        """Return the matches among candidate rows from the state store."""

    def settle(self, quiet: bool) -> None:
        if (pending_df := self.unsettled_findings()) is not None:
            self.findings.add(pending_df, self.memory.last_batch_id())

    def unsettled_findings(self) -> DataFrame | None:
        first_batch_id = self.findings.next_batch_id()
        if first_batch_id > self.memory.last_batch_id():
            return None
        return self.compare(self.memory.recall(first_batch_id))


class ResendDeduplicator(MatchingJob):
    """Deduplicates producer resends, keeping the copy with the lowest offset.

    Messages are compared by a digest of partition, creation time, key and value; a record without
    a creation time is never treated as a duplicate. Duplicates written before their original was
    seen, as can happen in a backlog, are filtered out on read.
    """

    reads_twice = True

    def __init__(self, folder: Folder, within_seconds: int = 60):
        super().__init__(folder)
        self._kept = BatchLog(folder / "kept", TOPIC_RECORDS_SCHEMA)
        self.findings = AppendTable(folder / "resends", POSITION_SCHEMA)
        self.memory = ArrivalStateStore(
            folder / "seen",
            f"{POSITION_SCHEMA}, message binary",
            "message",
            within_seconds,
        )
        self._within_seconds = within_seconds

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        message_digest = fingerprint(
            col("topic"),
            col("partition_id").cast("string"),
            unix_micros("created_at").cast("string"),
            col("record_key"),
            col("record_value"),
        ).alias("message")
        timestamped_df = batch_df.filter(col("created_at").isNotNull())
        self.memory.remember(
            timestamped_df.select(*POSITION_COLUMNS, "arrived_at", message_digest),
            batch_id,
        )
        if self.is_live or batch_id == 0:
            self.settle(quiet=False)
            duplicates_df = self.findings.read_newest()
        else:
            duplicates_df = materialize(self.compare(self.memory.since(batch_id)))
        self._kept.write(
            lookup_join(batch_df, duplicates_df, POSITION_COLUMNS, "left_anti"),
            batch_id,
        )

    def compare(self, candidates_df: DataFrame) -> DataFrame:
        return find_resent_duplicates(candidates_df, self._within_seconds)

    def records(self) -> DataFrame:
        """Return the deduplicated records with all columns."""
        duplicates_df = self.findings.read()
        pending_df = self.unsettled_findings()
        duplicates_df = (
            duplicates_df
            if pending_df is None
            else duplicates_df.union(materialize(pending_df))
        )
        return lookup_join(
            self._kept.read(), duplicates_df, POSITION_COLUMNS, "left_anti"
        )

    def result(self) -> DataFrame:
        return self.records().select(*POSITION_COLUMNS, "arrived_at")


class RelayMatcher(MatchingJob):
    """Matches each socket line to the next topic record with the same text within a time window.

    A stream-stream join would pair every line with every matching record. Here each line keeps
    only its nearest record, and a better match from a later micro-batch replaces an earlier one.
    """

    _MATCH = ["delay_us", *POSITION_COLUMNS]

    def __init__(self, folder: Folder, within_seconds: int = 10):
        super().__init__(folder)
        id_schema = f"line_id bigint, {POSITION_SCHEMA}"
        self.memory = ArrivalStateStore(
            folder / "seen", f"{id_schema}, content binary", "content", within_seconds
        )
        self.findings = MergeTable(
            folder / "matches", f"{id_schema}, delay_us bigint", self._best
        )
        self._within_seconds = within_seconds

    @staticmethod
    def both(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
        """Union the two streams into this job's input, replacing each text with its digest."""
        has_content = rtrim("line_text") != ""
        line_digest = when(has_content, fingerprint(col("line_text"))).alias("content")
        record_digest = fingerprint(utf8_text("record_value")).alias("content")
        non_null_df = records_df.filter(col("record_value").isNotNull())
        return lines_df.select("line_id", "arrived_at", line_digest).unionByName(
            non_null_df.select(*POSITION_COLUMNS, "arrived_at", record_digest),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.memory.remember(batch_df, batch_id)

    def compare(self, candidates_df: DataFrame) -> DataFrame:
        is_line = col("line_id").isNotNull()
        return match_first_relays(
            candidates_df.filter(is_line),
            candidates_df.filter(~is_line),
            self._within_seconds,
        )

    def result(self) -> DataFrame:
        matches_df = self.findings.read()
        pending_df = self.unsettled_findings()
        return (
            matches_df
            if pending_df is None
            else self._best(matches_df.unionByName(pending_df))
        )

    def _best(self, matches_df: DataFrame) -> DataFrame:
        match_struct = when(col("delay_us").isNotNull(), struct(*self._MATCH))
        best_matches_df = matches_df.groupBy("line_id").agg(
            F.min(match_struct).alias("best")
        )
        return best_matches_df.select("line_id", "best.*").select(*matches_df.columns)
