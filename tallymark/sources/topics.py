"""Streaming sources for topic records: live from Kafka, or replayed from Parquet files.

Both sources produce the `topic_records` schema and accept the same start positions, so jobs can
use them interchangeably.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import Literal, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    timestamp_millis,
    when,
)

from tallymark.folders import Folder, materialize
from tallymark.functions.clock import RECORD_BATCH_SECONDS, floor_time
from tallymark.operators.ledger import get_latest_watermarks
from tallymark.operators.offsets import log_bounds, starting_from
from tallymark.schemas import PARTITION, TOPIC_RECORDS_SCHEMA
from tallymark.sources.tables import stream_parquet

# The earliest or latest offset of every partition, or an explicit `start_offset` per partition.
StartPosition = Literal["earliest", "latest"] | DataFrame

# Kafka constants: the timestamp types, and the sentinel for a partition's earliest offset.
_CREATE_TIME = 0
_LOG_APPEND_TIME = 1
_EARLIEST_OFFSET = -2

_REPORTED_RANGE_TYPE = pa.struct(
    {"topic": pa.string()}
    | dict.fromkeys(["partition_id", "from_offset", "until_offset"], pa.int64())
)


class RecordSource(Protocol):
    def stream(
        self, spark: SparkSession, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Stream records from `start`. A job with a checkpoint resumes from that instead."""

    def resume_points(self, ledger_df: DataFrame) -> DataFrame:
        """Return each partition's `start_offset`, and whether it is `resumed` from the ledger."""

    def reported_ranges(self, checkpoint: Folder, batch_id: int) -> DataFrame | None:
        """Return each partition's offset range as of a micro-batch.

        `from_offset` is the subscription's initial offset, and `until_offset` is the micro-batch's
        end offset. Returns None if the ranges can only be derived from the records.
        """


@dataclass(frozen=True)
class KafkaSource:
    """A subscription to Kafka topics; requires Spark's Kafka connector on the classpath.

    Offsets are never committed to the brokers. `options` are passed through to the connector, for
    example `maxOffsetsPerTrigger`, or `minPartitions` to split a hot partition over several tasks.

    Resuming from the offset ledger requires the known `partitions` and the broker watermarks
    (`marks`), polled after the last ledger write.
    """

    brokers: str
    topics: Sequence[str]
    group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"
    partitions: DataFrame | None = None
    marks: DataFrame | None = None

    def stream(
        self, spark: SparkSession, start: StartPosition = "earliest"
    ) -> DataFrame:
        reader = spark.readStream.format(self.connector).options(
            **self.reader_options(start)
        )
        return from_kafka(reader.load())

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(dict.fromkeys(self.topics)),
            "startingOffsets": (
                start if isinstance(start, str) else _format_starting_offsets(start)
            ),
        }
        if self.group is not None:
            options["kafka.group.id"] = self.group
        return {**options, **self.options}

    def resume_points(self, ledger_df: DataFrame) -> DataFrame:
        """Return start offsets: the ledger offset if it is in range, otherwise the earliest.

        The connector rejects starting offsets that omit a partition or are out of range. Without
        `partitions` and `marks` this cannot be checked up front, so the ledger is used as is.
        """
        ledger_offset = col("ledger_offset")
        can_resume = coalesce(ledger_offset >= 0, lit(False))
        if partition_dfs := [
            df.select(*PARTITION)
            for df in (self.partitions, self.marks)
            if df is not None
        ]:
            ledger_df = (
                reduce(DataFrame.union, partition_dfs)
                .distinct()
                .join(ledger_df, PARTITION, "left")
            )
        if self.marks is not None:
            bounds_df = get_latest_watermarks(
                self.marks, "earliest_offset", "latest_offset"
            )
            ledger_df = ledger_df.join(bounds_df, PARTITION, "left")
            in_range = ledger_offset.between(
                col("earliest_offset"), col("latest_offset")
            )
            can_resume &= coalesce(in_range, lit(True))
        return ledger_df.filter(col("topic").isin(*self.topics)).select(
            *PARTITION,
            when(can_resume, ledger_offset)
            .otherwise(_EARLIEST_OFFSET)
            .alias("start_offset"),
            can_resume.alias("resumed"),
        )

    def reported_ranges(self, checkpoint: Folder, batch_id: int) -> DataFrame:
        """Read the broker offsets that Spark checkpointed before running the micro-batch.

        Unlike ranges derived from records, these cover empty partitions and offsets used by
        transaction markers. The connector holds the same offsets in memory.
        """
        *_, metadata_json, end_offsets_json = (
            (checkpoint / "offsets" / str(batch_id)).read_text().splitlines()
        )
        initial_file = checkpoint / "sources" / "0" / "0"
        start_offsets = (
            _parse_partition_offsets(initial_file.read_text().splitlines()[-1])
            if initial_file.exists()
            else {}
        )
        rows = [
            (*key, start_offsets.get(key, end), end)
            for key, end in _parse_partition_offsets(end_offsets_json).items()
        ]
        arrow_table = pa.Table.from_struct_array(pa.array(rows, _REPORTED_RANGE_TYPE))
        batch_timestamp = timestamp_millis(
            lit(json.loads(metadata_json)["batchTimestampMs"])
        )
        ranges_df = checkpoint.spark.createDataFrame(arrow_table)
        return ranges_df.withColumn(
            "batch_start", floor_time(batch_timestamp, RECORD_BATCH_SECONDS)
        )


def _format_starting_offsets(offsets_df: DataFrame) -> str:
    """Build the `startingOffsets` option.

    Collects one offset per partition, which the connector holds in memory anyway.
    """
    by_topic: dict[str, dict[str, int]] = defaultdict(dict)
    for topic, partition_id, offset in offsets_df.select(
        *PARTITION, "start_offset"
    ).collect():
        by_topic[topic][str(partition_id)] = offset
    return json.dumps(by_topic, sort_keys=True) if by_topic else "earliest"


def _parse_partition_offsets(offsets_json: str) -> dict[tuple[str, int], int]:
    by_topic = json.loads(offsets_json)
    return {
        (topic, int(partition)): offset
        for topic in by_topic
        for partition, offset in by_topic[topic].items()
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the `topic_records` schema.

    A Kafka message has a single timestamp. If it is the producer's create time, `arrived_at` falls
    back to the micro-batch timestamp, which Spark checkpoints and reuses on retry.
    """
    timestamp_type = col("timestampType")
    timestamp = col("timestamp")
    arrived_at = when(timestamp_type == _LOG_APPEND_TIME, timestamp).otherwise(
        current_timestamp()
    )
    return kafka_df.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        when(timestamp_type == _CREATE_TIME, timestamp).alias("created_at"),
        arrived_at.alias("arrived_at"),
    )


@dataclass(frozen=True)
class RecordReplay:
    """Replays records as a stream from a Parquet file, a growing directory or a topic archive.

    `topics` filters the subscription. `subscribed_at` is the time at which "latest" is resolved;
    if unset, the subscription predates every record. `ends_at` is an exclusive upper bound on
    arrival time. `retained` simulates broker retention by filtering out records below each
    partition's `start_offset`.
    """

    path: str
    topics: Sequence[str] | None = None
    subscribed_at: datetime | None = None
    files_per_batch: int | None = None
    ends_at: datetime | None = None
    retained: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""
        reader = spark.read.schema(TOPIC_RECORDS_SCHEMA)
        return self._subscribed(reader.parquet(self.path, recursiveFileLookup=True))

    def stream(
        self, spark: SparkSession, start: StartPosition = "earliest"
    ) -> DataFrame:
        records_df = self._subscribed(
            stream_parquet(spark, self.path, TOPIC_RECORDS_SCHEMA, self.files_per_batch)
        )
        if isinstance(start, DataFrame):
            return starting_from(records_df, start)
        if start == "latest" and self.subscribed_at is not None:
            return starting_from(records_df, self._latest_offsets(spark))
        return records_df

    def resume_points(self, ledger_df: DataFrame) -> DataFrame:
        """Return start offsets: the ledger offset if it is in range, otherwise the log start."""
        ledger_offset = col("ledger_offset")
        can_resume = ledger_offset.isNotNull() & ledger_offset.between(
            col("from_offset"), col("until_offset")
        )
        start_offset = when(can_resume, ledger_offset).otherwise(col("from_offset"))
        bounds_df = log_bounds(self.read(ledger_df.sparkSession))
        return bounds_df.join(ledger_df, PARTITION, "left").select(
            *PARTITION, start_offset.alias("start_offset"), can_resume.alias("resumed")
        )

    def reported_ranges(self, checkpoint: Folder, batch_id: int) -> None:
        """Return None, since a replay's offsets can only be derived from its records."""

    def _latest_offsets(self, spark: SparkSession) -> DataFrame:
        earlier_df = self.read(spark).filter(
            col("arrived_at") < lit(self.subscribed_at)
        )
        end_offsets_df = log_bounds(earlier_df).select(
            *PARTITION, col("until_offset").alias("start_offset")
        )
        return materialize(end_offsets_df)

    def _subscribed(self, df: DataFrame) -> DataFrame:
        if self.ends_at is not None:
            df = df.filter(col("arrived_at") < lit(self.ends_at))
        if self.retained is not None:
            df = starting_from(df, self.retained)
        return df if self.topics is None else df.filter(col("topic").isin(*self.topics))
