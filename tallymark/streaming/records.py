"""Streaming jobs that print, decode, label, archive or sample topic records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallymark.actions import side_by_side
from tallymark.folders import Folder
from tallymark.functions.clock import (
    LINE_BATCH_SECONDS,
    batch_start,
    utc_date,
    utc_hour,
)
from tallymark.functions.offsets import offset_range_aggs
from tallymark.models.feed_kinds import FeedKindModel
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.operators.records import decode, record_size, value_text
from tallymark.operators.words import add_counts
from tallymark.schemas import PARTITION, POSITION_COLUMNS, TOPIC_RECORDS_SCHEMA
from tallymark.sinks.batch_tables import BatchLog, MergeTable
from tallymark.sinks.callbacks import Sink
from tallymark.sinks.console import PREVIEW_ROWS
from tallymark.streaming.job import (
    IncrementalAggregationJob,
    MicroBatchJob,
    PreviewJob,
    StreamJob,
)

POSITION_SCHEMA = "topic string, partition_id bigint, record_offset bigint"
DECODED_SCHEMA = f"{POSITION_SCHEMA}, key_text string, value_text string"


class RecordPrinter(PreviewJob):
    """Logs every record's position and prints the first key-value pairs of each one-second batch.

    Executors write the positions to a trace table; only the previews are printed to the console.
    """

    interval_seconds = LINE_BATCH_SECONDS
    columns = (*POSITION_COLUMNS, "record_key", "record_value", "arrived_at")
    schema = f"batch_start timestamp, row_no int, {DECODED_SCHEMA}"
    reads_twice = True

    def __init__(self, folder: Folder, preview_rows: int = PREVIEW_ROWS):
        super().__init__(folder, preview_rows)
        self.trace = BatchLog(folder / "trace", POSITION_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        side_by_side(
            batch_df.sparkSession,
            lambda: self.trace.write(batch_df.select(*POSITION_COLUMNS), batch_id),
            lambda: self.table.add(self.summarise(batch_df), batch_id),
        )

    def previews(self, summary_df: DataFrame) -> DataFrame:
        return summary_df.selectExpr(
            "batch_start", "row_no AS rank_no", "key_text", "value_text"
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        preview_df = self.merge(batch_df.select("*", batch_start(LINE_BATCH_SECONDS)))
        return decode(preview_df, "batch_start", "row_no")

    def merge(self, summary_df: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            summary_df, ["batch_start"], POSITION_COLUMNS, self.preview_rows, "row_no"
        )


class RecordDecoder(MicroBatchJob):
    """Decodes keys and values to text and writes each micro-batch to a sink.

    If no sink is given, rows are written to the job's own table in `file_format`.
    """

    columns = (*POSITION_COLUMNS, "record_key", "record_value")

    def __init__(
        self, folder: Folder, sink: Sink | None = None, file_format: str = "parquet"
    ):
        super().__init__(folder)
        self._decoded = BatchLog(folder / "decoded", DECODED_SCHEMA, file_format)
        self._sink = sink or self._decoded.write

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sink(decode(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._decoded.read()


class RecordLabeller(MicroBatchJob):
    """Uses a saved model to predict the feed kind of each record containing at least one word."""

    columns = (*POSITION_COLUMNS, "record_value")

    def __init__(self, folder: Folder, model: FeedKindModel):
        super().__init__(folder)
        self._labels = BatchLog(
            folder / "labels", f"{POSITION_SCHEMA}, predicted_kind string"
        )
        self._model = model

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._labels.write(self._model.predict(batch_df, *POSITION_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self._labels.read()


class TopicArchive(StreamJob):
    """Archives raw records exactly once, partitioned by UTC arrival date and hour.

    Spark's file sink lists committed files in a metadata log that readers consult, so files
    left by a failed attempt are never read. `path` can be passed to a `RecordReplay`.
    """

    _FOLDERS = ("arrival_date", "arrival_hour")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.path = (folder / "records").path

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        dated_df = stream_df.withColumns(
            {
                "arrival_date": utc_date("arrived_at"),
                "arrival_hour": utc_hour("arrived_at"),
            }
        )
        writer = dated_df.writeStream.format("parquet").partitionBy(*self._FOLDERS)
        return writer.option("path", self.path)

    def records(self) -> DataFrame:
        schema = f"{TOPIC_RECORDS_SCHEMA.toDDL()}, arrival_date date, arrival_hour int"
        return self.folder.spark.read.schema(schema).parquet(self.path)

    def result(self) -> DataFrame:
        """Summarise the archive per hour and topic partition."""
        from_offset, until_offset, n_records = offset_range_aggs()
        return (
            self.records()
            .groupBy(*self._FOLDERS, *PARTITION)
            .agg(
                n_records,
                count_if(col("record_value").isNull()).alias("n_null_values"),
                F.sum(record_size()).alias("n_bytes"),
                from_offset,
                until_offset,
            )
        )


class RecordSample(IncrementalAggregationJob):
    """Maintains a uniform sample of each topic's records over the whole stream.

    Uses bottom-k sampling: each record's position is hashed with the seed into the `lot` column,
    and the lowest hashes are kept. The same seed gives the same sample in any delivery order.
    """

    columns = (*POSITION_COLUMNS, "record_value")
    schema = f"{POSITION_SCHEMA}, record_value binary, lot bigint, sample_no int"
    reads_twice = True

    def __init__(self, folder: Folder, size: int = 10, seed: int = 0):
        super().__init__(folder)
        self._totals = MergeTable(
            folder / "totals", "topic string, n bigint", add_counts
        )
        self._size = size
        self._seed = seed

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        side_by_side(
            batch_df.sparkSession,
            lambda: self._totals.add(
                batch_df.groupBy("topic").agg(count("*").alias("n")), batch_id
            ),
            lambda: self.table.add(self.summarise(batch_df), batch_id),
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return self.merge(
            batch_df.withColumn("lot", xxhash64(lit(self._seed), *POSITION_COLUMNS))
        )

    def merge(self, summary_df: DataFrame) -> DataFrame:
        order_by = ["lot", "partition_id", "record_offset"]
        return get_top_n_per_group(
            summary_df, ["topic"], order_by, self._size, "sample_no"
        )

    def result(self) -> DataFrame:
        sample_df = self.table.read().join(self._totals.read(), "topic")
        return sample_df.select(
            "topic",
            "sample_no",
            "partition_id",
            "record_offset",
            value_text(),
            col("n").alias("n_records"),
        )
