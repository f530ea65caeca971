"""Recovery drills: run the real ledger consumer on recorded traffic, interrupt it, and report.

The drills show operators, ahead of a production incident, what happens to the counts and the offset
ledger if the job is stopped, loses its checkpoint, or fails mid-batch.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tallymark.folders import Folder
from tallymark.functions.clock import (
    RECORD_BATCH_SECONDS,
    to_period_index,
    to_period_start,
)
from tallymark.schemas import PARTITION
from tallymark.sinks.ledger import ParquetLedger
from tallymark.sources.topics import RecordReplay
from tallymark.streaming.consumer import LedgerConsumer
from tallymark.streaming.ranges import RANGE_KEY


class DrillFailure(RuntimeError):
    """Raised deliberately by a drill to interrupt the consumer."""


class _FailsWhileCounting(LedgerConsumer):
    armed = False

    def count_words(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.armed:
            raise DrillFailure("while counting")
        super().count_words(batch_df, batch_id)


class _FailsAfterBooking(LedgerConsumer):
    def book_offsets(self, end_offsets_df: DataFrame) -> None:
        super().book_offsets(end_offsets_df)
        raise DrillFailure("after the ledger write")


@contextmanager
def _suppress_injected_failure() -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise


class RecoveryDrill:
    """A single drill that replays `source` and interrupts it at `cutoff`. Requires a new `folder`.

    Checkpoints track progress by whole files, so drills that resume from one first split the
    records into chunks at the cutoff. All chunks are written in one pass and then fed to the
    consumer incrementally.
    """

    def __init__(self, source: RecordReplay, folder: Folder, cutoff: datetime):
        self._recording = source
        self._records = source.read(folder.spark).select(*LedgerConsumer.columns)
        self._cut = cutoff
        self._folder = folder
        self._before_cut = col("arrived_at") < lit(cutoff)
        self._feed = folder / "feed"
        self.ledger = ParquetLedger(folder / "ledger")

    def consumer(
        self, consumer_cls: type[LedgerConsumer] = LedgerConsumer, fresh: bool = False
    ) -> LedgerConsumer:
        """Create a consumer that shares only persisted state with previous ones."""
        return consumer_cls(
            self.ledger, self._folder / "checkpoints", self._folder / "output", fresh
        )

    def checkpoint_restart(self) -> DataFrame:
        """Stop at the cutoff and resume from the checkpoint; report what each attempt processed."""
        self._write_portions(when(self._before_cut, 0).otherwise(1))
        for chunk_id in range(2):
            self.consumer().consume(self._feed_through(chunk_id))
        return (
            self.consumer()
            .receipts.read()
            .groupBy(*RANGE_KEY, "attempt")
            .agg(
                F.sum("n_records").alias("n_records"),
                F.sum("n_words").alias("n_words"),
                F.max("until_offset").alias("until_offset"),
            )
        )

    def fresh_replay(self) -> DataFrame:
        """Consume all records, then restart without the checkpoint and stop at the cutoff.

        Reports how far the second run rewinds the ledger offsets.
        """

        def run_consumer(run_name: str, source: RecordReplay) -> DataFrame:
            consumer = self.consumer(fresh=True)
            ledger_df = consumer.consume(source)
            return ledger_df.join(consumer.totals(), PARTITION, "left").select(
                *PARTITION,
                col("ledger_offset").alias(f"offset_after_{run_name}"),
                zeroifnull("n_records").alias(f"n_{run_name}"),
            )

        first_run_df = run_consumer("first", self._recording)
        second_run_df = run_consumer(
            "second", replace(self._recording, ends_at=self._cut)
        )
        return first_run_df.join(second_run_df, PARTITION).select(
            *PARTITION,
            "offset_after_first",
            "offset_after_second",
            "n_first",
            "n_second",
            (col("offset_after_second") < col("offset_after_first")).alias("rewound"),
        )

    def failed_batch(self) -> DataFrame:
        """Fail the first batch after the cutoff twice, then run to completion.

        The batch fails once during counting and once after the offset commit. Reports the ledger
        offsets after the first failure and at the end, along with the record counts in the output.
        """
        remaining_df = self._records.filter(~self._before_cut)
        next_batch_index = remaining_df.agg(
            F.min(to_period_index("arrived_at", RECORD_BATCH_SECONDS))
        ).first()[0]
        in_next_batch = col("arrived_at") < to_period_start(
            lit(next_batch_index) + 1, RECORD_BATCH_SECONDS
        )
        self._write_portions(
            when(self._before_cut, 0).when(in_next_batch, 1).otherwise(2)
        )

        failing_consumer = self.consumer(_FailsWhileCounting)
        failure_offsets_df = failing_consumer.consume(self._feed_through(0))
        if next_batch_index is not None:
            failing_consumer.armed = True
            with _suppress_injected_failure():
                failing_consumer.consume(self._feed_through(1))
            failure_offsets_df = self.ledger.read()
            with _suppress_injected_failure():
                self.consumer(_FailsAfterBooking).consume(self._feed_through(1))

        final_consumer = self.consumer()
        final_offsets_df = final_consumer.consume(self._feed_through(2)).toDF(
            *PARTITION, "final_offset"
        )
        return (
            final_offsets_df.join(
                failure_offsets_df.toDF(*PARTITION, "offset_at_failure"),
                PARTITION,
                "left",
            )
            .join(final_consumer.totals(), PARTITION, "left")
            .select(*PARTITION, "offset_at_failure", "final_offset", "n_records")
        )

    def _write_portions(self, chunk_id: Column) -> None:
        chunked_df = self._records.withColumn("portion", chunk_id)
        chunked_df.write.partitionBy("portion").parquet(self._feed.path)

    def _feed_through(self, max_chunk_id: int) -> RecordReplay:
        """Return a source that replays chunks 0 through `max_chunk_id`, inclusive."""
        return RecordReplay((self._feed / f"portion=[0-{max_chunk_id}]").path)
