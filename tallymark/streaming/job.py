"""Base classes for streaming jobs.

A *batch* is a time window on `arrived_at`, and is what results are keyed by. A *micro-batch* is the
data Spark delivers in one trigger: part of a batch when live, or thousands of batches when catching
up. Jobs store their state in Parquet tables next to the checkpoint, so it survives code changes and
needs no watermark that would drop late rows.

A backlog can arrive out of order, so results based on part of it are unreliable. Jobs therefore run
in two phases. `process` handles every micro-batch, at a cost that depends only on that micro-batch.
`settle` prints, alerts or compares across micro-batches, and runs only once the job has caught up:
at the end of a backlog, and after every micro-batch when live.
"""

import time
from abc import ABC, abstractmethod
from contextlib import nullcontext
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymark.folders import Folder, cached, scratch_scope
from tallymark.functions.clock import RECORD_BATCH_SECONDS
from tallymark.sinks.batch_tables import MergeTable
from tallymark.sinks.console import PreviewPrinter

# A live stream is considered idle after this many intervals without a micro-batch.
_IDLE_INTERVALS = 3


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    Restarting a job with the same folder resumes from the checkpoint.
    """

    interval_seconds = RECORD_BATCH_SECONDS

    def __init__(self, folder: Folder):
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self.is_live = False
        self._turn = Lock()
        self._active_at: float | None = None

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output so far."""

    def settle(self, quiet: bool) -> None:
        """Finalize results for the input so far. `quiet` means the stream is idle or has ended."""

    def start(self, stream_df: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start a backlog query with no final `settle`, or with `follow`, run live until stopped."""
        self.is_live = follow
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.checkpoint.path
        )
        if follow:
            return writer.trigger(
                processingTime=f"{self.interval_seconds} seconds"
            ).start()
        return writer.trigger(availableNow=True).start()

    def run(
        self, stream_df: DataFrame, follow: bool = False, has_backlog: bool = True
    ) -> DataFrame:
        """Process the backlog, continue live if `follow` is set, and return the job's result.

        Pass `has_backlog=False` for a source that cannot be opened twice, such as a socket. Errors
        from a failed micro-batch propagate to the caller.
        """
        if has_backlog or not follow:
            self._wait_for(self.start(stream_df))
            with scratch_scope():
                self.settle(quiet=not follow)
        if follow:
            self._active_at = time.monotonic()
            self._wait_for(self.start(stream_df, follow=True))
        return self.result()

    def _wait_for(self, query: StreamingQuery) -> None:
        poll_seconds = max(self.interval_seconds, 1)
        try:
            while not query.awaitTermination(poll_seconds):
                with self._turn, scratch_scope():
                    last_active = self._active_at
                    if (
                        last_active is not None
                        and time.monotonic() - last_active
                        > _IDLE_INTERVALS * poll_seconds
                    ):
                        self._active_at = None
                        self.settle(quiet=True)
        finally:
            query.stop()


class MicroBatchJob(StreamJob):
    """A job that applies batch operators to each micro-batch."""

    # Spark does not prune columns across `foreachBatch`, so each job lists the columns it reads.
    columns: tuple[str, ...] = ("*",)

    # A live job with multiple outputs caches each micro-batch to avoid fetching it again. Stored
    # files are faster to reread than to cache.
    reads_twice = False

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            cache_context = (
                cached(batch_df) if self.reads_twice and self.is_live else nullcontext()
            )
            with self._turn, scratch_scope(), cache_context:
                self._active_at = None
                self.process(batch_df, batch_id)
                if self.is_live:
                    self.settle(quiet=False)
                    self._active_at = time.monotonic()

        return stream_df.select(*self.columns).writeStream.foreachBatch(process_batch)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure it is retried with the same arguments."""


class IncrementalAggregationJob(MicroBatchJob):
    """A job that aggregates each micro-batch and merges the partial aggregates into a state table.

    The result does not depend on row order or micro-batch boundaries.
    """

    schema: str

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = MergeTable(folder / "table", self.schema, self.merge)

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one micro-batch to one row per key, matching `schema`."""

    @abstractmethod
    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of multiple micro-batches."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.summarise(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class PreviewJob(IncrementalAggregationJob):
    """A job that prints a preview of each batch once, after the batch is complete.

    A batch is complete when a later one has started, or when the stream has ended or is idle.
    """

    def __init__(self, folder: Folder, preview_rows: int):
        super().__init__(folder)
        self.preview_rows = preview_rows

    @abstractmethod
    def previews(self, aggregates_df: DataFrame) -> DataFrame:
        """Return the preview rows, with `batch_start`, `rank_no` and the columns to print."""

    def settle(self, quiet: bool) -> None:
        if self.preview_rows:
            printer = PreviewPrinter(
                self.folder / "printed.json", self.interval_seconds
            )
            aggregates_df = self.table.read(
                where=printer.is_ahead() if self.is_live else None
            )
            printer.print_new(
                self.previews(aggregates_df), quiet, close_gaps=self.is_live
            )
