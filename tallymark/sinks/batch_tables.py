"""Streaming sink tables, written one micro-batch at a time.

Spark retries a micro-batch after a failure. To keep writes idempotent, each batch is written to
its own folder, which a retry overwrites.
"""

import re
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymark.folders import Folder

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _write(df: DataFrame, folder: Folder, file_format: str = "parquet") -> None:
    df.write.options(**_SUCCESS_MARKER_OPTIONS).save(
        folder.path, file_format, mode="overwrite"
    )


def _load(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    if not paths:
        # limit(0) lets the optimiser replace the plan with an empty relation.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(paths, file_format, schema, recursiveFileLookup=True)


class BatchLog:
    """An append-only table partitioned by `micro_batch`."""

    def __init__(
        self, folder: Folder, schema: StructType | str, file_format: str = "parquet"
    ):
        self.folder = folder
        self._schema = schema
        self._file_format = file_format

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows reloaded from storage."""
        _write(df, self._batch_folder(batch_id), self._file_format)
        return self.read_batches([batch_id])

    def read(self) -> DataFrame:
        return self._read(self.folder.path) if self.folder.exists() else self._read()

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._read(
            *(self._batch_folder(batch_id).path for batch_id in batch_ids)
        )

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"micro_batch={batch_id}"

    def _read(self, *paths: str) -> DataFrame:
        return _load(self.folder.spark, list(paths), self._schema, self._file_format)


class _Part(NamedTuple):
    """A folder containing the merged rows of batches `first` to `last`, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:012d}-{self.last:012d}"


class MergeTable:
    """A keyed merge-on-read table that batches update without a full rewrite.

    Each batch writes its pre-merged rows as a part, and reads apply `merge` across all parts;
    `merge` must give the same result however its input is split. Compaction is tiered: every 8th
    batch also merges the previous 7, every 64th the previous 63 and so on, which keeps both the
    part count and write amplification low. Concurrent writers are not supported.

    Superseded parts are retained temporarily, so the table must be read through this class: a
    plain Parquet reader would double-count their rows.
    """

    MERGE_SPANS = tuple(8**level for level in range(13, -1, -1))
    READER_GRACE_SECONDS = 3_600

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.folder = folder
        self._schema = schema
        self._merge = merge
        self._written: set[_Part] = set()
        self._superseded: deque[tuple[float, int, _Part]] = deque()

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch into the table, overwriting any previous attempt at that batch.

        Returns the batch's rows reloaded from storage, or `df` if they were compacted with
        earlier parts.
        """
        self._remove_superseded(batch_id)
        part = self._part(batch_id)
        parts_to_compact = self._parts(before=batch_id, since=part.first)
        merged = (
            self._merge(self._read(parts_to_compact).unionByName(df))
            if parts_to_compact
            else df
        )
        _write(merged, self.folder / part.name)
        self._written.add(part)
        now = time.monotonic()
        self._superseded.extend(
            (now, batch_id, old) for old in parts_to_compact if old in self._written
        )
        return df if parts_to_compact else self._read([part])

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch `before`.

        `where` filters rows before the merge, so Parquet statistics can be used to skip files.
        """
        parts = self._parts(before)
        df = self._read(parts) if where is None else self._read(parts).filter(where)
        return self._merge(df) if len(parts) > 1 else df

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read only the latest part, or the latest one preceding batch `before`."""
        latest_part = self._newest(before)
        return self._read([latest_part] if latest_part else [])

    def next_batch_id(self) -> int:
        latest_part = self._newest(None)
        return latest_part.last + 1 if latest_part else 0

    def leftovers(self) -> list[str]:
        """List paths of superseded parts that no retry needs, e.g. from a previous process."""
        stable_parts = self._parts(before=max(self.next_batch_id() - 1, 0))
        return [
            (self.folder / part.name).path
            for part in self._listed()
            if any(
                stable.first <= part.first and part.last < stable.last
                for stable in stable_parts
            )
        ]

    def _listed(self) -> list[_Part]:
        return [_Part(*map(int, name.split("-"))) for name in self.folder.names()]

    def _part(self, batch_id: int) -> _Part:
        span = next(span for span in self.MERGE_SPANS if (batch_id + 1) % span == 0)
        return _Part(batch_id + 1 - span, batch_id)

    def _parts(self, before: int | None, since: int = 0) -> list[_Part]:
        """List the committed, non-overlapping parts that cover a batch range, newest first."""
        parts = []
        while (
            before != since and (part := self._newest(before)) and part.first >= since
        ):
            parts.append(part)
            before = part.first
        return parts

    def _newest(self, before: int | None) -> _Part | None:
        """Find the latest committed part before a batch; try the expected path before listing."""
        if before and self._is_finished(expected := self._part(before - 1)):
            return expected
        candidates = (
            part for part in self._listed() if before is None or part.last < before
        )
        newest_first = sorted(candidates, key=lambda part: part.last, reverse=True)
        return next(filter(self._is_finished, newest_first), None)

    def _is_finished(self, part: _Part) -> bool:
        return (self.folder / part.name / "_SUCCESS").exists()

    def _read(self, parts: list[_Part]) -> DataFrame:
        paths = [(self.folder / part.name).path for part in parts]
        return _load(self.folder.spark, paths, self._schema)

    def _remove_superseded(self, batch_id: int) -> None:
        """Delete superseded parts written by this instance once the reader grace period expires.

        A retried batch repeats its compaction, so its inputs are kept until a later batch starts.
        """
        cutoff = time.monotonic() - self.READER_GRACE_SECONDS
        while self._superseded:
            compacted_at, compaction_batch_id, part = self._superseded[0]
            if compacted_at >= cutoff or compaction_batch_id >= batch_id:
                return
            self._superseded.popleft()
            self._written.discard(part)
            (self.folder / part.name).remove()


class AppendTable(MergeTable):
    """An append-only table. Unlike `BatchLog`, it compacts its files to keep reads cheap."""

    def __init__(self, folder: Folder, schema: StructType | str):
        super().__init__(folder, schema, lambda df: df)


def find_stale_parts(folder: Folder) -> Iterator[str]:
    """Yield the stale part paths of all merge tables under `folder`, without deleting them."""
    names = folder.names()
    if names and all(re.fullmatch(r"\d{12}-\d{12}", name) for name in names):
        yield from AppendTable(folder, StructType()).leftovers()
        return
    for name in names:
        if "=" not in name and not (folder / name).is_file():
            yield from find_stale_parts(folder / name)
