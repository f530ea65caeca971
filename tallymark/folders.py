"""Helpers for Hadoop file system paths and cluster-wide scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_copies: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_copies", default=None
)


@dataclass(frozen=True)
class Folder:
    """A folder on HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def read_text(self) -> str:
        """Return the content of a small file."""
        fs, path = self._locate()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        fs, path = self._locate()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders written by this process."""
        fs, path = self._locate()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when Spark shuts down. Use only on folders written by this process."""
        fs, path = self._locate()
        fs.deleteOnExit(path)

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, as it does in tests."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, configured by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymark-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at `path`, defaulting to a unique subfolder of the shared folder."""
    if path is not None:
        return Folder(spark, path)
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and return a DataFrame that reads it back.

    The copy survives executor loss, truncates the lineage of iterative jobs and gives the optimizer
    accurate size statistics. It is deleted when Spark shuts down or when `scratch_scope` exits.
    """
    spark = rows.sparkSession
    folder = resolve_output_folder(spark, None, "intermediate")
    rows.write.parquet(folder.path)
    if (scratch_folders := _scoped_copies.get()) is None:
        folder.remove_at_exit()
    else:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's `materialize` output on exit so streaming jobs do not accumulate it."""
    scratch_folders: list[Folder] = []
    token = _scoped_copies.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_copies.reset(token)
        for folder in scratch_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
