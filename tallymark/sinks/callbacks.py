"""Sinks that pass rows to a user-supplied callback."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row

# Called with a micro-batch DataFrame and its batch ID; a retry passes the same arguments.
Sink = Callable[[DataFrame, int], object]


def foreach_row_sink(callback: Callable[[Row], None]) -> Sink:
    """Return a sink that runs `callback` on the executors at least once per row."""
    return lambda df, _: df.foreach(callback)


def foreach_partition_sink(callback: Callable[[Iterator[Row]], None]) -> Sink:
    """Return a sink that runs `callback` per partition, for targets that need connection setup."""
    return lambda df, _: df.foreachPartition(callback)
