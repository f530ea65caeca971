"""Pairwise comparison of rows within each group, with bounded task sizes.

Each group is hash-partitioned into blocks. A *tile* compares a block with itself or another block.
Most groups fit in one tile; large groups span many tiles distributed across the cluster. Pairs
exist only as array indices within a task, which emits a count and at most one link per row.

The tile count is quadratic in group size. Large near-duplicate groups therefore have a *core*: rows
so close to the centre that every pair must be linked. These links are counted without comparison.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.llm.batches import ranges, split_by_size
from tallymark.operators.graph import connected_components
from tallymark.operators.joins import adaptive_skew_join
from tallymark.operators.skew import get_num_shuffle_partitions

# Comparison result schema: the row id, its lowest connected id and its weighted link count.
FINDINGS = "id long, root long, n_links long"

_TILE_KEY = ("group", "low_block", "high_block")
_PAIRS_PER_STEP = 2**18
_BYTES_PER_STEP = 2**22


def assign_blocks(
    members: DataFrame, load: Column, block_load: int, in_core: Column | None = None
) -> DataFrame:
    """Hash-partition each `group` by `id` into blocks with a total `load` of about `block_load`.

    Single-row groups are dropped. Rows matching `in_core` are known to be linked to each other, so
    core blocks are paired only with non-core blocks. `members` is scanned twice.
    """
    in_core = lit(False) if in_core is None else in_core

    def count_blocks(condition: Column) -> Column:
        return ceil(zeroifnull(F.sum(when(condition, load))) / block_load).cast("int")

    group_sizes = (
        members.groupBy("group")
        .agg(
            count("*").alias("n"),
            count_blocks(~in_core).alias("n_outer"),
            count_blocks(in_core).alias("n_core"),
        )
        .filter("n > 1")
    )
    n_outer = col("n_outer")
    n_core = col("n_core")
    id_hash = xxhash64("id")
    block = when(in_core, n_outer + pmod(id_hash, n_core)).otherwise(
        pmod(id_hash, n_outer)
    )
    return adaptive_skew_join(members, group_sizes, ["group"]).select(
        *members.columns,
        block.cast("int").alias("block"),
        when(in_core, n_outer).otherwise(n_outer + n_core).alias("n_partner_blocks"),
    )


class TileBatch:
    """A batch of consecutive, complete tiles. Row i is compared with rows `first[i]:end[i]`."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.bounds = _find_tile_bounds(rows)
        block, low, high = (
            self.column(name) for name in ("block", "low_block", "high_block")
        )
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)
        self.middles = starts + np.add.reduceat(block != high, starts, dtype=np.int64)
        self.end = np.repeat(self.bounds[1:], sizes)
        cross_block_starts = np.where(
            block == low, np.repeat(self.middles, sizes), self.end
        )
        self.first = np.where(low == high, np.arange(len(rows)) + 1, cross_block_starts)

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all pairs in bounded batches, ordered by left row."""
        n_partners = self.end - self.first
        for start, stop in split_by_size(n_partners, _PAIRS_PER_STEP):
            counts = n_partners[start:stop]
            yield np.repeat(np.arange(start, stop), counts), ranges(
                self.first[start:stop], counts
            )

    def sides(self) -> Iterator[tuple[slice, slice]]:
        """Yield the row slices of each tile's two blocks, which are equal for a self-comparison."""
        for start, middle, stop in zip(
            self.bounds, self.middles, self.bounds[1:], strict=False
        ):
            yield slice(start, middle if middle > start else stop), slice(middle, stop)


class LinkCollector:
    """Accumulates the links found within a task as per-id counts and a union-find forest."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._node = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))
        self._n_links = np.zeros(len(self._ids), np.int64)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row index pairs that are in different components."""
        root = self._root[self._node]
        return root[left] != root[right]

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._root[self._node[left]]
        right = self._root[self._node[right]]
        while (disconnected := left != right).any():
            left = left[disconnected]
            right = right[disconnected]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def link(self, left: np.ndarray, right: np.ndarray, copies: np.ndarray) -> None:
        """Connect pairs and count links, weighting each row by the `copies` it represents."""
        np.add.at(self._n_links, self._node[left], copies[right])
        np.add.at(self._n_links, self._node[right], copies[left])
        self.connect(left, right)

    def report(self) -> pa.RecordBatch:
        roots = self._ids[self._root]
        is_linked = (roots != self._ids) | (self._n_links > 0)
        columns = {"id": self._ids, "root": roots, "n_links": self._n_links}
        return pa.record_batch(
            {name: values[is_linked] for name, values in columns.items()}
        )


def compare_tiles(
    blocks: DataFrame, compare: Callable[[TileBatch, LinkCollector], None]
) -> DataFrame:
    """Expand blocks into tiles, run `compare` on them and materialize the `FINDINGS` rows."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            collector = LinkCollector(rows["id"].to_numpy())
            compare(TileBatch(rows), collector)
            yield collector.report()

    return materialize(
        blocks.filter("n_partner_blocks > 0")
        .withColumn("partner", explode(_partner_blocks()))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner", "n_partner_blocks")
        # Tile cost is not proportional to byte size, so Spark must not coalesce small partitions.
        .repartition(get_num_shuffle_partitions(blocks.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "id")
        .mapInArrow(compare_partition, FINDINGS)
    )


def compare_around_cores(
    members: DataFrame,
    load: Column,
    block_load: int,
    compare: Callable[[TileBatch, LinkCollector], None],
) -> DataFrame:
    """Return `FINDINGS` rows for materialized `members` with `copies` and `in_core` columns."""
    core = members.filter("in_core").select("group", "id", "copies")
    totals = core.groupBy("group").agg(
        F.min("id").alias("root"), F.sum("copies").alias("n")
    )
    core_links = adaptive_skew_join(core, totals, ["group"]).select(
        "id", "root", (col("n") - col("copies")).alias("n_links")
    )
    blocks = assign_blocks(members, load, block_load, col("in_core"))
    return materialize(core_links).union(compare_tiles(blocks, compare))


class ComparisonStrategy(Protocol):
    """Interface for comparing values of one `column`, pairwise and against a group's centre."""

    column: str

    def compare(self, tiles: TileBatch, collector: LinkCollector) -> None: ...

    def centre_of(self, values: pa.Array) -> bytes: ...

    def in_core(self, values: pa.Array, centres: pa.Array) -> np.ndarray: ...


def compare_groups(
    blocks: DataFrame, load: Column, block_load: int, strategy: ComparisonStrategy
) -> DataFrame:
    """Return `FINDINGS` rows for `blocks`, skipping comparisons within the cores of large groups.

    A large group's centre is estimated from its first block, which is a random sample. The centre
    only affects which comparisons are skipped.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = strategy.centre_of(block[strategy.column].combine_chunks())
        return block.select(["group", "n_partner_blocks"])[:1].append_column(
            "centre", [[centre]]
        )

    @arrow_udf("boolean")
    def in_core(values: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(strategy.in_core(values, centres))

    blocks = materialize(blocks)
    is_large_group = col("n_partner_blocks") > 1
    small_group_links = compare_tiles(blocks.filter(~is_large_group), strategy.compare)
    large_groups = blocks.filter(is_large_group)
    if large_groups.isEmpty():
        return small_group_links
    first_blocks = large_groups.groupBy("group").agg(F.min("block").alias("block"))
    centres = (
        large_groups.join(first_blocks, ["group", "block"], "semi")
        .groupBy("group")
        .applyInArrow(compute_centre, "group long, n_partner_blocks int, centre binary")
        .select("group", "centre", explode(_partner_blocks()).alias("block"))
    )
    members = materialize(
        large_groups.repartition(
            get_num_shuffle_partitions(blocks.sparkSession), "group", "block"
        )
        .join(centres, ["group", "block"])
        .withColumn("in_core", in_core(strategy.column, "centre"))
        .drop("centre", "block", "n_partner_blocks")
    )
    return small_group_links.union(
        compare_around_cores(members, load, block_load, strategy.compare)
    )


def merge_components(links: DataFrame) -> DataFrame:
    """Merge per-task components, returning each connected `id` and its `group` (the lowest id)."""
    edges = links.select(col("id").alias("node"), col("root").alias("neighbour"))
    members = connected_components(edges.distinct()).toDF("id", "group")
    return members.union(members.select("group", "group").distinct())


def aggregate_links(links: DataFrame) -> DataFrame:
    """Return each linked `id` with its `group` and its `n_links` summed over all tiles."""
    totals = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return totals.join(merge_components(links), "id")


def _partner_blocks() -> Column:
    return sequence(lit(0), col("n_partner_blocks") - 1)


def _find_tile_bounds(rows: pa.Table) -> np.ndarray:
    keys = [rows[name].to_numpy() for name in _TILE_KEY]
    key_changes = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return np.concatenate([[0], key_changes, [len(rows)]])


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows on tile boundaries, combining small tiles into larger batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        bounds = _find_tile_bounds(rows)[:-1]
        rows_per_batch = max(1, _BYTES_PER_STEP * len(rows) // rows.nbytes)
        for start, stop in split_by_size(np.diff(bounds), rows_per_batch):
            yield rows[bounds[start] : bounds[stop]]
        buffered = rows[bounds[-1] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
