"""Shard assignment by hierarchical weighted hashing, using only DataFrame operations.

Each row is assigned a region, then a rack, then a shard. At each level, every child is scored as
ln(u) / weight, where u is a hash of the row key and the child name, and the highest score wins.
This is weighted rendezvous hashing with the hierarchy of Weil et al., "CRUSH" (2006). Selection
probability is proportional to weight, and each score is independent of the other children, so
changing a weight only moves rows into or out of the affected subtree.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    from_json,
    get,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallymark.llm.positions import hash_bucket, with_preceding_sum

LEVELS = ("region", "rack", "shard")
_NODES_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double{}>>"
_TREE_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    ", children: "
    + _NODES_SCHEMA_TEMPLATE.format(", children: " + _NODES_SCHEMA_TEMPLATE.format(""))
)


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. Each node's weight is the sum of its shard weights."""

    shards: Sequence[Shard]
    seed: int = 0

    def __post_init__(self):
        shard_ids = {shard.shard for shard in self.shards}
        if not shard_ids or len(shard_ids) < len(self.shards):
            raise ValueError("need one shard or more, each with a number of its own")
        if min(shard.weight for shard in self.shards) <= 0:
            raise ValueError("weights must be positive; to drain a shard, leave it out")

    @classmethod
    def regular(
        cls,
        n_shards: int,
        shards_per_rack: int = 2,
        racks_per_region: int = 2,
        seed: int = 0,
    ) -> ShardTree:
        """Build a tree of equally weighted shards, filling racks and regions in order.

        Adding a shard in a new region only moves rows to that shard. Adding one to an existing
        region raises the region's weight, so its other shards also gain rows from other regions.
        """
        shards_per_region = shards_per_rack * racks_per_region
        shards = [
            Shard(f"region-{n // shards_per_region}", f"rack-{n // shards_per_rack}", n)
            for n in range(n_shards)
        ]
        return cls(shards, seed)

    def locate(self, key: Column) -> Column:
        """Return a key's `region`, `rack` and `shard`, computing one hash per child visited."""

        def descend(children: Column, path: list[Column]) -> Column:
            def score_child(child: Column, index: Column) -> Column:
                hash_value = xxhash64(
                    lit(self.seed), lit(len(path)), child["name"], key
                )
                uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52
                return struct(
                    (ln(uniform) / child["weight"]).alias("draw"), index.alias("at")
                )

            def visit_node(node: Column) -> Column:
                node_path = [*path, node["name"]]
                if len(node_path) < len(LEVELS):
                    return descend(node["children"], node_path)
                region, rack, shard = node_path
                shard = shard.cast("int")
                return struct(
                    region.alias("region"), rack.alias("rack"), shard.alias("shard")
                )

            best_child = get(
                children, array_max(transform(children, score_child))["at"]
            )
            # Bind the child through a single-element transform so it is evaluated only once.
            return transform(array(best_child), visit_node)[0]

        return descend(
            from_json(
                lit(json.dumps(_build_tree_nodes(self.shards, LEVELS))), _TREE_SCHEMA
            ),
            [],
        )


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, the 0-based position in the shard's seeded order.

    Assignment depends only on the key, so hot sources and duplicate texts do not cause skew. Rows
    with the same key, including null, share a shard and get consecutive slots ordered by content
    hash. Existing columns with any of the four output names are replaced.
    """
    df = df.drop(*LEVELS, "slot")
    slot_hash = xxhash64(lit(tree.seed), lit("slot"), key)
    weights = [shard.weight for shard in tree.shards]
    effective_shards = int(sum(weights) / max(weights))
    bucket = hash_bucket(
        df.sparkSession, slot_hash, df.count() // effective_shards, effective_shards
    )
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    assigned = df.select(
        struct("*").alias("row"),
        tree.locate(col(key)).alias("place"),
        slot_hash.alias("draw"),
        xxhash64(*hashable_columns).alias("content"),
        bucket.alias("bucket"),
    ).select("row", "place.*", "draw", "content", "bucket")
    with_slots = with_preceding_sum(
        assigned, ["shard"], ["draw", "content"], lit(1), "slot"
    )
    return with_slots.select("row.*", *LEVELS, "slot")


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by `shard`, and read them back.

    Multiple tasks write to each shard, and the rows are shuffled once.
    """
    assigned = assign_shards(df, tree, key)
    assigned.write.partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(assigned.schema).parquet(path)


def _build_tree_nodes(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    def get_node_name(shard: Shard) -> str:
        return str(getattr(shard, levels[0]))

    nodes = []
    for node_name, leaves in groupby(sorted(shards, key=get_node_name), get_node_name):
        leaves = list(leaves)
        node = {
            "name": node_name,
            "weight": float(sum(shard.weight for shard in leaves)),
        }
        nodes.append(
            node
            | (
                {"children": _build_tree_nodes(leaves, levels[1:])}
                if levels[1:]
                else {}
            )
        )
    return nodes
