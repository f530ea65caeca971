"""Graph algorithms built on iterative joins, checkpointed to the shared folder to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.operators.joins import lookup_join, adaptive_skew_join

NEIGHBOURS_PER_ROW = 32_768
_CHECKPOINT_INTERVAL = 5
_HOPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `node -> parent` edges to the root and return `node`, `root` and `depth`.

    A node whose parent is null or unknown is a root. Nodes that lead into a cycle are dropped. Uses
    pointer jumping: each pass quadruples the jump distance, so a chain of length d takes log4(d)
    passes. If a pass resolves no new nodes, only cycles remain.
    """
    known_nodes = edges.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    has_parent = col("has_parent").isNotNull()
    pointers = adaptive_skew_join(edges, known_nodes, ["parent"], "left").select(
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("root"),
        has_parent.cast("long").alias("depth"),
        (~has_parent).alias("settled"),
    )
    n_unresolved = None
    while True:
        pointers = materialize(pointers.hint("rebalance"))
        resolved = pointers.filter("settled")
        unresolved = pointers.filter("not settled")
        prev_n_unresolved = n_unresolved
        n_unresolved = unresolved.count()
        if n_unresolved in (0, prev_n_unresolved):
            return resolved.drop("settled")
        next_hops = pointers.toDF("root", "next_root", "next_depth", "next_settled")
        for _ in range(_HOPS_PER_PASS):
            unresolved = adaptive_skew_join(
                unresolved, next_hops, ["root"], "left"
            ).select(
                "node",
                col("next_root").alias("root"),
                (col("depth") + col("next_depth")).alias("depth"),
                col("next_settled").alias("settled"),
            )
        pointers = resolved.union(unresolved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected `node`-`neighbour` edges with their component's minimum node.

    Returns `node` and `component` for all nodes except each component's minimum. Uses the
    alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge quickly even on long paths and never build
    adjacency lists.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("lowest")

    def with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
        per_node = directed_edges.groupBy(node).agg(F.min(neighbour).alias("lowest"))
        return adaptive_skew_join(directed_edges, per_node, ["node"])

    # Orient every edge from its higher node to its lower node.
    oriented_edges = edges.filter(node != neighbour).select(
        greatest(node, neighbour).alias("node"),
        least(node, neighbour).alias("neighbour"),
    )
    while True:
        large_star = (
            with_min_neighbour(_symmetrize_edges(oriented_edges))
            .filter(neighbour > node)
            .select(
                neighbour.alias("node"),
                least(node, min_neighbour).alias("neighbour"),
                (min_neighbour < node).alias("moved"),
            )
        )
        small_star = (
            with_min_neighbour(large_star)
            .groupBy(
                when(neighbour == min_neighbour, node)
                .otherwise(neighbour)
                .alias("node"),
                min_neighbour.alias("neighbour"),
            )
            .agg(bool_or(col("moved") | (neighbour != min_neighbour)).alias("moved"))
        )
        oriented_edges = materialize(small_star)
        if oriented_edges.filter("moved").isEmpty():
            return oriented_edges.select(node, neighbour.alias("component"))


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    neighbours_per_row: int = NEIGHBOURS_PER_ROW,
) -> DataFrame:
    """Run PageRank on undirected `node`-`neighbour` edges and return `node`, `degree` and `score`.

    Scores start at 1; self-loops and duplicate edges are ignored. Adjacency lists are built once,
    so each iteration joins one row per node instead of one per edge. A hub (high-degree node) is
    split across as many lists as its degree requires, each processed by its own task.
    """
    adjacency, has_hubs = _build_adjacency_lists(edges, neighbours_per_row)
    degrees = adjacency.groupBy("node").agg(F.sum(size("neighbours")).alias("degree"))
    scores = degrees.withColumn("score", lit(1.0))
    # Without hubs, scores and adjacency lists are co-partitioned, saving a shuffle per iteration.
    join_keys = ["node", "list_no"] if has_hubs else ["node"]
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        if has_hubs:
            last_list_no = ceil(col("degree") / neighbours_per_row) - 1
            scores = scores.withColumn(
                "list_no", explode(sequence(lit(0), last_list_no))
            )
        scores = (
            adjacency.join(scores.hint("merge"), join_keys)
            .select(
                explode("neighbours").alias("node"), expr("score / degree AS share")
            )
            .groupBy("node")
            .agg(
                count("*").alias("degree"),
                (1 - damping + damping * F.sum("share")).alias("score"),
            )
        )
    return scores


def _build_adjacency_lists(
    edges: DataFrame, neighbours_per_row: int
) -> tuple[DataFrame, bool]:
    """Materialize deduplicated, numbered adjacency lists; also return whether any node has several."""
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    directed_edges = materialize(_symmetrize_edges(non_loop_edges).distinct())
    hubs = materialize(
        directed_edges.groupBy("node")
        .agg(ceil(count("*") / neighbours_per_row).alias("n_lists"))
        .filter(col("n_lists") > 1)
    )
    has_hubs, list_no = not hubs.isEmpty(), lit(0)
    if has_hubs:
        directed_edges = lookup_join(directed_edges, hubs, ["node"])
        list_no = zeroifnull(pmod(xxhash64("neighbour"), "n_lists"))
    grouped = directed_edges.withColumn("list_no", list_no).groupBy("node", "list_no")
    return (
        materialize(grouped.agg(collect_list("neighbour").alias("neighbours"))),
        has_hubs,
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reverse_edge)))
