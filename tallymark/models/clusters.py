"""Cluster topics by the words in their messages, using k-means on exact sparse vectors.

Vectors and centroids are tables with one row per word, so the vocabulary size is unbounded. Topics
are first partitioned into cells around a few dozen well-separated seeds, as in Bahmani et al.,
"Scalable K-Means++" (2012). The cells are merged using only the inner products of their centroids,
and Lloyd's iterations over all topics then refine the result.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    ln,
    map_from_entries,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.models.kernel_means import fit_kernel_kmeans
from tallymark.models.panels import PANEL_COLUMN, PanelLayout
from tallymark.operators.joins import (
    lookup_join,
    adaptive_skew_join,
    tiered_lookup_join,
)
from tallymark.operators.words import with_topic_frequency, count_words_by_topic

SEEDING_PASSES = 2
SEEDS_PER_CLUSTER = 4
# Convergence threshold: stop when an iteration reduces the cost by less than this fraction.
TOLERANCE = 0.01
_MIN_DISTANCE = 1e-12
_CLUSTERS_PER_PANEL = 48


@dataclass(frozen=True)
class _Clustering:
    """K-means state: `members` maps `profile` to `cluster`; `sums` has per-cluster vector sums."""

    members: DataFrame
    sums: DataFrame
    sizes: list[int]
    squared_sums: list[float]

    @property
    def cost(self) -> float:
        return sum(self.sizes) - np.divide(self.squared_sums, self.sizes).sum()

    @property
    def panels(self) -> PanelLayout:
        return PanelLayout(len(self.sizes), _CLUSTERS_PER_PANEL)


def cluster_topics(records: DataFrame, k: int) -> DataFrame:
    """Assign each topic that shares a word with another to one of `k` non-empty clusters.

    Topics with the same word distribution always share a cluster. Fewer clusters are returned only
    if there are fewer than `k` distinct distributions.
    """
    topics, vectors = _build_topic_vectors(records)
    if topics.isEmpty():
        return topics.select("topic", "n_words", lit(0).alias("cluster_no"))

    cells = _build_clustering(
        vectors, _seed_clusters(vectors, topics, SEEDS_PER_CLUSTER * k)
    )
    cell_labels = fit_kernel_kmeans(
        _compute_centroid_products(cells), np.array(cells.sizes), k
    )
    clustering = _merge_cells(cells, cell_labels)
    while True:
        refined = _build_clustering(
            vectors, _assign_nearest_cluster(vectors, clustering)
        )
        if len(refined.sizes) < len(clustering.sizes):
            break
        clustering, cost_reduction = refined, clustering.cost - refined.cost
        if cost_reduction <= TOLERANCE * clustering.cost + _MIN_DISTANCE:
            break
    assignments = adaptive_skew_join(
        topics, clustering.members["profile", "cluster"], ["profile"]
    )
    return assignments.select("topic", "n_words", col("cluster").alias("cluster_no"))


def _build_topic_vectors(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the topics and one unit vector per `profile` (a hash of the word distribution)."""
    counts = (
        with_topic_frequency(count_words_by_topic(records))
        .filter("n_topics > 1")
        .drop("n_topics")
    )
    n = col("n")
    totals = counts.groupBy("topic").agg(
        F.sum(n).alias("n_words"), sqrt(F.sum(n.cast("double") * n)).alias("norm")
    )
    topics = materialize(
        lookup_join(counts, materialize(totals), ["topic"], "inner")
        .groupBy(*totals.columns)
        .agg(bit_xor(xxhash64("word", n / col("n_words"))).alias("profile"))
    )
    representatives = (
        topics.groupBy("profile")
        .agg(
            F.min(struct("topic", "norm")).alias("first"), count("*").alias("n_topics")
        )
        .select("profile", "first.*", "n_topics")
    )
    vectors = lookup_join(counts, representatives, ["topic"], "inner").select(
        "profile", "n_topics", "word", (n / col("norm")).alias("weight")
    )
    # Co-locate each vector's words so that its inner products are aggregated before any shuffle.
    return topics, materialize(
        vectors.hint("rebalance", "profile").sortWithinPartitions("profile")
    )


def _seed_clusters(
    vectors: DataFrame, topics: DataFrame, seeds_per_pass: int
) -> DataFrame:
    """Sample seeds and assign each profile to the nearest one.

    Each pass weights the profiles by their squared distance from the earlier seeds.
    """
    members = topics.groupBy("profile").agg(
        count("*").alias("n_topics"), lit(1).alias("gap")
    )
    seeds: list[int] = []
    for pass_index in range(SEEDING_PASSES):
        uniform = (
            shiftrightunsigned(xxhash64("profile", lit(pass_index)), 12) + 0.5
        ) / 2.0**52
        sample_key = ln(uniform) / (
            col("n_topics") * greatest("gap", lit(_MIN_DISTANCE))
        )
        candidates = members.filter(~col("profile").isin(seeds)).orderBy(
            sample_key.desc(), "profile"
        )
        if not (sampled := candidates.take(seeds_per_pass)):
            break
        seeds += [row.profile for row in sampled]

        seed_index = array_position(lit(seeds).cast("array<long>"), col("profile")) - 1
        sums = vectors.filter(col("profile").isin(seeds)).select(
            seed_index.cast("int").alias("cluster"),
            "word",
            col("weight").alias("total"),
        )
        singletons = _Clustering(members, sums, [1] * len(seeds), [1.0] * len(seeds))
        members = _assign_nearest_cluster(vectors, singletons)
        # Assign each seed to its own cell, even if two seeds are nearly identical.
        cluster = when(seed_index >= 0, seed_index.cast("int")).otherwise(
            col("cluster")
        )
        members = members.withColumn("cluster", cluster)
    return members


def _build_clustering(vectors: DataFrame, members: DataFrame) -> _Clustering:
    terms = lookup_join(vectors, members["profile", "cluster"], ["profile"], "inner")
    return _aggregate_cluster_sums(
        members, terms.withColumn("total", col("weight") * col("n_topics"))
    )


def _merge_cells(cells: _Clustering, cell_labels: list[int]) -> _Clustering:
    """Merge cells into clusters using only their vector sums."""
    relabelling = {"cluster": _at(cell_labels, "cluster")}
    return _aggregate_cluster_sums(
        cells.members.withColumns(relabelling), cells.sums.withColumns(relabelling)
    )


def _aggregate_cluster_sums(members: DataFrame, terms: DataFrame) -> _Clustering:
    sums = materialize(
        terms.groupBy("cluster", "word").agg(F.sum("total").alias("total"))
    )
    stats = sorted(
        members.selectExpr("cluster", "n_topics", "0D AS square")
        .union(sums.selectExpr("cluster", "0", "total * total"))
        .groupBy("cluster")
        .sum("n_topics", "square")
        .collect()
    )
    return _Clustering(
        members, sums, [row[1] for row in stats], [row[2] for row in stats]
    )


def _compute_inner_products(
    vectors: DataFrame, clustering: _Clustering, *key_cols: str
) -> DataFrame:
    """Compute each vector's inner `products` with the cluster sums, one row per panel of clusters.

    Panels whose products are all zero may be omitted, but every vector has at least one row.
    """
    panels = clustering.panels
    sums = panels.pack(
        clustering.sums, "cluster", "total", F.sum("total").alias("usage")
    )
    products = (F.sum(col("weight") * zeroifnull(lane)) for lane in panels.lanes)
    return (
        tiered_lookup_join(vectors, sums, ["word"], "usage")
        .groupBy(*key_cols, zeroifnull(PANEL_COLUMN).alias(PANEL_COLUMN))
        .agg(array(*products).alias("products"))
    )


def _assign_nearest_cluster(vectors: DataFrame, clustering: _Clustering) -> DataFrame:
    """Assign each profile to its nearest `cluster`, with the squared distance in `gap`."""
    panels = clustering.panels

    def score_cluster(size: Column, cluster: Column) -> Column:
        panel = try_element_at("products", panels.panel_of(cluster))
        product = zeroifnull(get(panel, cluster % panels.width))
        sq_distance = (
            1 - 2 * product / size + _at(clustering.squared_sums, cluster) / size / size
        )
        # Round so that floating-point summation order cannot affect tie-breaking.
        return struct(F.round(sq_distance, 12).alias("gap"), cluster.alias("cluster"))

    return materialize(
        _compute_inner_products(vectors, clustering, "profile", "n_topics")
        .groupBy("profile", "n_topics")
        .agg(
            map_from_entries(collect_list(struct(PANEL_COLUMN, "products"))).alias(
                "products"
            )
        )
        .withColumn("best", array_min(transform(lit(clustering.sizes), score_cluster)))
        .select("profile", "n_topics", "best.*")
    )


def _compute_centroid_products(cells: _Clustering) -> np.ndarray:
    """Return the Gram matrix (pairwise inner products) of the centroids."""
    n_cells = len(cells.sizes)
    width = cells.panels.width
    sums = cells.sums.withColumnRenamed("total", "weight")
    products = np.zeros((n_cells, n_cells + width))
    for cell, panel, panel_products in _compute_inner_products(
        sums, cells, "cluster"
    ).collect():
        products[cell, panel * width : (panel + 1) * width] = panel_products
    return (products[:, :n_cells] / np.outer(cells.sizes, cells.sizes)).round(12)


def _at(values: list, index: Column | str) -> Column:
    return get(lit(values), index)
