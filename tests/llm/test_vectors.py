"""Test top-k search and embedding deduplication against brute-force implementations."""

from math import inf, nan

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymark.llm import jobs
from tallymark.llm.embedding_dedup import ProjectionDedup
from tallymark.llm.top_k import BlockIndex, quantize, search_top_k
from tests.llm.corpora import brute_force_components, with_conflicting_columns
from tests.support import make_df, has_same_rows, collect_sorted_tuples

INVALID_VECTORS = [None, [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, -inf]]


def embeddings(spark, rows: list[tuple]):
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.repartition(3))


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(jobs.NEAREST_VECTORS_SQL).fetchall()
    assert expected and has_same_rows(jobs.nearest_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize("n_vectors", [0, 3, 400])
def test_search_handles_ties_and_invalid_vectors_across_tasks(spark, n_vectors):
    rng = np.random.default_rng(0)
    valid_vectors = (rng.integers(-4, 5, (n_vectors, 3)) / 3).tolist()
    valid_vectors += [
        [],
        [0.0],
        [1.0, 1.0, 1.0, 5.0],
        [2.0**40, -(2.0**40)],
        [2.0**41],
    ] * bool(n_vectors)
    rows = [(7 * n - 100, vector) for n, vector in enumerate(valid_vectors)]
    edge_case_rows = [
        *rows[:4],
        (None, [9.0]),
        *((10_000 + n, vector) for n, vector in enumerate(INVALID_VECTORS)),
    ]
    vectors_df = embeddings(spark, rows + edge_case_rows).withColumn(
        "vector", quantize(col("embedding"), 2)
    )

    expected = []
    quantized = {n: [int(2 * x // 1) for x in vector] for n, vector in rows}
    for query_id, query in quantized.items():
        scores = {
            n: sum(a * b for a, b in zip(query, v, strict=False))
            for n, v in quantized.items()
        }
        ranked = sorted(
            (-min(s, 2**63 - 1), n) for n, s in scores.items() if n != query_id
        )
        expected += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(ranked[:10], 1)
        ]
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id")
    result_df = search_top_k(
        vectors_df, queries_df, block_vectors=2, task_vectors=100, task_queries=50
    )
    assert has_same_rows(result_df, expected)


def test_block_index_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-99, 99, (100, 16)), 40, 0) + rng.integers(
        -3, 3, (4_000, 16)
    )
    index = BlockIndex(np.arange(4_000), vectors, 8)
    ids, _ = index.search(vectors[123], 10, None)
    assert (
        ids.tolist()
        == np.argsort(-(vectors @ vectors[123]), kind="stable")[:10].tolist()
    )
    assert index.n_blocks_scored <= len(index.starts) / 10


def test_dedup_matches_brute_force_for_clusters_larger_than_window(huge_spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(500, 24))
    angles = np.arange(30) * 0.2
    matrix = np.vstack(
        [
            base_vectors,
            base_vectors[:80] + rng.normal(size=(80, 24)) * 0.45,
            base_vectors[100]
            + rng.normal(size=(200, 24)) * rng.uniform(0.01, 0.5, (200, 1)),
            np.repeat(base_vectors[[100, 101]], 60, axis=0),
            np.outer(np.cos(angles), base_vectors[102])
            + np.outer(np.sin(angles), base_vectors[103]),
        ]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = rng.permutation(len(matrix)).tolist()
    edges = [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
    ]
    components = brute_force_components(ids, edges)
    expected = [
        (n, degree, min_id, n == min_id) for n, (min_id, degree) in components.items()
    ]

    dedup = ProjectionDedup(window=48, recall=0.9999, block_vectors=30)
    input_df = embeddings(huge_spark, list(zip(ids, matrix.tolist(), strict=True)))
    assert has_same_rows(dedup.components(input_df), expected)


@pytest.mark.parametrize("n_near_copies", [0, 300])
def test_dedup_finds_near_duplicates_in_cluster_of_similar_vectors(
    huge_spark, n_near_copies
):
    rng = np.random.default_rng(4)
    # Cosine similarity is about 0.82 within the cluster and 0.905 for the pair from each plane.
    planes = np.linalg.qr(rng.normal(size=(1_000, 255, 2))).Q * 0.18**0.5
    offsets = np.vstack([planes @ [1, 0], planes @ [0.472, (1 - 0.472**2) ** 0.5]])
    rotation = np.linalg.qr(rng.normal(size=(256, 256))).Q
    cluster = np.column_stack([np.full(len(offsets), 0.82**0.5), offsets]) @ rotation
    near_duplicates = cluster[0] + rng.normal(size=(n_near_copies, 256)) * 0.002
    matrix = np.vstack([cluster, near_duplicates, rng.normal(size=(200, 256))])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    components = brute_force_components(range(len(matrix)), edges)
    expected = [
        (n, degree, min_id, n == min_id) for n, (min_id, degree) in components.items()
    ]

    dedup = ProjectionDedup(window=32, recall=0.9999, block_vectors=200)
    input_df = embeddings(huge_spark, list(enumerate(matrix.tolist())))
    assert len(edges) >= 1_000 and has_same_rows(dedup.components(input_df), expected)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # In single precision, these two have indistinguishable cosine similarity to the first vector.
    boundary = np.float32((1 / 0.81 - 1) ** 0.5)
    inside = np.nextafter(boundary, 0).item()
    outside = np.nextafter(boundary, 1).item()
    vectors = [[1.0, 0.0], [1.0, inside], [1.0, -outside]]
    input_df = make_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    assert collect_sorted_tuples(ProjectionDedup().components(input_df)) == expected


def test_dedup_handles_invalid_and_edge_case_vectors(spark):
    singletons = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [-1.0, 0.0],
    ]
    duplicates = [[1.0], [1.0], [3.0, 0.0, 0.1], [1e-200, -0.0], [1e200, 1e199]]
    rows = list(enumerate(duplicates + singletons))
    result_df = ProjectionDedup().components(
        embeddings(spark, [*rows, *rows[:2], (None, [1.0])])
    )
    assert has_same_rows(
        result_df,
        [
            (n, 4, 0, n == 0) if n < len(duplicates) else (n, 0, n, True)
            for n, _ in rows
        ],
    )
    assert (
        collect_sorted_tuples(ProjectionDedup().components(embeddings(spark, []))) == []
    )


def test_dedup_meets_target_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(3)
    planes = np.linalg.qr(rng.normal(size=(1_500, 32, 2))).Q
    matrix = np.vstack([planes @ [1, 0], planes @ [0.901, (1 - 0.901**2) ** 0.5]])
    result_df = ProjectionDedup(window=32, recall=0.95).components(
        embeddings(spark, list(enumerate(matrix.tolist())))
    )
    assert (
        result_df.filter("NOT kept AND component_id = vec_id - 1500").count()
        >= 0.93 * 1_500
    )
