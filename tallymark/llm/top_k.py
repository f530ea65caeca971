"""Exact top-k search by integer inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024), treating vector dimensions as terms. Adjacent ids form a block, which stores each term's
minimum and maximum and a forward index of its vectors. Each query scores blocks in descending order
of upper bound (the sum of maximum term contributions), until a bound falls below the k-th score.

Pruning is effective when vectors are sparse or adjacent ids have similar vectors. Otherwise the
bounds are loose and most blocks are scored. Results are exact in either case.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallymark.folders import materialize
from tallymark.llm.batches import to_padded_matrix, max_list_length, ranges
from tallymark.llm.tables import is_finite_vector
from tallymark.operators.ranking import get_top_n_per_group

_LONG = np.iinfo(np.int64)
_BLOCKS_PER_ID_RANGE = 32


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    vector = vector.cast("array<double>")
    return when(is_finite_vector(vector), transform(vector, lambda x: floor(scale * x)))


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_vectors: int = 8,
    task_vectors: int = 32_768,
    task_queries: int = 4_096,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `vectors` needs `vec_id` and `queries` needs `query_id`; both need an integer array `vector`.
    Each task searches about `task_vectors` vectors for about `task_queries` queries and emits at
    most `k` rows per query. Neither input is broadcast.

    Ties are broken by lowest `vec_id`. Queries with fewer than `k` candidates return fewer rows.
    Rows with a null id, vector or component are dropped, and duplicate ids keep the smallest
    vector. Short vectors are zero-padded. Scores are clamped to the int64 range. Other columns are
    ignored.
    """
    if min(k, block_vectors, task_vectors, task_queries) < 1:
        raise ValueError("k and the sizes of blocks and tasks must be positive")
    vectors = _clean_vectors(vectors, "vec_id")
    queries = _clean_vectors(queries, "query_id")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_batches = max(1, ceil(queries.count() / task_queries))
    n_segments = max(
        ceil(vectors.count() / task_vectors), ceil(2 * parallelism / n_batches)
    )

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n - 1)))

    # Keep each id range in one segment so blocks preserve any similarity between adjacent ids.
    id_range = expr(f"vec_id div {block_vectors * _BLOCKS_PER_ID_RANGE}")
    segments = vectors.withColumn("segment", pmod(xxhash64(id_range), lit(n_segments)))
    batches = queries.withColumn("batch", pmod(xxhash64("query_id"), lit(n_batches)))

    def search(segment: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_segment(
            segment.sort_by("vec_id"), batch, k, exclude_self, block_vectors
        )

    candidates = (
        segments.withColumn("batch", explode_range(n_batches))
        .groupBy("segment", "batch")
        .cogroup(
            batches.withColumn("segment", explode_range(n_segments)).groupBy(
                "segment", "batch"
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class BlockIndex:
    """An index of vectors sorted by id, with per-block minimum and maximum values for each term."""

    def __init__(self, ids: np.ndarray, forward: np.ndarray, block_vectors: int):
        self.ids, self.forward = ids, forward
        self.starts = np.arange(0, len(ids), block_vectors)
        self.sizes = np.diff(self.starts, append=len(ids))
        self.highest = np.maximum.reduceat(forward, self.starts)
        self.lowest = np.minimum.reduceat(forward, self.starts)
        self.n_blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors other than `exclude_id`."""
        # For a negative query weight, the term's minimum gives the largest contribution.
        bounds = _clamp_to_int64(
            self.highest @ np.maximum(query, 0) + self.lowest @ np.minimum(query, 0)
        )
        pending = np.argsort(bounds)[::-1]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = k
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.n_blocks_scored += len(blocks)
            rows = ranges(self.starts[blocks], self.sizes[blocks])
            rows = rows if exclude_id is None else rows[self.ids[rows] != exclude_id]
            new_scores = _clamp_to_int64(self.forward.take(rows, axis=0) @ query)
            is_candidate = new_scores >= (scores[-1] if len(scores) == k else _LONG.min)
            ids = np.append(ids, self.ids[rows[is_candidate]])
            scores = np.append(scores, new_scores[is_candidate])
            top_indices = np.lexsort([ids, ~scores])[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                # Keep blocks whose bound ties the k-th score, since they may contain a lower id.
                pending = pending[bounds[pending] >= scores[-1]]
        return ids, scores


def _clean_vectors(df: DataFrame, key: str) -> DataFrame:
    vector = col("vector").cast("array<long>")
    return materialize(
        df.filter(col(key).isNotNull() & forall(vector, lambda x: x.isNotNull()))
        .groupBy(col(key).cast("long").alias(key))
        .agg(F.min(vector).alias("vector"))
    )


def _search_segment(
    segment: pa.Table, batch: pa.Table, k: int, exclude_self: bool, block_vectors: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(segment) and len(batch):
        forward = to_padded_matrix(
            segment["vector"], max(1, max_list_length(batch["vector"]))
        )
        queries = to_padded_matrix(batch["vector"], forward.shape[1])
        if (
            _max_abs_value(forward) * _max_abs_value(queries) * forward.shape[1]
            > _LONG.max
        ):
            forward = forward.astype(object)
            queries = queries.astype(object)
        index = BlockIndex(segment["vec_id"].to_numpy(), forward, block_vectors)
        for query_id, query in zip(batch["query_id"].to_pylist(), queries, strict=True):
            ids, scores = index.search(query, k, query_id if exclude_self else None)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()))


def _clamp_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )
