"""Near-duplicate detection for embeddings using random-hyperplane LSH and a sliding window.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Each pass
hashes every vector to a 63-bit key, one sign bit per random hyperplane, and sorts by that key.
Similar vectors share a long prefix and sort close together, so each is compared only with a window
of the following rows. Candidate pairs from all passes are merged into connected components. Every
pass shuffles all vectors, so passes use int8 codes and allow for the quantization error.

The number of passes is chosen so that a similar pair shares a *bucket*, a fixed-length key prefix,
in at least one pass. With skewed data, a bucket can be larger than the window. All pairs in such an
oversized bucket are compared in tiles, except those within its largest component, which are already
connected.

Links are then verified in double precision and counted per component, because a cluster of near
duplicates can exceed any window. Members within half the threshold angle of the centroid are
guaranteed to be linked to each other and are only counted; the rest are compared in tiles.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import acos, ceil, log1p, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallymark.folders import materialize
from tallymark.llm.batches import (
    to_padded_matrix,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from tallymark.llm.positions import with_row_index
from tallymark.llm.tables import is_finite_vector
from tallymark.llm.tiles import (
    FINDINGS,
    LinkCollector,
    TileBatch,
    assign_blocks,
    compare_around_cores,
    compare_tiles,
    merge_components,
    aggregate_links,
)
from tallymark.operators.joins import adaptive_skew_join

KEY_BITS = 63
# Vectors are shuffled once per pass, so passes run a few at a time.
_PASSES_PER_ROUND = 8
_WINDOWS_PER_SEGMENT = 8
# Estimated cost of sorting and shuffling one vector in one pass, in pairwise tile comparisons.
_PASS_COST = 4_096
_SAMPLE_VECTORS = 1_024
_QUANTIZATION_LEVELS = 127
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ProjectionDedup:
    """Links vectors whose cosine similarity is at least `threshold`.

    Every link is verified in double precision, so there are no false positives. Enough passes run
    to find an isolated pair exactly at the threshold with probability `recall`, regardless of the
    data distribution; recall is much higher for more similar pairs. `block_vectors` bounds memory
    per task and never affects the result.
    """

    threshold: float = 0.9
    window: int = 512
    recall: float = 0.999
    seed: int = 0
    block_vectors: int = 1_024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.recall < 1 or self.window < 1:
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and a window of 1 or more"
            )

    def n_passes(self, prefix_bits: int) -> int:
        """Return the passes needed to reach `recall` at the threshold for this prefix length."""
        collision_prob = (1 - acos(self.threshold) / pi) ** prefix_bits
        return (
            1
            if collision_prob >= self.recall
            else ceil(log1p(-self.recall) / log1p(-collision_prob))
        )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return `n_links`, `component_id` and a `kept` flag for each `vec_id`.

        `n_links` is the number of other vectors directly linked to it. `component_id` is the lowest
        id in its connected component, and only that vector is marked `kept`.

        An `embedding` that is null, all zero, or has a null or non-finite element is never linked.
        Identical vectors are always linked, and shorter ones are zero-padded. Rows with a null id
        are dropped; rows with the same id are deduplicated, keeping the lowest valid vector.
        Other columns are ignored, and empty input gives an empty result.
        """
        is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
        vector = col("embedding").cast(
            "array<float>" if is_float32 else "array<double>"
        )
        is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
        fingerprint = struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
        fingerprinted = materialize(
            embeddings.filter("vec_id IS NOT NULL")
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(when(is_valid, vector)).alias("vector"))
            .withColumn("fingerprint", when(col("vector").isNotNull(), fingerprint))
        )
        distinct = materialize(
            fingerprinted.filter("vector IS NOT NULL")
            .groupBy("fingerprint", "vector")
            .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        )
        members = self._connect(distinct["id", "vector"]).join(
            distinct.drop("fingerprint"), "id"
        )
        per_vector = distinct.join(
            self._count_links(materialize(members)), "id", "left"
        ).select(
            "fingerprint",
            coalesce("group", "id").alias("component_id"),
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        )
        linked = per_vector.filter("n_links > 0")
        component_id = coalesce("component_id", "vec_id")
        return adaptive_skew_join(
            fingerprinted, linked, ["fingerprint"], "left"
        ).select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )

    def _connect(self, vectors: DataFrame) -> DataFrame:
        codes = materialize(
            vectors.mapInArrow(_quantize_vectors, "id long, code binary, error double")
        )
        n_vectors = codes.count()
        prefix_bits = self._shared_bits(codes, n_vectors)
        passes, window_links, oversized = range(self.n_passes(prefix_bits)), [], []
        for start in passes[::_PASSES_PER_ROUND]:
            compute_keys = partial(
                _compute_sort_keys, self.seed, passes[start : start + _PASSES_PER_ROUND]
            )
            keys = materialize(
                codes.mapInArrow(compute_keys, "pass long, key long, id long")
            )
            window_links.append(self._run_passes(codes, n_vectors, keys))
            oversized.append(self._crowded_ranges(keys, prefix_bits))
        components = merge_components(reduce(DataFrame.union, window_links))
        oversized = [buckets for buckets in oversized if not buckets.isEmpty()]
        if not oversized:
            return components
        components = materialize(components.toDF("id", "root"))
        bucket_links = [
            self._compare_ranges(buckets, codes, components)["id", "root"]
            for buckets in oversized
        ]
        return merge_components(reduce(DataFrame.union, bucket_links, components))

    def _shared_bits(self, codes: DataFrame, n_vectors: int) -> int:
        """Choose the bucket prefix length: a longer prefix means more passes but fewer tiles.

        With uniformly distributed vectors, a bucket fills one window at log2(n / window) bits. A
        sample is used to estimate whether more bits are needed. The choice affects only the cost,
        since `recall` holds at any length.
        """
        if n_vectors <= self.window:
            return 0
        sample = codes.orderBy(xxhash64("id"), "id").limit(_SAMPLE_VECTORS).toArrow()
        unit_vectors = _normalize_rows(
            _unpack_code_matrix(sample["code"].combine_chunks())
        )
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        bit_match_probs = (
            1 - np.arccos(cosines[cosines < self.threshold].clip(-1, 1)) / pi
        )

        def estimate_cost(bits: int) -> float:
            false_candidates = n_vectors * (bit_match_probs**bits).sum() / len(cosines)
            return self.n_passes(bits) * (_PASS_COST + false_candidates)

        return min(
            range(ceil(log2(n_vectors / self.window)), KEY_BITS + 1), key=estimate_cost
        )

    def _crowded_ranges(self, keys: DataFrame, prefix_bits: int) -> DataFrame:
        """Return `group` and `id` for the members of each bucket too large for one window."""
        prefix = shiftright("key", KEY_BITS - prefix_bits)
        buckets = keys.select(xxhash64("pass", prefix).alias("group"), "id")
        oversized = (
            buckets.groupBy("group").count().filter(col("count") > self.window + 1)
        )
        return materialize(
            adaptive_skew_join(buckets, oversized.select("group"), ["group"])
        )

    def _compare_ranges(
        self, buckets: DataFrame, codes: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Compare each bucket in tiles, skipping pairs within its core (its largest component)."""
        members = materialize(
            buckets.join(components, "id", "left").withColumn(
                "root", coalesce("root", "id")
            )
        )
        cores = (
            members.groupBy("group", "root")
            .count()
            .groupBy("group")
            .agg(F.max(struct("count", "root"))["root"].alias("core"))
        )
        members = adaptive_skew_join(members, materialize(cores), ["group"])
        in_core = col("root") == col("core")
        blocks = assign_blocks(members, lit(1), self.block_vectors, in_core).drop(
            "root", "core"
        )
        return compare_tiles(
            blocks.join(codes, "id"), partial(_connect_tile_candidates, self.threshold)
        )

    def _run_passes(
        self, codes: DataFrame, n_vectors: int, keys: DataFrame
    ) -> DataFrame:
        """Sort only the keys, then join and compare vectors in overlapping fixed-size segments."""
        positions = with_row_index(keys, ["pass", "key", "id"], "position").select(
            "pass", "id", (col("position") % max(n_vectors, 1)).alias("position")
        )
        segment_length = self.window * _WINDOWS_PER_SEGMENT
        segment_bounds = f"greatest(position - {self.window}, 0) div {segment_length}, position div {segment_length}"
        window, threshold = self.window, self.threshold
        return materialize(
            positions.join(codes, "id")
            .withColumn("stretch", explode(expr(f"sequence({segment_bounds})")))
            .groupBy("pass", "stretch")
            .applyInArrow(
                lambda segment: _compare_windows(segment, window, threshold), FINDINGS
            )
        )

    def _count_links(self, members: DataFrame) -> DataFrame:
        half_angle_cosine = sqrt((1 + self.threshold) / 2) + _ROUNDING_MARGIN
        cosine = _cosine(col("vector").cast("array<double>"), col("centre"))
        in_core = cosine.between(half_angle_cosine, 1 + _ROUNDING_MARGIN)
        members = materialize(
            adaptive_skew_join(members, _compute_centroids(members), ["group"])
            .withColumn("in_core", coalesce(in_core, lit(False)))
            .drop("centre")
        )
        verify_pairs = partial(_verify_tile_pairs, self.threshold)
        return aggregate_links(
            compare_around_cores(members, lit(1), self.block_vectors, verify_pairs)
        )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Sum each group's vectors to get the direction of its centroid.

    Rounding may vary between runs, but this affects only which comparisons are skipped.
    """
    return (
        members.select("group", posexplode("vector").alias("axis", "x"))
        .groupBy("group", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("axis", "x")))["x"].alias("centre"))
    )


def _cosine(a: Column, b: Column) -> Column:
    def dot(u: Column, v: Column) -> Column:
        products = zip_with(u, v, lambda x, y: zeroifnull(x * y))
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    return try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors, scaling each by a power of two to avoid overflow or underflow when squared."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _quantize_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantize vectors to int8; `error` bounds the change in a vector's cosine similarities."""
    for batch in batches:
        matrix = _to_scaled_matrix(batch["vector"])
        codes = np.rint(
            matrix * (_QUANTIZATION_LEVELS / np.abs(matrix).max(axis=1, keepdims=True))
        )
        packed_codes = pack_binary(
            codes.astype(np.int8).ravel(),
            lengths_to_offsets([codes.shape[1]] * len(codes)),
        )
        error = np.linalg.norm(_normalize_rows(matrix) - _normalize_rows(codes), axis=1)
        yield pa.record_batch({"id": batch["id"], "code": packed_codes, "error": error})


def _unpack_code_matrix(packed_codes: pa.Array) -> np.ndarray:
    values, offsets = unpack_binary(packed_codes, np.int8)
    return to_padded_matrix(pa.LargeListArray.from_arrays(offsets, values)).astype(
        np.float64
    )


def _compute_sort_keys(
    seed: int, passes: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bit_values = 1 << np.arange(KEY_BITS)
    for batch in batches:
        matrix = _unpack_code_matrix(batch["code"])
        for pass_id in passes:
            # Sampled in row-major order, so vectors of any dimension use the same hyperplanes.
            planes = np.random.default_rng([seed, pass_id]).normal(
                size=(matrix.shape[1], KEY_BITS)
            )
            keys = (matrix @ planes > 0) @ bit_values
            pass_ids = np.full(len(batch), pass_id)
            yield pa.record_batch({"pass": pass_ids, "key": keys, "id": batch["id"]})


def _find_similar_pairs(
    matrix: np.ndarray,
    norms: np.ndarray,
    left_slice: slice,
    right_slice: slice,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs from the two slices with left < right and cosine >= `threshold`."""
    cosines = (
        matrix[left_slice]
        @ matrix[right_slice].T
        / np.outer(norms[left_slice], norms[right_slice])
    )
    left, right = np.nonzero(cosines >= threshold)
    left = left + left_slice.start
    right = right + right_slice.start
    return left[left < right], right[left < right]


def _compare_windows(segment: pa.Table, window: int, threshold: float) -> pa.Table:
    segment = segment.sort_by("position")
    matrix = _unpack_code_matrix(segment["code"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    findings = LinkCollector(segment["id"].to_numpy())
    threshold -= 2 * segment["error"].to_numpy().max() + _ROUNDING_MARGIN
    step = max(window // 4, 64)
    for start in range(0, min(len(matrix), window * _WINDOWS_PER_SEGMENT), step):
        left_slice = slice(start, start + step)
        right_slice = slice(start, start + step + window)
        left, right = _find_similar_pairs(
            matrix, norms, left_slice, right_slice, threshold
        )
        in_window = right - left <= window
        findings.connect(left[in_window], right[in_window])
    return pa.Table.from_batches([findings.report()])


def _connect_tile_candidates(
    threshold: float, tiles: TileBatch, findings: LinkCollector
) -> None:
    unit_vectors = _normalize_rows(
        _unpack_code_matrix(tiles.rows["code"].combine_chunks())
    )
    errors = tiles.column("error")
    for left_slice, right_slice in tiles.sides():
        cosines = unit_vectors[left_slice] @ unit_vectors[right_slice].T
        cosines += errors[right_slice]
        left, right = np.nonzero(
            cosines >= threshold - errors[left_slice, None] - _ROUNDING_MARGIN
        )
        findings.connect(left + left_slice.start, right + right_slice.start)


def _verify_tile_pairs(
    threshold: float, tiles: TileBatch, findings: LinkCollector
) -> None:
    matrix = _to_scaled_matrix(tiles.rows["vector"])
    copies = tiles.column("copies")
    norms = np.linalg.norm(matrix, axis=1)
    for left_slice, right_slice in tiles.sides():
        findings.link(
            *_find_similar_pairs(matrix, norms, left_slice, right_slice, threshold),
            copies,
        )
