"""Self-join of documents by the Jaccard similarity of their word shingles.

1. Compute MinHash signatures in one scan. Texts with identical shingle sets are deduplicated into
   one row with a count.
2. Filter rows that share an LSH band using Bayesian pruning. The remaining pairs form *candidate
   groups*: the connected components within which a link is still possible.
3. Fetch texts only for the candidate groups. Prune their pairs in the same way, and verify the
   rest against their full shingle sets.

Pairs are never materialized as rows. In a large cluster of near duplicates, steps 2 and 3 skip the
pairs within its core, so only outliers far from its centre are compared with every other member.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallymark.folders import materialize
from tallymark.llm.batches import (
    lengths_to_offsets,
    rebatch_by_bytes,
    ranges,
    split_by_size,
    unpack_binary,
)
from tallymark.llm.minhash import (
    N_HASHES,
    BayesianPruner,
    MinHasher,
    choose_band_width,
    hash_shingles,
)
from tallymark.llm.tables import identified_texts
from tallymark.llm.tiles import (
    LinkCollector,
    TileBatch,
    assign_blocks,
    compare_groups,
    merge_components,
    aggregate_links,
)
from tallymark.operators.joins import lookup_join, adaptive_skew_join

_SKETCH_SCHEMA = (
    "id long, text_hash long, fingerprint binary, size long, signature binary"
)
_TEXT_BYTES_PER_BATCH = 2**22
_SHINGLES_PER_BATCH = 2**20
# Shingles found in more than this fraction of a task's rows are stored in a per-row bitset.
_COMMON_SHINGLE_FRACTION = 1 / 16
_ROUNDING_MARGIN = 1e-6
# Minimum load a row adds to a block regardless of text length, which also caps rows per block.
_MIN_LOAD = 500


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `n_words`-word shingle sets have Jaccard similarity >= `threshold`.

    Every link is verified, so there are no false positives. The false negative rate is of the order
    of `tolerance` for pairs exactly at the threshold, and much lower for more similar pairs. The
    block sizes bound memory per task and never affect the result.
    """

    n_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-5
    seed: int = 0
    block_signatures: int = 4_096
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            self.n_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "need n_words >= 1, 0 < threshold <= 1 and 0 < tolerance < 1"
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links` and a `kept` flag for each document.

        `n_links` is the number of other documents directly linked to it, including exact
        duplicates. `class_id` is the lowest id in its connected component, and only that document
        is marked `kept`.

        Text is split on ASCII whitespace and lowercased. A text of fewer than `n_words` words is
        one shingle; a null text or one without words is never linked. Rows with a null id are
        dropped. Rows with the same id are deduplicated, keeping the text with the lowest hash.
        Other columns are ignored, and empty input gives an empty result.
        """
        texts = (
            identified_texts(documents)
            .filter("doc_id IS NOT NULL")
            .select(
                col("doc_id").alias("id"), xxhash64("text").alias("text_hash"), "text"
            )
        )
        sketches = self._sketches(texts)
        representative = F.min(struct("id", "text_hash", "size", "signature")).alias(
            "first"
        )
        distinct_sets = materialize(
            sketches.filter("size > 0")
            .groupBy("fingerprint")
            .agg(representative, F.count("*").alias("copies"))
            .select("fingerprint", "first.*", "copies")
        )
        links = self._verified_links(
            texts, distinct_sets, self._neighbourhoods(distinct_sets)
        )
        per_set = distinct_sets.join(links, "id", "left").select(
            "fingerprint",
            coalesce("group", "id").alias("class_id"),
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        )
        linked = per_set.filter("n_links > 0")
        class_id = coalesce("class_id", "id")
        return adaptive_skew_join(sketches, linked, ["fingerprint"], "left").select(
            col("id").alias("doc_id"),
            class_id.alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
            (class_id == col("id")).alias("kept"),
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        compute_signatures = partial(
            _compute_signatures, self.n_words, MinHasher(self.seed)
        )
        sketch = F.min(struct("text_hash", "fingerprint", "size", "signature")).alias(
            "sketch"
        )
        signatures = texts.mapInArrow(compute_signatures, _SKETCH_SCHEMA)
        return materialize(
            signatures.groupBy("id").agg(sketch).select("id", "sketch.*")
        )

    def _neighbourhoods(self, distinct_sets: DataFrame) -> DataFrame:
        band_width = choose_band_width(self.threshold, self.tolerance)
        band_hashes = [
            xxhash64(lit(start), substring("signature", start + 1, band_width))
            for start in range(0, N_HASHES - band_width + 1, band_width)
        ]
        buckets = distinct_sets.select(
            "id", explode(array(*band_hashes)).alias("group")
        )
        # Join the signatures only after the many single-row buckets have been dropped.
        blocks = assign_blocks(buckets, lit(1), self.block_signatures)
        with_signatures = blocks.join(distinct_sets["id", "copies", "signature"], "id")
        candidate_filter = _CandidateFilter(
            BayesianPruner(self.threshold, self.tolerance)
        )
        return merge_components(
            compare_groups(
                with_signatures, lit(1), self.block_signatures, candidate_filter
            )
        )

    def _verified_links(
        self, texts: DataFrame, distinct_sets: DataFrame, candidate_groups: DataFrame
    ) -> DataFrame:
        members = candidate_groups.join(
            distinct_sets["id", "text_hash", "size", "copies"], "id"
        )
        load = least(greatest("size", lit(_MIN_LOAD)), lit(self.block_shingles))
        blocks = materialize(assign_blocks(members, load, self.block_shingles))
        with_texts = lookup_join(texts, blocks, ["id", "text_hash"], "inner").distinct()
        pruner = BayesianPruner(self.threshold, self.tolerance)
        verifier = _CandidateVerifier(
            self.n_words, self.threshold, MinHasher(self.seed), pruner
        )
        return aggregate_links(
            compare_groups(with_texts, load, self.block_shingles, verifier)
        )


def _compute_signatures(
    n_words: int, hasher: MinHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        shingle_sets = [
            hash_shingles(text, n_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "fingerprint": [xxh3_128_digest(hashes) for hashes in shingle_sets],
                "size": [len(hashes) for hashes in shingle_sets],
                "signature": [hasher.sign(hashes).tobytes() for hashes in shingle_sets],
            }
        )


@dataclass(frozen=True)
class _CandidateFilter:
    """Connects candidate pairs within an LSH bucket using only their signatures."""

    pruner: BayesianPruner
    column = "signature"

    def compare(self, tiles: TileBatch, collector: LinkCollector) -> None:
        signatures = _unpack_signature_matrix(tiles.rows["signature"].combine_chunks())
        for left, right in tiles.pairs():
            unconnected = collector.apart(left, right)
            collector.connect(
                *self.pruner.survivors(
                    signatures, left[unconnected], right[unconnected]
                )
            )

    def centre_of(self, signatures: pa.Array) -> bytes:
        return bytes(
            np.bincount(hash_values).argmax()
            for hash_values in _unpack_signature_matrix(signatures).T
        )

    def in_core(self, signatures: pa.Array, centres: pa.Array) -> np.ndarray:
        """Flag rows that may be similar to their centre; these are connected through it."""
        stacked = np.vstack(
            [_unpack_signature_matrix(signatures), _unpack_signature_matrix(centres)]
        )
        indices = np.arange(len(signatures))
        return np.isin(
            indices, self.pruner.survivors(stacked, indices, indices + len(indices))[0]
        )


def _unpack_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return unpack_binary(signatures, np.uint8)[0].reshape(-1, N_HASHES)


@dataclass(frozen=True)
class _CandidateVerifier:
    """Links pairs in a candidate group that pass pruning and an exact Jaccard threshold check."""

    n_words: int
    threshold: float
    hasher: MinHasher
    pruner: BayesianPruner
    column = "text"

    def compare(self, tiles: TileBatch, collector: LinkCollector) -> None:
        shingle_sets = list(self._sets(tiles.rows["text"]))
        signatures = np.stack([self.hasher.sign(hashes) for hashes in shingle_sets])
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        overlap_counter = _OverlapCounter(shingle_sets)
        for pairs in tiles.pairs():
            left, right = self.pruner.survivors(signatures, *pairs)
            overlaps = overlap_counter.count(left, right)
            is_similar = (
                overlaps / (sizes[left] + sizes[right] - overlaps) >= self.threshold
            )
            collector.link(left[is_similar], right[is_similar], tiles.column("copies"))

    def centre_of(self, texts: pa.Array) -> bytes:
        hashes, doc_freq = np.unique(
            np.concatenate(list(self._sets(texts))), return_counts=True
        )
        return hashes[2 * doc_freq > len(texts)].tobytes()

    def in_core(self, texts: pa.Array, centres: pa.Array) -> np.ndarray:
        """Flag texts whose pairwise similarities are guaranteed to meet the threshold t.

        If two shingle sets together lack m shingles from a centre of size c and have a extra ones,
        their similarity is at least (c - m) / (c + a). This is at least t if each set on its own
        satisfies m + t * a <= (1 - t) * c / 2.
        """
        core_mask = []
        for hashes, packed_centre in zip(self._sets(texts), centres, strict=True):
            centre = np.frombuffer(packed_centre.as_py(), np.uint64)
            overlap = len(np.intersect1d(hashes, centre, assume_unique=True))
            deviation = len(centre) - overlap + self.threshold * (len(hashes) - overlap)
            core_mask.append(
                deviation + _ROUNDING_MARGIN <= (1 - self.threshold) * len(centre) / 2
            )
        return np.array(core_mask, bool)

    def _sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        return (hash_shingles(text.as_py(), self.n_words) for text in texts)


class _OverlapCounter:
    """Computes exact intersection sizes for pairs of shingle sets.

    Common shingles are stored in bitsets and compared 64 at a time, rare ones are stored in lists,
    and those unique to one set are dropped. For near duplicates this leaves a few 64-bit words and
    very short lists.
    """

    def __init__(self, shingle_sets: list[np.ndarray]):
        set_ids = np.repeat(
            np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
        )
        _, codes, doc_freq = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_common = doc_freq > max(1, _COMMON_SHINGLE_FRACTION * len(shingle_sets))
        bits = np.zeros((len(shingle_sets), -(-is_common.sum() // 64) * 64), bool)
        bits[
            set_ids[is_common[codes]],
            (np.cumsum(is_common) - 1)[codes[is_common[codes]]],
        ] = True
        self._words = (
            np.packbits(bits.ravel()).view(np.uint64).reshape(len(shingle_sets), -1)
        )

        is_rare = ((doc_freq > 1) & ~is_common)[codes]
        self._codes = codes[is_rare]
        self._lengths = np.bincount(set_ids[is_rare], minlength=len(shingle_sets))
        self._starts = lengths_to_offsets(self._lengths)
        self._marked = np.zeros(len(doc_freq), bool)

    def count(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair.

        Expects pairs sorted by `left`, so each left set's rare shingles are marked only once.
        """
        overlaps = np.zeros(len(left), np.int64)
        for start, stop in split_by_size(
            np.full(len(left), self._words.shape[1]), _SHINGLES_PER_BATCH
        ):
            intersection = self._words.take(left[start:stop], 0) & self._words.take(
                right[start:stop], 0
            )
            overlaps[start:stop] = np.bitwise_count(intersection).sum(axis=1)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            left_codes = self._codes[
                self._starts[left[start]] : self._starts[left[start] + 1]
            ]
            if len(left_codes):
                lengths = self._lengths[right[start:stop]]
                self._marked[left_codes] = True
                hits = self._marked[
                    self._codes[ranges(self._starts[right[start:stop]], lengths)]
                ]
                overlaps[start:stop] += np.diff(
                    lengths_to_offsets(hits)[lengths_to_offsets(lengths)]
                )
                self._marked[left_codes] = False
        return overlaps
