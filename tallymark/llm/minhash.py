"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012), over one-byte hash values as in Li and König's b-bit MinHash (2010).
"""

from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

N_HASHES = 160
HASHES_PER_STEP = 32
# Probability that two different minimum hashes map to the same byte.
_COLLISION_PROBABILITY = 1 / 256
_MAX_BAND_WIDTH = 16
_SHINGLES_PER_BATCH = 1024
_ODD_64 = np.uint64(0x9E3779B97F4A7C15)
_ODD_32 = np.uint32(0x9E3779B1)


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `shingle_size` lowercased words.

    Text with fewer words produces a single shingle; text with no words produces none.
    """
    words = text.lower().encode().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_size, len(words))
    hashes = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> 29)) * _ODD_64 + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


class MinHasher:
    """Computes the MinHash signature of a shingle set, keeping one byte per permutation."""

    def __init__(self, seed: int):
        random_values = np.random.default_rng(seed).integers(
            0, 2**32, (N_HASHES, 1), np.uint32
        )
        self._multipliers = random_values | np.uint32(1)

    def sign(self, hashes: np.ndarray) -> np.ndarray:
        values = (hashes >> 32).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(N_HASHES, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = self._multipliers * values[start : start + _SHINGLES_PER_BATCH]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return ((min_hashes * _ODD_32) >> 24).astype(np.uint8)


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate within `miss_rate` at the threshold."""
    widths = range(_MAX_BAND_WIDTH, 1, -1)
    return next(
        (w for w in widths if (1 - threshold**w) ** (N_HASHES // w) <= miss_rate), 1
    )


def compute_posterior(n_matches: int, n_compared: int, threshold: float) -> float:
    """Return the probability that a pair's similarity reaches the threshold (uniform prior)."""

    def beta_tail(x: float) -> float:
        n = n_compared + 1
        return sum(comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(n_matches + 1))

    return beta_tail(
        _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * threshold
    ) / beta_tail(_COLLISION_PROBABILITY)


class BayesianPruner:
    """Compares signatures incrementally, pruning a pair once its posterior is below the tolerance.

    The posterior increases with the match count, so each step only needs a minimum match count.
    A pair whose hash values have all matched is never pruned.
    """

    def __init__(self, threshold: float, tolerance: float):
        self.fewest_matches = [
            next(
                (
                    m
                    for m in range(n)
                    if compute_posterior(m, n, threshold) >= tolerance
                ),
                n,
            )
            for n in range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP)
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices into `signatures` that may still reach the threshold."""
        n_matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self.fewest_matches):
            values = signatures[
                :, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP
            ]
            is_equal = values.take(left, axis=0) == values.take(right, axis=0)
            n_matches += np.bitwise_count(is_equal.view(np.uint64)).sum(
                axis=1, dtype=np.int64
            )
            keep_mask = n_matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            n_matches = n_matches[keep_mask]
        return left, right
