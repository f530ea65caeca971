"""Wavelet matrix: an integer sequence stored as bit planes, supporting access, rank and select.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). The first plane holds the most
significant bit of every value. Before each subsequent plane, the values are stably sorted by the
previous bit, zeros first, so a rank query on one plane maps a position to the next plane.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# A cumulative popcount is stored every 512 bits, for a space overhead of 1/16 per plane.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_CHUNK_SIZE = 2**15
_WORD, _COUNT = np.dtype("<u8"), np.dtype("<u4")


class BitPlane:
    """A bit vector in little-endian 64-bit `words`, with the number of ones before each block."""

    def __init__(self, length: int, words: np.ndarray, ones_before: np.ndarray):
        self.length = length
        self.words = words
        self.ones_before = ones_before
        self.n_zeros = length - int(ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        words = packed.view(_WORD)
        popcounts = (
            np.bitwise_count(words)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )
        return cls(
            len(bits),
            words,
            np.cumulative_sum(popcounts, include_initial=True).astype(_COUNT),
        )

    @classmethod
    def from_bytes(cls, length: int, buffer) -> BitPlane:
        n_words = (length // _BLOCK_BITS + 1) * _BLOCK_WORDS
        words = np.frombuffer(buffer, _WORD, n_words)
        return cls(length, words, np.frombuffer(buffer, _COUNT, offset=words.nbytes))

    def to_bytes(self) -> bytes:
        return self.words.tobytes() + self.ones_before.tobytes()

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        )

    def moves(self) -> Iterator[tuple[int, slice, np.ndarray, slice]]:
        """Yield the permutation from this plane to the next, in chunks that fit in the CPU cache.

        Each item is (bit, source chunk, offsets in the chunk with that bit, destination slice).
        """
        bits, cursors = self.bits(), [0, self.n_zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            for bit in (0, 1):
                [offsets] = (bits[chunk] == bit).nonzero()
                yield bit, chunk, offsets, slice(
                    cursors[bit], cursors[bit] + len(offsets)
                )
                cursors[bit] += len(offsets)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions // 64] >> (positions % 64).astype(_WORD)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position."""
        blocks = positions // _BLOCK_BITS
        prefix_bits = np.clip(
            positions[:, None] % _BLOCK_BITS - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        masks = ~(np.uint64(2**64 - 1) << prefix_bits.astype(_WORD))
        popcounts = np.bitwise_count(
            self.words.reshape(-1, _BLOCK_WORDS)[blocks] & masks
        )
        return self.ones_before[blocks] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based `ranks`."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.words.reshape(-1, _BLOCK_WORDS)[blocks]
        words = words if bit else ~words
        remaining = ranks - block_ranks[blocks]
        rows = np.arange(len(ranks))

        word_ranks = np.cumulative_sum(
            np.bitwise_count(words), axis=1, dtype=np.int64, include_initial=True
        )
        word_index = (word_ranks <= remaining[:, None]).sum(axis=1) - 1
        word = words[rows, word_index]
        remaining = remaining - word_ranks[rows, word_index]

        offset = np.zeros(len(ranks), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(
                (word >> offset.astype(_WORD)) & ((1 << width) - 1)
            )
            in_upper = lower_count <= remaining
            offset = offset + width * in_upper
            remaining = remaining - lower_count * in_upper
        return blocks * _BLOCK_BITS + 64 * word_index + offset

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions to the next plane, assuming their values have the given `bits`."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletMatrix:
    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(1, max_value.bit_length())):
            planes.append(BitPlane.of(values & (1 << shift) != 0))
            sorted_values = np.empty_like(values)
            for _, chunk, offsets, target in planes[-1].moves():
                values[chunk].take(offsets, out=sorted_values[target], mode="wrap")
            values = sorted_values
        return cls([*planes, BitPlane.of(values & 1 != 0)])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            values = 2 * values + bits
            positions = plane.descend(positions, bits)
        return values

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `value` before each position in `ends`."""
        if value >> len(self.planes):
            return np.zeros(len(ends), np.int64)
        leaf_positions = self._descend(value, np.append(0, ends))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, value: int) -> int:
        return int(self.rank(value, np.array([self.length]))[0])

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `value` with the given zero-based `ranks`."""
        positions = self._descend(value, np.array([0])) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(value >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts, from the last plane to the first."""
        values = (
            self.planes[-1].bits().astype(np.min_scalar_type(2 ** len(self.planes) - 1))
        )
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            sorted_values = values
            values = np.empty_like(values)
            for bit, chunk, offsets, target in plane.moves():
                values[chunk][offsets] = sorted_values[target] | (bit << shift)
        return values

    def _descend(self, value: int, positions: np.ndarray) -> np.ndarray:
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            positions = plane.descend(positions, bool(value >> shift & 1))
        return positions
