"""Helpers for resizing Arrow batches and converting them to NumPy arrays within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply `func` to a column as an Arrow UDF with the given return type."""

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type)(column)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous chunks and return their `(start, stop)` index ranges.

    A chunk may exceed `target_size`, but by less than the size of its last item.
    """
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, to about `target_bytes` of a string or binary column per batch."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        while batch.num_rows:
            n_rows = (
                int(np.searchsorted(np.cumsum(sizes), target_bytes - buffered_bytes))
                + 1
            )
            buffered.append(batch[:n_rows])
            buffered_bytes += int(sizes[:n_rows].sum())
            batch, sizes = batch[n_rows:], sizes[n_rows:]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary array with one element per segment delimited by `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(array: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat `dtype` view of a string or binary array and each element's offset into it."""
    array = array.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // itemsize


def max_list_length(lists: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack lists as the rows of a zero-padded matrix with at least `min_width` columns."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros(
        (len(lengths), max(min_width, max_list_length(lists))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
