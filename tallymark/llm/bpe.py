"""Byte-pair encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively split at its midpoint, regardless of token boundaries, into short leaves
that are encoded across the cluster. The results are merged bottom-up. Each merge re-encodes a
window around the boundary, doubling the window until its tokens match both halves exactly.
"""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, length, lit, sequence, sha2

from tallymark.llm.batches import (
    apply_arrow_udf,
    pack_binary,
    rebatch_by_bytes,
    unpack_binary,
)
from tallymark.llm.tables import identified_texts
from tallymark.llm.tokenizer import ID_TYPE, BroadcastTokenizer
from tallymark.operators.skew import get_num_shuffle_partitions

LEAF_CHARACTERS = 32_768
# Number of token IDs a splice window must share with each half before they may diverge. One is
# enough for BPE merges; the rest cover the context used by pre-tokenization and normalization.
MIN_MATCHING_IDS = 16
_INITIAL_SPLICE_WINDOW = 128
_BYTES_PER_BATCH = 2**22
_LEAF_SCHEMA = "doc_id long, digest string, copies long, leaf_no long, text string"


class EncodedText(NamedTuple):
    """A text segment and the token IDs produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    leaf_characters: int = LEAF_CHARACTERS,
    decode: bool = False,
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `n_tokens` and `ids` (packed little-endian uint32).

    The token IDs match the `tokenizers` library's encoding of the full text without special tokens,
    truncation or padding. Texts that fit in one leaf are encoded without a shuffle. If `decode` is
    set, the same tasks also add the `decoded` column, which saves one worker process per core
    compared with calling `decode_documents`.

    Null text is treated as empty and yields no tokens. Each input row produces one output row,
    even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    if leaf_characters < 1:
        raise ValueError("a leaf needs one character or more")
    spark = docs_df.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    texts_df = identified_texts(docs_df)
    result_schema = "ids binary, decoded string" if decode else "ids binary"

    def append_results(
        batch: pa.RecordBatch | pa.Table, ids: pa.Array
    ) -> pa.RecordBatch | pa.Table:
        batch = batch.append_column("ids", ids)
        return (
            batch.append_column("decoded", _decode(tokenizer, ids)) if decode else batch
        )

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encode_batches(tokenizer, batches):
            yield append_results(batch.drop_columns("text"), ids)

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encode_batches(tokenizer, batches):
            yield batch.append_column("ids", ids)

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        return append_results(
            leaves.select(["doc_id", "copies"])[:1],
            _merge_document_leaves(tokenizer, leaves),
        )

    is_long = length("text") > leaf_characters
    short_df = texts_df.filter(~is_long).mapInArrow(
        encode_short_texts, f"doc_id long, {result_schema}"
    )
    long_df = (
        texts_df.filter(is_long)
        .groupBy("doc_id", "text")
        .agg(count("*").alias("copies"))
        .select("doc_id", sha2("text", 256).alias("digest"), "copies", "text")
        .mapInArrow(partial(_split_documents, leaf_characters), _LEAF_SCHEMA)
        .repartition(get_num_shuffle_partitions(spark), "doc_id", "digest", "leaf_no")
        .mapInArrow(encode_leaves, f"{_LEAF_SCHEMA}, ids binary")
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, f"doc_id long, copies long, {result_schema}")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*short_df.columns)
    )
    n_tokens = expr(f"octet_length(ids) div {ID_TYPE.itemsize}")
    return short_df.union(long_df).select(
        "doc_id", n_tokens.alias("n_tokens"), *short_df.columns[1:]
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` column, keeping special tokens. Null `ids` decode to ""."""
    tokenizer = BroadcastTokenizer(encoded_df.sparkSession, tokenizer_path)
    return encoded_df.withColumn(
        "decoded", apply_arrow_udf(partial(_decode, tokenizer), "ids", "string")
    )


def split_into_leaves(text: str, leaf_characters: int) -> list[str]:
    """Split text evenly into a power-of-two number of leaves no longer than `leaf_characters`."""
    n_leaves = 1 << (max(len(text) - 1, 0) // leaf_characters).bit_length()
    boundaries = [len(text) * i // n_leaves for i in range(n_leaves + 1)]
    return [text[start:stop] for start, stop in pairwise(boundaries)]


def merge_encoded_leaves(
    leaves: Sequence[EncodedText], encode: Callable[[str], np.ndarray]
) -> EncodedText:
    """Recursively merge encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    left = merge_encoded_leaves(leaves[: len(leaves) // 2], encode)
    right = merge_encoded_leaves(leaves[len(leaves) // 2 :], encode)
    radius = _INITIAL_SPLICE_WINDOW
    while (ids := _splice(left, right, radius, encode)) is None:
        radius *= 2
    return EncodedText(left.text + right.text, ids)


def _splice(
    left: EncodedText,
    right: EncodedText,
    radius: int,
    encode: Callable[[str], np.ndarray],
) -> np.ndarray | None:
    """Merge two encoded halves by re-encoding `radius` characters on each side of the boundary.

    The window is encoded both as a whole and as two separate sides to find the tokens changed by
    concatenation. A half matches if it shares those tokens and at least `MIN_MATCHING_IDS` more
    with its side of the window, or if the window covers the entire half.

    Return the merged token IDs, or None if the window is too small for both halves to match.
    """
    tail_text = left.text[-radius:]
    head_text = right.text[:radius]
    tail_ids = encode(tail_text)
    head_ids = encode(head_text)
    window_ids = encode(tail_text + head_text)
    prefix_len = _common_prefix_length(tail_ids, window_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
    left_trim = len(tail_ids) - prefix_len
    right_trim = len(head_ids) - suffix_len

    left_matches = (
        _common_prefix_length(tail_ids[::-1], left.ids[::-1])
        >= left_trim + MIN_MATCHING_IDS
    )
    right_matches = (
        _common_prefix_length(head_ids, right.ids) >= right_trim + MIN_MATCHING_IDS
    )
    if (left_matches or radius >= len(left.text)) and (
        right_matches or radius >= len(right.text)
    ):
        boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
        return np.concatenate(
            [
                left.ids[: len(left.ids) - left_trim],
                boundary_ids,
                right.ids[right_trim:],
            ]
        )
    return None


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_len = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_len] != b[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len


def _encode_batches(
    tokenizer: BroadcastTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in rebatch_by_bytes(batches, "text", _BYTES_PER_BATCH):
        _release_memory()
        ids = pack_binary(*tokenizer.encoder().encode(batch["text"]))
        _release_memory()
        yield batch, ids


def _release_memory() -> None:
    """Release freed memory to the OS; the allocators otherwise retain twice what a worker needs."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _decode(tokenizer: BroadcastTokenizer, cells: pa.Array) -> pa.Array:
    decode, (ids, offsets) = tokenizer.encoder().decode, unpack_binary(
        cells.fill_null(b""), ID_TYPE
    )
    texts = (decode(ids[start:stop]).encode() for start, stop in pairwise(offsets))
    return pa.array(texts, pa.string(), size=len(cells))


def _split_documents(
    leaf_characters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BYTES_PER_BATCH):
        leaves = [
            (row_index, leaf_index, leaf)
            for row_index, text in enumerate(batch["text"].to_pylist())
            for leaf_index, leaf in enumerate(split_into_leaves(text, leaf_characters))
        ]
        row_indices, leaf_indices, texts = map(pa.array, zip(*leaves, strict=True))
        doc_metadata = batch.drop_columns("text").take(row_indices)
        yield doc_metadata.append_column("leaf_no", leaf_indices).append_column(
            "text", texts
        )


def _merge_document_leaves(tokenizer: BroadcastTokenizer, leaves: pa.Table) -> pa.Array:
    rows = leaves.sort_by("leaf_no").to_pylist()
    encoded_leaves = [
        EncodedText(row["text"], np.frombuffer(row["ids"], ID_TYPE)) for row in rows
    ]
    return pa.array(
        [
            merge_encoded_leaves(
                encoded_leaves, tokenizer.encoder().encode_one
            ).ids.tobytes()
        ]
    )
