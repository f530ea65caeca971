"""Test encoding, decoding and the token store against the `tokenizers` library on unsplit texts."""

import hashlib
import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymark.llm import jobs, tokenizer
from tallymark.llm.bpe import (
    EncodedText,
    merge_encoded_leaves,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from tallymark.llm.token_store import TokenStore
from tallymark.llm.tokenizer import Encoder, resolve_tokenizer_path
from tallymark.llm.wavelet import BitPlane, WaveletMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import has_same_rows, read_table_rows

FRAGMENTS = [
    *" \n\t\u00a0\u3000.,'aAsé1!$(İ\r界\u0301\u0323\u1100\u1161Σ\x1f",
    *("  ", "'ll", "the", "<|endoftext|>", "<|"),
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
long_runs = st.lists(
    st.tuples(st.lists(st.sampled_from(FRAGMENTS), max_size=4), st.integers(1, 250)),
    max_size=6,
).map(lambda runs: "".join("".join(fragments) * n for fragments, n in runs))


@pytest.fixture(scope="module", params=[jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(path) -> Encoder:
    return Encoder(Path(path).read_text("utf-8"))


def reference_token_ids(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(encoder: Encoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [
        reference_token_ids(encoder.tokenizer, text) for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_word_cache_eviction_does_not_change_encoding(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 64)
    rng = random.Random(0)
    for _ in range(5):
        assert_matches_reference_tokenizer(encoder, [prose(rng, 300)])


def test_unknown_tokenizer_encodes_full_texts_without_truncation_or_padding():
    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    reference.enable_truncation(2)
    reference.enable_padding(length=50)
    encoder = Encoder(
        json.dumps(json.loads(reference.to_str()) | {"pre_tokenizer": None})
    )
    assert_matches_reference_tokenizer(encoder, ["in to the, wa ter", ""])
    assert 2 < len(encoder.encode_one("in to the, wa ter")) < 50


@settings(max_examples=250, deadline=None, database=None)
@given(text=long_runs, leaf=st.integers(20, 900))
def test_merged_leaves_match_full_text_encoding(encoder, text, leaf):
    leaves = [
        EncodedText(chunk, encoder.encode_one(chunk))
        for chunk in split_into_leaves(text, leaf)
    ]
    assert all(len(chunk.text) <= leaf for chunk in leaves)
    merged = merge_encoded_leaves(leaves, encoder.encode_one)
    assert (merged.text, merged.ids.tolist()) == (
        text,
        reference_token_ids(encoder.tokenizer, text),
    )


def test_merging_within_long_word_limits_reencoding(encoder):
    text = "".join(random.Random(1).choices("abcdefghilmnorst", k=100_000))
    window_sizes = []

    def encode_spy(window: str) -> np.ndarray:
        window_sizes.append(len(window))
        return encoder.encode_one(window)

    leaves = [
        EncodedText(chunk, encoder.encode_one(chunk))
        for chunk in split_into_leaves(text, 10_000)
    ]
    assert merge_encoded_leaves(leaves, encode_spy).ids.tolist() == reference_token_ids(
        encoder.tokenizer, text
    )
    assert sum(window_sizes) < len(text) / 10


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)
    long_text = prose(rng, 3_000)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, long_text, "a" * 5_001, "界é" * 2_000, " " * 3_000]
        )
    )
    return [
        *rows,
        rows[10],
        rows[4],
        (10, long_text[::-1]),
        (None, long_text),
        (-(2**63), "low"),
    ]


def test_document_encoding_and_decoding_match_reference(spark, path, encoder):
    encoded_df = encode_documents(
        documents(spark, make_edge_case_rows()), path, leaf_characters=700
    )
    expected = [
        (
            doc_id,
            len(ids),
            token_ids_to_bytes(ids),
            encoder.tokenizer.decode(ids, skip_special_tokens=False),
        )
        for doc_id, text in make_edge_case_rows()
        for ids in [reference_token_ids(encoder.tokenizer, text)]
    ]
    assert has_same_rows(decode_documents(encoded_df, path), expected)
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).collect()
        == []
    )


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = reference_token_ids(reference, row["text"])
        payloads = (
            token_ids_to_bytes(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert has_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (63, 2), (512, 5), (1_024, 256), (5_000, 70_000)]
)
def test_wavelet_matrix_matches_plain_array(length, alphabet):
    values = np.random.default_rng(length).zipf(1.3, length) * 7_919 % alphabet
    serialized = [plane.to_bytes() for plane in WaveletMatrix.of(values).planes]
    matrix = WaveletMatrix([BitPlane.from_bytes(length, plane) for plane in serialized])
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {*values[:20].tolist(), 0, 3, -1, 2**40}:
        positions = np.flatnonzero(values == value)
        ends = np.arange(length + 1)
        assert (
            matrix.rank(value, ends).tolist()
            == np.searchsorted(positions, ends).tolist()
        )
        assert (
            matrix.select(value, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_reopened_store_queries_match_reference(huge_spark, tmp_path):
    path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    TokenStore.write(
        documents(huge_spark, make_edge_case_rows()),
        str(tmp_path),
        path,
        shard_text_bytes=4_000,
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 3

    reference, expected, stream = Tokenizer.from_file(path), [], []
    for doc_id, text in sorted(
        make_edge_case_rows(), key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        ids = [*reference_token_ids(reference, text), 0]
        expected.append((doc_id, len(stream), len(ids), token_ids_to_bytes(ids)))
        stream += [(doc_id, offset, token) for offset, token in enumerate(ids)]
    counts = Counter(token for _, _, token in stream)
    [(top_token, _)] = counts.most_common(1)

    store = TokenStore(huge_spark, str(tmp_path))
    positions = [*range(0, len(stream), 997)]
    assert has_same_rows(store.documents(), expected)
    assert has_same_rows(
        store.counts([0, top_token, 10**9]), [(t, counts[t]) for t in (0, top_token)]
    )
    assert has_same_rows(
        store.tokens_at([*positions, -1, len(stream)]),
        [(n, *stream[n][::2]) for n in positions],
    )
    assert has_same_rows(
        store.occurrences(top_token),
        [(n, *t[:2]) for n, t in enumerate(stream) if t[2] == top_token],
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    store = TokenStore.write(documents(spark, []), str(tmp_path), path)
    assert store.documents().collect() == store.counts([0]).collect() == []


def test_sample_corpus_round_trips_through_store(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    expected = []
    start = 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*reference_token_ids(reference, row["text"]), 0]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        )
        start += len(ids)
    assert has_same_rows(jobs.token_shards(spark, sample_dir), expected)
