"""Executor-side encoding with `tokenizers`, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymark.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    split_by_size,
    unpack_binary,
)

FOLDER_VARIABLE = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20
# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 2**20
_LONGEST_REMEMBERED_WORD = 32
_MEMORY = pa.schema({"word": pa.string(), "ids": pa.binary()})
_BYTES_PER_CALL = 2**12
_BYTES_PER_STRETCH = 2**16
_PLAIN_WORD = r"\A \pL+\z"
_BYTE_LEVEL_SPACE = "Ġ"

# Punctuation that starts a new word after a letter, and byte classes for finding word boundaries.
_STOPS = '.,;:!?"()#$%&*'
_OTHER, _SPACE, _LINE_FEED, _VISIBLE, _STOP, _LETTER = range(6)
_KINDS = {
    **dict.fromkeys(range(ord("!"), ord("~") + 1), _VISIBLE),
    # No UTF-8 whitespace character starts with one of these bytes.
    **dict.fromkeys([*range(0xC3, 0xE1), *range(0xE4, 0xF5)], _VISIBLE),
    **dict.fromkeys(_STOPS.encode(), _STOP),
    **dict.fromkeys(ascii_letters.encode(), _LETTER),
    ord(" "): _SPACE,
    ord("\n"): _LINE_FEED,
}
_KIND_OF_BYTE = bytes(_KINDS.get(byte, _OTHER) for byte in range(256))

# Tokenizer settings under which no token spans a boundary found by `_find_word_starts`.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ[FOLDER_VARIABLE], name)


class BroadcastTokenizer:
    """A tokenizer file that is read once and broadcast. Each worker process builds one encoder."""

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        self._shared = spark.sparkContext.broadcast(
            {"json": Path(path).read_text("utf-8")}
        )

    def encoder(self) -> Encoder:
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["json"])
        return state["encoder"]


class Encoder:
    """Matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer is known to encode words independently, texts are split into words and only
    cache misses are passed to the library. The cache holds about a million words.
    """

    def __init__(self, config_json: str):
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_words = _treats_words_separately(json.loads(config_json))
        self._memory = _MEMORY.empty_table()
        if self._by_words and hasattr(self.tokenizer.model, "_resize_cache"):
            # Disable the library's cache: it would always miss and cost a third of its run time.
            self.tokenizer.model._resize_cache(0)

        # Each word has one boundary token, marked by an end-of-word suffix or, if the model has
        # none, by a leading space.
        self._suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self._is_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_edge[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
            for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        if not self._by_words:
            return unpack_binary(self._encode_each(texts), ID_TYPE)
        data, offsets = unpack_binary(texts, np.uint8)
        starts = _find_word_starts(data, offsets)
        words = pack_binary(data, starts).view(pa.string()).dictionary_encode()
        ids, word_offsets = unpack_binary(
            self._recall(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(starts, offsets.astype(starts.dtype))]

    def encode_one(self, text: str) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words, encoding and caching any cache misses."""
        matches = pc.index_in(self._memory["word"], value_set=words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            False
        )
        plain, other = misses[is_plain], misses[~is_plain]
        new_ids = [
            *self._encode_plain(words.take(plain)),
            self._encode_each(words.take(other)),
        ]
        ids = pa.concat_arrays(
            [*self._memory["ids"].filter(matches.is_valid()).chunks, *new_ids]
        )

        if len(self._memory) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._memory = self._memory[: _REMEMBERED_WORDS * 7 // 8]
        new_words = words.take(np.append(plain, other))
        new_entries = pa.table([new_words, pa.concat_arrays(new_ids)], schema=_MEMORY)
        cacheable = pc.less_equal(
            pc.binary_length(new_entries["word"]), _LONGEST_REMEMBERED_WORD
        )
        self._memory = pa.concat_tables([self._memory, new_entries.filter(cacheable)])
        return ids.take(np.argsort(np.concatenate([hits, plain, other])))

    def _encode_plain(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode space-prefixed alphabetic words as concatenated text, halving the per-word cost."""
        for start, stop in split_by_size(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            ids = self.encode_one(
                unpack_binary(words[start:stop], np.uint8)[0].tobytes().decode()
            )
            bounds = np.flatnonzero(self._is_edge[ids])
            if len(bounds) == stop - start:
                offsets = (
                    np.append(0, bounds + 1)
                    if self._suffix
                    else np.append(bounds, len(ids))
                )
                yield pack_binary(ids, offsets)
            else:
                yield self._encode_each(words[start:stop])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        values, lengths = [np.empty(0, ID_TYPE)], []
        for start, stop in split_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch = texts[start:stop].to_pylist()
            ids = [
                e.ids
                for e in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
            lengths.extend(map(len, ids))
        return pack_binary(np.concatenate(values), lengths_to_offsets(lengths))


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split, using a three-byte sliding window.

    Splits occur before a space next to a visible character, on both sides of a line feed between
    two visible characters, and between a letter and punctuation in `_STOPS`.
    """
    # Process texts in chunks that fit in the CPU cache.
    word_starts = []
    for start, stop in split_by_size(np.diff(text_offsets), _BYTES_PER_STRETCH):
        bounds = text_offsets[start : stop + 1] - text_offsets[start]
        chunk = b"\0%b\0" % data[text_offsets[start] : text_offsets[stop]].data
        padded = np.frombuffer(chunk.translate(_KIND_OF_BYTE), np.uint8)
        before = padded[:-2].copy()
        classes = padded[1:-1]
        after = padded[2:].copy()
        before[bounds[bounds < len(classes)]] = after[bounds[bounds > 0] - 1] = _OTHER

        is_start = (classes == _LINE_FEED) & (np.minimum(before, after) >= _VISIBLE)
        is_start[1:] |= is_start[:-1].copy()
        is_start |= (classes == _SPACE) & (np.maximum(before, after) >= _VISIBLE)
        is_start |= (classes == _STOP) & (before == _LETTER)
        is_start[bounds[bounds < len(classes)]] = True
        word_starts.append(
            (np.flatnonzero(is_start) + text_offsets[start]).astype(np.int32)
        )
    return np.concatenate([*word_starts, [len(data)]], dtype=np.int32)


def _treats_words_separately(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    [first_split, *_] = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    boundary_sensitive_tokens = [
        token
        for token in config["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(
            character.isspace() or character in _STOPS for character in token["content"]
        )
    ]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and (first_split == _WORD_SPLIT or first_split | _BYTE_SPLIT == first_split)
        and not boundary_sensitive_tokens
        and not config["model"].get("dropout")
    )
