"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

Each shard is a single-row, Zstandard-compressed Parquet file, so it uses Spark's commit protocol
and file system support. The file serves as both training data and an index: it supports token
lookup by position, token counts and occurrence queries without decoding the whole matrix.

The matrix stores each token's frequency rank in the shard's `alphabet`. This minimizes the number
of bit planes and leaves the high-order planes sparse, so they compress well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, shiftright, spark_partition_id

from tallymark.llm.batches import pack_binary, rebatch_by_bytes
from tallymark.llm.positions import repartition_by_key_range, with_preceding_sum
from tallymark.llm.tables import identified_texts
from tallymark.llm.tokenizer import ID_TYPE, BroadcastTokenizer
from tallymark.llm.wavelet import BitPlane, WaveletMatrix
from tallymark.operators.joins import lookup_join

SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
    "alphabet array<long>, planes array<binary>"
)
MANIFEST_SCHEMA = "shard long, shard_start long, shard_end long"
SHARD_TEXT_BYTES = 2**23
# A shard id is the partition id followed by this many bits for its index within the partition.
_SHARD_BITS = 24
_OCCURRENCES_PER_BATCH = 2**16


@dataclass(frozen=True)
class TokenStore:
    """A `shards` directory and a `manifest` of each shard's global token position range."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int = 0,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenStore:
        """Tokenize texts, append `end_id` to each and write a new store in `doc_id` order.

        Each shard is filled with whole documents until it reaches `shard_text_bytes` of text. Null
        text is treated as empty and stored as just `end_id`. All rows are stored, with null ids
        first and duplicate ids ordered by text. Other columns are ignored. Empty input produces an
        empty store.
        """
        store = cls(documents.sparkSession, path.rstrip("/"))
        tokenizer = BroadcastTokenizer(store.spark, tokenizer_path)
        shards = (
            documents.select(col("doc_id").cast("long"), "text")
            .transform(repartition_by_key_range, "doc_id")
            .sortWithinPartitions("doc_id", "text")
            .transform(identified_texts)
            .withColumn("task", spark_partition_id())
            .mapInArrow(
                partial(_build_shards, tokenizer, end_id, shard_text_bytes),
                SHARD_SCHEMA,
            )
        )
        writer = shards.write.option("maxRecordsPerFile", 1)
        writer.parquet(f"{store.path}/shards", compression="zstd")

        shard_sizes = store._shards().select(
            "shard", "n_tokens", shiftright("shard", _SHARD_BITS).alias("bucket")
        )
        offsets = with_preceding_sum(
            shard_sizes, [], ["shard"], col("n_tokens"), "shard_start"
        )
        manifest = offsets.selectExpr(
            "shard", "shard_start", "shard_start + n_tokens AS shard_end"
        )
        manifest.write.parquet(f"{store.path}/manifest")
        return store

    def documents(self) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian 32-bit integers)."""
        return self._ask(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return `position`, `doc_id` and `token_id`, ignoring out-of-range positions."""
        unique_positions = sorted(set(positions))
        contains_position = exists(
            lit(unique_positions).cast("array<long>"),
            lambda position: (col("shard_start") <= position)
            & (position < col("shard_end")),
        )
        # Collects at most one shard per position. Parquet statistics then prune the other files.
        shard_ids = [
            row.shard for row in self._manifest().filter(contains_position).collect()
        ]
        query = partial(_read_tokens_at, np.array(unique_positions, np.int64))
        return self._ask(query, "position long, doc_id long, token_id long", shard_ids)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id` and its count `n`, omitting tokens that do not occur."""
        shard_counts = self._ask(
            partial(_counts, sorted(set(token_ids))), "token_id long, n long"
        )
        return (
            shard_counts.groupBy("token_id").agg(F.sum("n").alias("n")).filter("n > 0")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each `position` of a token, with its `doc_id` and `offset` within the document."""
        return self._ask(
            partial(_find_occurrences, token_id),
            "position long, doc_id long, offset long",
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def _ask(
        self,
        question: Callable[[_ShardReader], Iterator[dict]],
        schema: str,
        shard_ids: list[int] | None = None,
    ) -> DataFrame:
        shards = (
            self._shards()
            if shard_ids is None
            else self._shards().filter(col("shard").isin(shard_ids))
        )
        shards_with_offsets = lookup_join(shards, self._manifest(), ["shard"], "inner")
        return shards_with_offsets.mapInArrow(partial(_query_shards, question), schema)


class _ShardReader:
    """Deserializes a single shard row for querying."""

    def __init__(self, row: pa.RecordBatch):
        n_tokens = row["n_tokens"][0].as_py()
        planes = [
            BitPlane.from_bytes(n_tokens, plane.as_py()) for plane in row["planes"][0]
        ]
        self.tokens = WaveletMatrix(planes)
        self.alphabet = row["alphabet"][0].values.to_numpy()
        self.start = row["shard_start"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.doc_starts = row["doc_starts"][0].values.to_numpy()

    def code_of(self, token_id: int) -> int:
        """Return a token's code in the matrix, or -1 (which matches nothing) if it is absent."""
        return int(np.flatnonzero(self.alphabet == token_id).max(initial=-1))

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, side="right") - 1


def _build_shards(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    text_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_index, rows in enumerate(rebatch_by_bytes(batches, "text", text_bytes)):
        ids, offsets = tokenizer.encoder().encode(rows["text"])
        alphabet, id_to_code = _rank_tokens_by_frequency(ids, end_id)
        matrix = WaveletMatrix.of(
            np.insert(id_to_code[ids], offsets[1:], id_to_code[end_id])
        )
        doc_starts = offsets[:-1] + np.arange(len(rows))
        yield pa.record_batch(
            {
                "shard": [(rows["task"][0].as_py() << _SHARD_BITS) + shard_index],
                "n_tokens": [matrix.length],
                "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                "doc_starts": pa.ListArray.from_arrays([0, len(rows)], doc_starts),
                "alphabet": pa.ListArray.from_arrays([0, len(alphabet)], alphabet),
                "planes": [[plane.to_bytes() for plane in matrix.planes]],
            }
        )


def _rank_tokens_by_frequency(
    ids: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct token ids by descending frequency, and an id-to-rank lookup."""
    counts = np.bincount(ids, minlength=end_id + 1)
    counts[end_id] += 1
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    return alphabet, id_to_code


def _query_shards(
    question: Callable[[_ShardReader], Iterator[dict]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from map(
                pa.record_batch, question(_ShardReader(batch.slice(row_index, 1)))
            )


def _read_documents(shard: _ShardReader) -> Iterator[dict]:
    offsets = np.append(shard.doc_starts, shard.tokens.length)
    yield {
        "doc_id": shard.doc_ids,
        "start": shard.start + shard.doc_starts,
        "n_tokens": np.diff(offsets),
        "ids": pack_binary(
            shard.alphabet.astype(ID_TYPE)[shard.tokens.values()], offsets
        ),
    }


def _read_tokens_at(positions: np.ndarray, shard: _ShardReader) -> Iterator[dict]:
    in_range = positions[
        (shard.start <= positions) & (positions < shard.start + shard.tokens.length)
    ]
    yield {
        "position": in_range,
        "doc_id": shard.doc_ids.take(shard.documents_at(in_range - shard.start)),
        "token_id": shard.alphabet[shard.tokens.access(in_range - shard.start)],
    }


def _counts(token_ids: list[int], shard: _ShardReader) -> Iterator[dict]:
    counts = [shard.tokens.count(shard.code_of(token_id)) for token_id in token_ids]
    yield {"token_id": np.array(token_ids, np.int64), "n": np.array(counts, np.int64)}


def _find_occurrences(token_id: int, shard: _ShardReader) -> Iterator[dict]:
    code = shard.code_of(token_id)
    ranks = np.arange(shard.tokens.count(code))
    for start in range(0, len(ranks), _OCCURRENCES_PER_BATCH):
        positions = shard.tokens.select(
            code, ranks[start : start + _OCCURRENCES_PER_BATCH]
        )
        doc_indices = shard.documents_at(positions)
        yield {
            "position": shard.start + positions,
            "doc_id": shard.doc_ids.take(doc_indices),
            "offset": positions - shard.doc_starts[doc_indices],
        }
