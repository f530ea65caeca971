"""Document quality scoring with a conditional random field that labels each line good or bad."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from tallymark.llm.batches import (
    lengths_to_offsets,
    apply_arrow_udf,
    pack_binary,
    rebatch_by_bytes,
    unpack_binary,
)
from tallymark.llm.crf import ChainCrf, ChainLayout
from tallymark.llm.line_features import FEATURE_NAMES, LineFeatureExtractor
from tallymark.llm.tables import identified_texts, sanitize_text

_SCORE_SCHEMA = "score double, line_scores array<float>"
_TEXT_BYTES_PER_BATCH = 2**21
_TRAINING_CHAIN_LINES = 32


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text by the length-weighted mean probability that its lines are good."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        max_lines: int = 200_000,
        l2: float = 1.0,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on a seeded sample of at most `max_documents` documents and `max_lines` lines.

        `labels` contains `doc_id` and `quality` (1 for good, 0 for bad); other values are ignored.
        Rows are deduplicated by id, keeping the minimum label and the lexicographically smallest
        text. Each line inherits its document's label. Sampled documents are concatenated and split
        into fixed-length chains so that the model also sees transitions between good and bad lines.
        If there are no labeled documents, every line scores 0.5.
        """
        texts = identified_texts(documents)
        doc_hash = xxhash64(lit(seed), "doc_id")
        sampled_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy(col("doc_id").cast("long").alias("doc_id"))
            .agg(F.min("quality").cast("long").alias("quality"))
            .join(texts.select("doc_id"), "doc_id", "semi")
            .orderBy(doc_hash, "doc_id")
            .limit(max_documents)
        )
        cumulative_lines = F.sum("n_lines").over(Window.orderBy(doc_hash, "doc_id"))
        training_table = (
            texts.join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "quality")
            .agg(F.min("text").alias("text"))
            .mapInArrow(
                _extract_features,
                "doc_id long, quality long, n_lines long, features binary",
            )
            .filter(col("n_lines") <= max_lines)
            .withColumn("lines_so_far", cumulative_lines)
            .filter(col("lines_so_far") <= max_lines)
            .toArrow()
        )
        features, _ = unpack_binary(
            training_table["features"].combine_chunks(), np.float32
        )
        line_labels = np.repeat(
            training_table["quality"].to_numpy(), training_table["n_lines"].to_numpy()
        )
        chains = ChainLayout(
            np.bincount(np.arange(len(line_labels)) // _TRAINING_CHAIN_LINES)
        )
        features = features.reshape(-1, len(FEATURE_NAMES)).astype(np.float64)
        return cls(ChainCrf.fit(features, line_labels, chains, l2))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, `predicted`, `line_scores` and `n_bad_lines` columns without a shuffle.

        `line_scores` holds each line's probability of being good; lines below 0.5 count as bad.
        `predicted` is 1 when `score` is at least 0.5. Scores depend only on `text`, so identical
        texts score the same. Null, empty or newline-only text scores 0. Existing columns with
        these names are overwritten.
        """
        prediction = self._verdict()
        return documents.withColumns(
            {
                "score": prediction["score"],
                "predicted": (prediction["score"] >= 0.5).cast("int"),
                "line_scores": prediction["line_scores"],
                "n_bad_lines": size(
                    F.filter(prediction["line_scores"], lambda prob: prob < 0.5)
                ),
            }
        )

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows predicted to be good, preserving the input schema."""
        return documents.filter(self._verdict()["score"] >= 0.5)

    def _verdict(self) -> Column:
        return apply_arrow_udf(
            partial(_score_texts, self.crf), sanitize_text(), _SCORE_SCHEMA
        )


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractor = LineFeatureExtractor()
    for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        features, _, n_lines = extractor.describe(batch["text"].to_pylist())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "quality": batch["quality"],
                "n_lines": n_lines,
                "features": pack_binary(
                    features.ravel(), lengths_to_offsets(n_lines) * len(FEATURE_NAMES)
                ),
            }
        )


def _score_texts(crf: ChainCrf, texts: pa.Array) -> pa.Array:
    extractor = LineFeatureExtractor()
    predictions = []
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_BATCH
    ):
        features, lengths, n_lines = extractor.describe(batch["text"].to_pylist())
        chains = ChainLayout(n_lines)
        line_probs = crf.marginals(features, chains)
        doc_lengths = np.add.reduceat(lengths, chains.starts)
        score = np.add.reduceat(line_probs * lengths, chains.starts) / np.maximum(
            doc_lengths, 1
        )
        line_scores = pa.ListArray.from_arrays(
            lengths_to_offsets(n_lines), line_probs.astype(np.float32)
        )
        predictions.append(
            pa.StructArray.from_arrays([score, line_scores], ["score", "line_scores"])
        )
    return pa.concat_arrays(predictions)
