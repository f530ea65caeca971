import random
import zlib
from itertools import product

import numpy as np
import pytest

from tallymark.llm import jobs
from tallymark.llm.crf import ChainCrf, ChainLayout
from tallymark.llm.quality import QualityClassifier
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, prose
from tests.support import collect_dicts, make_df, read_table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 6])
    features = rng.normal(size=(11, 3))
    crf = ChainCrf.from_vector(rng.normal(size=14))
    expected = []
    for sequence in np.split(features, np.cumsum(lengths)[:-1]):
        context_scores = np.pad(sequence, ((1, 1), (0, 0))) @ crf.weights
        emissions = (
            crf.bias
            + context_scores[1:-1, 0]
            + context_scores[:-2, 1]
            + context_scores[2:, 2]
        )
        labellings = np.array(list(product([0, 1], repeat=len(sequence))))
        transition_scores = crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(labellings @ emissions + transition_scores)
        expected.extend(weights @ labellings / weights.sum())
    assert crf.marginals(features, ChainLayout(lengths)) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    data = (
        rng.normal(size=(12, 2)),
        rng.integers(0, 2, 12),
        ChainLayout(np.array([5, 1, 6])),
    )
    params = rng.normal(size=11)

    def loss(vector):
        return ChainCrf.from_vector(vector).loss(*data)

    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(11) * 1e-6
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-5)


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result = collect_dicts(jobs.quality_scores(spark, sample_dir))
    assert len(result) == len(read_table_rows(sample_dir, "documents"))
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    for label in (0, 1):
        predictions = [
            r["predicted"]
            for r in result
            if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    rng = random.Random(2)
    generators = [junk if n % 4 == 0 else prose for n in range(200)]
    texts = [
        "\n".join(generator(rng, rng.randint(5, 60)) for _ in range(5))
        for generator in generators
    ]
    labels = [(n, int(generator is prose)) for n, generator in enumerate(generators)]
    labels += [*labels[:9], (1, None), (None, 0), (999, 0), (200, 1)]
    train_df = documents(spark, [*enumerate(texts), (200, None)])
    return QualityClassifier.fit(
        train_df, make_df(spark, labels, LABELS_SCHEMA), 150, max_lines=700
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, classifier):
    rng = random.Random(3)
    lines = [
        prose(rng, 50),
        prose(rng, 50),
        "SHOUT!! " * 20,
        prose(rng, 50),
        prose(rng, 9),
    ]
    [row] = classifier.score(documents(spark, [(1, "\n".join(lines))])).collect()
    assert [score >= 0.5 for score in row.line_scores] == [
        True,
        True,
        False,
        True,
        True,
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )
    assert (row.n_bad_lines, row.predicted) == (1, 1)


def test_scores_edge_case_and_long_texts_without_truncation(spark, classifier):
    rng = random.Random(4)
    corrupted_text = "\n".join([prose(rng, 40), *(junk(rng, 40) for _ in range(3_000))])
    input_df = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, corrupted_text] * 2]
    )
    scores = {
        (row.text, round(row.score, 9)) for row in classifier.score(input_df).collect()
    }
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1
    assert {(None, 0), ("", 0), ("\n\n", 0)} <= scores and dict(scores)[
        corrupted_text
    ] < 0.1
    assert classifier.keep_good(input_df).schema == input_df.schema


def test_untrained_classifier_returns_neutral_score(spark):
    untrained = QualityClassifier.fit(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained.score(documents(spark, [])).collect() == []
    [row] = untrained.score(documents(spark, [(1, "Any text.\nAt all.")])).collect()
    assert (row.score, row.predicted) == (0.5, 1)
