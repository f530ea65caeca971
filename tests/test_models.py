"""Tests for the ML models against held-out records and brute-force baselines."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymark.folders import materialize
from tallymark.models.clusters import cluster_topics
from tallymark.models.feed_kinds import FeedKindModel
from tallymark.models.templates import find_templates
from tallymark.models.volume import forecast_volume
from tallymark.operators.joins import BROADCAST_LIMIT_KEY
from tallymark.plans import models
from tallymark.schemas import TOPIC_RECORDS_SCHEMA
from tallymark.sources.tables import read_table
from tests.odd_tables import make_timestamp, make_record, write_tables
from tests.support import (
    collect_dicts,
    make_df,
    collect_plan_metrics,
    record_words,
    has_same_rows,
    settings,
    read_table_rows,
    collect_sorted_tuples,
)

# The broadcast limit fits a small model's frequent words, but not its full vocabulary.
SMALL_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_KEY: "10000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def fit_reference_naive_bayes(examples: list[tuple[str, list[str]]]):
    class_counts = Counter()
    word_counts = defaultdict(Counter)
    for kind, words in examples:
        class_counts[kind] += 1
        word_counts[kind].update(words)
    vocabulary = {word for counts in word_counts.values() for word in counts}
    totals = {
        kind: counts.total() + len(vocabulary) for kind, counts in word_counts.items()
    }

    def score(kind: str, words: list[str]) -> float:
        known_words = (word for word in words if word in vocabulary)
        log_likelihood = sum(
            math.log((word_counts[kind][word] + 1) / totals[kind])
            for word in known_words
        )
        return math.log(class_counts[kind]) + log_likelihood

    return lambda words: {kind: score(kind, words) for kind in class_counts}


def test_saved_model_classifies_new_records_and_untrained_model_predicts_null(
    spark, folder
):
    examples = [("web", b"get page"), ("web", b"get image"), ("disk", b"sector fault")]
    train_df = make_df(spark, examples, "feed_kind string, record_value binary")
    FeedKindModel(folder / "trained").fit(train_df)
    FeedKindModel(folder / "untrained").fit(train_df.limit(0))

    test_df = make_df(
        spark,
        [(1, b"fault"), (2, b"unseen"), (3, b"  ")],
        "id int, record_value binary",
    )
    trained = FeedKindModel(folder / "trained")
    untrained = FeedKindModel(folder / "untrained")
    assert collect_sorted_tuples(trained.predict(test_df, "id")) == [
        (1, "disk"),
        (2, "web"),
    ]
    assert collect_sorted_tuples(untrained.predict(test_df, "id")) == [
        (1, None),
        (2, None),
    ]


def test_classifier_supports_hundreds_of_classes(spark, folder):
    examples = [(f"kind {n}", f"shared w{n}".encode()) for n in range(501)]
    train_df = make_df(spark, examples, "feed_kind string, record_value binary")
    test_df = train_df.withColumnRenamed("feed_kind", "truth")
    predictions = FeedKindModel(folder).fit(train_df).predict(test_df, "truth")
    assert has_same_rows(predictions, [(kind, kind) for kind, _ in examples])


def test_high_prior_class_can_be_predicted_without_matching_words(spark, folder):
    examples = [("common", b"a")] * 9 + [("rare", b"x" + b" filler" * 50)]
    train_df = make_df(spark, examples, "feed_kind string, record_value binary")
    model = FeedKindModel(folder).fit(train_df)
    test_df = make_df(spark, [(1, b"x")], "id int, record_value binary")
    assert collect_sorted_tuples(model.predict(test_df, "id")) == [(1, "common")]


def make_common_word_examples(count: int) -> list[tuple[str, bytes]]:
    """Return labelled examples with 30 shared words, one class-specific word and a unique ID."""
    common_words = " ".join(f"w{n}" for n in range(30))
    return [
        (f"kind{n % 4}", f"{common_words} sign{n % 4} id{n}".encode())
        for n in range(count)
    ]


def test_model_too_large_to_broadcast_does_not_shuffle_common_words(spark, folder):
    rows = [(n, *example) for n, example in enumerate(make_common_word_examples(800))]
    records = make_df(spark, rows, "id int, feed_kind string, record_value binary")
    model = FeedKindModel(folder).fit(records.filter("id < 400"))
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        predictions = model.predict(records.filter("id >= 400"), "id")
        assert has_same_rows(predictions, [row[:2] for row in rows[400:]])
        assert (
            sum(collect_plan_metrics(predictions, "Exchange", "shuffleRecordsWritten"))
            < 5 * 400
        )


def test_multiclass_predictions_match_reference_with_common_and_rare_words(
    spark, folder
):
    rng = random.Random(4)

    def sample_words() -> list[str]:
        return [f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 8))]

    def make_records_df(rows: list[tuple], key_ddl: str):
        values = [(key, " ".join(words).encode()) for key, words in rows]
        return make_df(spark, values, f"{key_ddl}, record_value binary")

    train_examples = [(f"kind{rng.randrange(40)}", sample_words()) for _ in range(600)]
    test_examples = [sample_words() for _ in range(300)]
    model = FeedKindModel(folder).fit(
        make_records_df(train_examples, "feed_kind string")
    )
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        predictions = collect_sorted_tuples(
            model.predict(
                make_records_df(list(enumerate(test_examples)), "id int"), "id"
            )
        )
    assert len(predictions) == len(test_examples)
    reference_model = fit_reference_naive_bayes(train_examples)
    for record_id, kind in predictions:
        scores = reference_model(test_examples[record_id])
        assert scores[kind] == pytest.approx(max(scores.values()), abs=1e-4)


def test_suggestions_shuffle_records_rather_than_words(spark, tmp_path):
    rows = [
        make_record(n, -1 if n < 400 else 1, value=value, topic=kind)
        for n, (kind, value) in enumerate(make_common_word_examples(800))
    ]
    catalog = [(f"kind{n}", "delete", f"kind{n}") for n in range(4)]
    data_dir = write_tables(tmp_path, {"topic_records": rows, "topic_catalog": catalog})
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        result = models.topic_kind_suggestions(spark, data_dir)
        assert has_same_rows(
            result, [(kind, kind, kind, 100, 0) for kind, _, _ in catalog]
        )
        assert (
            sum(collect_plan_metrics(result, "Exchange", "shuffleRecordsWritten"))
            < 5 * 400
        )


def test_forecast_adapts_to_level_shift(spark):
    rng = random.Random(0)
    counts = {
        (f"t{topic}", minute): (
            rng.randint(5, 15) if minute < 0 else 30 + rng.randint(-1, 1)
        )
        for topic in range(12)
        for minute in range(-10, 10)
    }
    rows = [
        make_record(0, 60 * m, topic=topic)
        for (topic, m), n in counts.items()
        for _ in range(n)
    ]
    result = collect_dicts(
        forecast_volume(make_df(spark, rows, TOPIC_RECORDS_SCHEMA), make_timestamp())
    )
    naive_error = sum(
        abs(n - counts[topic, m - 1]) for (topic, m), n in counts.items() if m >= 0
    )
    assert len(result) == 120
    assert (
        sum(abs(row["predicted"] - row["n_records"]) for row in result)
        <= 1.1 * naive_error
    )


def cluster_cost(vectors: np.ndarray, labels: np.ndarray) -> float:
    clusters = (vectors[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_clusters_are_non_empty_and_cost_is_near_lower_bound(spark, sample_dir):
    counts = defaultdict(Counter)
    for row in read_table_rows(sample_dir, "topic_records"):
        counts[row["topic"]].update(record_words(row))
    topics_per_word = Counter(
        word for word_counts in counts.values() for word in word_counts
    )
    shared_words = [word for word, n_topics in topics_per_word.items() if n_topics > 1]

    result = collect_sorted_tuples(models.topic_clusters(spark, sample_dir))
    matrix = np.array(
        [[counts[topic][word] for word in shared_words] for topic, _, _ in result],
        float,
    )
    labels = np.array([cluster_no for _, _, cluster_no in result])
    assert len(result) == len(counts)
    assert [n_words for _, n_words, _ in result] == matrix.sum(axis=1).tolist()
    assert set(labels) == set(range(6))

    # The variance outside the top five principal components is a lower bound on the cost for k=6.
    vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    singular_values = np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False)
    assert cluster_cost(vectors, labels) <= 1.5 * (singular_values[5:] ** 2).sum()

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_tuples(models.topic_clusters(spark, sample_dir)) == result


def brute_force_min_cost(vectors: np.ndarray, k: int) -> float:
    """Return the minimum cost over all assignments of the vectors to `k` clusters."""
    assignments = [[0]]
    for _ in vectors[1:]:
        assignments = [
            [*prefix, n]
            for prefix in assignments
            for n in range(min(max(prefix) + 2, k))
        ]
    return min(
        cluster_cost(vectors, np.array(labels))
        for labels in assignments
        if max(labels) == k - 1
    )


def run_clustering(spark, values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        make_record(0, value=value.encode(), topic=f"t{n:03}")
        for n, value in enumerate(values)
    ]
    labels = [
        row[-1]
        for row in collect_sorted_tuples(
            cluster_topics(make_df(spark, rows, TOPIC_RECORDS_SCHEMA), 6)
        )
    ]
    words = sorted({word for value in values for word in value.split()})
    matrix = np.array(
        [[value.split().count(word) for word in words] for value in values]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), np.array(labels)


def test_word_features_do_not_collide(spark):
    values = ["w306", "w311", "c", "d", "e"] * 2 + ["f", "f " * 9 + "e"]
    assert cluster_cost(*run_clustering(spark, values)) == pytest.approx(
        0.006, abs=0.001
    )


def test_clustering_is_optimal_for_few_topics(huge_spark):
    rng = random.Random(1)
    values = [" ".join(rng.choices("abcde", k=8)) for _ in range(9)]
    vectors, labels = run_clustering(huge_spark, values)
    assert cluster_cost(vectors, labels) == pytest.approx(
        brute_force_min_cost(vectors, 6)
    )


def test_finds_small_distant_clusters_alongside_large_dense_cluster(spark):
    dense_cluster = ["a " * (200 + n) + "b" for n in range(150)]
    assert cluster_cost(*run_clustering(spark, dense_cluster + [*"vwxyz"] * 2)) < 0.001


def test_centroid_join_outputs_one_row_per_topic_and_word(spark, monkeypatch):
    join_row_counts = []

    def materialize_spy(df):
        join_row_counts.extend(collect_plan_metrics(df, "Join", "numOutputRows"))
        return materialize(df)

    monkeypatch.setattr("tallymark.models.clusters.materialize", materialize_spy)
    rng = random.Random(2)
    values = [
        "".join(f"w{word} " * rng.randint(1, 9) for word in range(20))
        for _ in range(60)
    ]
    assert set(run_clustering(spark, values)[1]) == set(range(6))
    assert max(join_row_counts) == 60 * 20


def test_finds_clusters_when_seeds_span_multiple_blocks(spark):
    values = {
        f"{g}-{n}": f"w{g} " * (20 + n) + f"v{g}" for g in range(8) for n in range(9)
    }
    rows = [
        make_record(0, value=value.encode(), topic=topic)
        for topic, value in values.items()
    ]
    result = collect_sorted_tuples(
        cluster_topics(make_df(spark, rows, TOPIC_RECORDS_SCHEMA), 8)
    )
    groups = {(topic[0], cluster_no) for topic, _, cluster_no in result}
    assert sorted(cluster_no for _, cluster_no in groups) == list(range(8))


def test_equal_word_proportions_share_cluster_with_fewer_topics_than_clusters(spark):
    values = {
        "p": b"a a b",
        "q": b"a a b " * 7,
        "r": b"a b own",
        "s": b"b",
        "alone": b"other",
    }
    rows = [make_record(0, value=value, topic=topic) for topic, value in values.items()]
    result = cluster_topics(make_df(spark, rows, TOPIC_RECORDS_SCHEMA), 6)
    clusters = {row.topic: row.cluster_no for row in result.collect()}
    assert sorted(clusters) == ["p", "q", "r", "s"]
    assert clusters["p"] == clusters["q"]
    assert set(clusters.values()) == {0, 1, 2}


def test_recovers_templates_from_generated_messages(spark):
    rng = random.Random(3)

    def make_name() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=6))

    # These log lines are synthetic.
    generators = {
        "user <*> logged in from <n>.<n>": lambda: (
            f"user {make_name()} logged in from 10.{rng.random():.0f}"
        ),
        "disk full on <*>": lambda: (
            f"disk  full on {' '.join(make_name() for _ in range(rng.randint(1, 4)))}"
        ),
        "copy of <*> failed with <*> today": lambda: (
            f"copy of {' '.join(make_name() for _ in range(rng.randint(1, 4)))} "
            f"failed with {make_name()} today"
        ),
        "<*> took <n>ms": lambda: f"{make_name()} took {rng.randrange(999)}ms",
        "heartbeat": lambda: "heartbeat",
        "<*>": lambda: f"{make_name()} {make_name()}",
    }
    values = [
        generate().encode() for generate in generators.values() for _ in range(40)
    ] + [None, b"", b"  "]
    rows = [
        make_record(n, value=value, topic=f"t{n % 2}") for n, value in enumerate(values)
    ]
    result = collect_dicts(find_templates(make_df(spark, rows, TOPIC_RECORDS_SCHEMA)))
    actual = {row["template"]: (row["n_records"], row["n_topics"]) for row in result}
    assert actual == dict.fromkeys(generators, (40, 2))
    assert all(row["example"].encode() in values for row in result)
