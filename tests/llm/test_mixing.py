import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tallymark.llm import jobs
from tallymark.llm.mixing import mix_sources
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import (
    collect_dicts,
    get_physical_plan,
    has_same_rows,
    settings,
    read_table_rows,
    collect_sorted_tuples,
)


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets, budget = {}, Fraction(3, 2) * source_sizes.total()
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_standard_mix(usage: list[dict], rows: list[tuple], tolerance: int) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    targets = compute_redistributed_targets(source_sizes)
    usage_by_id = {row["doc_id"]: row for row in usage}
    assert len(usage) == len(rows)
    for doc_id, text, source in rows:
        row = usage_by_id[doc_id]
        assert (row["size"], row["source_size"]) == (
            count_words(text),
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(float(targets[source]))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= tolerance
        for source, target in targets.items()
    )


def test_sample_corpus_meets_targets_regardless_of_partitioning(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_table_rows(sample_dir, "documents")
    ]
    usage_df = jobs.source_mix(spark, sample_dir)
    block_words = sum(count_words(text) for _, text, _ in rows) * 1.5 // 16_384
    assert_standard_mix(collect_dicts(usage_df), rows, 2 * block_words)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(usage_df))
    with settings(spark, {"spark.sql.shuffle.partitions": "21"}):
        assert collect_sorted_tuples(
            jobs.source_mix(spark, sample_dir)
        ) == collect_sorted_tuples(usage_df)


def test_handles_skewed_tiny_empty_and_null_sources(huge_spark):
    rng = random.Random(5)
    sources = ["hot"] * 9 + ["Zed", "é", "", None]
    rows = [(n, "w " * rng.randint(0, 90), rng.choice(sources)) for n in range(150)]
    rows += [(200 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(300, "tiny", "tiny"), (301, None, "mute"), (302, "w " * 60_000, "hot")]
    mix = jobs.build_standard_mix(
        documents(huge_spark, [*rows, *rows[:7], (None, "no id", "hot")])
    )
    usage = collect_dicts(mix.usage())
    assert_standard_mix(usage, rows, 2 * mix.block_words)
    assert [row["taken"] for row in usage if row["source"] == "tiny"] == [2]


def test_shard_quotas_match_sainte_lague_allocation(spark):
    weights = {"a": 5, "b": 3, "c": 1, "d": 1}
    rows = [(n, "w " * 25, "abcde"[n % 5]) for n in range(100)]
    mix = mix_sources(
        documents(spark, rows),
        weights,
        0.2,
        block_words=10,
        min_blocks=1,
        blocks_per_shard=8,
    )
    allocated, quotas = Counter(), Counter()
    for block_index in range(50):
        next_source = max(
            weights,
            key=lambda source: Fraction(weights[source], 2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        quotas[block_index // 8, next_source] += 1
    assert has_same_rows(mix.quotas(), [(*key, n) for key, n in quotas.items()])

    word_usage, block_sizes = Counter(), Counter()
    for chunk in mix.pieces.collect():
        word_usage.update(
            (chunk.doc_id, chunk.first_word + n) for n in range(chunk.n_words)
        )
        block_sizes[chunk.shard, chunk.slot] += chunk.n_words
    assert list(block_sizes.values()) == [10] * 50 and set(word_usage.values()) == {1}


def test_different_seeds_select_different_documents(spark):
    input_df = documents(spark, [(n, "w " * 10) for n in range(60)])
    first, second = (
        collect_sorted_tuples(mix_sources(input_df, [1], 0.5, seed=s).whole_copies())
        for s in (0, 1)
    )
    assert first != second and len(first) == len(second) == 30


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_empty_or_blank_input(spark, rows):
    usage_df = jobs.build_standard_mix(documents(spark, rows)).usage()
    assert collect_sorted_tuples(usage_df) == [
        (doc_id, 0, 0, 0.0, 0, "web") for doc_id, _ in rows
    ]
