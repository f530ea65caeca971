import random
from itertools import combinations

import numpy as np
import pytest

from tallymark.llm import jobs, tiles
from tallymark.llm.jaccard import JaccardJoin
from tallymark.llm.minhash import (
    BayesianPruner,
    MinHasher,
    compute_posterior,
    hash_shingles,
)
from tallymark.llm.tiles import compare_tiles
from tests.llm.corpora import (
    brute_force_components,
    documents,
    apply_random_edits,
    prose,
)
from tests.support import has_same_rows, read_table_rows


def brute_force_dedup(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").lower().encode().split()
        return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if min(len(x), len(y)) >= threshold * max(len(x), len(y), 1) - 1e-9
        and len(x & y) / len(x | y) >= threshold
    ]
    components = brute_force_components(list(texts), edges)
    return [
        (doc_id, min_id, degree, doc_id == min_id)
        for doc_id, (min_id, degree) in components.items()
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert has_same_rows(
        jobs.near_duplicate_classes(spark, sample_dir), brute_force_dedup(texts)
    )


def test_deduplicates_clusters_chains_and_edge_cases_across_tiles(huge_spark):
    rng = random.Random(1)
    base_text = prose(rng, 120)
    passage = prose(rng, 70)
    long_text = prose(rng, 40_000)
    chain = []
    for _ in range(12):
        chain.append(
            apply_random_edits(rng, chain[-1], 3) if chain else prose(rng, 200)
        )
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(150)),
        *(f"{passage} {prose(rng, rng.randint(2, 30))}" for _ in range(40)),
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2] + prose(rng, 20_000),
        # Pairs with Jaccard similarity 4/5 (exactly at the threshold) and 3/4 (below it).
        *("a b c d e f g h i", "a b c d e f g h", "k l m n o p q r", "k l m n o p q"),
        *(None, None, "", "", " \n", "Two words", "two\tWORDS", "two"),
    ]
    ids = rng.sample(range(-(2**62), 2**62, 7), len(texts))
    rows = list(zip(ids, texts, strict=True))
    input_df = documents(huge_spark, [*rows, *rows[:5], (None, base_text)])
    join = JaccardJoin(block_signatures=40, block_shingles=30_000)
    assert has_same_rows(join.classes(input_df), brute_force_dedup(dict(rows)))


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    rng, comparison_counts = random.Random(2), []
    base_text = prose(rng, 300)
    rows = [(n, apply_random_edits(rng, base_text, 2)) for n in range(3_000)]

    def compare_tiles_spy(blocks, compare):
        comparison_counts.append(
            blocks.agg({"n_partner_blocks": "sum"}).first()[0] or 0
        )
        return compare_tiles(blocks, compare)

    monkeypatch.setattr(tiles, "compare_tiles", compare_tiles_spy)
    result_df = JaccardJoin(block_signatures=100).classes(documents(spark, rows))
    assert has_same_rows(result_df, [(n, 0, 2_999, n == 0) for n, _ in rows])
    assert sum(comparison_counts) < 8 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []


def test_posterior_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    match_probability = similarity + (1 - similarity) / 256
    for n_matches in (10, 22, 26, 32):
        density = match_probability**n_matches * (1 - match_probability) ** (
            32 - n_matches
        )
        expected = density[similarity >= 0.8].sum() / density.sum()
        assert compute_posterior(n_matches, 32, 0.8) == pytest.approx(
            expected, rel=1e-2
        )


@pytest.mark.parametrize(
    ("n_shared", "least", "most"), [(80, 1.0, 1.0), (50, 0.0, 0.01)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_shared, least, most
):
    rng = np.random.default_rng(0)
    hasher = MinHasher(0)
    n_unshared = (100 - n_shared) // 2
    unions = rng.integers(0, 2**64, (2_000, 100), np.uint64)
    signatures = np.stack(
        [
            hasher.sign(shingles)
            for u in unions
            for shingles in (u[n_unshared:], u[:-n_unshared])
        ]
    )
    left = np.arange(0, len(signatures), 2)
    candidates, _ = BayesianPruner(0.8, 1e-5).survivors(signatures, left, left + 1)
    assert least <= len(candidates) / len(left) <= most


def test_shingles_depend_on_word_order():
    assert not set(hash_shingles("a b c d e", 5)) & set(hash_shingles("b a c d e", 5))
    assert len(hash_shingles("a a a a a a a a", 5)) == 1
