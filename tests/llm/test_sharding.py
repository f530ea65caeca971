import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tallymark.llm import jobs
from tallymark.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan, read_table_rows

N_KEYS = 30_000


def locate_keys(spark, tree: ShardTree) -> list:
    return (
        spark.range(N_KEYS)
        .select(tree.locate(col("id")).alias("p"))
        .select("p.*")
        .collect()
    )


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_corpus_is_preserved_and_rebalances_only_to_new_shard(spark, sample_dir):
    rows = jobs.document_shards(spark, sample_dir).collect()
    texts = {
        r["doc_id"]: (r["text"] or "").encode()
        for r in read_table_rows(sample_dir, "documents")
    }
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 3, 0.5, 2, 3.5]
    shards = [
        Shard(f"g{n // 3}", f"r{n % 2}", n, weight) for n, weight in enumerate(weights)
    ]
    counts = Counter(
        placement.shard for placement in locate_keys(spark, ShardTree(shards))
    )
    assert [10 * counts[n] / N_KEYS for n in range(5)] == pytest.approx(
        weights, rel=0.08
    )


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    tree = ShardTree.regular(12)
    reweighted = ShardTree(
        [replace(s, weight=3) if s.shard == 5 else s for s in tree.shards]
    )
    destinations = set()
    for old, new in zip(
        locate_keys(spark, tree), locate_keys(spark, reweighted), strict=True
    ):
        destinations.add(
            next((b for a, b in zip(old, new, strict=True) if a != b), None)
        )
    assert destinations == {None, "region-1", "rack-2", 5}


def test_reweighting_within_rack_does_not_affect_other_shards(spark):
    tree = ShardTree.regular(8)
    weights = {2: 0.5, 3: 1.5}
    reweighted = ShardTree(
        [replace(s, weight=weights.get(s.shard, 1)) for s in tree.shards]
    )
    pairs = zip(locate_keys(spark, tree), locate_keys(spark, reweighted), strict=True)
    assert {(old.shard, new.shard) for old, new in pairs if old != new} == {(2, 3)}


def test_preserves_edge_case_rows_and_extra_columns(huge_spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        (None, "a"),
        (None, "b"),
    ] * 2
    input_df = documents(huge_spark, rows)
    tree = ShardTree.regular(3)
    assert not re.search(
        "Python|InArrow|Pandas", get_physical_plan(assign_shards(input_df, tree))
    )
    stored = write_shards(input_df, tree, str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(rows)
    assert {(row.bucket, row.draw, row["odd.name"]) for row in stored} == {
        ("clash",) * 3
    }
    assert len({(row.doc_id, row.shard) for row in stored}) == len(
        {row.doc_id for row in stored}
    )
    assert_contiguous_slots(stored)


def test_empty_input_writes_no_rows(spark, tmp_path):
    stored_df = write_shards(
        documents(spark, []), ShardTree.regular(8), str(tmp_path / "shards")
    )
    assert stored_df.collect() == []
