"""Test the generic operators against brute-force implementations on skewed inputs."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright, spark_partition_id, when

from tallymark.folders import materialize
from tallymark.operators import graph
from tallymark.operators.joins import lookup_join, estimate_table_bytes
from tallymark.operators.ordered import (
    as_of_join,
    preceding_max,
    partition_for_scan,
    partition_by_slices,
    preceding_last,
    preceding_sum,
)
from tallymark.operators.ranking import compute_exact_percentiles, get_top_n_per_group
from tallymark.operators.skew import hot_key_condition, rebalance_input
from tallymark.sources.tables import read_table
from tests.odd_tables import make_timestamp
from tests.support import (
    LARGE_INPUT_SETTINGS,
    make_df,
    get_physical_plan,
    has_same_rows,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def rng():
    return random.Random(11)


def random_skewed_key(rng) -> str:
    return rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(9)}"])


def whole_keys(rows):
    return partition_for_scan(rows, ["key"], ["at"])


def hot_keys_split(rows):
    with settings(rows.sparkSession, LARGE_INPUT_SETTINGS):
        return partition_for_scan(rows.union(rows), ["key"], ["at"])


def given_slices(rows):
    return partition_by_slices(rows, ["key"], ["at"], shiftright("at", 3))


@pytest.mark.parametrize("lay_out", [whole_keys, hot_keys_split, given_slices])
def test_scan_matches_sequential_scan_per_key(spark, rng, lay_out):
    positions = rng.sample(range(-300, 300), 400)
    rows = [
        (random_skewed_key(rng), position, rng.choice([None, rng.randint(-9, 9)]))
        for position in positions
    ]
    value_col = col("value")
    partitioned = lay_out(make_df(spark, rows, "key string, at long, value long"))
    scanned_df = partitioned.scan(
        total=preceding_sum(value_col),
        highest=preceding_max(value_col),
        last=preceding_last(value_col),
    ).rows
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        preceding = values_by_key[key]
        expected.append(
            (
                key,
                position,
                sum(preceding),
                max(preceding, default=None),
                [None, *preceding][-1],
            )
        )
        if value is not None:
            preceding.append(value)
    assert has_same_rows(
        scanned_df.select("key", "at", "total", "highest", "last"), expected
    )


def test_hot_key_is_detected_and_split_across_partitions(spark):
    key_col = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    df = spark.range(90_000).select(key_col.alias("key"), "id")
    assert collect_sorted_tuples(
        df.filter(hot_key_condition(df, ["key"])).select("key").distinct()
    ) == [(-1,)]
    assert hot_key_condition(df.filter("key >= 0"), ["key"]) is None

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scanned_df = (
            partition_for_scan(df, ["key"], ["id"])
            .scan(last=preceding_last(col("id")))
            .rows
        )
        partition_counts_df = scanned_df.groupBy(spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] < 20_000


def test_rebalance_only_repartitions_input_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    many_partitions_df = spark.range(100, numPartitions=4 * parallelism)
    assert rebalance_input(many_partitions_df) is many_partitions_df
    assert (
        rebalance_input(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event_with_hot_keys(spark, rng, forward):
    probes = [
        (random_skewed_key(rng), make_timestamp(rng.randrange(200)), n)
        for n in range(300)
    ]
    event_times = sorted(
        {(random_skewed_key(rng), rng.randrange(200)) for _ in range(40)}
    )
    events = [(key, make_timestamp(second), second) for key, second in event_times]

    def find_nearest_event(key, ts):
        candidates = [second for event_key, second in event_times if event_key == key]
        if forward:
            return min(
                (second for second in candidates if make_timestamp(second) >= ts),
                default=None,
            )
        return max(
            (second for second in candidates if make_timestamp(second) <= ts),
            default=None,
        )

    with settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = as_of_join(
            make_df(spark, probes, "key string, asked_at timestamp, n long"),
            make_df(spark, events, "key string, happened_at timestamp, second long"),
            ["key"],
            "asked_at",
            "happened_at",
            forward=forward,
        )
    assert has_same_rows(
        joined_df.select("n", "second"),
        [(n, find_nearest_event(key, ts)) for key, ts, n in probes],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, rng, how):
    rows = [(random_skewed_key(rng), rng.randrange(50)) for _ in range(300)]
    df = make_df(spark, [*rows, (None, 1)], "key string, n long")
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("cold1", 3), (None, 4)], "key string, m long"
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        salted_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_table_size_estimate_counts_bytes_of_long_strings(spark):
    assert (
        estimate_table_bytes(make_df(spark, [("é" * 50_000,), (None,)], "text string"))
        > 100_000
    )


def test_top_n_beyond_the_map_side_limit(spark):
    df = spark.range(6_000).select((col("id") % 5 == 0).alias("key"), "id")
    ranked_df = get_top_n_per_group(df, ["key"], [desc("id")], 1_500)
    expected = [
        (key, row_id, rank)
        for key in (True, False)
        for rank, row_id in enumerate(
            [n for n in range(5_999, -1, -1) if (n % 5 == 0) == key], 1
        )
        if rank <= 1_500
    ]
    assert has_same_rows(ranked_df, expected)


def test_percentiles_are_exact_across_bins_and_ties(spark, rng):
    values_by_key = defaultdict(list)
    for _ in range(900):
        values_by_key[random_skewed_key(rng)].append(
            rng.choice([0, 7, rng.randint(-(2**22), 2**23), 2**60])
        )
    value_counts = [
        (key, *item)
        for key in values_by_key
        for item in Counter(values_by_key[key]).items()
    ]
    percentiles = {"low": 1, "middle": 50, "high": 74, "top": 100}
    result_df = compute_exact_percentiles(
        make_df(spark, value_counts, "key string, value long, n long"),
        ["key"],
        "value",
        percentiles,
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    assert has_same_rows(result_df, expected)


def test_find_roots_handles_long_chain_star_and_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    star = [(n, 69) for n in range(100, 200)]
    cycles = [(300, 300), (301, 302), (302, 303), (303, 301), (304, 301)]
    roots_df = graph.find_roots(
        make_df(spark, [*chain, *star, *cycles], "node long, parent long")
    )
    assert has_same_rows(
        roots_df, [(n, 69, 69 - n) for n, _ in chain] + [(n, 69, 1) for n, _ in star]
    )


def test_connected_components_handles_random_paths_and_hub(spark, rng):
    nodes = rng.sample(range(1_000), 260)
    components = [nodes[:150], nodes[150:152], nodes[152:]]
    edges = [
        pair for path in components[:2] for pair in zip(path, path[1:], strict=False)
    ]
    edges += [(node, max(components[2])) for node in components[2]] * 2
    result_df = graph.connected_components(
        make_df(spark, edges, "node long, neighbour long")
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert has_same_rows(result_df, expected)


def test_page_rank_is_unchanged_when_a_hub_is_split(spark, rng):
    edges = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(40)) for _ in range(150)
    ]
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(2):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    ranked_df = graph.page_rank(
        make_df(spark, edges, "node long, neighbour long"),
        2,
        0.85,
        neighbours_per_row=3,
    )
    assert {row.node: row.score for row in ranked_df.collect()} == pytest.approx(scores)
