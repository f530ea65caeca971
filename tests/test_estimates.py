"""Test sketches and samples against exact results computed in plain Python."""

import math
from collections import Counter

import pytest
from tallymark.plans import records
from tallymark.streaming.counts import HeavyHitterWords
from tests.support import collect_dicts, make_df


def get_arrival_minute(row: dict):
    return row["arrived_at"].replace(second=0, microsecond=0)


def assert_heavy_hitters(result_df, lines: list[str]) -> None:
    counts = Counter(word for line in lines for word in line.split(" ") if word)
    total = counts.total()
    rows = collect_dicts(result_df)
    assert {row["word"] for row in rows} >= {
        w for w, n in counts.items() if n > 0.002 * total
    }
    for row in rows:
        assert row["total_words"] == total
        assert counts[row["word"]] >= 0.001 * total
        assert abs(row["estimated_n"] - counts[row["word"]]) <= 0.0005 * total


def test_heavy_hitter_state_stays_bounded_as_vocabulary_grows(spark, folder):
    job = HeavyHitterWords(folder)
    processed_lines = []
    for batch_id in range(3):
        lines = [f"w{batch_id}.{n} " * (1 + n % 3) for n in range(2 * job.capacity)]
        lines += ["steady " * 34, f"burst{batch_id} " * 45]
        job.process(
            make_df(spark, [(line,) for line in lines], "line_text string"), batch_id
        )
        processed_lines += lines
    assert job.table.read().count() <= job.capacity + 1
    assert_heavy_hitters(job.result(), processed_lines)
