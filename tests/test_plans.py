"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from tallymark.plans.catalog import JOBS
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(huge_spark, sample_dir):
    return lambda name: get_physical_plan(JOBS[name](huge_spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("line_scan", 0),
        ("word_pairs", 0),
        ("match_context", 0),
        ("concat_arguments", 0),
        ("word_count_all_sources", 1),
        ("approx_arrival_delay", 1),
        ("batch_top_words", 2),
        ("folder_text_stats", 2),
    ],
)
def test_job_has_expected_shuffle_count(plan_of, name, n_shuffles):
    assert plan_of(name).count("Exchange") == n_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "term_line_counts",
        "adjacent_word_counts",
        "range_record_counts",
        "delivery_audit",
        "ledger_writer_conflicts",
        "run_start_offsets",
        "offset_coverage",
        "backlog_chunks",
        "topic_throughput",
    ],
)
def test_job_avoids_broadcast_cross_join_and_single_partition(plan_of, name):
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan_of(name))


@pytest.mark.parametrize(
    "name", ["batch_top_words", "topic_keywords", "trending_words", "hot_keys"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["offset_gaps", "partition_skew"])
def test_offset_jobs_prune_key_and_value_columns(plan_of, name):
    assert not re.search("record_key|record_value", plan_of(name))


@pytest.mark.parametrize(
    ("name", "condition"),
    [("match_context", "StringContains(file_text")],
)
def test_filter_is_pushed_down_to_scan(plan_of, name, condition):
    assert condition in "".join(re.findall(r"PushedFilters: \[.*", plan_of(name)))
