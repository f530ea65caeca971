"""Tests for jobs on small synthetic inputs with hand-computed expected results."""

from math import log

import pytest

from tallymark.plans.catalog import JOBS
from tests.odd_tables import make_timestamp, make_record, write_tables
from tests.support import collect_dicts


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        name: str, tables: dict, expected: list[tuple], **options
    ) -> None:
        result = JOBS[name](spark, write_tables(tmp_path, tables), **options)
        rows = sorted((tuple(row.values()) for row in collect_dicts(result)), key=repr)
        assert len(rows) == len(expected)
        assert [row for row in expected if row not in rows] == [], rows

    return assert_job_output


def logged(
    run_id, batch_seconds, start_offset, end_offset, partition=0, took=1
) -> tuple:
    stored_at = None if took is None else make_timestamp(batch_seconds + took)
    return (
        run_id,
        make_timestamp(batch_seconds),
        "t",
        partition,
        start_offset,
        end_offset,
        stored_at,
    )


def run(
    run_id,
    group="g",
    started=-100,
    stopped=None,
    restart_of=None,
    topics=None,
    reset=None,
):
    stopped_at = None if stopped is None else make_timestamp(stopped)
    return (
        run_id,
        "app",
        [],
        group,
        topics,
        reset,
        make_timestamp(started),
        stopped_at,
        restart_of,
    )


def make_broker_mark(partition, seconds, earliest_offset, latest_offset) -> tuple:
    return "t", partition, make_timestamp(seconds), earliest_offset, latest_offset


NON_MONOTONIC_RANGE_TABLES = {
    "consumed_ranges": [
        *(
            logged(1, 0, 0, 5),
            logged(1, 5, 5, 8),
            logged(1, 5, 5, 8),
            logged(1, 10, 11, 14),
        ),
        *(logged(2, 15, 12, 20), logged(2, 20, 20, 16), logged(3, 7, 0, 99)),
    ],
    "job_runs": [run(1), run(2), run(3, None)],
}


def test_range_continuity_audit(check):
    expected = [
        (1, make_timestamp(10), "t", 0, "g", "gap", 8, 3, False),
        (2, make_timestamp(15), "t", 0, "g", "overlap", 14, 2, True),
        (2, make_timestamp(20), "t", 0, "g", "inverted", 20, 4, False),
    ]
    check("range_continuity_audit", NON_MONOTONIC_RANGE_TABLES, expected)


def test_offset_coverage(check):
    check(
        "offset_coverage",
        NON_MONOTONIC_RANGE_TABLES,
        [("g", "t", 0, 0, 8, 2, 8), ("g", "t", 0, 11, 20, 2, 11)],
    )


def test_replay_count_repair(check):
    values = {
        1: b"once skipped",
        9: b"skipped even",
        12: b"twice twice even",
        20: b"twice",
    }
    tables = NON_MONOTONIC_RANGE_TABLES | {
        "topic_records": [
            make_record(offset, 0, value) for offset, value in values.items()
        ]
    }
    check(
        "replay_count_repair",
        tables,
        [("g", "skipped", 1, 2, 1), ("g", "twice", 4, 2, -2)],
    )


def test_backlog_chunks(check):
    sizes = {1: 9, 2: 6, 3: 3, 5: 25, 6: 0, 7: 1}
    tables = {
        "topic_records": [
            make_record(offset, 0, b"x" * size or None)
            for offset, size in sizes.items()
        ],
        "stored_offsets": [("t", 0, "2")],
    }
    expected = [("t", 0, 0, 2, 6, 3, 34), ("t", 0, 3, 6, 8, 2, 1)]
    check("backlog_chunks", tables, expected, chunk_bytes=10)


def test_ledger_writer_conflicts(check):
    periods = {1: (0, 10), 2: (10, 30), 3: (15, 20), 4: (35, 40)}
    tables = {
        "consumed_ranges": [
            logged(run_id, seconds, 0, 1, run_id)
            for run_id, bounds in periods.items()
            for seconds in bounds
        ],
        "job_runs": [run(1), run(2)],
    }
    expected = [
        ("t", 1, 2, make_timestamp(11), make_timestamp(11), True),
        ("t", 2, 3, make_timestamp(16), make_timestamp(21), None),
    ]
    check("ledger_writer_conflicts", tables, expected)


def test_run_start_offsets(check):
    tables = {
        "job_runs": [
            run(1, started=60, topics=["t", "t", "unknown"], reset="earliest"),
            run(2, started=60, topics=["t"]),
            run(3, started=-1, topics=["t"], reset="latest"),
        ],
        "topic_partitions": [("t", 0, None)],
        "broker_marks": [
            make_broker_mark(0, 0, 1, 10),
            make_broker_mark(0, 60, 2, None),
            make_broker_mark(0, 61, 3, 30),
        ],
    }
    expected = [
        (1, "t", 0, "earliest", 2, make_timestamp(60)),
        (2, "t", 0, "latest", 10, make_timestamp(0)),
        (3, "t", 0, "latest", None, None),
    ]
    check("run_start_offsets", tables, expected)


def test_restart_replay_cost(check):
    before_restart = [
        logged(1, 0, 0, 5),
        logged(1, 5, 5, 10, took=None),
        logged(1, 5, 0, 3, 1),
    ]
    after_restart = [logged(2, 20, 6, 12), logged(2, 25, 0, 1), logged(2, 20, 5, 6, 1)]
    after_restart.append(logged(2, 20, 0, 1, 2))
    runs = [run(1, stopped=8), run(2, started=17, restart_of=1)]
    tables = {"consumed_ranges": before_restart + after_restart, "job_runs": runs}
    check("restart_replay_cost", tables, [(2, 1, 2, 4, 2, 9_000_000)])


def test_topic_throughput(check):
    records = [
        make_record(0, 0),
        make_record(0, 4, None, partition=1),
        make_record(1, 60),
    ]
    records.append(make_record(0, 1, topic="u"))
    expected = [
        ("topic_minute", "t", make_timestamp(0), 2, 3, 2, 2),
        ("topic_minute", "t", make_timestamp(60), 1, 2, 1, 1),
        ("topic_minute", "u", make_timestamp(0), 1, 2, 1, 1),
        ("topic", "t", None, 3, 5, 2, 2),
        ("topic", "u", None, 1, 2, 1, 1),
        ("minute", None, make_timestamp(0), 3, 5, 3, 3),
        ("minute", None, make_timestamp(60), 1, 2, 1, 1),
        ("all", None, None, 4, 7, 3, 3),
    ]
    check("topic_throughput", {"topic_records": records}, expected)


def test_broker_load(check):
    tables = {
        "topic_records": [
            make_record(0),
            make_record(1),
            make_record(0, partition=1),
            make_record(0, partition=7),
        ],
        "topic_partitions": [
            ("t", 0, "a"),
            ("t", 1, "a"),
            ("t", 2, "a"),
            ("t", 3, "b"),
        ],
    }
    expected = [("a", 3, 2, 3, 6, 4), ("b", 1, 0, 0, 0, 0), (None, 1, 1, 1, 2, 2)]
    check("broker_load", tables, expected)


def test_compaction_savings(check):
    pairs = [
        (b"a", b"old"),
        (b"a", b"newer"),
        (b"b", b"gone"),
        (b"b", None),
        (None, b"keyless"),
    ]
    records = [make_record(n, 0, value, key) for n, (key, value) in enumerate(pairs)]
    tables = {"topic_records": records, "topic_catalog": [("t", "delete", None)]}
    check("compaction_savings", tables, [("t", 4, 4 + 6 + 5 + 1, 1, 6, "delete")])


def test_topic_keywords(check):
    values = {
        "t": b"all two two two one",
        "u": b"all  two",
        "v": b"all",
        "wordless": b" ",
    }
    records = [make_record(0, 0, value, topic=topic) for topic, value in values.items()]
    expected = [
        ("t", 1, "two", 3, 2, pytest.approx(3 * log(1.5))),
        ("t", 2, "one", 1, 1, pytest.approx(log(3))),
        ("u", 1, "two", 1, 2, pytest.approx(log(1.5))),
    ]
    check("topic_keywords", {"topic_records": records}, expected)


def test_trending_words(check):
    records = [
        make_record(0, 59, b"a b"),
        make_record(1, 60, b"a a b c"),
        make_record(2, 180, b"a"),
    ]
    expected = [
        (make_timestamp(60), 1, "c", 1, 0, 11 / 10),
        (make_timestamp(60), 2, "a", 2, 1, 12 / 11),
        (make_timestamp(180), 1, "a", 1, 0, 11 / 10),
    ]
    check("trending_words", {"topic_records": records}, expected)


def test_key_value_fold(check):
    records = [
        make_record(0, 0, b"c", partition=1),
        make_record(2, 1, b" b"),
        make_record(1, 4, b"a"),
    ]
    records += [make_record(3, 5, None), make_record(4, 0, b"keyless", None)]
    expected = [
        (make_timestamp(0), "t", "k", "a bc", 3),
        (make_timestamp(5), "t", "k", "", 1),
    ]
    check("key_value_fold", {"topic_records": records}, expected)


def test_key_sessions(check):
    records = [
        make_record(0, 0, b"ab"),
        make_record(0, 30, None, partition=1),
        make_record(2, 60.5),
    ]
    records.append(make_record(1, 45, key=None))
    expected = [
        ("t", "k", make_timestamp(0), make_timestamp(30), 2, 2),
        ("t", "k", make_timestamp(60.5), make_timestamp(60.5), 1, 1),
    ]
    check("key_sessions", {"topic_records": records}, expected)


def test_word_count_map(check):
    records = [
        make_record(0, 0, b"b  B b "),
        make_record(1, 4, b""),
        make_record(2, 5, b" "),
        make_record(3, 5, None),
    ]
    entries = [{"word": "", "n": 2}, {"word": "B", "n": 1}, {"word": "b", "n": 2}]
    check(
        "word_count_map", {"topic_records": records}, [(make_timestamp(0), 3, entries)]
    )


def test_batch_duration_model(check):
    ranges = [
        logged(1, 0, 0, 4),
        logged(1, 0, 0, 6, 1, took=2),
        logged(1, 5, 4, 34, took=4),
    ]
    ranges += [logged(1, 10, 34, 99, took=None), logged(2, 0, 0, 5)]
    tables = {"consumed_ranges": ranges, "job_runs": [run(1), run(2, "h")]}
    expected_fit = map(pytest.approx, (0.1, 1, 40))
    check(
        "batch_duration_model",
        tables,
        [("g", 2, *expected_fit), ("h", 1, None, None, None)],
    )


PARTIALLY_CONSUMED_TABLES = {
    "topic_records": [
        make_record(3, -10),
        make_record(5, -5),
        make_record(6, 0),
        make_record(9, 5, b"a b"),
    ],
    "stored_offsets": [("t", 0, "6"), ("t", 1, "8")],
    "broker_marks": [
        make_broker_mark(0, 0, 1, 9),
        make_broker_mark(0, 60, 8, 10),
        make_broker_mark(0, 120, None, 10),
    ],
}
