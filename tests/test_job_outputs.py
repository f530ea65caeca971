"""Test job side effects (console output and stored data) and rerun behaviour."""

from pathlib import Path

import pytest
from tallymark.plans import records, text
from tallymark.schemas import SOCKET_LINES_SCHEMA, TOPIC_RECORDS_SCHEMA
from tallymark.sinks.database import DatabaseLedger, create_embedded_database
from tallymark.sources.tables import read_table
from tallymark.streaming.counts import EventTimeWordCount, LineWordCount
from tallymark.streaming.keyed import LatestValues, InactivityAlerts
from tallymark.streaming.matching import ResendDeduplicator
from tallymark.streaming.records import RecordDecoder, RecordPrinter, TopicArchive
from tests.odd_tables import make_timestamp, make_record, write_tables
from tests.support import collect_dicts, feed, make_df, collect_sorted_tuples


def test_line_word_count_prints_top_ten_words_per_batch(folder, capsys):
    long_line = " ".join(f"w{n:02}" for n in range(15))
    lines = [
        (1, 0, make_timestamp(0.5), f"{long_line} w14"),
        (2, 0, make_timestamp(1), "a b a"),
    ]
    feed(LineWordCount(folder), lines, schema=SOCKET_LINES_SCHEMA)
    assert capsys.readouterr().out.splitlines() == [
        "--- batch 2025-03-11 00:00:00 UTC ---",
        "('w14', 2)",
        *(f"('w{n:02}', 1)" for n in range(9)),
        "--- batch 2025-03-11 00:00:01 UTC ---",
        "('a', 2)",
        "('b', 1)",
    ]


def test_printer_traces_every_record_but_prints_ten(folder, capsys):
    job = RecordPrinter(folder)
    feed(job, [make_record(offset, 0, b"two\nlines", None) for offset in range(12)])
    assert capsys.readouterr().out.splitlines()[1:] == [r"(None, 'two\nlines')"] * 10
    assert sorted(collect_sorted_tuples(job.trace.read())) == [
        ("t", 0, offset) for offset in range(12)
    ]


def test_chained_resends_are_deduplicated_across_batches(spark, folder):
    duplicates = [
        make_record(n, seconds, created=0)
        for n, seconds in enumerate([0, 60, 120, 180.000001])
    ]
    job = ResendDeduplicator(folder)
    feed(job, duplicates[:2], duplicates[2:])
    assert collect_sorted_tuples(job.records()) == collect_sorted_tuples(
        make_df(spark, [duplicates[0], duplicates[3]], TOPIC_RECORDS_SCHEMA)
    )


def test_replayed_stale_records_do_not_undo_updates_or_deletes(folder):
    stale_records = [
        make_record(0, 0, b"old", b"deleted"),
        make_record(1, 0, b"old", b"updated"),
    ]
    job = LatestValues(folder)
    feed(
        job,
        stale_records,
        [make_record(2, 1, None, b"deleted"), make_record(3, 1, b"new", b"updated")],
        stale_records,
    )
    assert collect_sorted_tuples(job.result().select("key_text", "value_text")) == [
        ("updated", "new")
    ]


def test_inactivity_alert_fires_once_before_partition_resumes(folder):
    job = InactivityAlerts(folder)
    feed(
        job,
        [make_record(0, 0), make_record(0, 60, partition=1)],
        [make_record(1, 61, partition=1)],
        [make_record(1, 90)],
    )
    assert job.alerts.read().count() == 1
    alerts_df = job.alerts.read().select(
        "micro_batch", "partition_id", "resumed_at", "silence_us"
    )
    assert collect_sorted_tuples(alerts_df) == [(1, 0, None, 61_000_000)]
    assert [row["resumed_at"] for row in collect_dicts(job.result())] == [
        make_timestamp(90)
    ]


def test_late_record_triggers_alert_for_following_inactivity_gap(folder):
    job = InactivityAlerts(folder)
    late_record = make_record(1, 200)
    feed(
        job,
        [make_record(0, 0), make_record(2, 500)],
        [make_record(3, 510)],
        [late_record],
        [],
        [make_record(4, 600)],
    )
    gap_starts = [row["silent_from"] for row in collect_dicts(job.alerts.read())]
    assert sorted(gap_starts) == [
        make_timestamp(0),
        make_timestamp(200),
        make_timestamp(510),
    ]


def test_late_record_filling_inactivity_gap_retracts_alert(folder):
    job = InactivityAlerts(folder)
    feed(
        job,
        [make_record(0, 0), make_record(3, 300)],
        [make_record(4, 310)],
        [make_record(1, 50)],
    )
    changes = [
        (row["silent_from"], row["retracted"])
        for row in collect_dicts(job.alerts.read())
    ]
    assert sorted(changes) == [
        (make_timestamp(0), False),
        (make_timestamp(0), True),
        (make_timestamp(50), False),
    ]
    assert collect_sorted_tuples(job.standing()) == collect_sorted_tuples(job.result())


def test_live_batch_spanning_two_micro_batches_is_printed_once_in_full(folder, capsys):
    timed_texts = [(0, "a a b"), (0.5, "b b b a"), (1, "c"), (0.9, "late")]
    micro_batches = [
        [(n, 0, make_timestamp(seconds), text)]
        for n, (seconds, text) in enumerate(timed_texts)
    ]
    feed(LineWordCount(folder), *micro_batches, schema=SOCKET_LINES_SCHEMA)
    LineWordCount(folder).settle(quiet=True)
    assert capsys.readouterr().out.splitlines() == [
        "--- batch 2025-03-11 00:00:00 UTC ---",
        "('b', 4)",
        "('a', 3)",
        "--- batch 2025-03-11 00:00:01 UTC ---",
        "('c', 1)",
    ]
