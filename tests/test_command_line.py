"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from tallymark.cli import main
from tallymark.plans.line_stream import STREAM_TERM_COUNTS_SQL
from tallymark.sinks.database import DatabaseLedger, create_embedded_database
from tallymark.sources.tables import read_table
from tallymark.streaming.counts import FileLineCount, TermLineCount
from tallymark.streaming.records import RecordLabeller
from tests.odd_tables import make_timestamp, make_record, write_rows
from tests.support import collect_sorted_tuples


@pytest.fixture
def tallymark(spark, capsys):
    def run_cli(*args, **options) -> list[str]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*map(str, args), *flags], spark)
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_count_lines_reads_file_or_directory(tallymark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "mixed.txt").write_bytes(b"a1\nb2\r\nc3\rd4\n\nab\nA\nlast")
    (tmp_path / "deep" / "more.txt").write_bytes(b"bb\n")
    assert tallymark("count-lines", tmp_path / "mixed.txt") == [
        "Lines with a: 3, Lines with b: 2"
    ]
    assert tallymark("count-lines", tmp_path) == ["Lines with a: 3, Lines with b: 3"]


def test_count_words_reads_plain_text(spark, tallymark, tmp_path):
    (tmp_path / "text.txt").write_bytes(b"a b a \r\n\n b")
    tallymark("count-words", tmp_path / "text.txt", save=tmp_path / "counts")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [
        ("", 2),
        ("a", 2),
        ("b", 2),
    ]


def test_concat_joins_arbitrary_arguments(tallymark):
    assert tallymark("concat", "--help", "", "--", " é") == [
        "concat arguments = --help-- é"
    ]
    assert tallymark("concat") == ["concat arguments = "]


def test_socket_words_counts_replayed_lines(tallymark, tmp_path):
    write_rows(
        tmp_path / "lines.parquet", "socket_lines", [(1, 0, make_timestamp(), "b a b")]
    )
    output_lines = tallymark(
        "socket-words", replay=tmp_path / "lines.parquet", preview_rows=1
    )
    assert output_lines == ["--- batch 2025-03-11 00:00:00 UTC ---", "('b', 2)"]


def test_print_records_starts_at_the_latest_offsets(tallymark, tmp_path):
    path = tmp_path / "records.parquet"
    write_rows(
        path,
        "topic_records",
        [make_record(0, -1, b"before"), make_record(1, 0, b"after")],
    )
    output_lines = tallymark(
        "print-records", replay=path, topics="t", subscribed_at="2025-03-11"
    )
    assert output_lines[1:] == ["('k', 'after')"]


def test_replay_stops_at_end_time_and_ledger_can_be_saved(spark, tallymark, tmp_path):
    path = tmp_path / "records.parquet"
    ledger_path = tmp_path / "ledger"
    write_rows(path, "topic_records", [make_record(6, -1), make_record(7, 0)])
    tallymark(
        "consume",
        replay=path,
        ends_at="2025-03-11",
        ledger=ledger_path,
        checkpoint=tmp_path,
    )
    tallymark("show-ledger", ledger=ledger_path, save=tmp_path / "copy")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "copy"))) == [
        ("t", 0, 7)
    ]


def test_show_prints_stored_stream_output(tallymark, tmp_path, folder):
    write_rows(
        tmp_path / "records.parquet", "topic_records", [make_record(0, 0, b"echo echo")]
    )
    tallymark("total-words", replay=tmp_path / "records.parquet", output=folder.path)
    output_lines = tallymark("show", "total-words", output=folder.path)
    assert any("|echo|  2|" in line for line in output_lines)


def test_watch_folder_counts_each_file_once_across_restarts(
    tallymark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in (("one.txt", "a\nab\n"), ("two.txt", "b\nc")):
        (input_dir / name).write_text(content)
        tallymark("watch-folder", input_dir, "--no-follow", output=folder.path)
    totals_df = (
        FileLineCount(folder)
        .result()
        .groupBy()
        .sum("n_files", "n_lines", "num_as", "num_bs")
    )
    assert collect_sorted_tuples(totals_df) == [(2, 4, 2, 2)]


def test_imported_files_can_be_indexed_and_searched(spark, tallymark, tmp_path):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "poem.txt").write_text("rose is\n\na rose rose\n")
    tallymark("import-files", tmp_path / "texts", data=tmp_path / "data")
    output_lines = tallymark(
        "run", "word_index", data=tmp_path / "data", output=tmp_path / "index"
    )
    assert any("rose" in line for line in output_lines)
    tallymark("find-words", "rose", index=tmp_path / "index", save=tmp_path / "found")
    matches_df = spark.read.parquet(str(tmp_path / "found")).drop("file_id")
    assert collect_sorted_tuples(matches_df) == [("rose", 3, [1, 3])]
