"""Tests for the live sources that run without a broker or an open port."""

import json

from pyspark.sql.functions import col

from tallymark.schemas import (
    SOCKET_LINES_SCHEMA,
    TEXT_FILES_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
    require_schema,
)
from tallymark.sources.tables import stream_parquet
from tallymark.sources.text import to_socket_lines, read_files, socket_lines
from tallymark.sources.topics import KafkaSource, RecordReplay, from_kafka
from tallymark.streaming.counts import LineWordCount
from tallymark.streaming.records import RecordDecoder
from tests.broker_stand_in import KAFKA_SCHEMA
from tests.odd_tables import make_timestamp, make_record, write_rows
from tests.support import collect_dicts, make_df, collect_sorted_tuples


def test_kafka_subscription_options():
    source = KafkaSource(
        "broker.invalid:9092", ["a", "b", "a"], "readers", {"minPartitions": "64"}
    )
    assert source.reader_options("latest") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "kafka.group.id": "readers",
        "minPartitions": "64",
    }


def test_kafka_starts_at_ledger_offsets_for_subscribed_topics(spark):
    source = KafkaSource("broker.invalid:9092", ["a"])
    offsets = [("a", 0, 2**40), ("a", 1, -1), ("other", 0, 5)]
    ledger = make_df(
        spark, offsets, "topic string, partition_id long, ledger_offset long"
    )
    options = source.reader_options(source.resume_points(ledger))
    assert json.loads(options["startingOffsets"]) == {"a": {"0": 2**40, "1": -2}}


def test_kafka_starts_at_earliest_offsets_when_ledger_is_empty(spark):
    source = KafkaSource("broker.invalid:9092", ["a"])
    ledger = make_df(spark, [], "topic string, partition_id long, ledger_offset long")
    assert (
        source.reader_options(source.resume_points(ledger))["startingOffsets"]
        == "earliest"
    )


def test_kafka_offset_ranges_are_read_from_connector_checkpoint(folder):
    (folder / "sources/0/0").write_text('\0v1\n{"a":{"0":3}}')
    metadata = json.dumps(
        {"batchTimestampMs": int(make_timestamp(7).timestamp() * 1_000)}
    )
    (folder / "offsets/4").write_text(f'v1\n{metadata}\n{{"a":{{"0":9,"1":2}}}}')
    ranges = collect_dicts(
        KafkaSource("broker.invalid:9092", ["a"]).reported_ranges(folder, 4)
    )
    expected = [("a", 0, 3, 9, make_timestamp(5)), ("a", 1, 2, 2, make_timestamp(5))]
    assert [tuple(row.values()) for row in ranges] == expected


def test_kafka_messages_are_converted_to_topic_records(spark):
    messages = [
        (None, b"\xff", "t", 3, ts_type, make_timestamp(), ts_type)
        for ts_type in (0, 1)
    ]
    records = require_schema(
        from_kafka(make_df(spark, messages, KAFKA_SCHEMA)), TOPIC_RECORDS_SCHEMA
    )
    create_time_row, log_append_time_row = collect_dicts(
        records.orderBy("record_offset")
    )
    assert (
        create_time_row["created_at"]
        == make_timestamp()
        != create_time_row["arrived_at"]
    )
    assert tuple(log_append_time_row.values()) == (
        "t",
        3,
        1,
        None,
        b"\xff",
        None,
        make_timestamp(),
    )


def test_socket_stream_has_the_declared_schema(spark):
    assert require_schema(
        socket_lines(spark, "host.invalid", 9999), SOCKET_LINES_SCHEMA
    ).isStreaming


def test_received_lines_are_counted_in_their_arrival_batch(spark, folder, tmp_path):
    (tmp_path / "sent").mkdir()
    (tmp_path / "sent" / "lines.txt").write_text("a b a\na c \n")
    lines = to_socket_lines(spark.readStream.text(str(tmp_path / "sent")))
    counts = LineWordCount(folder).run(lines)
    assert collect_sorted_tuples(counts.drop("batch_start")) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]


def test_replay_reads_only_subscribed_topics_from_path_with_special_characters(
    spark, folder, tmp_path
):
    path = tmp_path / "all records (é).parquet"
    write_rows(
        path,
        "topic_records",
        [make_record(0, topic=topic) for topic in ("a", "A", "b")],
    )
    decoded = RecordDecoder(folder).run(
        RecordReplay(str(path), ["a", "b"]).stream(spark)
    )
    assert collect_sorted_tuples(decoded.select("topic")) == [("a",), ("b",)]


def test_replay_can_be_limited_to_one_file_per_micro_batch(spark, folder, tmp_path):
    for offset in range(3):
        write_rows(
            tmp_path / "feed" / f"{offset}.parquet",
            "topic_records",
            [make_record(offset)],
        )
    batch_sizes = []
    job = RecordDecoder(
        folder, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    job.run(
        stream_parquet(
            spark, str(tmp_path / "feed"), TOPIC_RECORDS_SCHEMA, files_per_batch=1
        )
    )
    assert batch_sizes == [1, 1, 1]


def test_read_files_returns_paths_and_full_contents(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "é.txt").write_bytes(b"one\r\ntwo\xff")
    files = require_schema(read_files(spark, str(tmp_path)), TEXT_FILES_SCHEMA)
    result = files.select(col("file_path").endswith("/deep/é.txt"), "file_text")
    assert collect_sorted_tuples(result) == [
        (True, "one\r\ntwo\N{REPLACEMENT CHARACTER}")
    ]
