"""Tests for the sink tables and offset ledgers that jobs write to."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from tallymark import folders
from tallymark.operators.words import add_counts
from tallymark.schemas import STORED_OFFSETS_SCHEMA
from tallymark.sinks import database
from tallymark.sinks.batch_tables import BatchLog, MergeTable, find_stale_parts
from tallymark.sinks.files import write_and_reload
from tallymark.sinks.ledger import ParquetLedger
from tallymark.sinks.recounts import RecountTable
from tests.odd_tables import make_timestamp
from tests.support import make_df, has_same_rows, settings, collect_sorted_tuples

COUNTS_SCHEMA = "word string, n bigint"
OFFSETS_SCHEMA = "topic string, partition_id bigint, ledger_offset bigint"


def test_batch_log_overwrites_retried_batch(spark, folder):
    log = BatchLog(folder, COUNTS_SCHEMA)
    assert log.read().isEmpty()
    for batch_id, word in [(0, "first"), (1, "lost"), (1, "redone")]:
        log.write(make_df(spark, [(word, 1)], COUNTS_SCHEMA), batch_id)
    assert collect_sorted_tuples(log.read()) == [("first", 1), ("redone", 1)]


def test_merge_table_adds_each_batch_once_across_compactions_and_retries(spark, folder):
    table = MergeTable(folder, COUNTS_SCHEMA, add_counts)
    table.MERGE_SPANS = (4, 2, 1)
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 6, 7, 8]:
        table.add(make_df(spark, [("all", 10**batch_id)], COUNTS_SCHEMA), batch_id)
    assert collect_sorted_tuples(table.read()) == [("all", 111_011_111)]
    assert collect_sorted_tuples(table.read(before=3)) == [("all", 111)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_merge_table_ignores_uncommitted_part(spark, folder):
    table = MergeTable(folder, COUNTS_SCHEMA, add_counts)
    for batch_id in (0, 1):
        table.add(make_df(spark, [("a", 1)], COUNTS_SCHEMA), batch_id)
    Path(folder.path, folder.names()[-1], "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_merge_table_deletes_only_parts_written_by_same_instance(spark, folder):
    counts_df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    MergeTable(folder, COUNTS_SCHEMA, add_counts).add(counts_df, 0)
    table = MergeTable(folder, COUNTS_SCHEMA, add_counts)
    table.MERGE_SPANS, table.READER_GRACE_SECONDS = (3, 1), 0
    for batch_id in (1, 2, 3):
        table.add(counts_df, batch_id)
    batch_ranges = [tuple(map(int, name.split("-"))) for name in folder.names()]
    assert batch_ranges == [(0, 0), (0, 2), (3, 3)]
    assert collect_sorted_tuples(table.read()) == [("a", 4)]


def test_parts_from_previous_process_are_stale_once_not_needed_for_retry(spark, folder):
    def add_batch_and_list_stale(batch_id: int) -> list[int]:
        table = MergeTable(folder / "table", COUNTS_SCHEMA, add_counts)
        table.add(make_df(spark, [("a", 1)], COUNTS_SCHEMA), batch_id)
        return [int(path[-12:]) for path in find_stale_parts(folder)]

    assert [add_batch_and_list_stale(batch_id) for batch_id in range(9)] == [[]] * 8 + [
        list(range(7))
    ]


def test_recount_overwrites_batches_even_with_empty_results(spark, folder):
    table = RecountTable(folder)

    def recount(run_ids, counts):
        batch_schema = "run_id bigint, batch_at timestamp"
        table.replace(
            make_df(
                spark, [(run_id, make_timestamp()) for run_id in run_ids], batch_schema
            ),
            make_df(
                spark,
                [(run_id, make_timestamp(), word, 1) for run_id, word in counts],
                f"{batch_schema}, {COUNTS_SCHEMA}",
            ),
        )

    recount([1, 2, 3], [(1, "kept"), (2, "stale"), (3, "stale")])
    recount([2, 3], [(2, "new")])
    assert collect_sorted_tuples(table.read().select("run_id", "word")) == [
        (1, "kept"),
        (2, "new"),
    ]


def test_write_and_reload_fails_if_path_exists(spark, folder):
    write_and_reload(spark.range(1), folder)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_and_reload(spark.range(2), folder)


def test_materialize_writes_to_shared_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {folders.CHECKPOINT_DIR_KEY: str(tmp_path)}.get
    )
    materialized_df = folders.materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_cluster_requires_shared_folder_and_external_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_KEY):
        folders.get_shared_folder(spark)
    with pytest.raises(RuntimeError, match=database.URL_SETTING):
        database.create_embedded_database(spark)


@pytest.fixture(params=["parquet", "database"])
def ledger(request, spark, folder):
    if request.param == "parquet":
        return ParquetLedger(folder / "ledger")
    return database.DatabaseLedger(spark, database.create_embedded_database(spark))


def test_ledger_upsert_is_last_write_wins(spark, ledger):
    assert ledger.is_new()
    ledger.upsert(make_df(spark, [("t", 0, 5), ("t", 1, 7)], OFFSETS_SCHEMA))
    snapshot_df = ledger.read()
    changes = [("t", 0, 4), ("t ", 1, 1), ("T", 1, 2), ("it's", 2**40, 2**62)]
    for _ in range(2):
        ledger.upsert(make_df(spark, changes, OFFSETS_SCHEMA))
    assert has_same_rows(ledger.read(), [("t", 1, 7), *changes])
    assert collect_sorted_tuples(snapshot_df) == [("t", 0, 5), ("t", 1, 7)]
    assert not ledger.is_new()


def test_ledger_distinguishes_topics_that_differ_only_in_trailing_spaces(spark, ledger):
    offsets = [(topic, 0, 5) for topic in ("t", "t ", "t  ", "", " ")]
    ledger.upsert(make_df(spark, offsets, OFFSETS_SCHEMA))
    assert has_same_rows(ledger.read(), offsets)


def test_ledger_advance_ignores_lower_offsets(spark, ledger):
    ledger.upsert(make_df(spark, [("t", 0, 9), ("t", 1, 7)], OFFSETS_SCHEMA))
    ledger.advance(
        make_df(spark, [("t", 0, 4), ("t", 1, 8), ("t", 2, 3)], OFFSETS_SCHEMA)
    )
    assert collect_sorted_tuples(ledger.read()) == [
        ("t", 0, 9),
        ("t", 1, 8),
        ("t", 2, 3),
    ]


def test_ledger_load_quarantines_unparsable_rows_unchanged(spark, ledger, folder):
    invalid_rows = [("t", 0, " 9"), ("t", 0, " 9"), ("t", 1, None)]
    stored_df = make_df(
        spark, [("t", 0, "+05"), ("t", 0, "3"), *invalid_rows], STORED_OFFSETS_SCHEMA
    )
    for _ in range(2):
        ledger.load(stored_df, folder / "quarantine")
    assert collect_sorted_tuples(ledger.read()) == [("t", 0, 5)]
    assert has_same_rows(spark.read.parquet((folder / "quarantine").path), invalid_rows)


def create_test_database(spark, *statements: str) -> database.DatabaseConfig:
    db_config = database.create_embedded_database(spark)
    connection = spark._jvm.java.sql.DriverManager.getConnection(db_config.url)
    for sql in statements:
        connection.createStatement().executeUpdate(sql)
    connection.close()
    return db_config


def test_database_ledger_supports_existing_table_with_numbers_stored_as_text(spark):
    db_config = create_test_database(
        spark,
        "CREATE TABLE old_offsets (name VARCHAR(99), part VARCHAR(9), pos VARCHAR(30))",
        "INSERT INTO old_offsets VALUES ('t', '0', '007'), ('t', '1', 'n/a'), ('t', '2', '')",
    )
    ledger = database.DatabaseLedger(spark, db_config, "old_offsets")
    assert collect_sorted_tuples(ledger.read()) == [("t", 0, 7)]
    ledger.upsert(make_df(spark, [("t", 1, 2**40), ("t", 3, 1)], OFFSETS_SCHEMA))
    assert collect_sorted_tuples(ledger.read()) == [
        ("t", 0, 7),
        ("t", 1, 2**40),
        ("t", 3, 1),
    ]
    assert collect_sorted_tuples(ledger.unparsable()) == [("t", 2, "")]


def test_database_upsert_is_atomic(spark):
    db_config = create_test_database(
        spark,
        "CREATE TABLE picky (name VARCHAR(99), part BIGINT CHECK (part < 5), pos BIGINT)",
        "INSERT INTO picky VALUES ('t', 0, 1)",
    )
    ledger = database.DatabaseLedger(spark, db_config, "picky")
    with pytest.raises(Py4JJavaError, match="check constraint"):
        ledger.upsert(make_df(spark, [("t", 0, 2), ("t", 9, 2)], OFFSETS_SCHEMA))
    assert collect_sorted_tuples(ledger.read()) == [("t", 0, 1)]


def test_database_upserts_run_no_ddl_and_leave_staging_table_empty(spark, monkeypatch):
    db_config = database.create_embedded_database(spark)
    ledger = database.DatabaseLedger(spark, db_config)
    transactions = []
    execute = database._execute
    ledger.upsert(make_df(spark, [("t", 0, 1)], OFFSETS_SCHEMA))

    def execute_spy(connection, *statements):
        transactions.append([sql.split()[0] for sql in statements])
        execute(connection, *statements)

    monkeypatch.setattr(database, "_execute", execute_spy)
    ledger.upsert(
        make_df(spark, [("t", n, n or None) for n in range(400)], OFFSETS_SCHEMA)
    )
    assert transactions == [["DELETE", "UPDATE", "INSERT", "DELETE"]]
    assert spark.read.jdbc(db_config.url, f"{database.DEFAULT_TABLE}_staging").isEmpty()
    partition_counts = ledger._rows().groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 399
    assert max(row["count"] for row in partition_counts) < 110


def test_topics_are_compared_as_binary_in_case_insensitive_database():
    *statements, _ = database.build_upsert_statements(
        "MySQL", "led", ["`t`", "`p`", "`o`"], "stg", "id"
    )
    cast_to_binary = "CAST(CONVERT({} USING utf8mb4) AS BINARY)".format
    assert all(
        f"{cast_to_binary('s.`t`')} = {cast_to_binary('led.`t`')}" in sql
        for sql in statements
    )
    assert f"SELECT DISTINCT `t`, `p`, `o`, {cast_to_binary('`t`')} " in statements[-1]


def test_database_config_is_read_from_session_and_repr_hides_password(spark):
    # The URL and password are dummy test values.
    spark_conf = {
        database.URL_SETTING: "jdbc:example://db.invalid/ledger",
        f"{database.PROPERTY_PREFIX}password": "made-up",
    }
    with settings(spark, spark_conf):
        db_config = database.get_database_config(spark)
    assert (db_config.url, db_config.properties) == (
        spark_conf[database.URL_SETTING],
        {"password": "made-up"},
    )
    assert "made-up" not in repr(db_config)
    assert database.get_database_config(spark) is None
