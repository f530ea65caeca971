"""Offset audit jobs: detect gaps in the log and reconcile consumed ranges with topic records.

If `journal` is set, a job audits that consumer output folder instead of `consumed_ranges`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymark.folders import materialize, resolve_output_folder
from tallymark.operators import audits, offsets, words
from tallymark.operators.joins import lookup_join
from tallymark.operators.ledger import parse_ledger
from tallymark.plans.inputs import RangeHistory
from tallymark.plans.sql_terms import (
    GROUP_RANGES_CTE,
    RANGES_CTE,
    RECORD_WORDS_CTE,
    RECORDS_CTE,
    STORED_OFFSETS_CTE,
    WRITES_CTE,
)
from tallymark.sinks.files import write_and_reload
from tallymark.sinks.recounts import RecountTable
from tallymark.sources.tables import read_table

_COVERS = """r.topic = c.topic AND r.partition_id = c.partition_id
    AND record_offset >= from_offset AND record_offset < until_offset"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, with the cleanup policy that may explain them."""
    gaps = offsets.find_holes(read_table(spark, data_dir, "topic_records"))
    policies = read_table(spark, data_dir, "topic_catalog").select(
        "topic", "cleanup_policy"
    )
    return lookup_join(gaps, policies, ["topic"])


OFFSET_GAPS_SQL = """
WITH neighbours AS (
    SELECT topic, partition_id,
        lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) + 1
            AS from_offset,
        record_offset AS until_offset
    FROM topic_records)
SELECT n.*, until_offset - from_offset AS n_missing, cleanup_policy
FROM neighbours n LEFT JOIN topic_catalog USING (topic) WHERE from_offset < until_offset"""


def backlog_chunks(
    spark: SparkSession, data_dir: str, chunk_bytes: int = 16_384
) -> DataFrame:
    """Split each partition's backlog into offset ranges of similar byte size for parallel reads."""
    ledger = parse_ledger(read_table(spark, data_dir, "stored_offsets"))
    start_offsets = ledger.withColumnRenamed("ledger_offset", "start_offset")
    return offsets.chunk_backlog(
        read_table(spark, data_dir, "topic_records"), start_offsets, chunk_bytes
    )


BACKLOG_CHUNKS_SQL = f"""
WITH {STORED_OFFSETS_CTE}, {RECORDS_CTE},
backlog AS (
    SELECT *, sum(value_size) OVER (PARTITION BY topic, partition_id ORDER BY record_offset)
        - value_size AS bytes_before
    FROM records LEFT JOIN stored USING (topic, partition_id)
    WHERE coalesce(record_offset >= stored_offset, true))
SELECT topic, partition_id, (bytes_before // 16384)::BIGINT AS chunk_no,
    min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset,
    count(*) AS n_records, sum(value_size)::BIGINT AS value_bytes
FROM backlog GROUP BY ALL"""


def range_continuity_audit(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Report the gaps, overlaps and inverted ranges in each consumer group's range log."""
    history = RangeHistory(spark, data_dir, journal)
    return audits.find_discontinuities(history.ranges(), history.runs())


RANGE_CONTINUITY_AUDIT_SQL = f"""
WITH {GROUP_RANGES_CTE},
chained AS (
    SELECT *, lag(until_offset) OVER w AS expected_offset, lag(run_id) OVER w AS previous_run
    FROM group_ranges
    WINDOW w AS (PARTITION BY group_name, topic, partition_id ORDER BY batch_at, run_id))
SELECT run_id, batch_at, topic, partition_id, group_name,
    CASE WHEN until_offset < from_offset THEN 'inverted' WHEN from_offset > expected_offset
        THEN 'gap' WHEN from_offset < expected_offset THEN 'overlap' END AS finding,
    expected_offset,
    CASE finding WHEN 'inverted' THEN from_offset - until_offset
        ELSE abs(from_offset - expected_offset) END AS n_offsets,
    coalesce(previous_run <> run_id, false) AS across_runs
FROM chained WHERE finding IS NOT NULL"""


def offset_coverage(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Merge each consumer group's consumed ranges into contiguous offset intervals."""
    history = RangeHistory(spark, data_dir, journal)
    return audits.merge_consumed_ranges(history.ranges(), history.runs())


OFFSET_COVERAGE_SQL = f"""
WITH {GROUP_RANGES_CTE},
marked AS (
    SELECT *, coalesce(from_offset > max(until_offset) OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY from_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM group_ranges WHERE from_offset < until_offset),
numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY from_offset) AS stretch_no
    FROM marked)
SELECT group_name, topic, partition_id, min(from_offset) AS from_offset,
    max(until_offset) AS until_offset, count(*) AS n_ranges,
    sum(until_offset - from_offset)::BIGINT AS offsets_read
FROM numbered GROUP BY group_name, topic, partition_id, stretch_no"""


def range_record_counts(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Reconcile each logged offset range with the records it actually contains."""
    history = RangeHistory(spark, data_dir, journal)
    return audits.reconcile_ranges(
        history.ranges(), read_table(spark, data_dir, "topic_records")
    )


RANGE_RECORD_COUNTS_SQL = f"""
WITH {RANGES_CTE}
SELECT run_id, batch_at, c.topic, c.partition_id,
    greatest(until_offset - from_offset, 0) AS n_offsets, count(record_offset) AS n_records,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM ranges c LEFT JOIN topic_records r ON {_COVERS} GROUP BY ALL"""


def delivery_audit(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Count the records delivered once, redelivered, skipped or pending for each consumer group."""
    history = RangeHistory(spark, data_dir, journal)
    records = read_table(spark, data_dir, "topic_records")
    return audits.count_deliveries(records, history.ranges(), history.runs())


DELIVERY_AUDIT_SQL = f"""
WITH {GROUP_RANGES_CTE},
reach AS (
    SELECT group_name, topic, partition_id, max(until_offset) AS reached
    FROM group_ranges GROUP BY ALL),
owed AS (SELECT * FROM reach LEFT JOIN topic_records USING (topic, partition_id)),
delivered AS (
    SELECT r.group_name, r.topic, r.partition_id, reached, record_offset, count(run_id) AS times
    FROM owed r LEFT JOIN group_ranges c ON r.group_name = c.group_name AND {_COVERS}
    GROUP BY ALL)
SELECT group_name, topic, partition_id, count(*) FILTER (times = 1) AS n_once,
    count(*) FILTER (times > 1) AS n_repeated,
    count(*) FILTER (times = 0 AND record_offset < reached) AS n_skipped,
    count(*) FILTER (times = 0 AND record_offset >= reached) AS n_pending,
    max(times) AS max_deliveries
FROM delivered GROUP BY ALL"""


def unfinished_batch_recount(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute word counts from the logged ranges of batches that were never fully committed."""
    ranges = read_table(spark, data_dir, "consumed_ranges")
    batches = materialize(audits.find_uncommitted_batches(ranges))
    values = audits.reread_batches(
        batches, ranges, read_table(spark, data_dir, "topic_records")
    )
    counts = words.count_words(values, words.value_words(), *audits.BATCH)
    table = RecountTable(
        resolve_output_folder(spark, output, "unfinished_batch_recount")
    )
    return table.replace(batches, counts)


UNFINISHED_BATCH_RECOUNT_SQL = f"""
WITH {RANGES_CTE}, {RECORD_WORDS_CTE},
unfinished AS (
    SELECT * FROM ranges QUALIFY bool_or(stored_at IS NULL) OVER (PARTITION BY run_id, batch_at))
SELECT run_id, batch_at, word, count(*) AS n
FROM unfinished c JOIN record_words r ON {_COVERS} GROUP BY ALL"""


def record_commit_delay(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Measure the latency from record arrival to first ledger commit, per topic."""
    history = RangeHistory(spark, data_dir, journal)
    return audits.compute_commit_delays(
        read_table(spark, data_dir, "topic_records"), history.ranges()
    )


RECORD_COMMIT_DELAY_SQL = f"""
WITH {WRITES_CTE},
delays AS (
    SELECT r.topic, epoch_us(min(stored_at)) - epoch_us(arrived_at) AS delay
    FROM topic_records r LEFT JOIN writes c ON {_COVERS}
    GROUP BY r.topic, r.partition_id, record_offset, arrived_at),
ranked AS (
    SELECT topic, count(*) AS n_records, count(delay) AS n_booked,
        list(delay ORDER BY delay NULLS LAST) AS ascending
    FROM delays GROUP BY topic)
SELECT topic, n_records, n_booked, ascending[(n_booked * 50 + 99) // 100] AS p50_us,
    ascending[(n_booked * 99 + 99) // 100] AS p99_us, ascending[n_booked] AS max_us
FROM ranked"""


def ledger_writer_conflicts(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Find runs that wrote the same topic's ledger rows concurrently, risking lost updates."""
    history = RangeHistory(spark, data_dir, journal)
    return audits.find_overlapping_writers(history.ranges(), history.runs())


LEDGER_WRITER_CONFLICTS_SQL = f"""
WITH {WRITES_CTE},
periods AS (
    SELECT topic, run_id, group_name, min(stored_at) AS began, max(stored_at) AS ended
    FROM writes LEFT JOIN job_runs USING (run_id) GROUP BY ALL)
SELECT a.topic, a.run_id AS run_a, b.run_id AS run_b, greatest(a.began, b.began) AS overlap_start,
    least(a.ended, b.ended) AS overlap_end, a.group_name = b.group_name AS same_group
FROM periods a JOIN periods b
    ON a.topic = b.topic AND a.run_id < b.run_id AND a.began <= b.ended AND b.began <= a.ended"""


def replay_count_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Write the per-group word count corrections needed to count every record exactly once."""
    history = RangeHistory(spark, data_dir, journal)
    records = read_table(spark, data_dir, "topic_records")
    corrections = audits.compute_word_corrections(
        records, history.ranges(), history.runs()
    )
    return write_and_reload(
        corrections, resolve_output_folder(spark, output, "replay_count_repair")
    )


REPLAY_COUNT_REPAIR_SQL = f"""
WITH {GROUP_RANGES_CTE}, {RECORD_WORDS_CTE},
ranges_and_spans AS (
    SELECT group_name, topic, partition_id, from_offset, until_offset, false AS is_span
    FROM group_ranges
    UNION ALL
    SELECT group_name, topic, partition_id, min(from_offset), max(until_offset), true
    FROM group_ranges GROUP BY ALL)
SELECT group_name, word, count(*) FILTER (NOT is_span) AS n_counted,
    count(*) FILTER (is_span) AS n_due, n_due - n_counted AS correction
FROM ranges_and_spans c JOIN record_words r ON {_COVERS}
GROUP BY group_name, word HAVING n_counted <> n_due"""
