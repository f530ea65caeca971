"""Jobs that print, decode, validate, archive and match topic records, or aggregate them by key."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallymark.folders import resolve_output_folder
from tallymark.operators.records import flag_invalid_records, concat_values_by_key
from tallymark.plans import DEFAULT_TIMESTAMP
from tallymark.plans.sql_terms import (
    DEFAULT_TIMESTAMP_LITERAL,
    RECORDS_CTE,
    floor_timestamp_sql,
)
from tallymark.schemas import POSITION_COLUMNS
from tallymark.sinks.files import write_and_reload
from tallymark.sources.tables import read_table, stream_table, get_table_path
from tallymark.sources.topics import RecordReplay
from tallymark.streaming.keyed import KeySessions, LatestValues
from tallymark.streaming.matching import RelayMatcher, ResendDeduplicator
from tallymark.streaming.records import (
    RecordDecoder,
    RecordPrinter,
    RecordSample,
    TopicArchive,
)


def topic_record_print(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = DEFAULT_TIMESTAMP,
    output: str | None = None,
) -> DataFrame:
    """Read from the latest offsets, trace every record and print ten key-value pairs per second."""
    source = RecordReplay(
        get_table_path(data_dir, "topic_records"), subscribed_at=subscribed_at
    )
    job = RecordPrinter(resolve_output_folder(spark, output, "topic_record_print"))
    return job.run(source.stream(spark, "latest"))


TOPIC_RECORD_PRINT_SQL = f"""
WITH {RECORDS_CTE},
unread AS (
    SELECT * REPLACE ({floor_timestamp_sql("arrived_at", 1)} AS batch_start) FROM records
    QUALIFY coalesce(record_offset > max(record_offset) FILTER (arrived_at < {DEFAULT_TIMESTAMP_LITERAL})
        OVER (PARTITION BY topic, partition_id), true))
SELECT batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY topic, partition_id, record_offset))::INT
        AS row_no,
    topic, partition_id, record_offset, key_text, value_text
FROM unread QUALIFY row_no <= 10"""


def record_decode(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Decode all streamed keys and values to text, write them to a table and return it."""
    job = RecordDecoder(
        resolve_output_folder(spark, output, "record_decode"), file_format=file_format
    )
    return job.run(stream_table(spark, data_dir, "topic_records"))


RECORD_DECODE_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_id, record_offset, key_text, value_text FROM records"""


def record_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate records and return the position and failure reason of each quarantined one.

    The output is partitioned into `verdict=accepted` and `verdict=quarantined`.
    Records are read with the schema they were written with, so that it can be validated.
    """
    flagged = flag_invalid_records(
        spark.read.parquet(get_table_path(data_dir, "topic_records")),
        read_table(spark, data_dir, "topic_partitions"),
        read_table(spark, data_dir, "topic_catalog"),
    )
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    folder = resolve_output_folder(spark, output, "record_validation")
    stored_records = write_and_reload(
        flagged.withColumn("verdict", verdict), folder, "verdict"
    )
    return stored_records.filter(col("verdict") == "quarantined").select(
        *POSITION_COLUMNS, "reason"
    )


RECORD_VALIDATION_SQL = """
SELECT topic, partition_id, record_offset, CASE
    WHEN known IS NULL THEN 'unknown_partition'
    WHEN record_key IS NOT NULL AND try(decode(record_key)) IS NULL THEN 'malformed_key'
    WHEN record_value IS NOT NULL AND try(decode(record_value)) IS NULL THEN 'malformed_value'
    WHEN record_key IS NULL AND cleanup_policy = 'compact' THEN 'null_key'
    WHEN record_value IS NULL AND cleanup_policy IS DISTINCT FROM 'compact' THEN 'null_value'
    END AS reason
FROM topic_records
LEFT JOIN (SELECT *, true AS known FROM topic_partitions) USING (topic, partition_id)
LEFT JOIN topic_catalog USING (topic)
WHERE reason IS NOT NULL"""


def topic_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw record stream by date and hour, and return a summary of the archive."""
    job = TopicArchive(resolve_output_folder(spark, output, "topic_archive"))
    return job.run(stream_table(spark, data_dir, "topic_records"))


TOPIC_ARCHIVE_SQL = f"""
WITH {RECORDS_CTE}
SELECT timezone('UTC', arrived_at)::DATE AS arrival_date,
    hour(timezone('UTC', arrived_at))::INT AS arrival_hour, topic, partition_id,
    count(*) AS n_records, count(*) - count(record_value) AS n_null_values,
    sum(key_size + value_size)::BIGINT AS n_bytes, min(record_offset) AS from_offset,
    max(record_offset) + 1 AS until_offset
FROM records GROUP BY ALL"""


def record_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Maintain a uniform random sample of each topic's records over the whole stream."""
    job = RecordSample(
        resolve_output_folder(spark, output, "record_sample"), size, seed
    )
    return job.run(stream_table(spark, data_dir, "topic_records"))


def resend_removal(
    spark: SparkSession,
    data_dir: str,
    within_seconds: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate producer resends in the record stream and write the result."""
    job = ResendDeduplicator(
        resolve_output_folder(spark, output, "resend_removal"), within_seconds
    )
    return job.run(stream_table(spark, data_dir, "topic_records"))


RESEND_REMOVAL_SQL = """
SELECT topic, partition_id, record_offset, arrived_at FROM topic_records r
WHERE NOT EXISTS (
    SELECT 1 FROM topic_records e
    WHERE e.topic = r.topic AND e.partition_id = r.partition_id AND e.created_at = r.created_at
        AND e.record_key IS NOT DISTINCT FROM r.record_key
        AND e.record_value IS NOT DISTINCT FROM r.record_value
        AND e.record_offset < r.record_offset
        AND abs(epoch_us(e.arrived_at) - epoch_us(r.arrived_at)) <= 60000000)"""


def socket_relay_match(
    spark: SparkSession,
    data_dir: str,
    within_seconds: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Match each socket line to its relayed topic record, if any, and report the latency."""
    job = RelayMatcher(
        resolve_output_folder(spark, output, "socket_relay_match"), within_seconds
    )
    lines = stream_table(spark, data_dir, "socket_lines")
    return job.run(job.both(lines, stream_table(spark, data_dir, "topic_records")))


SOCKET_RELAY_MATCH_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, topic, partition_id, record_offset,
    epoch_us(r.arrived_at) - epoch_us(l.arrived_at) AS delay_us
FROM socket_lines l LEFT JOIN records r
    ON value_text = line_text AND trim(value_text, ' ') <> ''
    AND epoch_us(r.arrived_at) - epoch_us(l.arrived_at) BETWEEN 0 AND 10000000
QUALIFY row_number() OVER (
    PARTITION BY line_id ORDER BY r.arrived_at, topic, partition_id, record_offset) = 1"""


def key_value_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each key's values in log order within each five-second batch."""
    return concat_values_by_key(read_table(spark, data_dir, "topic_records"))


KEY_VALUE_FOLD_SQL = f"""
WITH {RECORDS_CTE}
SELECT batch_start, topic, key_text,
    coalesce(string_agg(value_text, '' ORDER BY partition_id, record_offset), '') AS joined,
    count(*) AS n_records
FROM records WHERE key_text IS NOT NULL GROUP BY ALL"""


def latest_value_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each key's latest value into a table; a null value (tombstone) deletes the key."""
    job = LatestValues(resolve_output_folder(spark, output, "latest_value_table"))
    return job.run(stream_table(spark, data_dir, "topic_records"))


LATEST_VALUE_TABLE_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, key_text, value_text, partition_id, record_offset, arrived_at
FROM records WHERE key_text IS NOT NULL
QUALIFY value_text IS NOT NULL AND row_number() OVER (
    PARTITION BY topic, key_text
    ORDER BY arrived_at DESC, partition_id DESC, record_offset DESC) = 1"""


def key_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 30, output: str | None = None
) -> DataFrame:
    """Group each key's records into sessions using an inactivity gap of `gap_seconds`."""
    job = KeySessions(resolve_output_folder(spark, output, "key_sessions"), gap_seconds)
    return job.run(stream_table(spark, data_dir, "topic_records"))


KEY_SESSIONS_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT *, coalesce(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (
        PARTITION BY topic, key_text ORDER BY arrived_at)) > 30000000, true) AS opens
    FROM records WHERE key_text IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY topic, key_text ORDER BY arrived_at) AS session_no
    FROM marked)
SELECT topic, key_text, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
    count(*) AS n_records, sum(value_size)::BIGINT AS value_bytes
FROM numbered GROUP BY topic, key_text, session_no"""
