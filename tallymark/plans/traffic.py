"""Jobs that monitor the load on topics, partitions and keys."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.folders import resolve_output_folder
from tallymark.operators import sketches, traffic
from tallymark.plans.sql_terms import RECORDS_CTE
from tallymark.sinks.files import write_and_reload
from tallymark.sources.tables import read_table, stream_table
from tallymark.streaming.keyed import InactivityAlerts


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records, bytes and peak batch size by topic and minute, with subtotals and a total."""
    return traffic.compute_throughput(read_table(spark, data_dir, "topic_records"))


TOPIC_THROUGHPUT_SQL = f"""
WITH {RECORDS_CTE},
grained AS (
    SELECT grain, CASE WHEN grain LIKE 'topic%' THEN topic END AS of_topic,
        CASE WHEN grain LIKE '%minute' THEN minute_start END AS of_minute,
        topic, partition_id, batch_start, key_size + value_size AS size
    FROM (SELECT *, unnest(['topic_minute', 'topic', 'minute', 'all']) AS grain FROM records)),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY grain, of_topic, batch_start) AS in_batch FROM grained)
SELECT grain, of_topic AS topic, of_minute AS minute_start, count(*) AS n_records,
    sum(size)::BIGINT AS n_bytes, count(DISTINCT (sized.topic, partition_id)) AS n_partitions,
    max(in_batch) AS peak_batch_records
FROM sized GROUP BY grain, of_topic, of_minute"""


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew per topic; the busiest partition limits batch throughput."""
    return traffic.compute_partition_skew(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "topic_partitions"),
    )


PARTITION_SKEW_SQL = """
WITH loads AS (
    SELECT topic, partition_id, count(record_offset) AS n
    FROM topic_records FULL JOIN topic_partitions USING (topic, partition_id) GROUP BY ALL)
SELECT topic, count(*) AS n_partitions, count(*) FILTER (n = 0) AS n_empty,
    sum(n)::BIGINT AS n_records,
    first(partition_id ORDER BY n DESC, partition_id) AS busiest_partition,
    max(n) AS busiest_records, max(n) * count(*) / sum(n) AS skew
FROM loads GROUP BY topic HAVING sum(n) > 0"""


def hot_keys(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the `n` most frequent keys per topic and the number of partitions each spans."""
    return traffic.get_top_keys(read_table(spark, data_dir, "topic_records"), n)


HOT_KEYS_SQL = f"""
WITH {RECORDS_CTE},
per_key AS (
    SELECT topic, key_text, count(*) AS n_records, count(DISTINCT partition_id) AS n_partitions,
        count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
    FROM records GROUP BY topic, key_text)
SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, key_text))::INT AS rank_no,
    key_text, n_records, n_partitions, share
FROM per_key WHERE key_text IS NOT NULL QUALIFY rank_no <= 5"""


def broker_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic per leader broker to guide partition reassignment."""
    return traffic.compute_broker_load(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "topic_partitions"),
    )


BROKER_LOAD_SQL = f"""
WITH {RECORDS_CTE},
loads AS (
    SELECT leader_host, count(record_offset) AS n, coalesce(sum(key_size + value_size), 0) AS size
    FROM records FULL JOIN topic_partitions USING (topic, partition_id)
    GROUP BY topic, partition_id, leader_host)
SELECT leader_host, count(*) AS n_partitions, count(*) FILTER (n > 0) AS n_active,
    sum(n)::BIGINT AS n_records, sum(size)::BIGINT AS n_bytes,
    max(size)::BIGINT AS largest_partition_bytes
FROM loads GROUP BY leader_host"""


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much log compaction would reduce each topic's size and full replay cost."""
    compaction_stats = traffic.compute_compaction_stats(
        read_table(spark, data_dir, "topic_records")
    )
    policies = read_table(spark, data_dir, "topic_catalog").select(
        "topic", "cleanup_policy"
    )
    return compaction_stats.join(policies, "topic", "left")


COMPACTION_SAVINGS_SQL = f"""
WITH {RECORDS_CTE},
keyed AS (
    SELECT topic, key_size + value_size AS size,
        record_value IS NOT NULL AND record_offset = max(record_offset) OVER (
            PARTITION BY topic, partition_id, record_key) AS kept
    FROM records WHERE record_key IS NOT NULL)
SELECT topic, count(*) AS n_records, sum(size)::BIGINT AS n_bytes,
    count(*) FILTER (kept) AS kept_records,
    coalesce(sum(size) FILTER (kept), 0)::BIGINT AS kept_bytes, cleanup_policy
FROM keyed LEFT JOIN topic_catalog USING (topic) GROUP BY ALL"""


def partition_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    limit_seconds: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert when a previously active partition is idle for more than `limit_seconds`."""
    job = InactivityAlerts(
        resolve_output_folder(spark, output, "partition_silence_alerts"), limit_seconds
    )
    return job.run(stream_table(spark, data_dir, "topic_records"))


PARTITION_SILENCE_ALERTS_SQL = """
WITH arrivals AS (
    SELECT topic, partition_id, arrived_at AS silent_from,
        lead(arrived_at) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) AS resumed_at,
        max(arrived_at) OVER () AS newest
    FROM (SELECT DISTINCT topic, partition_id, arrived_at FROM topic_records))
SELECT topic, partition_id, silent_from, resumed_at,
    epoch_us(coalesce(resumed_at, newest)) - epoch_us(silent_from) AS silence_us
FROM arrivals WHERE silence_us > 60000000"""


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a key sketch per topic and minute, then estimate distinct keys from the sketches."""
    key_sketches = sketches.build_key_sketches(
        read_table(spark, data_dir, "topic_records")
    )
    stored_sketches = write_and_reload(
        key_sketches, resolve_output_folder(spark, output, "approx_distinct_keys")
    )
    return sketches.distinct_keys(stored_sketches)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per topic to help choose a lateness threshold."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "topic_records")
    )
