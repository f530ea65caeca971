"""Jobs that analyse the job run history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymark.operators import runs
from tallymark.plans.sql_terms import RANGES_CTE
from tallymark.sources.tables import read_table


def report_arguments(spark: SparkSession, arguments: Sequence[str]) -> None:
    """Concatenate `arguments` with the same logic as `concat_arguments` and print the report."""
    args_df = spark.range(1).select(
        lit(list(arguments)).cast("array<string>").alias("args")
    )
    print(runs.concat_run_arguments(args_df).first().report, flush=True)


def concat_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's command-line arguments, in order, into one string."""
    return runs.concat_run_arguments(
        read_table(spark, data_dir, "job_runs").select("run_id", "args")
    )


CONCAT_ARGUMENTS_SQL = """
SELECT run_id,
    coalesce(array_to_string(list_transform(args, lambda a: coalesce(a, 'null')), ''), '')
        AS joined,
    'concat arguments = ' || joined AS report
FROM job_runs"""


def run_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's starting offset for every partition it subscribed to."""
    return runs.resolve_start_offsets(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "topic_partitions"),
        read_table(spark, data_dir, "broker_marks"),
    )


RUN_START_OFFSETS_SQL = """
WITH assigned AS (
    SELECT run_id, started_at, topic, partition_id,
        CASE offset_reset WHEN 'earliest' THEN 'earliest' ELSE 'latest' END AS policy
    FROM job_runs JOIN topic_partitions ON list_contains(topics, topic)),
answers AS (
    SELECT a.*, polled_at,
        CASE policy WHEN 'earliest' THEN earliest_offset ELSE latest_offset END AS answer
    FROM assigned a LEFT JOIN broker_marks m
        ON m.topic = a.topic AND m.partition_id = a.partition_id AND polled_at <= started_at)
SELECT run_id, topic, partition_id, policy, arg_max(answer, polled_at) AS start_offset,
    max(polled_at) FILTER (answer IS NOT NULL) AS polled_at
FROM answers GROUP BY run_id, topic, partition_id, policy"""


def restart_replay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the downtime, replayed offsets and skipped offsets of each restart."""
    return runs.compute_restart_costs(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "consumed_ranges"),
    )


RESTART_REPLAY_COST_SQL = f"""
WITH {RANGES_CTE},
extents AS (
    SELECT run_id, topic, partition_id, arg_min(from_offset, batch_at) AS began,
        arg_max(until_offset, batch_at) AS ended
    FROM ranges GROUP BY ALL)
SELECT j.run_id, j.restart_of, count(*) AS n_partitions,
    sum(greatest(theirs.ended - own.began, 0))::BIGINT AS replayed_offsets,
    sum(greatest(own.began - theirs.ended, 0))::BIGINT AS skipped_offsets,
    epoch_us(j.started_at) - epoch_us(p.stopped_at) AS downtime_us
FROM job_runs j
JOIN extents own ON own.run_id = j.run_id
JOIN extents theirs ON theirs.run_id = j.restart_of AND theirs.topic = own.topic
    AND theirs.partition_id = own.partition_id
LEFT JOIN job_runs p ON p.run_id = j.restart_of
GROUP BY ALL"""


def restart_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's restart lineage back to its root run to expose crash loops."""
    return runs.trace_restart_lineage(read_table(spark, data_dir, "job_runs"))


RESTART_CHAINS_SQL = """
WITH RECURSIVE chains AS (
    SELECT run_id, run_id AS root_run_id, 0::BIGINT AS depth FROM job_runs
    WHERE restart_of IS NULL OR restart_of NOT IN (SELECT run_id FROM job_runs)
    UNION ALL
    SELECT j.run_id, root_run_id, depth + 1
    FROM chains c JOIN job_runs j ON j.restart_of = c.run_id)
SELECT run_id, root_run_id, depth, chain_runs
FROM job_runs LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY root_run_id) AS chain_runs FROM chains) USING (run_id)"""


def shared_ledger_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer groups that share ledger rows and so must be reset or migrated together."""
    return runs.cluster_groups_by_shared_topics(read_table(spark, data_dir, "job_runs"))


SHARED_LEDGER_GROUPS_SQL = """
WITH RECURSIVE reads AS (
    SELECT DISTINCT * FROM (SELECT group_name, unnest(topics) AS topic FROM job_runs)
    WHERE group_name IS NOT NULL),
links AS (
    SELECT DISTINCT a.group_name AS here, b.group_name AS there
    FROM reads a JOIN reads b USING (topic)),
reachable AS (
    SELECT group_name, group_name AS other FROM job_runs WHERE group_name IS NOT NULL
    UNION
    SELECT group_name, there FROM reachable JOIN links ON here = other),
named AS (SELECT group_name, min(other) AS set_name FROM reachable GROUP BY ALL),
sizes AS (
    SELECT set_name, count(DISTINCT group_name) AS n_groups, count(DISTINCT topic) AS n_topics
    FROM named LEFT JOIN reads USING (group_name) GROUP BY ALL)
SELECT group_name, set_name, n_groups, n_topics FROM named JOIN sizes USING (set_name)"""
