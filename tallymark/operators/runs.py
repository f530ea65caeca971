"""Application runs: arguments, start offsets and restart lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.functions.clock import micros_between
from tallymark.functions.text import concat_texts
from tallymark.operators.graph import connected_components, find_roots
from tallymark.operators.joins import adaptive_skew_join
from tallymark.operators.ordered import as_of_join
from tallymark.schemas import PARTITION

# Precedes the concatenated arguments in the `report` column.
ARGUMENTS_REPORT_PREFIX = "concat arguments = "


def concat_run_arguments(runs: DataFrame) -> DataFrame:
    """Replace `args` with its in-order concatenation, `joined`, and a formatted `report` line."""
    concatenated = runs.withColumn("joined", concat_texts("args")).drop("args")
    return concatenated.withColumn(
        "report", concat(lit(ARGUMENTS_REPORT_PREFIX), "joined")
    )


def resolve_start_offsets(
    runs: DataFrame, partitions: DataFrame, broker_offsets: DataFrame
) -> DataFrame:
    """Resolve each run's subscription and reset policy into a start offset per partition.

    The offset comes from the last broker poll before the run started. As with a Kafka consumer,
    the reset policy is `latest` unless the run specifies `earliest`.
    """
    subscriptions = runs.select(
        "run_id",
        "started_at",
        when(col("offset_reset") == "earliest", "earliest")
        .otherwise("latest")
        .alias("policy"),
        explode(array_distinct("topics")).alias("topic"),
    )
    assignments = adaptive_skew_join(
        subscriptions, partitions.select(*PARTITION), ["topic"]
    )
    policy_offsets = (
        broker_offsets.withColumnsRenamed(
            {"earliest_offset": "earliest", "latest_offset": "latest"}
        )
        .unpivot(
            [*PARTITION, "polled_at"], ["earliest", "latest"], "policy", "start_offset"
        )
        .filter(col("start_offset").isNotNull())
    )
    resolved = as_of_join(
        assignments, policy_offsets, [*PARTITION, "policy"], "started_at", "polled_at"
    )
    return resolved.select("run_id", *PARTITION, "policy", "start_offset", "polled_at")


def compute_restart_costs(runs: DataFrame, offset_ranges: DataFrame) -> DataFrame:
    """Compute the replayed offsets, skipped offsets and downtime of each restart."""
    offset_bounds = materialize(
        offset_ranges.groupBy("run_id", *PARTITION).agg(
            min_by("from_offset", "batch_at").alias("began"),
            max_by("until_offset", "batch_at").alias("ended"),
        )
    )
    predecessor_id = col("run_id").alias("restart_of")
    restarts = runs.filter(col("restart_of").isNotNull()).select(
        "run_id", "restart_of", "started_at"
    )
    restart_offsets = adaptive_skew_join(
        adaptive_skew_join(offset_bounds.drop("ended"), restarts, ["run_id"]),
        offset_bounds.select(predecessor_id, *PARTITION, "ended"),
        ["restart_of", *PARTITION],
    )
    offset_overlap = col("ended") - col("began")
    costs = restart_offsets.groupBy("run_id", "restart_of", "started_at").agg(
        count("*").alias("n_partitions"),
        F.sum(greatest(offset_overlap, lit(0))).alias("replayed_offsets"),
        F.sum(greatest(-offset_overlap, lit(0))).alias("skipped_offsets"),
    )
    return costs.join(
        runs.select(predecessor_id, "stopped_at"), "restart_of", "left"
    ).select(
        "run_id",
        "restart_of",
        "n_partitions",
        "replayed_offsets",
        "skipped_offsets",
        micros_between("stopped_at", "started_at").alias("downtime_us"),
    )


def trace_restart_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's root run, its depth and the number of runs sharing that root.

    All three are null for a run whose predecessors form a cycle.
    """
    roots = find_roots(runs.select("run_id", "restart_of").toDF("node", "parent"))
    chain_sizes = roots.groupBy("root").agg(count("*").alias("chain_runs"))
    lineage = adaptive_skew_join(roots, chain_sizes, ["root"]).select(
        col("node").alias("run_id"),
        col("root").alias("root_run_id"),
        "depth",
        "chain_runs",
    )
    return runs.select("run_id").join(lineage, "run_id", "left")


def cluster_groups_by_shared_topics(runs: DataFrame) -> DataFrame:
    """Cluster consumer groups into connected components linked by shared topics."""
    consumer_runs = runs.filter(col("group_name").isNotNull())
    subscriptions = materialize(
        consumer_runs.select(
            "group_name", explode(array_compact("topics")).alias("topic")
        ).distinct()
    )
    # Link a topic's subscribers to one representative to avoid generating all pairwise edges.
    representatives = subscriptions.groupBy("topic").agg(
        F.min("group_name").alias("host")
    )
    edges = adaptive_skew_join(subscriptions, representatives, ["topic"]).select(
        "group_name", "host"
    )
    components = connected_components(edges.toDF("node", "neighbour"))

    topic_counts = representatives.groupBy(col("host").alias("group_name")).agg(
        count("*").alias("n_hosted")
    )
    groups = (
        consumer_runs.select("group_name")
        .distinct()
        .join(components.toDF("group_name", "set_name"), "group_name", "left")
        .withColumn("set_name", coalesce("set_name", "group_name"))
    )
    component_sizes = (
        groups.join(topic_counts, "group_name", "left")
        .groupBy("set_name")
        .agg(
            count("*").alias("n_groups"),
            zeroifnull(F.sum("n_hosted")).alias("n_topics"),
        )
    )
    return adaptive_skew_join(groups, component_sizes, ["set_name"]).select(
        "group_name", "set_name", "n_groups", "n_topics"
    )
