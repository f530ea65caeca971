"""Audit the range log by checking consumed ranges against each other and against the records.

A logged range is the half-open interval of offsets that a run read from one partition in one batch.
Duplicate log rows are counted once in every audit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullif,
    rank,
    row_number,
    stack,
    struct,
    unix_micros,
    when,
)

from tallymark.folders import materialize
from tallymark.functions.clock import micros_between
from tallymark.functions.offsets import MAX_OFFSET, MIN_OFFSET
from tallymark.functions.text import byte_size
from tallymark.operators import intervals
from tallymark.operators.joins import lookup_join, adaptive_skew_join
from tallymark.operators.ordered import (
    preceding_max,
    partition_for_scan,
    partition_by_slices,
    preceding_last,
    offset_slices,
    preceding_sum,
)
from tallymark.operators.ranking import compute_exact_percentiles
from tallymark.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_SETTING,
    get_num_shuffle_partitions,
)
from tallymark.operators.words import value_words
from tallymark.schemas import PARTITION, POSITION_COLUMNS

BATCH = ["run_id", "batch_at"]
GROUP_PARTITION = ["group_name", *PARTITION]
BOUNDS = ["from_offset", "until_offset"]


def with_consumer_group(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the `group_name` of each row's run, dropping rows whose run has no consumer group."""
    groups = runs.filter(col("group_name").isNotNull()).select("run_id", "group_name")
    return lookup_join(rows, groups, ["run_id"], "inner")


def _get_group_ranges(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    return with_consumer_group(ranges.select(*BATCH, *PARTITION, *BOUNDS), runs)


def find_discontinuities(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Find ranges that are inverted or do not start where their group's previous range ended."""
    start, stop = map(col, BOUNDS)
    ordered = partition_for_scan(
        _get_group_ranges(ranges, runs), GROUP_PARTITION, ["batch_at", "run_id"]
    )
    with_previous = ordered.scan(
        previous=preceding_last(struct("until_offset", "run_id"))
    ).rows
    expected = col("previous.until_offset")
    is_inverted = stop < start
    finding = (
        when(is_inverted, "inverted").when(start > expected, "gap").otherwise("overlap")
    )
    return with_previous.filter(is_inverted | (start != expected)).select(
        *BATCH,
        *PARTITION,
        "group_name",
        finding.alias("finding"),
        expected.alias("expected_offset"),
        F.abs(start - when(is_inverted, stop).otherwise(expected)).alias("n_offsets"),
        coalesce(col("previous.run_id") != col("run_id"), lit(False)).alias(
            "across_runs"
        ),
    )


def merge_consumed_ranges(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge each consumer group's ranges into contiguous intervals of consumed offsets."""
    return intervals.merge_ranges(
        _get_group_ranges(ranges, runs),
        GROUP_PARTITION,
        *BOUNDS,
        count("*").alias("n_ranges"),
        F.sum(col("until_offset") - col("from_offset")).alias("offsets_read"),
    )


def _with_record_totals(ranges: DataFrame, records: DataFrame) -> DataFrame:
    metrics = {"n_records": lit(1), "value_bytes": byte_size("record_value")}
    return intervals.totals_in_ranges(
        records.withColumns(metrics),
        ranges,
        PARTITION,
        "record_offset",
        *BOUNDS,
        list(metrics),
    )


def reconcile_ranges(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Return each range's length with the count and byte size of the records it contains."""
    length = greatest(col("until_offset") - col("from_offset"), lit(0))
    return _with_record_totals(
        ranges.select(*BATCH, *PARTITION, *BOUNDS), records
    ).select(*BATCH, *PARTITION, length.alias("n_offsets"), "n_records", "value_bytes")


def count_deliveries(
    records: DataFrame, ranges: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the records each group read once, read repeatedly, skipped or has yet to reach.

    Records are counted per segment of equal delivery count, which avoids replicating them per group
    or per range.
    """
    n_records = col("n_records")
    deliveries = col("deliveries")
    is_last_segment = col("until_offset") == MAX_OFFSET
    outcomes = {
        "n_once": deliveries == 1,
        "n_repeated": deliveries > 1,
        "n_skipped": (deliveries == 0) & ~is_last_segment,
        "n_pending": (deliveries == 0) & is_last_segment,
    }
    segments = materialize(_build_delivery_segments(_get_group_ranges(ranges, runs)))
    return (
        _with_record_totals(segments, records)
        .groupBy(*GROUP_PARTITION)
        .agg(
            *(
                F.sum(when(condition, n_records).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ),
            F.max(when(n_records > 0, deliveries).otherwise(0)).alias("max_deliveries"),
        )
    )


def compute_word_corrections(
    records: DataFrame, ranges: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute corrections for words that a group overcounted or undercounted within its spans.

    A span runs from a group's minimum start offset in a partition to its maximum end offset. It is
    split into segments of equal delivery count, so each record is read once per group regardless of
    how often it was replayed.

    Small groups gain little from partial aggregation because their words rarely repeat within a
    task, so it is cheaper to shuffle a small group's records to one task and count them there.
    Large groups are aggregated before the shuffle.
    """
    spark = records.sparkSession
    hot_key_threshold = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    group_offsets = F.sum(_range_length("lowest", "highest")).over(
        Window.partitionBy("group_name")
    )
    group_ranges = _get_group_ranges(ranges, runs)
    spans = (
        group_ranges.groupBy(*GROUP_PARTITION)
        .agg(
            F.min("from_offset").alias("lowest"), F.max("until_offset").alias("highest")
        )
        .withColumn("is_small", group_offsets < hot_key_threshold)
    )
    segments = materialize(
        adaptive_skew_join(
            _build_delivery_segments(group_ranges), spans, GROUP_PARTITION
        ).select(
            *GROUP_PARTITION,
            greatest("from_offset", "lowest").alias("from_offset"),
            least("until_offset", "highest").alias("until_offset"),
            "deliveries",
            "is_small",
        )
    )
    small_groups = segments.filter("is_small")
    large_groups = segments.filter("NOT is_small")
    # Splitting by group size scans the records twice, which only pays off if most are in small groups.
    small_group_offsets = (
        small_groups.agg(F.sum(_range_length(*BOUNDS))).first()[0] or 0
    )
    if 2 * small_group_offsets <= records.count():
        return _find_miscounted_words(_get_segment_values(records, segments))

    # Double the usual task count, because each task runs both the partial and final aggregation.
    n_tasks = 2 * max(records.rdd.getNumPartitions(), get_num_shuffle_partitions(spark))
    repartitioned = _get_segment_values(records, small_groups).repartition(
        n_tasks, "group_name"
    )
    return _find_miscounted_words(repartitioned).union(
        _find_miscounted_words(_get_segment_values(records, large_groups))
    )


def _range_length(start: str, stop: str) -> Column:
    """Count the offsets in `[start, stop)` as a decimal, since the result may overflow a long."""
    return greatest(col(stop).cast("decimal(20)") - col(start), lit(0))


def _get_segment_values(records: DataFrame, segments: DataFrame) -> DataFrame:
    values = records.select(*POSITION_COLUMNS, "record_value")
    segments = segments.drop("is_small")
    matched = intervals.points_in_ranges(
        values, segments, PARTITION, "record_offset", *BOUNDS
    )
    return matched.select("group_name", "deliveries", "record_value")


def _find_miscounted_words(values: DataFrame) -> DataFrame:
    return (
        values.select("group_name", "deliveries", explode(value_words()).alias("word"))
        .groupBy("group_name", "word")
        .agg(F.sum("deliveries").alias("n_counted"), count("*").alias("n_due"))
        .withColumn("correction", col("n_due") - col("n_counted"))
        .filter(col("correction") != 0)
    )


def _build_delivery_segments(ranges: DataFrame) -> DataFrame:
    """Split the full offset space into segments with a constant delivery count per group."""
    start, stop = map(col, BOUNDS)
    # The shared boundaries of adjacent ranges cancel out, which keeps the segment count low.
    deltas = (
        _get_range_boundaries(ranges.filter(start < stop))
        .groupBy(*GROUP_PARTITION, "until_offset")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    # An empty or inverted range delivers nothing, but its end offset still marks the group's progress.
    upper_bounds = (
        ranges.groupBy(*GROUP_PARTITION)
        .agg(array(F.max(stop), lit(MAX_OFFSET)).alias("limits"))
        .select(*GROUP_PARTITION, explode("limits"), lit(0))
    )
    ordered = partition_by_slices(
        deltas.union(upper_bounds),
        GROUP_PARTITION,
        ["until_offset"],
        offset_slices("until_offset"),
    )
    scanned = ordered.scan(
        deliveries=preceding_sum(col("change")), from_offset=preceding_max(stop)
    )
    segment_start = coalesce(start, lit(MIN_OFFSET)).alias("from_offset")
    return scanned.rows.select(*GROUP_PARTITION, segment_start, stop, "deliveries")


def _get_range_boundaries(ranges: DataFrame) -> DataFrame:
    """Return the boundaries of deduplicated ranges, except between a run's contiguous ranges.

    Sorting a run's ranges finds duplicate and adjacent ranges in a single shuffle. They are sorted
    in slices so that a hot partition is never processed by a single task.
    """
    start, stop = map(col, BOUNDS)
    run_window = Window.partitionBy("run_id", *GROUP_PARTITION, "slice").orderBy(
        *BOUNDS, "batch_at"
    )
    boundary_cols = {
        "opens": nullif(start, lag(stop).over(run_window)),
        "closes": nullif(stop, lead(start).over(run_window)),
    }
    boundaries = stack(lit(2), "opens", lit(1), "closes", lit(-1))
    return (
        ranges.withColumn("slice", offset_slices("from_offset"))
        .withColumn("is_copy", row_number().over(run_window) > rank().over(run_window))
        .filter("NOT is_copy")
        .withColumns(boundary_cols)
        .select(*GROUP_PARTITION, boundaries.alias("until_offset", "change"))
        .filter(stop.isNotNull())
    )


def find_uncommitted_batches(ranges: DataFrame) -> DataFrame:
    """Return the batches with at least one range that was never committed to the ledger."""
    return ranges.filter(col("stored_at").isNull()).select(*BATCH).distinct()


def reread_batches(
    batches: DataFrame, ranges: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the values of the records inside the logged ranges of `batches`, once per batch."""
    batch_ranges = lookup_join(
        ranges.select(*BATCH, *PARTITION, *BOUNDS), batches, BATCH, "left_semi"
    )
    values = records.select(*POSITION_COLUMNS, "record_value")
    return intervals.points_in_ranges(
        values, batch_ranges.distinct(), PARTITION, "record_offset", *BOUNDS
    )


def compute_commit_delays(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Summarise per topic the delay from a record's arrival to the first commit that covers it."""
    committed = ranges.filter(col("stored_at").isNotNull()).select(
        *PARTITION, *BOUNDS, "stored_at"
    )
    arrivals = records.select(*POSITION_COLUMNS, "arrived_at")
    with_commit_time = intervals.lowest_covering(
        arrivals, committed, PARTITION, "record_offset", *BOUNDS, "stored_at"
    )
    delays = materialize(
        with_commit_time.groupBy(
            "topic", micros_between("arrived_at", "stored_at").alias("delay")
        ).agg(count("*").alias("n"))
    )
    is_committed = col("delay").isNotNull()
    totals = delays.groupBy("topic").agg(
        F.sum("n").alias("n_records"),
        F.sum(when(is_committed, col("n")).otherwise(0)).alias("n_booked"),
        F.max("delay").alias("max_us"),
    )
    percentiles = compute_exact_percentiles(
        delays.filter(is_committed), ["topic"], "delay", {"p50_us": 50, "p99_us": 99}
    )
    return totals.join(percentiles, "topic", "left").select(
        "topic", "n_records", "n_booked", "p50_us", "p99_us", "max_us"
    )


def find_overlapping_writers(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Find pairs of runs whose ledger write periods for a topic overlap, endpoints included.

    Two periods overlap if and only if one starts inside the other, so a range join on start times
    avoids comparing every pair of runs that share a topic.
    """
    periods = materialize(
        ranges.filter(col("stored_at").isNotNull())
        .groupBy("topic", "run_id")
        .agg(F.min("stored_at").alias("start"), F.max("stored_at").alias("end"))
        .join(runs.select("run_id", "group_name"), "run_id", "left")
    )
    writer = struct("start", "run_id", "end", "group_name")
    starts = periods.select(
        "topic", unix_micros("start").alias("at"), writer.alias("later")
    )
    spans = periods.select(
        "topic",
        unix_micros("start").alias("since"),
        (unix_micros("end") + 1).alias("until"),
        writer.alias("earlier"),
    )
    return (
        intervals.points_in_ranges(starts, spans, ["topic"], "at", "since", "until")
        .filter(col("earlier") < col("later"))
        .select(
            "topic",
            least("earlier.run_id", "later.run_id").alias("run_a"),
            greatest("earlier.run_id", "later.run_id").alias("run_b"),
            col("later.start").alias("overlap_start"),
            least("earlier.end", "later.end").alias("overlap_end"),
            (col("earlier.group_name") == col("later.group_name")).alias("same_group"),
        )
    )
