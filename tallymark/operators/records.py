"""Raw topic records: decoding, validation, concatenation by key, duplicates and relay matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymark.folders import materialize
from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    batch_start,
    micros_between,
    to_period_index,
)
from tallymark.functions.text import byte_size, is_malformed, utf8_text
from tallymark.operators.joins import lookup_join, salted_join
from tallymark.operators.ordered import as_of_join, offset_slices
from tallymark.operators.skew import hot_key_condition
from tallymark.schemas import (
    PARTITION,
    POSITION_COLUMNS,
    TOPIC_RECORDS_SCHEMA,
    require_schema,
)


def key_text() -> Column:
    """Decode the record key as UTF-8."""
    return utf8_text("record_key").alias("key_text")


def value_text() -> Column:
    """Decode the record value as UTF-8."""
    return utf8_text("record_value").alias("value_text")


def record_size() -> Column:
    """Return the combined size of the record key and value in bytes."""
    return byte_size("record_key") + byte_size("record_value")


def filter_keyed_records(records: DataFrame) -> DataFrame:
    """Return records with a non-null key, including those with an empty key."""
    return records.filter(col("record_key").isNotNull())


def decode(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each record's position and decoded key and value. Malformed UTF-8 never raises."""
    return records.select(*POSITION_COLUMNS, key_text(), value_text(), *extra_cols)


def flag_invalid_records(
    records: DataFrame, partitions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add a `reason` column with the first failed validation rule, or null for a valid record.

    Compacted topics require a key on every record and treat a null value as a tombstone. Other
    topics require a value and allow a null key.
    """
    known_partitions = partitions.select(*PARTITION, lit(True).alias("known"))
    compacted_topics = catalog.filter(col("cleanup_policy") == "compact").select(
        "topic", lit(True).alias("compacted")
    )
    is_compacted = col("compacted").isNotNull()
    reason = (
        when(col("known").isNull(), "unknown_partition")
        .when(is_malformed("record_key"), "malformed_key")
        .when(is_malformed("record_value"), "malformed_value")
        .when(is_compacted & col("record_key").isNull(), "null_key")
        .when(~is_compacted & col("record_value").isNull(), "null_value")
    )
    checked = require_schema(records, TOPIC_RECORDS_SCHEMA)
    enriched = lookup_join(
        lookup_join(checked, known_partitions, PARTITION), compacted_topics, ["topic"]
    )
    return enriched.select(*TOPIC_RECORDS_SCHEMA.names, reason.alias("reason"))


def concat_values_by_key(records: DataFrame) -> DataFrame:
    """Concatenate each key's values in log order within each batch.

    Each group collects only the text needed for its output. Hot keys are pre-aggregated by offset
    slice across many tasks, so the final task only has to merge a few partial results.
    """
    group_cols = ["batch_start", "topic", "key_text"]
    fragment = when(
        col("joined") != "", struct("partition_id", "record_offset", "joined")
    )
    agg_exprs = [
        concat_ws("", sort_array(collect_list(fragment))["joined"]).alias("joined"),
        F.sum("n_records").alias("n_records"),
    ]
    fragments = filter_keyed_records(records).select(
        batch_start(),
        key_text(),
        *POSITION_COLUMNS,
        value_text().alias("joined"),
        lit(1).alias("n_records"),
    )
    if (is_hot := hot_key_condition(fragments, group_cols)) is not None:
        partial_aggs = (
            fragments.filter(is_hot)
            .groupBy(*group_cols, "partition_id", offset_slices("record_offset"))
            .agg(F.min("record_offset").alias("record_offset"), *agg_exprs)
        )
        fragments = fragments.filter(~is_hot).union(
            partial_aggs.select(*fragments.columns)
        )
    return fragments.groupBy(*group_cols).agg(*agg_exprs)


def find_resent_duplicates(records: DataFrame, within_seconds: int) -> DataFrame:
    """Return positions of records that duplicate a lower offset within +/- `within_seconds`.

    `records` has the position columns, `arrived_at` and a `message` identifier that includes the
    partition. Arrival times are bucketed into periods of `within_seconds`. Within a period, every
    occurrence except the lowest offset is a duplicate, so only that one is compared with adjacent
    periods. Each record therefore joins to at most three rows, however often its message repeats.
    """
    # Most messages are unique, so a cheap count by 64-bit hash filters them out first.
    hashed = records.withColumn("short_hash", xxhash64("message"))
    duplicate_hashes = (
        hashed.groupBy("short_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates = materialize(
        lookup_join(
            hashed, materialize(duplicate_hashes), ["short_hash"], "left_semi"
        ).select(
            *POSITION_COLUMNS,
            "arrived_at",
            "message",
            to_period_index("arrived_at", within_seconds).alias("period"),
        )
    )
    min_offsets = (
        candidates.groupBy("message", "period")
        .agg(
            F.min("record_offset").alias("lowest_offset"),
            min_by("arrived_at", "record_offset").alias("lowest_at"),
        )
        .withColumn("period", explode(sequence(col("period") - 1, col("period") + 1)))
    )
    in_window = (
        F.abs(micros_between("lowest_at", "arrived_at"))
        <= within_seconds * MICROS_PER_SECOND
    )
    return (
        salted_join(candidates, min_offsets, ["message", "period"], "inner")
        .filter(in_window & (col("record_offset") != col("lowest_offset")))
        .select(
            *PARTITION,
            greatest("record_offset", "lowest_offset").alias("record_offset"),
        )
        .distinct()
    )


def match_first_relays(
    lines: DataFrame, records: DataFrame, within_seconds: int
) -> DataFrame:
    """Match each line to the first record with the same `content` up to `within_seconds` later.

    An as-of join avoids a row explosion when the same content is frequent in both streams. The
    record's position and `delay_us` are null for unmatched lines and lines with null content. A
    line is returned only if it or its match has `is_new` set.
    """
    matchable = lines.filter(col("content").isNotNull())
    candidates = lookup_join(
        records, matchable.select("content").distinct(), ["content"], "left_semi"
    )
    arrivals = candidates.groupBy("content", col("arrived_at").alias("relayed_at")).agg(
        F.min(struct(*POSITION_COLUMNS, "is_new")).alias("position")
    )
    nearest = as_of_join(
        matchable.select("content", "line_id", "arrived_at", "is_new"),
        materialize(arrivals),
        ["content"],
        "arrived_at",
        "relayed_at",
        forward=True,
    )
    delay = micros_between("arrived_at", "relayed_at")
    in_window = delay <= within_seconds * MICROS_PER_SECOND
    is_changed = col("is_new") | (in_window & col("position.is_new"))
    # Materialize first: Spark 4.1 loses a column when pushing this filter into the as-of join.
    matched = (
        materialize(nearest)
        .filter(is_changed)
        .select(
            "line_id",
            *(
                when(in_window, col("position")[name]).alias(name)
                for name in POSITION_COLUMNS
            ),
            when(in_window, delay).alias("delay_us"),
        )
    )
    null_content_lines = lines.filter(col("is_new") & col("content").isNull()).select(
        "line_id"
    )
    return matched.unionByName(null_content_lines, allowMissingColumns=True)
