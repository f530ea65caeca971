"""Mergeable sketches for approximate distinct counts, word frequencies and delay quantiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    nth_value,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.functions.clock import DAY, micros_between, minute_start, to_period_index
from tallymark.operators.joins import lookup_join
from tallymark.operators.ordered import RunningAggregate, partition_by_slices
from tallymark.operators.records import filter_keyed_records
from tallymark.operators.traffic import grain
from tallymark.operators.words import nonempty_value_words

# HyperLogLog with 2**14 registers: at most 16 KiB, standard error 0.8%.
HLL_BITS = 14

# Count-Min sketch: overestimates by more than 0.01% of all words with probability below 0.1%.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**16

# KLL quantile sketch: rank error of about 0.07%, under 100 KiB.
KLL_SIZE = 4_096


def estimate_vocabulary_growth(records: DataFrame) -> DataFrame:
    """Estimate the per-minute and cumulative number of distinct words."""
    minute_sketches = materialize(
        records.select(minute_start(), explode(nonempty_value_words()).alias("word"))
        .groupBy("minute_start")
        .agg(
            count("*").alias("n_words"),
            hll_sketch_agg("word", HLL_BITS).alias("sketch"),
        )
    )
    by_day = partition_by_slices(
        minute_sketches, [], ["minute_start"], to_period_index("minute_start", DAY)
    )
    sketch = col("sketch")
    return by_day.scan(
        earlier=RunningAggregate(sketch, hll_union_agg, _union_sketches)
    ).rows.select(
        "minute_start",
        "n_words",
        hll_sketch_estimate(sketch).alias("distinct_words"),
        hll_sketch_estimate(_union_sketches(sketch, col("earlier"))).alias(
            "distinct_so_far"
        ),
    )


def _union_sketches(first: Column, second: Column) -> Column:
    """Merge two HLL sketches, skipping empty ones as Spark gives an empty union lower precision."""
    return (
        when(hll_sketch_estimate(first) == 0, second)
        .when(hll_sketch_estimate(second) == 0, first)
        .otherwise(hll_union(first, second))
    )


def build_key_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the record keys per topic and minute."""
    # The sketch ignores empty input, so prefix every key with a byte to count the empty key too.
    key = concat(lit(b"k"), "record_key")
    return (
        filter_keyed_records(records)
        .groupBy("topic", minute_start())
        .agg(
            count("*").alias("n_records"), hll_sketch_agg(key, HLL_BITS).alias("sketch")
        )
    )


def distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per topic and minute, per topic, per minute and overall."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.cube("topic", "minute_start")
        .agg(F.sum("n_records").alias("n_records"), estimate.alias("distinct_keys"))
        .select(grain(), "*")
    )


def _count_min_cells(word_hash: Column) -> Column:
    """Return a word's flattened cell index for each row of the Count-Min sketch."""
    return array(
        *(
            row * COUNT_MIN_WIDTH + pmod(xxhash64(word_hash, lit(row)), COUNT_MIN_WIDTH)
            for row in range(COUNT_MIN_DEPTH)
        )
    )


def build_count_min_sketch(records: DataFrame) -> DataFrame:
    """Build a Count-Min sketch of all words in the records, with one row per non-zero `cell`."""
    words = records.select(explode(nonempty_value_words()).alias("word"))
    hashed = words.select(xxhash64("word").alias("word_hash"))
    cells = hashed.select(explode(_count_min_cells(col("word_hash"))).alias("cell"))
    return cells.groupBy("cell").agg(count("*").alias("n"))


def estimate_frequencies(sketch: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimate each term's whole-word frequency from a Count-Min sketch. Never underestimates."""
    total = (
        sketch.filter(col("cell") < COUNT_MIN_WIDTH)
        .agg(zeroifnull(F.sum("n")))
        .scalar()
    )
    term_cells = terms.withColumn("cell", explode(_count_min_cells(xxhash64("term"))))
    cell_count = when(col("term") != "", zeroifnull("n")).otherwise(0)
    return (
        lookup_join(term_cells, sketch, ["cell"])
        .groupBy("term_id", "term")
        .agg(F.min(cell_count).alias("estimated_n"))
        .withColumn("total_words", total)
    )


def build_misra_gries_summary(counts: DataFrame, capacity: int) -> DataFrame:
    """Reduce `counts` (one row per word) to a Misra-Gries summary of at most `capacity` words.

    The largest evicted count is subtracted from the remaining counts. After any number of merges,
    a count is underestimated by at most `total / (capacity + 1)` (Agarwal et al., "Mergeable
    Summaries", 2012). The row with a null word holds the exact total and is left unchanged.
    """
    is_total = col("word").isNull()
    order_by = [is_total.desc(), desc("n"), col("word")]
    top_counts = counts.orderBy(*order_by).limit(capacity + 2)
    full_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = zeroifnull(nth_value("n", capacity + 2).over(full_window))
    summary = top_counts.withColumn(
        "n", when(is_total, col("n")).otherwise(col("n") - decrement)
    )
    return summary.filter(col("n") > 0)


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delay from record creation to arrival for each topic."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    sketch = kll_sketch_agg_bigint(micros_between("created_at", "arrived_at"), KLL_SIZE)
    values = kll_sketch_get_quantile_bigint(sketch, lit(list(quantiles.values())))
    per_topic = (
        records.filter(col("created_at").isNotNull())
        .groupBy("topic")
        .agg(count("*").alias("n_records"), values.alias("values"))
    )
    quantile_cols = (col("values")[i].alias(name) for i, name in enumerate(quantiles))
    return per_topic.select("topic", "n_records", *quantile_cols)
