"""Word counts and derived statistics.

All counts are plain aggregates, so frequent words are combined map-side before the shuffle.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tallymark.folders import materialize
from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    minute_start,
)
from tallymark.functions.text import (
    split_nonempty_words,
    split_raw_words,
    split_words,
    utf8_text,
)
from tallymark.operators.joins import lookup_join, adaptive_skew_join
from tallymark.operators.ranking import get_top_n_per_group

# Additive smoothing for the growth ratio, so a rise from 0 to 2 does not outrank 50 to 500.
TREND_SMOOTHING = 10


def value_words() -> Column:
    """Split the record value into words, including empty ones."""
    return split_raw_words("record_value")


def nonempty_value_words() -> Column:
    """Split the record value into non-empty words."""
    return split_nonempty_words(utf8_text("record_value"))


def count_words(df: DataFrame, words: Column, *group_cols: Column | str) -> DataFrame:
    """Count each word in the `words` array per group, returning `group_cols`, `word` and `n`."""
    occurrences = df.select(*group_cols, explode(words).alias("word"))
    return occurrences.groupBy(*occurrences.columns).agg(count("*").alias("n"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum `n`, grouping by all other columns."""
    return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))


def explode_word_pairs(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per word, with its 1-based position and a count of 1."""
    words = lines.select(
        "line_id", posexplode(split_words("line_text")).alias("at", "word")
    )
    return words.select(
        "line_id", (col("at") + 1).alias("word_no"), "word", lit(1).alias("n")
    )


def get_top_words(counts: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the `n` most frequent words per group, breaking ties by code point order."""
    return get_top_n_per_group(counts, [group_col], [desc("n"), "word"], n).select(
        group_col, "rank_no", "word", "n"
    )


def collect_word_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Collect each group's counts into an array of entries, sorted by word.

    The array is a single value, so use this only for small groups such as a batch. Its size grows
    with the group's vocabulary, not with the number of occurrences.
    """
    entries = sort_array(collect_list(struct("word", "n")))
    return counts.groupBy(group_col).agg(
        count("*").alias("n_entries"), entries.alias("entries")
    )


def count_words_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count words in each source's `text`, with one `n_<name>` column per source and a total."""
    tagged_dfs = (
        df.select("text", lit(i).alias("source"))
        for i, df in enumerate(sources.values())
    )
    count_cols = [f"n_{name}" for name in sources]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .select("source", explode(split_words("text")).alias("word"))
        .groupBy("word")
        .agg(
            *(
                count_if(col("source") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
        .withColumn("n_total", reduce(add, map(col, count_cols)))
    )


def extract_bigrams(lines: DataFrame) -> DataFrame:
    """Return `word` and `next_word` for each pair of consecutive non-empty words in a line."""
    n_bigrams = greatest(size("words") - 1, lit(0))
    bigrams = arrays_zip(F.slice("words", 1, n_bigrams), F.slice("words", 2, n_bigrams))
    words = lines.select(split_nonempty_words("line_text").alias("words"))
    return words.select(inline(bigrams).alias("word", "next_word"))


def compute_bigram_shares(lines: DataFrame) -> DataFrame:
    """Compute each bigram's count and its share of all bigrams with the same first word."""
    bigram_counts = (
        extract_bigrams(lines).groupBy("word", "next_word").agg(count("*").alias("n"))
    )
    word_totals = bigram_counts.groupBy("word").agg(F.sum("n").alias("total"))
    return adaptive_skew_join(bigram_counts, word_totals, ["word"]).select(
        "word", "next_word", "n", (col("n") / col("total")).alias("share")
    )


def count_words_by_topic(records: DataFrame) -> DataFrame:
    """Count non-empty words per topic and materialize the result for reuse."""
    return materialize(count_words(records, nonempty_value_words(), "topic"))


def with_topic_frequency(counts: DataFrame) -> DataFrame:
    """Add `n_topics`, the number of topics containing each word, to per-topic word counts."""
    # Most distinct words are one-off IDs, so leave single-topic words out of the lookup table.
    shared_words = (
        counts.groupBy("word").agg(count("*").alias("n_topics")).filter("n_topics > 1")
    )
    return lookup_join(counts, materialize(shared_words), ["word"]).fillna(
        {"n_topics": 1}
    )


def get_top_tfidf_words(records: DataFrame, n: int) -> DataFrame:
    """Return the top `n` words per topic by TF-IDF, excluding words found in every topic."""
    counts = count_words_by_topic(records)
    total_topics = counts.agg(count_distinct("topic")).scalar()
    scored = (
        with_topic_frequency(counts)
        .filter(col("n_topics") < total_topics)
        .withColumn("score", col("n") * log(total_topics / col("n_topics")))
    )
    ranked = get_top_n_per_group(
        scored, ["topic"], [F.round("score", 6).desc(), "word"], n
    )
    return ranked.select("topic", "rank_no", "word", "n", "n_topics", "score")


def get_trending_words(records: DataFrame, n: int) -> DataFrame:
    """Return the top `n` words by minute-over-minute growth for each minute after the first."""
    counts = count_words(records, nonempty_value_words(), minute_start())
    # Each word has at most one row per minute, so frequent words do not skew this window.
    window = Window.partitionBy("word").orderBy("minute_start")
    gap_us = micros_between(lag("minute_start").over(window), "minute_start")
    n_before = when(
        gap_us == MINUTE * MICROS_PER_SECOND, lag("n").over(window)
    ).otherwise(0)
    first_minute = records.agg(F.min(minute_start())).scalar()
    trending = (
        counts.withColumn("n_before", n_before)
        .filter((col("n") > col("n_before")) & (col("minute_start") > first_minute))
        .withColumn(
            "growth", (col("n") + TREND_SMOOTHING) / (col("n_before") + TREND_SMOOTHING)
        )
    )
    ranked = get_top_n_per_group(
        trending, ["minute_start"], [desc("growth"), "word"], n
    )
    return ranked.select("minute_start", "rank_no", "word", "n", "n_before", "growth")
