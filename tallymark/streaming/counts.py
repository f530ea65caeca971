"""Streaming counts of words, search terms and lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from tallymark.actions import side_by_side
from tallymark.folders import Folder
from tallymark.functions.clock import (
    DAY,
    LINE_BATCH_SECONDS,
    MICROS_PER_SECOND,
    batch_start,
    floor_time,
    micros_between,
    minute_start,
    to_period_index,
)
from tallymark.functions.text import split_nonempty_words, split_lines, split_words
from tallymark.operators.joins import lookup_join
from tallymark.operators.lines import letter_count_aggs
from tallymark.operators.ordered import partition_by_slices, preceding_sum
from tallymark.operators.search import TermMatcher
from tallymark.operators.sketches import build_misra_gries_summary
from tallymark.operators.words import (
    add_counts,
    count_words,
    get_top_words,
    value_words,
)
from tallymark.schemas import TOPIC_RECORDS_SCHEMA
from tallymark.sinks.batch_tables import BatchLog
from tallymark.sinks.console import PREVIEW_ROWS
from tallymark.streaming.job import IncrementalAggregationJob, PreviewJob

BATCH_COUNTS_SCHEMA = "batch_start timestamp, word string, n bigint"


class CountJob(IncrementalAggregationJob):
    """Base class for jobs that sum a count column `n`, grouped by all other columns."""

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return add_counts(aggregates_df)


class LineWordCount(CountJob, PreviewJob):
    """Counts the words of a line stream per one-second batch and prints each batch's top words."""

    interval_seconds = LINE_BATCH_SECONDS
    columns = ("arrived_at", "line_text")
    schema = BATCH_COUNTS_SCHEMA

    def __init__(self, folder: Folder, preview_rows: int = PREVIEW_ROWS):
        super().__init__(folder, preview_rows)

    def previews(self, aggregates_df: DataFrame) -> DataFrame:
        return get_top_words(aggregates_df, "batch_start", self.preview_rows)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return count_words(
            batch_df, split_words("line_text"), batch_start(LINE_BATCH_SECONDS)
        )


class RecordWordCount(CountJob):
    """Counts the words in record values per five-second batch."""

    columns = ("arrived_at", "record_value")
    schema = BATCH_COUNTS_SCHEMA

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return count_words(batch_df, value_words(), batch_start())


class RunningWordTotals(IncrementalAggregationJob):
    """Tracks each word's running total and first- and last-seen times in the record stream."""

    columns = ("arrived_at", "record_value")
    schema = "word string, n bigint, first_seen timestamp, last_seen timestamp"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        occurrences_df = batch_df.select(
            explode(value_words()).alias("word"),
            lit(1).alias("n"),
            col("arrived_at").alias("first_seen"),
            col("arrived_at").alias("last_seen"),
        )
        return self.merge(occurrences_df)

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class SlidingWordCount(CountJob):
    """Counts the words of a line stream in sliding windows.

    Words are pre-aggregated per slide, so only the counts are replicated across windows.
    """

    interval_seconds = LINE_BATCH_SECONDS
    columns = ("arrived_at", "line_text")
    schema = "window_start timestamp, word string, n bigint"

    def __init__(
        self, folder: Folder, window_seconds: int = 30, slide_seconds: int = 10
    ):
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(folder)
        self._window_seconds = window_seconds
        self._slide_seconds = slide_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        slide_start = floor_time("arrived_at", self._slide_seconds).alias("slide")
        window = F.window(
            "slide", f"{self._window_seconds} seconds", f"{self._slide_seconds} seconds"
        )
        slide_counts_df = count_words(batch_df, split_words("line_text"), slide_start)
        return self.merge(
            slide_counts_df.select(window["start"].alias("window_start"), "word", "n")
        )


class EventTimeWordCount(CountJob):
    """Counts words per event-time minute and quarantines late, early and undated records.

    Lateness is measured against each record's own arrival time rather than a watermark, so one
    producer's clock skew cannot make other producers' records late.
    """

    schema = "minute_start timestamp, word string, n bigint"
    reads_twice = True

    def __init__(
        self, folder: Folder, max_late_seconds: int = 30, max_early_seconds: int = 5
    ):
        super().__init__(folder)
        self.set_aside = BatchLog(
            folder / "set_aside", f"{TOPIC_RECORDS_SCHEMA.toDDL()}, reason string"
        )
        self._max_late_seconds = max_late_seconds
        self._max_early_seconds = max_early_seconds

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantined_df = batch_df.withColumn("reason", self._reason()).filter(
            col("reason").isNotNull()
        )
        side_by_side(
            batch_df.sparkSession,
            lambda: self.set_aside.write(quarantined_df, batch_id),
            lambda: self.table.add(self.summarise(batch_df), batch_id),
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        on_time_df = batch_df.filter(self._reason().isNull())
        return count_words(on_time_df, value_words(), minute_start("created_at"))

    def _reason(self) -> Column:
        delay_us = micros_between("created_at", "arrived_at")
        return (
            when(delay_us.isNull(), "undated")
            .when(delay_us > self._max_late_seconds * MICROS_PER_SECOND, "late")
            .when(delay_us < -self._max_early_seconds * MICROS_PER_SECOND, "early")
        )


class HeavyHitterWords(IncrementalAggregationJob):
    """Tracks the most frequent words of a line stream with a fixed-size Misra-Gries summary.

    Every word above `share` of all occurrences is reported, and none below `share / 2`. Counts are
    underestimated by at most `share / 8` of the total.
    """

    interval_seconds = LINE_BATCH_SECONDS
    columns = ("line_text",)
    schema = "word string, n bigint"

    def __init__(self, folder: Folder, share: float = 0.002):
        super().__init__(folder)
        self._share = share
        self.capacity = int(8 / share)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        words_df = batch_df.select(
            explode(split_nonempty_words("line_text")).alias("word")
        )
        return build_misra_gries_summary(
            words_df.rollup("word").agg(count("*").alias("n")), self.capacity
        )

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return build_misra_gries_summary(add_counts(aggregates_df), self.capacity)

    def result(self) -> DataFrame:
        counters_df = self.table.read()
        is_total = col("word").isNull()
        total_words = counters_df.filter(is_total).agg(F.sum("n")).scalar()
        heavy_hitters_df = counters_df.filter(
            ~is_total & (col("n") > 0.75 * self._share * total_words)
        )
        return heavy_hitters_df.select(
            "word", col("n").alias("estimated_n"), total_words.alias("total_words")
        )


class TermLineCount(IncrementalAggregationJob):
    """Counts, per one-second batch, the lines of a stream that contain each search term."""

    interval_seconds = LINE_BATCH_SECONDS
    columns = ("line_id", "arrived_at", "line_text")
    schema = "batch_start timestamp, term string, n_lines bigint, first_line_id bigint"

    def __init__(self, folder: Folder, terms: DataFrame):
        super().__init__(folder)
        self._terms = terms
        self._matcher = TermMatcher(terms)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        matches_df = self._matcher.matches(batch_df).select(
            batch_start(LINE_BATCH_SECONDS),
            "term",
            lit(1).alias("n_lines"),
            col("line_id").alias("first_line_id"),
        )
        return self.merge(matches_df)

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.groupBy("batch_start", "term").agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_id").alias("first_line_id"),
        )

    def result(self) -> DataFrame:
        term_counts_df = lookup_join(self.table.read(), self._terms, ["term"], "inner")
        return term_counts_df.select(
            "batch_start", "term_id", "n_lines", "first_line_id"
        )


class FileLineCount(IncrementalAggregationJob):
    """Counts lines containing "a" and lines containing "b" per minute of file modification time."""

    columns = ("modified_at", "file_text")
    schema = "minute_start timestamp, n_files bigint, n_lines bigint, num_as bigint, num_bs bigint"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        exploded_lines = posexplode_outer(split_lines("file_text")).alias(
            "at", "line_text"
        )
        return (
            batch_df.select(minute_start("modified_at"), exploded_lines)
            .groupBy("minute_start")
            .agg(
                count_if(zeroifnull("at") == 0).alias("n_files"),
                count("line_text").alias("n_lines"),
                *letter_count_aggs(),
            )
        )

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        count_columns = aggregates_df.drop("minute_start").columns
        return aggregates_df.groupBy("minute_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def result(self) -> DataFrame:
        minute_counts_df = self.table.read()
        prefix_sums = partition_by_slices(
            minute_counts_df, [], ["minute_start"], to_period_index("minute_start", DAY)
        ).scan(
            as_before=preceding_sum(col("num_as")),
            bs_before=preceding_sum(col("num_bs")),
        )
        return prefix_sums.rows.select(
            *minute_counts_df.columns,
            (col("as_before") + col("num_as")).alias("total_as"),
            (col("bs_before") + col("num_bs")).alias("total_bs"),
        )
