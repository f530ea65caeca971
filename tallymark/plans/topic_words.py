"""Jobs that count and rank the words in topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymark.folders import resolve_output_folder
from tallymark.functions.clock import batch_start
from tallymark.functions.text import utf8_text
from tallymark.operators import sketches, words
from tallymark.operators.lines import file_lines
from tallymark.plans.sql_terms import (
    FILE_LINES_CTE,
    RECORD_WORDS_CTE,
    SOCKET_WORDS_CTE,
    floor_timestamp_sql,
    split_words_sql,
)
from tallymark.sinks.files import write_and_reload
from tallymark.sources.tables import read_table, stream_table
from tallymark.streaming.counts import (
    EventTimeWordCount,
    RecordWordCount,
    RunningWordTotals,
)

_BATCH_COUNTS = f"""{RECORD_WORDS_CTE},
batch_counts AS (SELECT batch_start, word, count(*) AS n FROM record_words GROUP BY ALL)"""


def _count_words_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "topic_records")
    return words.count_words(records, words.value_words(), batch_start())


def batch_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write word counts for each five-second batch of the record stream."""
    job = RecordWordCount(resolve_output_folder(spark, output, "batch_word_count"))
    return job.run(stream_table(spark, data_dir, "topic_records"))


BATCH_WORD_COUNT_SQL = f"WITH {_BATCH_COUNTS} SELECT * FROM batch_counts"


def batch_top_words(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the `n` most frequent words in each five-second batch."""
    return words.get_top_words(
        _count_words_per_batch(spark, data_dir), "batch_start", n
    )


BATCH_TOP_WORDS_SQL = f"""
WITH {_BATCH_COUNTS}
SELECT batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word))::INT AS rank_no, word, n
FROM batch_counts QUALIFY rank_no <= 50"""


def word_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the word counts of each five-second batch into an array sorted by word."""
    return words.collect_word_counts(
        _count_words_per_batch(spark, data_dir), "batch_start"
    )


WORD_COUNT_MAP_SQL = f"""
WITH {_BATCH_COUNTS}
SELECT batch_start, count(*) AS n_entries, list(struct_pack(word, n) ORDER BY word) AS entries
FROM batch_counts GROUP BY batch_start"""


def running_word_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of running totals per word over the record stream."""
    job = RunningWordTotals(resolve_output_folder(spark, output, "running_word_totals"))
    return job.run(stream_table(spark, data_dir, "topic_records"))


RUNNING_WORD_TOTALS_SQL = f"""
WITH {RECORD_WORDS_CTE}
SELECT word, count(*) AS n, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM record_words GROUP BY word"""


def event_time_word_counts(
    spark: SparkSession,
    data_dir: str,
    max_late_seconds: int = 30,
    max_early_seconds: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Count words per event-time minute; records too late or too early go to a side table."""
    folder = resolve_output_folder(spark, output, "event_time_word_counts")
    job = EventTimeWordCount(folder, max_late_seconds, max_early_seconds)
    return job.run(stream_table(spark, data_dir, "topic_records"))


EVENT_TIME_WORD_COUNTS_SQL = f"""
WITH {RECORD_WORDS_CTE}
SELECT {floor_timestamp_sql("created_at", 60)} AS minute_start, word, count(*) AS n FROM record_words
WHERE created_at BETWEEN arrived_at - INTERVAL 30 SECOND AND arrived_at + INTERVAL 5 SECOND
GROUP BY 1, 2"""


def word_count_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across files, socket lines and topic records, with one column per source."""
    line_col = col("line_text").alias("text")
    value_col = utf8_text("record_value").alias("text")
    return words.count_words_by_source(
        {
            "file": file_lines(read_table(spark, data_dir, "text_files")).select(
                line_col
            ),
            "socket": read_table(spark, data_dir, "socket_lines").select(line_col),
            "topic": read_table(spark, data_dir, "topic_records").select(value_col),
        }
    )


WORD_COUNT_ALL_SOURCES_SQL = f"""
WITH {FILE_LINES_CTE}, {SOCKET_WORDS_CTE}, {RECORD_WORDS_CTE},
tagged AS (
    SELECT unnest({split_words_sql("line_text")}) AS word, 'file' AS origin FROM file_lines
    UNION ALL SELECT word, 'socket' FROM socket_words
    UNION ALL SELECT word, 'topic' FROM record_words)
SELECT word, count(*) FILTER (origin = 'file') AS n_file,
    count(*) FILTER (origin = 'socket') AS n_socket, count(*) FILTER (origin = 'topic') AS n_topic,
    count(*) AS n_total
FROM tagged GROUP BY word"""


def topic_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` keywords for each topic, ranked by TF-IDF."""
    return words.get_top_tfidf_words(read_table(spark, data_dir, "topic_records"), n)


TOPIC_KEYWORDS_SQL = f"""
WITH {RECORD_WORDS_CTE},
counts AS (SELECT topic, word, count(*) AS n FROM record_words WHERE word <> '' GROUP BY ALL),
spread AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_topics,
        (SELECT count(DISTINCT topic) FROM counts) AS all_topics
    FROM counts),
scored AS (SELECT *, n * ln(all_topics / n_topics) AS score FROM spread WHERE n_topics < all_topics)
SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, word))::INT AS rank_no,
    word, n, n_topics, score
FROM scored QUALIFY rank_no <= 10"""


def trending_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top `n` words per minute by count growth over the previous minute."""
    return words.get_trending_words(read_table(spark, data_dir, "topic_records"), n)


TRENDING_WORDS_SQL = f"""
WITH {RECORD_WORDS_CTE},
counts AS (
    SELECT minute_start, word, count(*) AS n FROM record_words WHERE word <> '' GROUP BY ALL),
compared AS (
    SELECT c.*, coalesce(p.n, 0) AS n_before, (c.n + 10) / (n_before + 10) AS growth
    FROM counts c LEFT JOIN counts p
        ON p.word = c.word AND p.minute_start = c.minute_start - INTERVAL 1 MINUTE)
SELECT minute_start,
    (row_number() OVER (PARTITION BY minute_start ORDER BY growth DESC, word))::INT AS rank_no,
    word, n, n_before, growth
FROM compared WHERE n > n_before AND minute_start > (SELECT min(arrived_at) FROM topic_records)
QUALIFY rank_no <= 20"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words and vocabulary growth per minute without storing the words."""
    return sketches.estimate_vocabulary_growth(
        read_table(spark, data_dir, "topic_records")
    )


def approx_word_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a count-min sketch of all words and use it to estimate each search term's count."""
    sketch = sketches.build_count_min_sketch(
        read_table(spark, data_dir, "topic_records")
    )
    stored_sketch = write_and_reload(
        sketch, resolve_output_folder(spark, output, "approx_word_frequency")
    )
    return sketches.estimate_frequencies(
        stored_sketch, read_table(spark, data_dir, "search_terms")
    )
