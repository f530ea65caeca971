"""Jobs that process lines received on text sockets."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.folders import resolve_output_folder
from tallymark.operators import graph, words
from tallymark.plans.sql_terms import SOCKET_WORDS_CTE, floor_timestamp_sql
from tallymark.sources.tables import read_table, stream_table
from tallymark.streaming.counts import (
    HeavyHitterWords,
    LineWordCount,
    SlidingWordCount,
    TermLineCount,
)


def socket_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words separately for each one-second batch of lines, printing each batch's top ten."""
    job = LineWordCount(resolve_output_folder(spark, output, "socket_word_count"))
    return job.run(stream_table(spark, data_dir, "socket_lines"))


SOCKET_WORD_COUNT_SQL = f"""
WITH {SOCKET_WORDS_CTE}
SELECT {floor_timestamp_sql("arrived_at", 1)} AS batch_start, word, count(*) AS n
FROM socket_words GROUP BY ALL"""


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per word, with its position and a count of one."""
    return words.explode_word_pairs(read_table(spark, data_dir, "socket_lines"))


WORD_PAIRS_SQL = f"""
WITH {SOCKET_WORDS_CTE}
SELECT line_id, word_no::INT AS word_no, word, 1 AS n FROM socket_words"""


def sliding_word_counts(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 30,
    slide_seconds: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Count words in the line stream over sliding windows."""
    folder = resolve_output_folder(spark, output, "sliding_word_counts")
    job = SlidingWordCount(folder, window_seconds, slide_seconds)
    return job.run(stream_table(spark, data_dir, "socket_lines"))


SLIDING_WORD_COUNTS_SQL = f"""
WITH {SOCKET_WORDS_CTE}
SELECT {floor_timestamp_sql("arrived_at", 10)} - to_seconds(back) AS window_start, word, count(*) AS n
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM socket_words) GROUP BY ALL"""


def stream_term_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the streamed lines that contain each search term, per one-second batch."""
    terms = read_table(spark, data_dir, "search_terms")
    job = TermLineCount(
        resolve_output_folder(spark, output, "stream_term_counts"), terms
    )
    return job.run(stream_table(spark, data_dir, "socket_lines"))


STREAM_TERM_COUNTS_SQL = f"""
SELECT {floor_timestamp_sql("arrived_at", 1)} AS batch_start, term_id, count(*) AS n_lines,
    min(line_id) AS first_line_id
FROM socket_lines JOIN search_terms ON contains(line_text, term) GROUP BY ALL"""


def approx_heavy_words(
    spark: SparkSession, data_dir: str, share: float = 0.002, output: str | None = None
) -> DataFrame:
    """Find heavy hitters (words exceeding `share` of the line stream) using bounded state."""
    job = HeavyHitterWords(
        resolve_output_folder(spark, output, "approx_heavy_words"), share
    )
    return job.run(stream_table(spark, data_dir, "socket_lines"))


def word_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Rank words by PageRank over the word adjacency graph."""
    bigrams = words.extract_bigrams(read_table(spark, data_dir, "socket_lines"))
    scores = graph.page_rank(bigrams.toDF("node", "neighbour"), iterations, damping)
    return scores.toDF("word", "n_neighbours", "score")


_RANK_ITERATIONS = ",\n".join(
    f"""scores_{iteration + 1} AS (
    SELECT neighbour AS word, count(*) AS n_neighbours,
        0.15 + 0.85 * sum(score / n_neighbours) AS score
    FROM edges JOIN scores_{iteration} USING (word) GROUP BY neighbour)"""
    for iteration in range(10)
)
WORD_RANK_SQL = f"""
WITH pairs AS (
    SELECT unnest(words[:len(words) - 1]) AS a, unnest(words[2:]) AS b
    FROM (SELECT regexp_extract_all(line_text, '[^ ]+') AS words FROM socket_lines)),
edges (word, neighbour) AS MATERIALIZED (
    SELECT a, b FROM pairs WHERE a <> b UNION SELECT b, a FROM pairs WHERE a <> b),
scores_0 AS (SELECT word, count(*) AS n_neighbours, 1::DOUBLE AS score FROM edges GROUP BY word),
{_RANK_ITERATIONS}
SELECT * FROM scores_10"""
