"""Jobs that scan, search and index text files."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.folders import materialize, resolve_output_folder
from tallymark.functions.text import split_words
from tallymark.operators import lines, search, words
from tallymark.plans.sql_terms import (
    FILE_LINES_CTE,
    floor_timestamp_sql,
    split_words_sql,
)
from tallymark.sinks.files import write_and_reload, write_text_lines
from tallymark.sinks.word_index import WordIndex
from tallymark.sources.tables import read_table, stream_table
from tallymark.sources.text import read_lines
from tallymark.streaming.counts import FileLineCount


def report_letter_lines(spark: SparkSession, path: str) -> DataFrame:
    """Print and return the counts of lines containing "a" and lines containing "b" at `path`."""
    counts = materialize(lines.build_letter_report(read_lines(spark, path)))
    print(counts.first().report, flush=True)
    return counts


def line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file into numbered lines, handling LF, CRLF and CR line endings."""
    return lines.file_lines(read_table(spark, data_dir, "text_files"))


LINE_SCAN_SQL = f"WITH {FILE_LINES_CTE} SELECT * FROM file_lines"


def lines_containing(
    spark: SparkSession, data_dir: str, substring: str = "b", output: str | None = None
) -> DataFrame:
    """Write the lines that contain `substring` to a folder of text files, and return them."""
    matches = lines.find_matching_lines(
        read_table(spark, data_dir, "text_files"), substring
    )
    write_text_lines(matches, resolve_output_folder(spark, output, "lines_containing"))
    return matches.drop("line_no")


LINES_CONTAINING_SQL = f"""
WITH {FILE_LINES_CTE}
SELECT file_id, line_text FROM file_lines WHERE contains(line_text, 'b')"""


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words across all files and write the counts to a table."""
    all_lines = lines.file_lines(read_table(spark, data_dir, "text_files"))
    counts = words.count_words(all_lines, split_words("line_text"))
    return write_and_reload(counts, resolve_output_folder(spark, output, "word_count"))


WORD_COUNT_SQL = f"""
WITH {FILE_LINES_CTE}
SELECT word, count(*) AS n
FROM (SELECT unnest({split_words_sql("line_text")}) AS word FROM file_lines) GROUP BY word"""


def term_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and files that contain each search term in a single scan."""
    return search.count_term_lines(
        read_table(spark, data_dir, "text_files"),
        read_table(spark, data_dir, "search_terms"),
    )


TERM_LINE_COUNTS_SQL = f"""
WITH {FILE_LINES_CTE}
SELECT term_id, term, count(file_id) AS n_lines, count(DISTINCT file_id) AS n_files
FROM search_terms LEFT JOIN file_lines ON contains(line_text, term) GROUP BY ALL"""


def match_context(
    spark: SparkSession, data_dir: str, substring: str = "req=1", context: int = 2
) -> DataFrame:
    """Return the lines that contain `substring`, with `context` lines before and after each."""
    files = read_table(spark, data_dir, "text_files")
    return search.get_context_lines(files, substring, context)


MATCH_CONTEXT_SQL = f"""
WITH {FILE_LINES_CTE},
near AS (
    SELECT *, contains(line_text, 'req=1') AS is_match FROM file_lines
    QUALIFY bool_or(is_match) OVER (
        PARTITION BY file_id ORDER BY line_no ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
placed AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS left_out
    FROM near)
SELECT file_id, line_no, line_text, is_match,
    dense_rank() OVER (PARTITION BY file_id ORDER BY left_out) AS block_no
FROM placed"""


def folder_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file, line, word and byte counts per folder, including subfolders."""
    return lines.compute_folder_totals(read_table(spark, data_dir, "text_files"))


FOLDER_TEXT_STATS_SQL = f"""
WITH {FILE_LINES_CTE},
per_file AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (line_text = '') AS n_blank,
        sum(len(regexp_extract_all(line_text, '[^ ]+'))) AS n_words
    FROM file_lines GROUP BY ALL),
folders AS (
    SELECT file_id, strlen(file_text) AS n_bytes, file_path[:cut] AS folder
    FROM (SELECT *, unnest(range(1, length(file_path) + 1)) AS cut FROM text_files)
    WHERE file_path[cut] = '/')
SELECT folder, count(*) AS n_files, coalesce(sum(n_lines), 0)::BIGINT AS n_lines,
    coalesce(sum(n_blank), 0)::BIGINT AS n_blank, coalesce(sum(n_words), 0)::BIGINT AS n_words,
    sum(n_bytes)::BIGINT AS n_bytes
FROM folders LEFT JOIN per_file USING (file_id) GROUP BY folder"""


def word_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index from words to files and lines, so searches avoid a full scan."""
    index = WordIndex(resolve_output_folder(spark, output, "word_index"))
    index.write(search.build_word_postings(read_table(spark, data_dir, "text_files")))
    return index.read()


WORD_INDEX_SQL = f"""
WITH {FILE_LINES_CTE}
SELECT word, file_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_id, line_no, unnest(string_split(line_text, ' ')) AS word FROM file_lines)
WHERE word <> '' GROUP BY ALL"""


def adjacent_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams within each line and compute the conditional probability of each next word."""
    return words.compute_bigram_shares(
        lines.file_lines(read_table(spark, data_dir, "text_files"))
    )


ADJACENT_WORD_COUNTS_SQL = f"""
WITH {FILE_LINES_CTE},
pairs AS (
    SELECT unnest(words[:len(words) - 1]) AS word, unnest(words[2:]) AS next_word
    FROM (SELECT regexp_extract_all(line_text, '[^ ]+') AS words FROM file_lines))
SELECT word, next_word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs GROUP BY word, next_word"""


def folder_watch_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of lines containing "a" and lines containing "b" as files arrive."""
    job = FileLineCount(resolve_output_folder(spark, output, "folder_watch_counts"))
    return job.run(stream_table(spark, data_dir, "text_files"))


FOLDER_WATCH_COUNTS_SQL = f"""
WITH {FILE_LINES_CTE},
minutes AS (
    SELECT {floor_timestamp_sql("modified_at", 60)} AS minute_start, count(DISTINCT file_id) AS n_files,
        count(line_text) AS n_lines, count(*) FILTER (contains(line_text, 'a')) AS num_as,
        count(*) FILTER (contains(line_text, 'b')) AS num_bs
    FROM text_files LEFT JOIN file_lines USING (file_id) GROUP BY ALL)
SELECT *, (sum(num_as) OVER so_far)::BIGINT AS total_as,
    (sum(num_bs) OVER so_far)::BIGINT AS total_bs
FROM minutes WINDOW so_far AS (ORDER BY minute_start)"""
