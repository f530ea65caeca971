"""Text search: multi-term matching, context lines and an inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallymark.functions.text import (
    byte_size,
    fingerprint,
    split_nonempty_words,
    split_lines,
)
from tallymark.operators.joins import fits_broadcast, adaptive_skew_join
from tallymark.operators.lines import file_lines
from tallymark.operators.skew import rebalance_input

MAX_INLINE_TERMS = 500
MAX_INLINE_BYTES = 2**20
ANCHOR_LENGTH = 4


class TermMatcher:
    """Matches lines against a list of literal search terms.

    A small list is inlined in the query plan and checked against every line. A large list is
    joined to the lines on term prefixes, so the cost scales with the candidate matches rather than
    lines times terms. Both strategies return the same rows.
    """

    def __init__(self, terms: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        self._terms = terms.select("term").filter(col("term").isNotNull())
        n_terms, n_bytes = self._terms.agg(count("*"), F.sum(byte_size("term"))).first()
        self._inline = None
        if n_terms <= max_inline_terms and (n_bytes or 0) <= MAX_INLINE_BYTES:
            self._inline = sorted({row.term for row in self._terms.collect()})

    def matches(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and distinct `term` found in its `line_text`."""
        lines = rebalance_input(lines)
        line = col("line_text")
        if self._inline is not None:
            terms = lit(self._inline).cast("array<string>")
            return lines.withColumn(
                "term", explode(F.filter(terms, lambda t: line.contains(t)))
            )

        term_prefixes = self._terms.distinct().withColumn(
            "anchor", left("term", lit(ANCHOR_LENGTH))
        )
        lengths = term_prefixes.agg(collect_set(F.length("anchor"))).first()[0] or [0]
        ngrams = array_distinct(
            concat(*(_char_ngrams(line, length) for length in lengths))
        )
        if fits_broadcast(term_prefixes):
            candidates = lines.withColumn("anchor", explode(ngrams))
            joined = candidates.join(broadcast(term_prefixes), "anchor")
            return joined.filter(line.contains(col("term"))).drop("anchor")

        # Shuffle the n-grams with a line hash instead of the full text to reduce shuffle size.
        lines = lines.withColumn("_line", fingerprint(line))
        line_ngrams = lines.select("_line", explode(ngrams).alias("anchor")).distinct()
        candidate_terms = adaptive_skew_join(
            line_ngrams, term_prefixes, ["anchor"]
        ).drop("anchor")
        joined = adaptive_skew_join(lines, candidate_terms, ["_line"])
        return joined.filter(line.contains(col("term"))).drop("_line")


def _char_ngrams(text: Column, length: int) -> Column:
    """Return all character n-grams of size `length` in `text`."""
    if length == 0:
        return array(lit(""))
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)


def count_term_lines(files: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the matching lines and files for each row of `terms`."""
    match_counts = (
        TermMatcher(terms)
        .matches(file_lines(files).drop("line_no"))
        .groupBy("term")
        .agg(count("*").alias("n_lines"), count_distinct("file_id").alias("n_files"))
    )
    return terms.join(match_counts, "term", "left").select(
        "term_id",
        "term",
        zeroifnull("n_lines").alias("n_lines"),
        zeroifnull("n_files").alias("n_files"),
    )


def get_context_lines(files: DataFrame, substring: str, context: int) -> DataFrame:
    """Return the lines within `context` lines of a match, numbering each contiguous block.

    Blocks are computed within each file's row from its array of matching line numbers, which
    avoids a shuffle.
    """
    hits, max_gap = col("hits"), 2 * context + 1

    def is_block_boundary(prev_hit: Column, next_hit: Column) -> Column:
        return coalesce(next_hit - prev_hit > max_gap, lit(True))

    def build_block(first_hit: Column, last_hit: Column) -> Column:
        first_line = greatest(first_hit - context, lit(1))
        texts = F.slice("lines", first_line, last_hit + context - first_line + 1)
        return struct(first_line.cast("long").alias("first_line"), texts.alias("texts"))

    hit_line_nos = transform(
        "lines", lambda line, i: when(line.contains(substring), i + 1)
    )
    first_hits = F.filter(hits, lambda hit, i: is_block_boundary(get(hits, i - 1), hit))
    last_hits = F.filter(hits, lambda hit, i: is_block_boundary(hit, get(hits, i + 1)))
    return (
        files.filter(col("file_text").contains(substring))
        .withColumn("lines", split_lines("file_text"))
        .withColumn("hits", array_compact(hit_line_nos))
        .select(
            "file_id",
            posexplode(zip_with(first_hits, last_hits, build_block)).alias(
                "nth", "block"
            ),
        )
        .select(
            "file_id",
            "nth",
            "block.first_line",
            posexplode("block.texts").alias("at", "line_text"),
        )
        .select(
            "file_id",
            (col("first_line") + col("at")).alias("line_no"),
            "line_text",
            col("line_text").contains(substring).alias("is_match"),
            (col("nth").cast("long") + 1).alias("block_no"),
        )
    )


def build_word_postings(files: DataFrame) -> DataFrame:
    """Build an inverted index with the occurrence count and line numbers per word and file.

    Each posting list is bounded by its file's size, and frequent words are split across files.
    Files are repartitioned before tokenizing, since the text is smaller than its postings.
    """
    return (
        file_lines(rebalance_input(files, "file_id"))
        .select(
            explode(split_nonempty_words("line_text")).alias("word"),
            "file_id",
            "line_no",
        )
        .groupBy("word", "file_id")
        .agg(
            count("*").alias("n"), sort_array(collect_set("line_no")).alias("line_nos")
        )
    )
