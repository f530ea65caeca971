"""Mine recurring message templates.

Constant text shows up as bigrams that frequently occur at the same position in a message. The first
such bigram is the message's anchor, and messages with the same anchor form a family. A family's
template keeps each word on which most members agree. Positions are counted from the start of the
message or, for text after a variable-length field, from the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.functions.text import split_nonempty_words, utf8_text
from tallymark.operators.joins import lookup_join, adaptive_skew_join

WORDS_WILDCARD = "<*>"
NUMBER_WILDCARD = "<n>"

# Padding token that completes the bigram of a single-word message.
_END_TOKEN = ""


def find_templates(
    records: DataFrame,
    min_support: int = 5,
    min_cohesion: float = 0.2,
    min_agreement: float = 0.8,
) -> DataFrame:
    """Return each template with its record count, topic count and an example message.

    `<n>` stands for a run of digits and `<*>` for any words. Every record with a word is counted
    under exactly one template; records with no constant text fall back to `<*>`.

    A bigram is an anchor if its count is at least `min_support` and at least `min_cohesion` times
    the geometric mean of its words' counts at those positions. A family also needs `min_support`
    records. A word is included in the template if it appears in at least the fraction
    `min_agreement` of them, which must be greater than 0.5.
    """
    text = utf8_text("record_value")
    messages = records.filter(trim(col("record_value").cast("string")) != "").select(
        "topic", text.alias("text"), xxhash64("record_value").alias("text_hash")
    )
    masked_messages = _count_masked_messages(messages)
    members = materialize(_with_family(masked_messages, min_support, min_cohesion))
    templates = materialize(
        _build_consensus_templates(members, min_support, min_agreement)
    )
    # Use the member with the lowest text hash as the example: arbitrary but deterministic.
    template_stats = materialize(
        lookup_join(members, templates, ["family"])
        .groupBy(coalesce("template", lit(WORDS_WILDCARD)).alias("template"))
        .agg(
            F.sum("n").alias("n_records"),
            count_distinct("topic").alias("n_topics"),
            F.min("text_hash").alias("text_hash"),
        )
    )
    examples = (
        lookup_join(
            messages.drop("topic"),
            template_stats.select("text_hash"),
            ["text_hash"],
            "left_semi",
        )
        .groupBy("text_hash")
        .agg(F.min("text").alias("example"))
    )
    return template_stats.join(examples, "text_hash").drop("text_hash")


def _count_masked_messages(messages: DataFrame) -> DataFrame:
    """Mask numbers and count duplicates per topic, so later steps process each message only once."""
    return materialize(
        messages.groupBy(
            "topic", regexp_replace("text", "[0-9]+", NUMBER_WILDCARD).alias("masked")
        )
        .agg(count("*").alias("n"), F.min("text_hash").alias("text_hash"))
        .withColumn("shape", monotonically_increasing_id())
    )


def _with_family(
    masked_messages: DataFrame, min_support: int, min_cohesion: float
) -> DataFrame:
    bigrams = _extract_positional_bigrams(masked_messages)
    anchors = materialize(_find_anchor_bigrams(bigrams, min_support, min_cohesion))
    first_anchors = (
        lookup_join(bigrams, anchors, ["left", "right"], "inner")
        .groupBy("shape")
        .agg(min_by(xxhash64("left", "right"), "at").alias("family"))
    )
    return masked_messages.join(first_anchors, "shape", "left").drop("shape")


def _extract_positional_bigrams(masked_messages: DataFrame) -> DataFrame:
    """Return one row per bigram; `left` and `right` are hashes of each word and its position."""
    pos = col("at")
    positions = sequence(lit(0), greatest(size("words") - 2, lit(0)))
    return (
        masked_messages.withColumn("words", split_nonempty_words("masked"))
        .withColumn("at", explode(positions))
        .select(
            "shape",
            "n",
            pos,
            xxhash64(pos, get("words", pos)).alias("left"),
            xxhash64(pos + 1, coalesce(get("words", pos + 1), lit(_END_TOKEN))).alias(
                "right"
            ),
        )
    )


def _find_anchor_bigrams(
    bigrams: DataFrame, min_support: int, min_cohesion: float
) -> DataFrame:
    # Count bigrams and unigrams in a single pass. In unigram rows, the other side is null.
    counts = materialize(
        bigrams.groupingSets([["left", "right"], ["left"], ["right"]], "left", "right")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_support)
    )
    frequent = counts.dropna()
    for side, other in (("left", "right"), ("right", "left")):
        totals = counts.filter(col(other).isNull()).select(
            side, col("n").alias(f"n_{side}")
        )
        frequent = adaptive_skew_join(frequent, totals, [side])
    cohesion = col("n") / sqrt("n_left") / sqrt("n_right")
    return frequent.filter(cohesion >= min_cohesion).select("left", "right")


def _build_consensus_templates(
    members: DataFrame, min_support: int, min_agreement: float
) -> DataFrame:
    """Build a template for each family meeting `min_support`, with at most two words per position."""
    anchored = members.filter(col("family").isNotNull())
    words = split_nonempty_words("masked")
    families = (
        anchored.groupBy("family")
        .agg(F.sum("n").alias("size"), F.max(size(words)).alias("longest"))
        .filter(col("size") >= min_support)
    )
    # Positions counted from the end are negative; the last word is at -1.
    positions = explode(array("from_start", col("from_start") - col("length"))).alias(
        "at"
    )
    votes = (
        anchored.select("family", "n", words.alias("words"))
        .withColumn("length", size("words"))
        .select(
            "family", "n", "length", posexplode("words").alias("from_start", "word")
        )
        .select("*", positions)
        .groupBy("family", "at", "word")
        .agg(F.sum("n").alias("votes"), F.min("from_start").alias("earliest"))
    )
    entry = struct("at", "word", "earliest")
    is_from_end = col("at") < 0
    head_end = coalesce(array_max(col("head.at")) + 1, lit(0))
    return (
        adaptive_skew_join(votes, families, ["family"])
        .filter(col("votes") >= min_agreement * col("size"))
        .groupBy("family", "longest")
        .agg(
            sort_array(collect_list(when(~is_from_end, entry))).alias("head"),
            sort_array(collect_list(when(is_from_end, entry))).alias("tail"),
        )
        .withColumn("head_end", head_end)
        .withColumn(
            "tail", F.filter("tail", lambda token: token["earliest"] >= col("head_end"))
        )
        .select("family", _format_template().alias("template"))
    )


def _format_template() -> Column:
    def format_head_word(entry: Column, index: Column) -> Column:
        expected_pos = zeroifnull(get("head", index - 1)["at"] + 1)
        return concat_ws(
            " ", when(entry["at"] > expected_pos, WORDS_WILDCARD), entry["word"]
        )

    def format_tail_word(entry: Column, index: Column) -> Column:
        next_pos = zeroifnull(get("tail", index + 1)["at"])
        return concat_ws(
            " ", entry["word"], when(entry["at"] + 1 < next_pos, WORDS_WILDCARD)
        )

    n_covered = col("head_end") - zeroifnull(get("tail", 0)["at"])
    middle = when(n_covered < col("longest"), WORDS_WILDCARD)
    return concat_ws(
        " ",
        transform("head", format_head_word),
        middle,
        transform("tail", format_tail_word),
    )
