"""Weighted source mixing by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are ordered by a seeded hash and concatenated, once per epoch. The resulting
word stream is split into fixed-size blocks. Block positions in the mix (`seat`) are allocated to
the sources with the highest quotients votes / 1, votes / 3, votes / 5, ..., where `votes` is a
source's target in blocks. Shards are filled in that order, so each gets a whole number of blocks
per source and any contiguous range of shards approximates the target proportions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.llm.positions import hash_bucket, with_row_index, with_preceding_sum
from tallymark.operators.joins import lookup_join
from tallymark.operators.skew import get_num_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SEATS_PER_ROW = 4_096

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Its tables identify each source by `source_no`, its rank by name.

    - `sources`: each `source` with its `weight`, and its `source_size` and `target` in words.
    - `documents`: each `doc_id` with its `size`.
    - `blocks`: each selected block with its `shard` and `slot`.
    - `pieces`: the document segments in each block, given as `n_words` words of `doc_id` starting
      at `first_word`, in `epoch`.
    """

    block_words: int
    sources: DataFrame
    documents: DataFrame
    blocks: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of blocks per `shard` and `source`."""
        block_counts = self.blocks.groupBy("shard", "source_no").agg(
            count("*").alias("n_blocks")
        )
        source_names = self.sources.select("source_no", "source")
        return lookup_join(block_counts, source_names, ["source_no"]).select(
            "shard", "source", "n_blocks"
        )

    def usage(self) -> DataFrame:
        """Return each document's `size`, sampled word count (`taken`), source size and target."""
        sampled_word_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        sources = self.sources.select("source_no", "source", "source_size", "target")
        return (
            lookup_join(self.documents, sources, ["source_no"])
            .join(sampled_word_counts, "doc_id", "left")
            .withColumn("taken", zeroifnull("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def whole_copies(self) -> DataFrame:
        """Round the mix to whole documents and return `doc_id` and `copies` for those selected.

        A partially sampled document counts as a copy if its middle word is included.
        """
        midpoint = expr("size div 2 - first_word")
        midpoint_segments = self.pieces.filter(
            (midpoint >= 0) & (midpoint < col("n_words"))
        )
        return midpoint_segments.groupBy("doc_id").agg(
            count("*").cast("int").alias("copies")
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 4_096,
    min_blocks: int = 16_384,
    blocks_per_shard: int = 1_024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix weighted by `source`, with a budget of `budget_share` times the total word count.

    `weights` is either a mapping from source to weight (default 0) or a sequence that is cycled
    over the sources in code point order, null last. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed by weight. Blocks contain `block_words` words, or
    fewer if the mix would otherwise have fewer than `min_blocks` blocks. Only the last block of an
    exhausted source may be partial.

    Null text has zero words, a null source is treated as its own source, and sources with no words
    get no blocks. Quotient ties are broken by source order. Rows with a null id are dropped, and
    the rest are deduplicated by id, keeping the longest. Other columns are ignored, and empty input
    produces an empty mix. Only the sources table (one row per source) runs in a single task.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "need weights and a budget that are not negative, and an epoch or more"
        )

    doc_sizes = _compute_document_sizes(documents)
    sources = materialize(
        _with_targets(
            _compute_source_weights(doc_sizes, weights), budget_share, max_epochs
        )
    )
    total_words, max_source_docs = sources.agg(
        F.sum("source_size"), F.max("n_documents")
    ).first()
    budget = int(min(budget_share, max_epochs) * (total_words or 0))
    block_words = max(1, min(block_words, budget // min_blocks))

    source_lookup = sources.select("source_key", "source_no", "source_size")
    enriched_docs = lookup_join(doc_sizes, source_lookup, ["source_key"]).drop(
        "source", "source_key"
    )
    doc_hash = xxhash64(lit(seed), "doc_id")
    bucketed_docs = enriched_docs.withColumns(
        {
            "draw": doc_hash,
            "bucket": hash_bucket(
                documents.sparkSession, doc_hash, max_source_docs or 0
            ),
        }
    )
    doc_offsets = with_preceding_sum(
        bucketed_docs, ["source_no"], ["draw", "doc_id"], col("size"), "start"
    )

    allocations = _apportion_seats(sources, block_words, max_epochs)
    blocks = _select_blocks(allocations, block_words, seed).select(
        expr(f"seat div {blocks_per_shard}").alias("shard"),
        (col("seat") % blocks_per_shard).alias("slot"),
        "source_no",
        "block",
    )
    segments = _cut(doc_offsets, block_words, max_epochs).join(
        blocks, ["source_no", "block"]
    )
    return MixPlan(
        block_words, sources, enriched_docs.drop("source_size"), blocks, segments
    )


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    word_count = zeroifnull(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
    ).cast("long")
    size_and_source = struct(
        word_count.alias("size"), col("source").cast("string").alias("source")
    )
    return materialize(
        documents.filter("doc_id IS NOT NULL")
        .select(col("doc_id").cast("long"), size_and_source.alias("measured"))
        .groupBy("doc_id")
        .agg(F.max("measured").alias("measured"))
        .select("doc_id", "measured.*")
        # Use a non-null join key so that rows with a null source still match.
        .withColumn("source_key", coalesce(concat(lit("="), "source"), lit("")))
    )


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = (
        doc_sizes.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source")))
        )
    )
    if isinstance(weights, Mapping):
        keys = lit(["" if name is None else f"={name}" for name in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        weight = zeroifnull(try_element_at(weight_map, col("source_key")))
    else:
        weight = get(
            lit([float(w) for w in weights]), (col("source_no") - 1) % len(weights)
        )
    return sources.withColumn("weight", weight)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, using closed-form water-filling.

    Sources reach their caps in order of cap / weight. Treating each prefix of that order as capped
    gives a candidate level (words per unit of weight) for the rest. The true level is the maximum.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source_no")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget_share * F.sum("source_size").over(full_window)
    remaining_budget -= zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    level = zeroifnull(F.max("level").over(full_window))
    return (
        sources.withColumn(
            "level", when(weight > 0, try_divide(remaining_budget, remaining_weight))
        )
        .withColumn("target", least(cap.cast("double"), level * weight))
        .drop("level")
    )


def _apportion_seats(
    sources: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return each allocated `seat` with its source and that source's prior seat count, `won`."""
    cap = col("source_size") * max_epochs
    n_blocks = _ceil_div(cap, block_words)
    # Count an exhausted source's final partial block so that very small sources are not dropped.
    target_blocks = when(col("target") >= cap, n_blocks).otherwise(
        col("target") / block_words
    )
    active_sources = sources.filter("target > 0").select(
        "source_no",
        "source_size",
        n_blocks.alias("n_blocks"),
        target_blocks.alias("votes"),
    )
    n_sources, total_target_blocks = active_sources.agg(
        count("*"), F.sum("votes")
    ).first()
    n_seats = round(total_target_blocks or 0)
    # Rounding shifts less than one seat per source, and each source gains at most its share of those.
    max_seats = (
        ceil(col("votes") * (1 + (n_sources + 1) / (total_target_blocks or 1))) + 1
    )
    chunk_start = explode(sequence(lit(0), col("reach") - 1, lit(_SEATS_PER_ROW)))
    chunk_end = least(col("first") + _SEATS_PER_ROW, col("reach")) - 1
    quotients = (
        active_sources.withColumn("reach", least("n_blocks", max_seats))
        .withColumn("first", chunk_start)
        .repartition(
            get_num_shuffle_partitions(sources.sparkSession), "source_no", "first"
        )
        .withColumn("won", explode(sequence("first", chunk_end)))
        .withColumn("quotient", col("votes") / (2 * col("won") + 1))
        .select("source_no", "source_size", "n_blocks", "won", "quotient")
    )
    ranked = with_row_index(quotients, [desc("quotient"), "source_no", "won"], "seat")
    return ranked.filter(col("seat") < n_seats)


def _select_blocks(allocations: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each allocated seat a `block` from its source's word stream.

    A source completes one epoch before starting the next. Within an epoch, selection starts at a
    seeded offset and wraps around. Documents are already in random order, so this is a uniform
    sample, and it truncates at most a few documents, unlike sampling non-contiguous blocks.
    """
    source_size = col("source_size")
    seat_index = col("won")
    epoch = expr(f"won * {block_words} div source_size")
    first_block = _ceil_div(epoch * source_size, block_words)
    blocks_in_epoch = _ceil_div((epoch + 1) * source_size, block_words) - first_block
    offset = pmod(xxhash64(lit(seed), "source_no", epoch), blocks_in_epoch)
    return allocations.withColumn(
        "block", first_block + (seat_index - first_block + offset) % blocks_in_epoch
    )


def _cut(doc_offsets: DataFrame, block_words: int, max_epochs: int) -> DataFrame:
    """Split documents into segments at block boundaries for each epoch."""
    start = col("start")
    size = col("size")
    block = col("block")
    spanned_blocks = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    segment_start = greatest(start, block * block_words)
    segment_end = least(start + size, (block + 1) * block_words)
    return (
        doc_offsets.filter(size > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("start", start + col("epoch") * col("source_size"))
        .withColumn("block", explode(spanned_blocks))
        .withColumns(
            {
                "first_word": segment_start - start,
                "n_words": segment_end - segment_start,
            }
        )
        .select(
            "source_no", "block", "epoch", "doc_id", "size", "first_word", "n_words"
        )
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))
