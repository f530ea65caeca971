"""Classify records by feed kind based on their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expm1,
    get,
    greatest,
    lit,
    log,
    min_by,
    rint,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from tallymark.folders import Folder, materialize
from tallymark.models.panels import PANEL_COLUMN, PanelLayout
from tallymark.operators.joins import lookup_join, tiered_lookup_join
from tallymark.operators.words import count_words, nonempty_value_words

_KIND_COLUMNS = ["feed_kind", "prior", "cost"]
_KINDS_PER_PANEL = 16

# Log-probabilities are stored as fixed-point integers. This makes their sums independent of the
# order of addition, so identical record values always get the same prediction.
_FIXED_POINT_SCALE = 2**24


def with_feed_kind(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the manually labelled `feed_kind` of each record's topic, or null if it has none."""
    return lookup_join(records, catalog.select("topic", "feed_kind"), ["topic"])


class FeedKindModel:
    """Multinomial naive Bayes with add-one smoothing, saved as two tables in a folder.

    A kind's score is its `prior`, minus its `cost` for each in-vocabulary word, plus a `gain` for
    each word seen with it in training. Gains are stored sparsely, one per row, and applied with a
    join, so the model scales to any number of words and kinds. Out-of-vocabulary words are ignored.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._kinds_path = (folder / "kinds").path
        self._weights_path = (folder / "weights").path

    def fit(self, labelled: DataFrame) -> FeedKindModel:
        """Train on the records that have a `feed_kind` and at least one word, and save the model."""
        # Append a null sentinel word to each record; its count per kind is the record count.
        words = array_append(nonempty_value_words(), lit(None).cast("string"))
        has_words = trim(col("record_value").cast("string")) != ""
        examples = labelled.filter(col("feed_kind").isNotNull() & has_words)
        counts = materialize(count_words(examples, words, "feed_kind"))

        n, is_word = col("n"), col("word").isNotNull()
        vocabulary_size = counts.agg(count_distinct("word")).scalar()
        kinds = counts.groupBy("feed_kind").agg(
            F.sum(when(~is_word, n)).alias("n_records"),
            F.sum(when(is_word, n)).alias("n_words"),
        )
        kinds.select(
            "feed_kind",
            _fixed_point_log(col("n_records")).alias("prior"),
            _fixed_point_log(col("n_words") + vocabulary_size).alias("cost"),
        ).write.parquet(self._kinds_path)

        # Flag one row per word so that summing across kinds counts each known word only once.
        row_number = F.row_number().over(
            Window.partitionBy("word").orderBy("feed_kind")
        )
        counts.filter(is_word).select(
            "word",
            "feed_kind",
            _fixed_point_log(n + 1).alias("gain"),
            (row_number == 1).alias("counts"),
        ).write.parquet(self._weights_path)
        return self

    def predict(self, records: DataFrame, *key_cols: str) -> DataFrame:
        """Return `key_cols` and `predicted_kind` for every record that has at least one word."""
        kinds = self._spark.read.parquet(self._kinds_path)
        panels = PanelLayout(kinds.count(), _KINDS_PER_PANEL)
        evidence = self._evidence(records, key_cols, kinds, panels)
        evidence = evidence.withColumn("fallbacks", _fallback_kinds(kinds))

        def score_kind(kind: Column, gain: Column | int) -> Column:
            score = kind["prior"] + gain - kind["cost"] * col("n_known")
            return struct(score.alias("score"), kind["feed_kind"].alias("kind"))

        # A kind that shares no word with the record has a null gain, so its score sorts lowest.
        best = greatest(
            array_max(transform("fallbacks", lambda kind: score_kind(kind, 0))),
            *(
                score_kind(get("candidates", i), col(lane))
                for i, lane in enumerate(panels.lanes)
            ),
        )
        if panels.n_classes <= panels.width:
            return evidence.select(*key_cols, best["kind"].alias("predicted_kind"))
        return (
            evidence.withColumn(
                "n_known", F.sum("n_known").over(Window.partitionBy(*key_cols))
            )
            .groupBy(*key_cols)
            .agg(F.max(best)["kind"].alias("predicted_kind"))
        )

    def _evidence(
        self,
        records: DataFrame,
        key_cols: tuple[str, ...],
        kinds: DataFrame,
        panels: PanelLayout,
    ) -> DataFrame:
        """Sum gains and known words per record and panel, with the panel's kinds in `candidates`."""
        kinds = kinds.withColumn(
            "number", F.row_number().over(Window.orderBy("feed_kind")) - 1
        )
        weights = panels.pack(
            lookup_join(
                self._spark.read.parquet(self._weights_path), kinds, ["feed_kind"]
            ),
            "number",
            "gain",
            bool_or("counts").alias("counts"),
            F.sum(rint(expm1(col("gain") / _FIXED_POINT_SCALE))).alias("times_seen"),
        )
        words = records.select(*key_cols, explode(nonempty_value_words()).alias("word"))
        gains = (F.sum(lane).alias(lane) for lane in panels.lanes)
        sums = (
            tiered_lookup_join(words, weights, ["word"], "times_seen")
            .groupBy(*key_cols, zeroifnull(PANEL_COLUMN).alias(PANEL_COLUMN))
            .agg(*gains, count_if("counts").alias("n_known"))
        )
        candidates = kinds.groupBy(
            panels.panel_of(col("number")).alias(PANEL_COLUMN)
        ).agg(sort_array(collect_list(struct(*_KIND_COLUMNS))).alias("candidates"))
        return lookup_join(sums, candidates, [PANEL_COLUMN])


def _fixed_point_log(value: Column) -> Column:
    return (log(value) * _FIXED_POINT_SCALE).cast("long")


def _fallback_kinds(kinds: DataFrame) -> Column:
    """Return the kinds that can score highest with no gain: the Pareto front of prior and cost.

    Their record counts are distinct, so there are fewer than sqrt(2 * total records) of them.
    """
    lowest_cost_kind = F.min(struct("cost", "feed_kind")).alias("best")
    best_per_prior = (
        kinds.groupBy("prior").agg(lowest_cost_kind).select("prior", "best.*")
    )
    running_min_cost = F.min("cost").over(Window.orderBy(desc("prior")))
    pareto_front = best_per_prior.withColumn("cheapest", running_min_cost).filter(
        "cost = cheapest"
    )
    return pareto_front.agg(collect_list(struct(*_KIND_COLUMNS))).scalar()


def get_majority_kinds(predictions: DataFrame) -> DataFrame:
    """Return each topic's most frequently predicted kind and the number of records that differ."""
    votes = predictions.groupBy("topic", "feed_kind", "predicted_kind").agg(
        count("*").alias("n")
    )
    sort_key = struct(-col("n"), "predicted_kind")
    return votes.groupBy("topic", "feed_kind").agg(
        min_by("predicted_kind", sort_key).alias("suggested_kind"),
        F.sum("n").alias("n_records"),
        (F.sum("n") - F.max("n")).alias("n_strays"),
    )
