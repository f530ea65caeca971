"""Forecast each topic's record count one minute ahead."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    when,
    zeroifnull,
)

from tallymark.folders import materialize
from tallymark.functions.clock import MINUTE, to_period_index, to_period_start

HISTORY_MINUTES = 10

# Candidate weights for the previous minute's count. All are at least 0.5, so that the forecast
# responds quickly to outages and recoveries.
BLEND_WEIGHTS = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5)

# A forecast deviates from the previous count by at most this fraction of the latest count change.
MAX_ADJUSTMENT_RATIO = 0.1


def forecast_volume(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return predicted and actual counts per minute from `cutoff` on, for topics seen before it.

    A forecast blends the previous minute's count with the median of the previous ten. The weight
    minimizes absolute error on the minutes that end by `cutoff`. If no blend does better, this
    reduces to the naive forecast, which repeats the previous count.

    A median lags level shifts, so the adjustment is capped by `MAX_ADJUSTMENT_RATIO` and disabled
    in the first minute. Each change in count is an error of the naive forecast, so on any traffic
    the total error exceeds the naive forecast's by at most that same ratio.
    """
    cutoff_minute = to_period_index(lit(cutoff), MINUTE)
    counts = materialize(
        records.groupBy(
            "topic", to_period_index("arrived_at", MINUTE).alias("minute")
        ).agg(count("*").alias("n_records"))
    )
    series = _with_history(_fill_missing_minutes(counts, cutoff_minute))
    weight = _select_best_weight(series.filter(col("minute") < cutoff_minute))
    predicted = coalesce(
        when(col("minute") > cutoff_minute, _blend_forecast(weight)), "previous"
    )
    return series.filter(col("minute") >= cutoff_minute).select(
        "topic",
        to_period_start(col("minute"), MINUTE).alias("minute_start"),
        "n_records",
        predicted.alias("predicted"),
    )


def _fill_missing_minutes(counts: DataFrame, cutoff_minute: Column) -> DataFrame:
    """Zero-fill the missing minutes of each topic first seen before `cutoff_minute`."""
    topic_window = Window.partitionBy("topic").orderBy("minute")
    last_minute = counts.agg(F.max("minute")).scalar()
    spans = counts.select(
        "*",
        F.min("minute").over(topic_window).alias("began"),
        coalesce(lead("minute").over(topic_window) - 1, last_minute).alias(
            "silent_through"
        ),
    )
    minutes = posexplode(sequence("minute", "silent_through")).alias(
        "silent_for", "minute"
    )
    return (
        spans.filter(col("began") < cutoff_minute)
        .select("topic", "n_records", minutes)
        .withColumn(
            "n_records", when(col("silent_for") == 0, col("n_records")).otherwise(0)
        )
    )


def _with_history(series: DataFrame) -> DataFrame:
    topic_window = Window.partitionBy("topic").orderBy("minute")
    history = collect_list("n_records").over(
        topic_window.rowsBetween(-HISTORY_MINUTES, -1)
    )
    sorted_counts = sort_array("history")
    size = F.size("history")
    median = (
        get(sorted_counts, shiftright(size - 1, 1))
        + get(sorted_counts, shiftright(size, 1))
    ) / 2
    previous = get("history", size - 1)
    last_change = zeroifnull(F.abs(previous - get("history", size - 2)))
    return series.withColumn("history", history).withColumns(
        {
            "previous": previous,
            "usual": median,
            "leeway": MAX_ADJUSTMENT_RATIO * last_change,
        }
    )


def _blend_forecast(weight: float) -> Column:
    adjustment = (1 - weight) * (col("usual") - col("previous"))
    return col("previous") + greatest(least(adjustment, "leeway"), -col("leeway"))


def _select_best_weight(training: DataFrame) -> float:
    # Decimal sums are exact, so the choice does not depend on how the rows are partitioned.
    errors = training.agg(
        *(
            zeroifnull(
                F.sum(
                    F.abs(_blend_forecast(weight) - col("n_records")).cast(
                        "decimal(24, 2)"
                    )
                )
            )
            for weight in BLEND_WEIGHTS
        )
    ).first()
    return BLEND_WEIGHTS[errors.index(min(errors))]
