"""Jobs that train models on topic traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymark.folders import resolve_output_folder
from tallymark.models.batch_time import get_committed_batches, fit_batch_time
from tallymark.models.clusters import cluster_topics
from tallymark.models.feed_kinds import (
    FeedKindModel,
    get_majority_kinds,
    with_feed_kind,
)
from tallymark.models.templates import find_templates
from tallymark.models.volume import forecast_volume
from tallymark.plans import DEFAULT_TIMESTAMP
from tallymark.plans.sql_terms import GROUP_RANGES_CTE
from tallymark.schemas import POSITION_COLUMNS
from tallymark.sources.tables import read_table


def feed_kind_classifier(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = DEFAULT_TIMESTAMP,
    output: str | None = None,
) -> DataFrame:
    """Train and save a feed kind text classifier on records before `cut`; classify the rest."""
    records = read_table(spark, data_dir, "topic_records")
    catalog = read_table(spark, data_dir, "topic_catalog")
    is_training = col("arrived_at") < lit(cut)
    training = with_feed_kind(
        records.filter(is_training).select("topic", "record_value"), catalog
    )
    model = FeedKindModel(
        resolve_output_folder(spark, output, "feed_kind_classifier")
    ).fit(training)
    predictions = model.predict(records.filter(~is_training), *POSITION_COLUMNS)
    return with_feed_kind(predictions, catalog).select(
        *POSITION_COLUMNS, "feed_kind", "predicted_kind"
    )


def topic_kind_suggestions(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = DEFAULT_TIMESTAMP,
    output: str | None = None,
) -> DataFrame:
    """Suggest a feed kind per topic, to label new topics and spot possible mislabelling."""
    return get_majority_kinds(feed_kind_classifier(spark, data_dir, cut, output))


def topic_volume_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Forecast each topic's record count one minute ahead, to scale consumers in advance."""
    return forecast_volume(read_table(spark, data_dir, "topic_records"), cut)


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress batch duration on batch size per group and estimate five-second batch capacity."""
    batches = get_committed_batches(
        read_table(spark, data_dir, "consumed_ranges"),
        read_table(spark, data_dir, "job_runs"),
    )
    return fit_batch_time(batches)


BATCH_DURATION_MODEL_SQL = f"""
WITH {GROUP_RANGES_CTE},
batches AS (
    SELECT g.group_name, sum(greatest(until_offset - from_offset, 0))::BIGINT AS size,
        (epoch_us(max(stored_at)) - epoch_us(greatest(batch_at, started_at))) / 1e6 AS duration
    FROM group_ranges g JOIN job_runs USING (run_id)
    GROUP BY g.group_name, run_id, batch_at, started_at HAVING count(stored_at) = count(*)),
fitted AS (
    SELECT group_name, count(*) AS n_batches,
        CASE WHEN min(size) < max(size) THEN regr_slope(duration, size) END AS slope,
        CASE WHEN min(size) < max(size) THEN regr_intercept(duration, size) END AS intercept
    FROM batches GROUP BY group_name)
SELECT *, CASE WHEN slope > 0 AND intercept < 5 THEN (5 - intercept) / slope END AS capacity
FROM fitted"""


def topic_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster topics with similar messages, using only word counts as features."""
    return cluster_topics(read_table(spark, data_dir, "topic_records"), k)


def message_templates(
    spark: SparkSession, data_dir: str, min_support: int = 5
) -> DataFrame:
    """Extract recurring message templates from record values and count records per template."""
    return find_templates(read_table(spark, data_dir, "topic_records"), min_support)
