"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

# None of these settings affect job results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # This type has Parquet statistics, so predicate pushdown on timestamps can skip old data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every column expression adds overhead to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tallymark") -> SparkSession.Builder:
    """Return a builder with the library's settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
