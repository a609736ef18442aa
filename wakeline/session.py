"""SparkSession builder with default settings for wakeline jobs."""

from pyspark.sql import SparkSession

# These settings are for performance and housekeeping; they do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse the generated parsing code across jobs and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Reduce the overhead of unused plan descriptions and debug information.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` overrides ``DEFAULT_SETTINGS``."""
    config = DEFAULT_SETTINGS | (settings or {})
    return SparkSession.builder.appName("wakeline").config(map=config).getOrCreate()
