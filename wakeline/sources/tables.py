"""Input tables for the named queries, each stored as a Parquet dataset in a common folder."""

from pyspark.sql import DataFrame, SparkSession

from wakeline import schema

# Explicit schemas avoid running a schema inference job every time a table is read.
SCHEMAS = {
    "raw_reports": schema.RAW_REPORTS,
    "reissued_reports": schema.RAW_REPORTS,
    "raw_archives": "path string, modified_at timestamp, content binary",
    "remote_archives": "url string, http_status int, content binary",
    "feed_runs": """
        feed string, base_url string, start_date date, end_date date, force_fetch boolean""",
    "sea_zones": """
        zone_id bigint, zone_name string, kind string, speed_limit_kn double,
        ref_lat double, ref_lon double, rings array<array<struct<lon: double, lat: double>>>""",
    "vessel_lookups": """
        lookup_id bigint, search_field string, search_text string,
        start_date date, end_date date""",
    "area_lookups": """
        area_id bigint, south double, north double, west double, east double,
        start_time timestamp, end_time timestamp""",
    "type_codes": "vessel_type bigint, vessel_group string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_reports(
    spark: SparkSession, tables_dir: str, name: str = "raw_reports"
) -> DataFrame:
    """Read a table of raw reports."""
    return read_table(spark, tables_dir, name)
