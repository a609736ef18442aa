"""Load daily partitions of broadcasts into the lake and index them."""

from pyspark.sql import DataFrame

from wakeline import schema
from wakeline.reports.broadcasts import to_broadcasts
from wakeline.reports.index import build_index
from wakeline.reports.quality import get_delivered_days
from wakeline.scratch import checkpoint
from wakeline.sources import storage
from wakeline.sources.lake import BROADCASTS, INDEX, Lake


def rebuild_index(lake: Lake, days: DataFrame) -> None:
    """Rebuild the index for ``days`` from stored broadcasts, without reading other days or feeds.

    Reading the data back is cheaper than parsing it again, and guarantees that the index matches
    what was actually written. The files are already sorted slices of bounded size.
    """
    extra_keys = ["feed"] if lake.folders.per_feed else []
    lake.replace_days(INDEX, build_index(lake.scan(BROADCASTS, days), extra_keys), days)


def load_days(lake: Lake, broadcasts: DataFrame, days: DataFrame) -> None:
    """Overwrite the partitions for ``days`` with ``broadcasts``, then rebuild their index."""
    lake.replace_days(BROADCASTS, broadcasts, days)
    rebuild_index(lake, days)


def load_delivery(lake: Lake, reports: DataFrame) -> None:
    """Load a delivery of raw reports into the lake by overwriting daily partitions.

    Each delivered day replaces the stored one, even if it has no valid rows. Other partitions are
    left untouched, and the load is idempotent.
    """
    load_days(lake, to_broadcasts(reports), checkpoint(get_delivered_days(reports)))


def import_broadcasts(lake: Lake, source_dir: str) -> None:
    """Import and index typed broadcasts from a folder of Parquet files in any directory layout."""
    reader = lake.spark.read.option("recursiveFileLookup", True)
    broadcasts = reader.parquet(storage.to_escaped_spark_path(source_dir)).select(
        *schema.TYPED_COLUMNS
    )
    load_days(lake, broadcasts, checkpoint(broadcasts.select("date").distinct()))
