"""Parse raw text reports into typed broadcasts."""

import datetime
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline import schema
from wakeline.functions.h3 import h3_cell
from wakeline.functions.parsing import (
    file_date,
    parse_code,
    parse_id,
    parse_measure,
    parse_time,
)
from wakeline.functions.wkb import wkb_point
from wakeline.operators.columns import ascending, with_columns_evaluated_once


def normalize_headers(records: DataFrame) -> DataFrame:
    """Rename legacy columns to their current names if the legacy ``MMSI`` header is present."""
    if schema.LEGACY_HEADERS["mmsi"] not in records.columns:
        return records
    return records.withColumnsRenamed(
        {old: new for new, old in schema.LEGACY_HEADERS.items()}
    )


def with_file_date(reports: DataFrame) -> DataFrame:
    """Add ``date``, parsed from the ``source_file`` name; null if the name has no valid date."""
    return with_columns_evaluated_once(reports, date=file_date(col("source_file")))


def filter_valid_ids(records: DataFrame) -> DataFrame:
    """Parse ``mmsi`` as a number and drop records without a valid vessel id."""
    return with_columns_evaluated_once(records, mmsi=parse_id(col("mmsi"))).filter(
        col("mmsi").isNotNull()
    )


def cast_numeric_columns() -> dict[str, Column]:
    """Return expressions that parse the eleven numeric broadcast columns from text, keyed by name."""
    measures = {name: parse_measure(col(name)) for name in schema.MEASURE_COLUMNS}
    return measures | {name: parse_code(col(name)) for name in schema.CODE_COLUMNS}


@functools.cache
def _build_cast_expressions() -> dict[str, Column]:
    """Build the numeric and timestamp cast expressions.

    Cached because nearly every job uses them and building them takes hundreds of JVM calls.
    """
    return cast_numeric_columns() | {"timestamp": parse_time(col("base_date_time"))}


def cast_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast text records that already have their file's ``date``; ``keep`` lists passthrough columns.

    Rows are dropped only for an invalid id. Other unparseable values become null. Duplicates,
    out-of-range coordinates and "not available" sentinels are preserved, so the lake reflects the
    data as received.
    """
    typed_records = filter_valid_ids(records).withColumns(_build_cast_expressions())
    return typed_records.select(*keep, *schema.TYPED_COLUMNS)


def to_broadcasts(reports: DataFrame) -> DataFrame:
    """Cast raw reports to broadcasts dated by ``source_file``, dropping rows with no valid date."""
    return cast_records(with_file_date(reports).filter(col("date").isNotNull()))


def with_geometry(broadcasts: DataFrame) -> DataFrame:
    """Add ``geometry``, the position as a WKB point."""
    return broadcasts.withColumn("geometry", wkb_point())


def with_h3_cell(positions: DataFrame) -> DataFrame:
    """Add ``h3_res15``, the position's highest-resolution H3 cell, unless the column exists."""
    if "h3_res15" in positions.columns:
        return positions
    return positions.withColumn("h3_res15", h3_cell())


def get_first_broadcasts_of_day(
    broadcasts: DataFrame, day: datetime.date, limit: int
) -> DataFrame:
    """Return a day's first ``limit`` broadcasts in storage order, numbered by ``position``."""
    sort_keys = ["mmsi", *schema.REPORT_ORDER]
    sort_order = ascending(
        *sort_keys, *(name for name in broadcasts.columns if name not in sort_keys)
    )
    first_rows = broadcasts.filter(col("date") == day).orderBy(*sort_order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy("date").orderBy(*sort_order))
    return first_rows.select(row_number.alias("position"), "*")
