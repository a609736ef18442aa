"""Batch vessel lookups against the search index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from wakeline.functions.parsing import fold_text, parse_id
from wakeline.operators.columns import ascending
from wakeline.operators.lookups import join_lookup
from wakeline.operators.slices import range_partition
from wakeline.scratch import checkpoint, write_and_read

# Maps each text search field to the array column it searches in the index.
_SEARCH_ARRAY_COLUMNS = {
    "vessel_name": "vessel_names",
    "imo": "imos",
    "call_sign": "call_signs",
}


def _build_search_terms(field: str, texts: Column) -> Column:
    return transform(
        texts,
        lambda text: struct(
            lit(field).alias("search_field"), fold_text(text).alias("term")
        ),
    )


def search_index(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Match each lookup to index rows in its date range by MMSI, name, IMO number or call sign.

    Text must match an entry exactly, ignoring surrounding spaces and the case of ASCII letters.
    """
    index_terms = concat(
        _build_search_terms("mmsi", array(col("mmsi").cast("string"))),
        *(
            _build_search_terms(field, col(name))
            for field, name in _SEARCH_ARRAY_COLUMNS.items()
        ),
    )
    text = col("search_text")
    search_term = when(
        col("search_field") == "mmsi", parse_id(text).cast("string")
    ).otherwise(fold_text(text))
    result_columns = (
        "mmsi",
        "date",
        "message_count",
        "first_timestamp",
        "last_timestamp",
    )
    in_date_range = col("date").between(
        coalesce("start_date", "date"), coalesce("end_date", "date")
    )
    entries = index.select(*result_columns, inline_outer(array_distinct(index_terms)))
    matches = join_lookup(
        entries, lookups.withColumn("term", search_term), ["search_field", "term"]
    )
    return matches.filter(in_date_range).select("lookup_id", *result_columns)


def export_matches(
    broadcasts: DataFrame, matches: DataFrame, output_dir: str
) -> DataFrame:
    """Write the broadcasts of the vessel-days in ``matches``, sorted, to a new directory."""
    vessel_days = matches.groupBy("mmsi", "date").agg(count("*").alias("n_lookups"))
    matched_broadcasts = checkpoint(
        join_lookup(broadcasts, vessel_days, ["mmsi", "date"])
    )
    sort_keys = ["mmsi", "timestamp"]
    sorted_broadcasts = range_partition(
        matched_broadcasts, sort_keys
    ).sortWithinPartitions(*ascending(*sort_keys))
    return write_and_read(sorted_broadcasts, output_dir)
