"""Vessel identifier validation, change history and identity resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lag,
    lead,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from wakeline.functions.parsing import fold_text
from wakeline.operators.columns import collect_sorted_set
from wakeline.operators.components import connected_components
from wakeline.operators.lookups import join_lookup
from wakeline.scratch import materialize

PLACEHOLDER_ID = 0
TEXT_FIELDS = ("vessel_name", "imo", "call_sign")

# Inclusive MMSI range allocated to each station class.
ID_CLASSES = {
    "shore": (2_000_000, 7_999_999),
    "ship": (200_000_000, 799_999_999),
    "tender": (982_000_000, 987_999_999),
    "aid": (992_000_000, 997_999_999),
}


def classify_mmsi(mmsi: Column) -> Column:
    """Return the station class of an MMSI, or ``other`` if it is outside the known ranges."""
    matches = [when(mmsi.between(*bounds), name) for name, bounds in ID_CLASSES.items()]
    return coalesce(*matches, lit("other"))


def is_valid_imo(imo: Column) -> Column:
    """Check that normalized text is ``IMO`` plus seven digits with a valid check digit.

    The first digit must not be 0.
    """
    *digits, check_digit = (
        F.ascii(substring(imo, pos, 1)) - ord("0") for pos in range(4, 11)
    )
    weighted_sum = sum(digit * weight for digit, weight in zip(digits, range(7, 1, -1)))
    return imo.rlike(r"\AIMO[1-9][0-9]{6}\z") & (weighted_sum % 10 == check_digit)


def validate_identifiers(broadcasts: DataFrame) -> DataFrame:
    """Return each vessel's MMSI class and the valid and invalid IMO numbers it reported."""
    imo = col("imo")
    return (
        broadcasts.select("mmsi", "imo")
        .distinct()
        .withColumn("imo", fold_text(imo))
        .groupBy("mmsi", classify_mmsi(col("mmsi")).alias("id_class"))
        .agg(
            collect_sorted_set(when(is_valid_imo(imo), imo)).alias("sound_imos"),
            collect_sorted_set(when(~is_valid_imo(imo), imo)).alias("unsound_imos"),
        )
    )


def _unpivot_normalized_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot text columns into rows of ``field`` and normalized ``value``, dropping blanks."""
    id_columns = [name for name in df.columns if name not in fields]
    values = create_map(
        *(part for name in fields for part in (lit(name), fold_text(col(name))))
    )
    return df.select(*id_columns, explode(values).alias("field", "value")).dropna(
        subset="value"
    )


def identity_periods(broadcasts: DataFrame) -> DataFrame:
    """Build validity periods (SCD Type 2) for each vessel's name, IMO number and call sign.

    Each day uses its most frequent value. The windows run over one row per vessel, field and day.
    """
    value_counts = broadcasts.groupBy("mmsi", "date", *TEXT_FIELDS).count()
    daily_modes = (
        _unpivot_normalized_values(value_counts, TEXT_FIELDS)
        .groupBy("mmsi", "field", "date", "value")
        .agg((-F.sum("count")).alias("rarity"))
        .groupBy("mmsi", "field", "date")
        .agg(F.min(struct("rarity", "value")).value.alias("value"))
    )
    field_window = Window.partitionBy("mmsi", "field")
    date_window = field_window.orderBy("date")
    return (
        daily_modes.withColumn(
            "changed", ~lag("value").over(date_window).eqNullSafe(col("value"))
        )
        .withColumn("period", count_if("changed").over(date_window))
        .groupBy("mmsi", "field", "period", "value")
        .agg(F.min("date").alias("valid_from"), count("*").cast("int").alias("n_days"))
        .withColumn(
            "valid_to", lead("valid_from").over(field_window.orderBy("valid_from"))
        )
        .select("mmsi", "field", "valid_from", "valid_to", "value", "n_days")
    )


def link_identities(broadcasts: DataFrame) -> DataFrame:
    """Cluster MMSIs that are transitively linked by a shared valid IMO number or call sign.

    Each MMSI is linked only to the lowest MMSI that reported the same identifier, so the edge
    count stays linear rather than quadratic when thousands of vessels share an identifier.
    """
    identifiers = materialize(broadcasts.select("mmsi", "imo", "call_sign").distinct())
    values = _unpivot_normalized_values(
        identifiers.filter(col("mmsi") != PLACEHOLDER_ID), ["imo", "call_sign"]
    )
    valid_values = values.filter((col("field") != "imo") | is_valid_imo(col("value")))
    shared_values = (
        valid_values.groupBy("field", "value")
        .agg(F.min("mmsi").alias("least"), F.max("mmsi").alias("greatest"))
        .filter(col("least") < col("greatest"))
    )
    edges = join_lookup(valid_values, shared_values, ["field", "value"]).select(
        "mmsi", "least"
    )
    roots = connected_components(edges)
    sizes = roots.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("n_linked")
    )
    return (
        identifiers.select("mmsi")
        .distinct()
        .join(roots, col("mmsi") == col("node"), "left")
        .select("mmsi", coalesce(col("root").cast("int"), "mmsi").alias("cluster_id"))
        .transform(join_lookup, sizes, ["cluster_id"], "left")
        .select(
            "mmsi", "cluster_id", (zeroifnull("n_linked") + 1).alias("cluster_size")
        )
    )
