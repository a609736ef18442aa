"""Small helpers for adding, ordering and collecting columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    collect_set,
    inline,
    sort_array,
    struct,
)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, which
    repeats expensive parsing or trigonometry. Wrapping it in a generator prevents that.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, inline(array(values)))


def ascending(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last; NaN sorts after all numbers."""
    return [asc_nulls_last(name) for name in names]


def collect_sorted_set(column: Column | str) -> Column:
    """Collect distinct non-null values into an ascending array, treating all NaNs as equal."""
    return sort_array(array_distinct(collect_set(column)))
