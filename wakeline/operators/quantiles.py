"""Exact order statistics of groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's values at the given 1-based ranks in ascending order.

    Each rank is a function of the group size; fractional ranks are rounded up. Values are
    aggregated to counts before sorting, so a task sees only a group's distinct values. This suits
    values with a bounded range, such as durations in whole seconds.
    """

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("last_place") >= rank, col(value_col)))

    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "last_place": F.sum("count").over(group_window.orderBy(value_col)),
                "group_size": F.sum("count").over(group_window),
            }
        )
        .groupBy(*keys)
        .agg(
            *(
                get_value_at(rank_fn(col("group_size"))).alias(name)
                for name, rank_fn in rank_fns.items()
            )
        )
    )
