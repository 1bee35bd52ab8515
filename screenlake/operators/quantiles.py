"""Exact quantiles computed from value counts, so no task has to hold all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row of counts per group and distinct value of ``value_col``.

    ``frequency`` counts the rows with that value, ``below`` the group's rows with a lower value
    and ``total`` all rows in the group. If ``weight`` is given, rows are weighted by that column.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(*group_cols, value_col).agg(frequency.alias("frequency"))
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "below": F.sum("frequency").over(cumulative_window) - F.col("frequency"),
            "total": F.sum("frequency").over(full_window),
        }
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate that computes a ``histogram`` group's linearly interpolated quantile."""
    rank = (F.col("total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col(value_col).cast("double")))

    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
