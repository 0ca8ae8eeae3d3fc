"""Period-over-period and constant-mix comparisons. All inputs are pre-aggregated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def lag_by_months(
    measure: str, keys: Sequence[str], month_column: str, months: int
) -> Column:
    """Lag a measure by exactly ``months`` calendar months per key. Returns null if that month is missing."""
    month_index = expr(f"year(`{month_column}`) * 12 + month(`{month_column}`)")
    return F.max(measure).over(
        Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-months, -months)
    )


def compare_periods(
    summary_df: DataFrame,
    keys: Sequence[str],
    is_now: Column,
    measures: Mapping[str, str],
) -> DataFrame:
    """Pivot two periods into ``NAME_before``, ``NAME_now`` and ``NAME_change`` columns.

    ``measures`` maps each NAME to a column of ``summary_df``. A missing period yields nulls.
    """
    columns = []
    for name, measure in measures.items():
        previous, current = (
            F.max(when(in_period, col(measure))) for in_period in (~is_now, is_now)
        )
        columns += [previous.alias(f"{name}_before"), current.alias(f"{name}_now")]
        columns.append((current - previous).alias(f"{name}_change"))
    return summary_df.groupBy(*keys).agg(*columns)


def sum_over_keys(measure: Column | str, *keys: str) -> Column:
    """Sum a measure over a window partitioned by ``keys``, or over all rows if no keys are given."""
    return F.sum(measure).over(Window.partitionBy(*keys))
