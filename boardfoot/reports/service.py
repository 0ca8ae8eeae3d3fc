"""Delivery service reports: on-time rate declines, affected customers and fill rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lit, struct

from boardfoot.functions.periods import MONTH, Period
from boardfoot.operators.comparisons import compare_periods
from boardfoot.operators.joins import star_join
from boardfoot.operators.ranking import rank_all
from boardfoot.semantic.registry import resolve_metric_view, open_metrics
from boardfoot.session import pin
from boardfoot.star import Source, open_star

_LANE_KEYS = ["region_name", "mill_name"]


def on_time_slip(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Find the lanes (region and mill pairs) whose on-time rate fell month over month in the last full month.

    A lane needs at least one line in each month. Only a flag of 1 counts as on time; a null flag counts as late.
    """
    metrics = open_metrics(spark, source, as_of).during(
        Period.last_full(as_of, MONTH, count=2)
    )
    monthly_rates = metrics.query(
        [*_LANE_KEYS, "order_month"], ["order_lines", "on_time_pct"]
    )
    is_current_period = Period.last_full(as_of, MONTH).contains("order_month")
    comparison = compare_periods(
        monthly_rates,
        _LANE_KEYS,
        is_current_period,
        {"lines": "order_lines", "on_time": "on_time_pct"},
    )
    return comparison.where("on_time_change < 0").drop("lines_change")


def on_time_slip_customers(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank customers by late order lines in the last full month, on lanes whose on-time rate fell.

    This is the customer follow-up list for ``on_time_slip``. Ties are broken by most late units, then lowest id.
    """
    star = open_star(spark, source)
    lane = struct(*_LANE_KEYS).alias("lane")
    declining_lanes = pin(
        on_time_slip(spark, star, as_of).select(lane, lit(True).alias("slipped")),
        "slipped-lanes",
    )

    lines = star.sales(
        *_LANE_KEYS,
        "customer_id",
        "qty",
        "on_time_flag",
        period=Period.last_full(as_of, MONTH),
    )
    late_lines = lines.where(
        "customer_id IS NOT NULL AND NOT on_time_flag <=> 1"
    ).select(lane, "customer_id", "qty")
    customer_totals = (
        star_join(late_lines, {"lane": declining_lanes})
        .where("slipped")
        .groupBy("customer_id")
        .agg(count("*").alias("late_lines"), F.sum("qty").alias("late_units"))
    )
    return rank_all(
        customer_totals, [desc("late_lines"), desc("late_units"), asc("customer_id")]
    )


def region_fill_rate(
    spark: SparkSession, source: Source, window_days: int = 3, as_of: date | None = None
) -> DataFrame:
    """Compute each region's share of ordered units that shipped within ``window_days`` of the order date.

    Covers the governed period. Lines without a valid ship date count as unfilled.
    """
    definition = resolve_metric_view("fill_metrics").with_parameters(
        fill_window_days=window_days
    )
    regions = open_metrics(spark, source, as_of, definition).query(
        ["Region"], ["units", "Units Filled", "Fill Rate"]
    )
    return regions.withColumnRenamed("units", "units_ordered")
