"""Jobs that publish governed metrics and compute their standard breakdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from boardfoot.functions.periods import Period
from boardfoot.functions.text import format_month
from boardfoot.operators.joins import union_by_name
from boardfoot.semantic.definition import SALES_METRICS
from boardfoot.semantic.query import Metrics
from boardfoot.semantic.registry import (
    Definition,
    resolve_metric_view,
    open_metrics,
    register_metric_view,
    load_registered_metric_view,
)
from boardfoot.sources.lakehouse import Target, open_lakehouse
from boardfoot.star import Source

BUSINESS_DIMENSIONS = (
    "region_name",
    "channel_name",
    "mill_name",
    "product_family",
    "grade",
)
GRAINS = {
    "day": "order_date",
    "month": "order_month",
    "quarter": "order_quarter",
    "year": "order_year",
}

FAMILY_SHARES_BY_QUARTER_SQL = """
    SELECT *, try_divide(net_sales, sum(net_sales) OVER (PARTITION BY order_quarter)) AS sales_share
    FROM (
        SELECT
            order_quarter,
            product_family,
            measure(`Total Net Sales`) AS net_sales,
            measure(`Gross Margin Percent`) AS gross_margin_pct
        FROM sales_metrics
        GROUP BY ALL
    )
"""


def metric_view_publish(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: date | None = None,
    definition: Definition = SALES_METRICS,
    dimensions: Sequence[str] = ("order_month", *BUSINESS_DIMENSIONS),
) -> DataFrame:
    """Publish a metric view (sales metrics by default) and compute all of its measures.

    ``definition`` may be a YAML file path. By default, results are grouped by month and all business dimensions.
    """
    view = resolve_metric_view(definition)
    lakehouse = open_lakehouse(spark, target)
    register_metric_view(lakehouse, view)
    return open_metrics(
        spark, source, as_of, load_registered_metric_view(lakehouse, view.name)
    ).query(dimensions)


def operations_metrics_publish(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: date | None = None,
    window_days: int = 3,
) -> DataFrame:
    """Publish fill rate, inventory turns and mill yield, and return them by month, mill, product family and region.

    An order line counts as filled if it ships within ``window_days`` of its order date. Only order line measures are
    available by region. Query the published ``operations_metrics`` view for other groupings and filters.
    """
    lakehouse = open_lakehouse(spark, target)
    view = resolve_metric_view("operations_metrics").with_parameters(
        fill_window_days=window_days
    )
    register_metric_view(lakehouse, view)
    metrics = open_metrics(
        spark, source, as_of, load_registered_metric_view(lakehouse, view.name)
    )

    measures = [
        "Fill Rate",
        "Total Cogs",
        "Average Stock Value",
        "Inventory Turns",
        "Mill Yield Percent",
    ]
    conformed_groupings = {
        "month": ["Month"],
        "mill_name": ["Mill"],
        "product_family": ["Product Family"],
    }
    breakdowns = (
        metrics.breakdown(groupings, measures, "dimension")
        for groupings in (conformed_groupings, {"region_name": ["Region"]})
    )
    combined_df = union_by_name(breakdowns).withColumn(
        "month_start", format_month("month_start")
    )
    return _coalesce_dimensions(
        combined_df,
        ["month_start", "mill_name", "product_family", "region_name"],
        "value",
    )


def metric_view_adhoc_query(
    spark: SparkSession,
    source: Source,
    dimensions: Sequence[str] = ("Order Quarter", "Region"),
    measures: Sequence[str] | None = None,
    selections: Mapping[str, Any] | None = None,
    where: str | None = None,
    having: str | None = None,
    order_by: Sequence[str] = (),
    limit: int | None = None,
    period: Period | None = None,
    as_of: date | None = None,
    definition: Definition = SALES_METRICS,
) -> DataFrame:
    """Run an ad hoc query against a metric view, referencing fields by name or alias.

    See the ``Metrics`` methods for argument details. Defaults to all sales measures by quarter and region.
    """
    metrics = (
        open_metrics(spark, source, as_of, definition)
        .during(period)
        .selecting(selections)
        .where(where)
    )
    return metrics.query(dimensions, measures, having, order_by, limit)


def metric_view_sql_query(
    spark: SparkSession,
    source: Source,
    sql: str = FAMILY_SHARES_BY_QUARTER_SQL,
    as_of: date | None = None,
    definition: Definition = SALES_METRICS,
) -> DataFrame:
    """Run a SQL query that reads a metric view as a table and references its measures as ``measure(name)``.

    The default query returns each product family's margin and share of net sales by quarter.
    """
    return open_metrics(spark, source, as_of, definition).sql(sql)


def metrics_by_region(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return all sales measures by region, sorted by net sales descending."""
    return open_metrics(spark, source, as_of).query(
        ["Region"], order_by=["Total Net Sales desc"]
    )


def metrics_by_period(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return all sales measures by day, month, quarter and year, computing ratios from each period's totals."""
    groupings = {grain: [dimension] for grain, dimension in GRAINS.items()}
    breakdown_df = open_metrics(spark, source, as_of).breakdown(
        groupings, label="grain"
    )
    return _coalesce_dimensions(breakdown_df, list(GRAINS.values()), "period_start")


def metrics_by_dimension(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return all sales measures grouped separately by region, channel, mill, product family and grade."""
    groupings = {dimension: [dimension] for dimension in BUSINESS_DIMENSIONS}
    breakdown_df = open_metrics(spark, source, as_of).breakdown(
        groupings, label="dimension"
    )
    return _coalesce_dimensions(breakdown_df, BUSINESS_DIMENSIONS, "value")


def _coalesce_dimensions(
    breakdown_df: DataFrame, dimensions: Sequence[str], output_col: str
) -> DataFrame:
    """Coalesce mutually exclusive dimension columns into a single column."""
    label, *measures = (
        column for column in breakdown_df.columns if column not in dimensions
    )
    return breakdown_df.select(
        label, coalesce(*dimensions).alias(output_col), *measures
    )


def drill_down(
    metrics: Metrics, hierarchy: Sequence[str], share_measure: str
) -> DataFrame:
    """Return all measures for the grand total (``depth`` 0) and each level of a dimension hierarchy.

    ``share_of_parent`` is a group's ``share_measure`` divided by that of its parent group.
    """
    keys = [metrics.view.dimension(name).column for name in hierarchy]
    amount = col(metrics.view.measure(share_measure).column)
    levels_df = metrics.breakdown(
        {depth: keys[:depth] for depth in range(len(keys) + 1)}, label="depth"
    )

    def get_parent_amount(depth: int) -> Column:
        amount_at_depth = F.max(when(col("depth") == depth, amount)).over(
            Window.partitionBy(*keys[:depth])
        )
        return when(col("depth") == depth + 1, amount_at_depth)

    parent_amount = coalesce(*(get_parent_amount(depth) for depth in range(len(keys))))
    return levels_df.withColumn("share_of_parent", try_divide(amount, parent_amount))


def metrics_drill_region_mill(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return all sales measures as a grand total, by region, and by mill within each region."""
    return drill_down(
        open_metrics(spark, source, as_of), ["Region", "Mill"], "Total Net Sales"
    )


def metrics_by_customer_segment(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return all sales measures by current customer segment, without exposing customer identities."""
    return open_metrics(spark, source, as_of, "customer_metrics").query(
        ["Customer Segment"]
    )
