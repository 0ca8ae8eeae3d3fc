"""Datasets for the executive sales dashboard: tiles, filters and rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from boardfoot.functions.numbers import ratio_or_zero, round_to_cents
from boardfoot.functions.periods import ALL_TIME, Period
from boardfoot.functions.text import format_month
from boardfoot.operators.comparisons import sum_over_keys
from boardfoot.operators.facets import facet_counts
from boardfoot.operators.joins import union_by_name
from boardfoot.operators.ranking import rank_summary, top_n
from boardfoot.reports.logistics import lead_time_box_plot
from boardfoot.semantic.definition import Field
from boardfoot.semantic.query import Metrics
from boardfoot.semantic.registry import open_metrics
from boardfoot.star import Source, open_star

KPIS = ("net_sales", "units", "avg_selling_price", "gross_margin_pct", "on_time_pct")
FILTER_DIMENSIONS = (
    "order_month",
    "region_name",
    "mill_name",
    "product_family",
    "channel_name",
    "grade",
)
DEFAULT_DAYS = 365
RANKING_SIZE = 20

# Default filter selections for the filtered tiles.
SOUTHEAST_OSB_TRADE = {
    "region_name": "Southeast",
    "product_family": "OSB",
    "channel_name": ["Contract", "Wholesale"],
    "mill_name": ["Aldermoss", "Cedarfen", "Elkspindle"],
}
SOUTHEAST_OSB_DECEMBER = {
    "order_month": "2025-12",
    "region_name": "Southeast",
    "product_family": "OSB",
}


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    selections: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Compute every tile of the dashboard, as rows of ``tile``, ``label`` and ``value``.

    The mill tile covers all time and shows the last 20 mills alphabetically; use ``top_mills`` to rank by sales.
    ``selections`` filters every tile except the lead time tiles by dimension value.
    """
    metrics = open_metrics(spark, source, as_of).selecting(selections)
    lead_times = (
        lead_time_box_plot(spark, metrics.star)
        .drop("timed_shipments")
        .withColumnRenamed("carrier", "label")
    )
    return union_by_name(
        [
            _build_metric_tiles(metrics),
            lead_times.unpivot("label", None, "tile", "value"),
        ]
    )


def _build_metric_tiles(metrics: Metrics) -> DataFrame:
    """Build the KPI counters and the four sales charts in one scan, flagging rows in the governed period."""
    period_flag = Field(
        "In Governed Period",
        metrics.period.sql(metrics.view.filter.date_column),
        "governed",
    )
    flagged_metrics = replace(
        metrics,
        view=replace(metrics.view, dimensions=(*metrics.view.dimensions, period_flag)),
    )
    grouping_sets = {
        "kpi": ["governed"],
        "sales_by_month": ["governed", "Order Month"],
        "sales_by_family": ["governed", "Product Family"],
        "on_time_by_region": ["governed", "Region"],
        "sales_by_mill": ["Mill"],
    }
    points = {
        "kpi": [_chart_point(lit(measure), measure) for measure in KPIS],
        "sales_by_month": [_chart_point(format_month("order_month"), "net_sales")],
        "sales_by_family": [_chart_point(col("product_family"), "net_sales")],
        "on_time_by_region": [_chart_point(col("region_name"), "on_time_pct")],
        "sales_by_mill": [_chart_point(col("mill_name"), "net_sales")],
    }
    aggregated = (
        flagged_metrics.during(ALL_TIME)
        .breakdown(grouping_sets, KPIS, "tile")
        .where("governed OR tile = 'sales_by_mill'")
    )

    # Fall back to the measures' values for empty input, so the KPI counters appear even when no lines match.
    fallback_kpis = (
        metrics.where("false")
        .query([], KPIS)
        .withColumns({"tile": lit("kpi"), "blank": lit(True)})
    )
    row_number = F.row_number().over(
        Window.partitionBy("tile").orderBy("blank", desc_nulls_last("mill_name"))
    )
    row_limit = f"CASE tile WHEN 'kpi' THEN 1 WHEN 'sales_by_mill' THEN {RANKING_SIZE} ELSE place END"
    tile_rows = (
        union_by_name([aggregated, fallback_kpis])
        .withColumn("place", row_number)
        .where(f"place <= {row_limit}")
    )

    tile_points = coalesce(
        *(when(col("tile") == tile, array(*points[tile])) for tile in grouping_sets)
    )
    return tile_rows.select("tile", inline(tile_points))


def _chart_point(label: Column, measure: str) -> Column:
    return struct(label.alias("label"), col(measure).cast("double").alias("value"))


def kpi_counters_filtered(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, Any] = SOUTHEAST_OSB_TRADE,
    as_of: date | None = None,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Return exactly one row with the five KPIs for the trailing ``days``, filtered by ``selections``.

    ``selections`` maps each dimension to a value or a list of values; an empty mapping applies no filter.
    """
    metrics = open_metrics(spark, source, as_of).during(
        Period.trailing_days(as_of, days)
    )
    return metrics.selecting(selections).query([], KPIS)


def dashboard_cross_filter(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, Any] = SOUTHEAST_OSB_DECEMBER,
    as_of: date | None = None,
) -> DataFrame:
    """Count the order lines for each filter value, applying only the *other* filters' selections.

    Months are displayed and selected as yyyy-MM. Values with no matching lines are kept so they can be greyed out.
    """
    counts = count_lines_by_facet(
        open_metrics(spark, source, as_of), FILTER_DIMENSIONS, selections
    )
    return counts.withColumnsRenamed(
        {"facet": "filter_name", "order_lines": "matching_lines"}
    )


def count_lines_by_facet(
    metrics: Metrics,
    dimensions: Sequence[str],
    selections: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Count ``order_lines`` per dimension (``facet``) and ``value``, filtered by the other dimensions' selections."""
    line_counts = metrics.query(dimensions, ["Order Lines"])
    if "order_month" in line_counts.columns:
        line_counts = line_counts.withColumn("order_month", format_month("order_month"))
    selections_by_column = {
        metrics.view.dimension(name).column: value
        for name, value in (selections or {}).items()
    }
    return facet_counts(line_counts, "order_lines", selections_by_column)


def top_mills(
    spark: SparkSession, source: Source, size: int = RANKING_SIZE
) -> DataFrame:
    """Rank the top mills by all-time net sales, with each mill's share of the ranked mills' total."""
    totals = open_metrics(spark, source).during(ALL_TIME).query(["Mill"], ["net_sales"])
    sort_order = [desc("net_sales"), asc_nulls_last("mill_name")]
    ranked_mills = top_n(
        totals.withColumn("net_sales", round_to_cents("net_sales")), sort_order, size
    )
    share = ratio_or_zero(col("net_sales"), sum_over_keys("net_sales"))
    return ranked_mills.select(
        "position", "mill_name", "net_sales", share.alias("share")
    )


def top_bottom_customers(
    spark: SparkSession, source: Source, size: int = RANKING_SIZE
) -> DataFrame:
    """List the customers with the highest and lowest all-time net sales.

    Both rankings reuse the same shuffle of per-customer totals, so the order lines are scanned once.
    """
    lines = open_star(spark, source).sales("customer_id", "net_sales")
    totals = lines.groupBy("customer_id").agg(
        round_to_cents(F.sum("net_sales")).alias("net_sales")
    )
    return union_by_name(
        top_n(totals, [sort_order, asc_nulls_last("customer_id")], size).select(
            lit(side).alias("side"), "position", "customer_id", "net_sales"
        )
        for side, sort_order in (
            ("top", desc("net_sales")),
            ("bottom", asc("net_sales")),
        )
    )


def product_family_mix(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Return each product family's share of net sales and units over the trailing ``days``."""
    families = _query_recent_family_metrics(
        spark, source, as_of, days, ["net_sales", "units"]
    )
    shares = {"sales_share": "net_sales", "unit_share": "units"}
    return families.withColumns(
        {
            name: ratio_or_zero(col(column), sum_over_keys(column))
            for name, column in shares.items()
        }
    )


def family_kpis_last_90_days(
    spark: SparkSession, source: Source, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Rank the product families by recent net sales, with their units, average price and margin."""
    measures = ["net_sales", "units_sold", "avg_selling_price", "gross_margin_pct"]
    families = _query_recent_family_metrics(spark, source, as_of, days, measures)
    return rank_summary(
        families, [round_to_cents("net_sales").desc(), asc_nulls_last("product_family")]
    )


def _query_recent_family_metrics(
    spark: SparkSession,
    source: Source,
    as_of: date | None,
    days: int,
    measures: Sequence[str],
) -> DataFrame:
    metrics = open_metrics(spark, source, as_of).during(
        Period.trailing_days(as_of, days)
    )
    return metrics.query(["Product Family"], measures)
