"""Mill reports: yield, production, inventory and a scorecard with sales. Mills that share a name are grouped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    try_divide,
)

from boardfoot.functions.periods import ALL_TIME, QUARTER, YEAR, Period
from boardfoot.operators.comparisons import compare_periods, sum_over_keys
from boardfoot.operators.joins import full_outer_join_summaries, union_by_name
from boardfoot.operators.ranking import rank_summary
from boardfoot.semantic.registry import open_metrics
from boardfoot.star import Source, StarSchema, open_star

# For each metric definition, maps scorecard columns to measure names.
SCORECARD_MEASURES = {
    "sales_metrics": {"units_sold": "Units Sold", "net_sales": "Total Net Sales"},
    "production_metrics": {"units_produced": "Units Produced"},
    "inventory_metrics": {"avg_daily_stock": "Average Daily Stock"},
    "logistics_metrics": {
        "ship_cost_usd": "Total Ship Cost",
        "avg_lead_time_days": "Average Lead Time",
    },
}


def _aggregate_by_mill(
    star: StarSchema,
    definition: str,
    grain: str,
    period: Period = ALL_TIME,
    **measures: str,
) -> DataFrame:
    """Aggregate measures by ``mill_name`` and ``month_start`` or ``quarter_start``, excluding rows with no date."""
    metrics = (
        open_metrics(star.spark, star, definition=definition)
        .during(period)
        .knowing("Date")
    )
    return metrics.query(["Mill", grain], list(measures.values())).toDF(
        "mill_name", f"{grain}_start", *measures
    )


def mill_yield_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each mill's monthly yield as total output over total input, using only runs that record both."""
    measures = {
        "units_produced": "Measured Output",
        "units_input": "Measured Input",
        "yield_pct": "Yield",
    }
    monthly_yields = _aggregate_by_mill(
        open_star(spark, source), "production_metrics", "month", **measures
    )
    return monthly_yields.where("units_input IS NOT NULL")


def mill_yield_margin_change(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank mills by yield improvement in the last full quarter, and include their margin change."""
    star = open_star(spark, source)
    period = Period.last_full(as_of, QUARTER, count=2)
    yields = _aggregate_by_mill(
        star,
        "production_metrics",
        "quarter",
        period,
        yield_pct="Yield",
        units_input="Measured Input",
    )
    margins = _aggregate_by_mill(
        star, "sales_metrics", "quarter", period, margin_pct="Gross Margin Percent"
    )
    comparison = compare_periods(
        union_by_name([yields.where("units_input IS NOT NULL"), margins]),
        keys=["mill_name"],
        is_now=Period.last_full(as_of, QUARTER).contains("quarter_start"),
        measures={"yield": "yield_pct", "margin": "margin_pct"},
    )
    return rank_summary(
        comparison, [desc_nulls_last("yield_change"), asc_nulls_last("mill_name")]
    )


def yield_vs_baseline(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compare each mill's baseline yield with the yield implied by its costs over the governed period.

    Standard cost excludes yield loss, so the ratio of standard to actual cost estimates the yield without any
    production data. This report has one row per mill id and includes mills without sales.
    """
    star = open_star(spark, source)
    lines = star.sales(
        "mill_id",
        "std_cost",
        "cogs_total",
        period=open_metrics(spark, star, as_of).period,
    )
    implied_yields = (
        lines.where("std_cost > 0")
        .groupBy("mill_id")
        .agg(
            count("*").alias("order_lines"),
            try_divide(F.sum("std_cost"), F.sum("cogs_total")).alias(
                "implied_yield_pct"
            ),
        )
    )
    mills = star.silver("dim_mill").select("mill_id", "mill_name", "yield_baseline_pct")
    return (
        mills.join(implied_yields, "mill_id", "left")
        .fillna(0, "order_lines")
        .withColumn("yield_gap", col("implied_yield_pct") - col("yield_baseline_pct"))
    )


def production_by_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise all production runs by mill and shift, with each shift's share of its mill's output."""
    production = open_metrics(spark, source, definition="production_metrics")
    shifts = production.query(["Mill", "Shift"], ["Runs", "Units Produced"]).fillna(
        0, "units_produced"
    )
    return shifts.withColumn(
        "share_of_mill",
        try_divide("units_produced", sum_over_keys("units_produced", "mill_name")),
    )


def inventory_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock on hand per mill and day, in units and at standard cost. Gaps are not forward-filled."""
    inventory = open_metrics(spark, source, definition="inventory_metrics")
    daily_stock = inventory.query(
        ["Mill", "Date"], ["Products", "Units On Hand", "Stock Value"]
    )
    return daily_stock.withColumnRenamed("date", "stock_date")


def inventory_turns(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute each mill's inventory turns for the last full year: COGS over average stock value on snapshot days."""
    star = open_star(spark, source)
    period = Period.last_full(as_of, YEAR)
    sales = open_metrics(spark, star, as_of).during(period)
    inventory = (
        open_metrics(spark, star, as_of, "inventory_metrics")
        .during(period)
        .knowing("Date")
    )

    cogs = sales.query(["Mill"], ["Total Cogs"])
    stock = inventory.query(
        ["Mill"], ["Valued Count Days", "Average Stock Value"]
    ).where("stock_days > 0")
    mills = full_outer_join_summaries([cogs, stock], ["mill_name"]).fillna(
        0, ["cogs_total", "stock_days"]
    )
    return mills.withColumn(
        "turns", expr("if(avg_stock_value > 0, cogs_total / avg_stock_value, NULL)")
    )


def mill_monthly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Join sales, production, inventory and freight measures by mill and month.

    Each fact table is aggregated before the join to avoid fan-out.
    """
    star = open_star(spark, source)
    summaries = [
        _aggregate_by_mill(star, definition, "month", **measures)
        for definition, measures in SCORECARD_MEASURES.items()
    ]
    return full_outer_join_summaries(summaries, ["mill_name", "month_start"])
