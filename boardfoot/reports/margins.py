"""Margin analysis: product family margins adjusted for channel mix, and year-over-year margin bridges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, try_divide, when

from boardfoot.functions.numbers import ratio_or_zero
from boardfoot.functions.periods import ALL_TIME, YEAR, Period
from boardfoot.operators.comparisons import lag_by_months, sum_over_keys
from boardfoot.semantic.registry import open_metrics
from boardfoot.session import pin
from boardfoot.star import ATTRIBUTES, Source, open_star

BRIDGE_DIMENSIONS = ("product_family", "region_name")

# Per-cell formulas, where suffix 0 is the prior period and 1 the current one: q is units, s sales, c COGS, b standard
# cost and m margin. "growth" is current over prior total units; "loading" is prior COGS per dollar of standard cost.
EFFECTS = {
    "volume": "(growth - 1) * m0",
    "mix": "(q1 / q0 - growth) * m0",
    "price": "s1 - q1 * s0 / q0",
    "cost": "q1 * c0 / q0 - b1 * loading",
    "yield": "b1 * loading - c1",
}

# Amounts below a tenth of a cent are floating-point rounding error and are treated as zero.
_NOISE_THRESHOLD = 0.001


def margin_at_fixed_channel_mix(
    spark: SparkSession,
    source: Source,
    families: Sequence[str] = ("OSB", "Plywood"),
    as_of: date | None = None,
) -> DataFrame:
    """Compare product family margins by region, holding the channel mix constant.

    ``standard_margin_pct`` weights each channel's margin by that channel's sales across all the compared
    families and regions, so a family doesn't look better merely for selling more through a high-margin channel.
    """
    metrics = open_metrics(spark, source, as_of).selecting({"Product Family": families})
    channels = metrics.query(
        ["Region", "Product Family", "Channel"],
        ["net_sales", "cogs_total", "gross_margin_pct"],
    )
    weighted = channels.withColumn("weight", sum_over_keys("net_sales", "channel_name"))
    total_sales = F.sum("net_sales")
    return weighted.groupBy("region_name", "product_family").agg(
        total_sales.alias("net_sales"),
        ratio_or_zero(total_sales - F.sum("cogs_total"), total_sales).alias(
            "gross_margin_pct"
        ),
        F.expr(
            "try_divide(sum(weight * gross_margin_pct), sum(weight)) AS standard_margin_pct"
        ),
    )


def compute_margin_bridge(
    lines: DataFrame, cells: Sequence[str], is_current_period: Column
) -> DataFrame:
    """Decompose the margin change between two periods into additive ``EFFECTS``, grouped by the ``cells`` columns.

    ``lines`` holds the gold order lines of both periods. A cell with no prior sales is attributed entirely to mix.
    Products with no positive standard cost fall back to actual cost, so they show no change in yield.
    """
    amount_exprs = {
        "q": "qty",
        "s": "net_sales",
        "c": "cogs_total",
        "b": "if(std_cost > 0, std_cost, cogs_total)",
    }
    totals = (
        lines.withColumn("period", is_current_period.cast("int"))
        .groupBy(*cells)
        .agg(
            *(
                F.expr(f"sum(if(period = {period}, {expr}, 0)) AS {prefix}{period}")
                for prefix, expr in amount_exprs.items()
                for period in (0, 1)
            )
        )
    )
    if set(cells) <= ATTRIBUTES.keys():
        growth = try_divide(sum_over_keys("q1"), sum_over_keys("q0"))
    else:
        # High-cardinality keys such as customer give too many rows for an unpartitioned, single-task window.
        totals = pin(totals, "bridge-cells")
        growth = totals.agg(try_divide(F.sum("q1"), F.sum("q0"))).scalar()
    terms = totals.withColumns(
        {
            "m0": F.expr("s0 - c0"),
            "m1": F.expr("s1 - c1"),
            "loading": F.expr("if(b0 = 0, 1, c0 / b0)"),
            "growth": growth,
        }
    )
    bridge_exprs = {
        "margin_before": "m0",
        **{
            f"{name}_effect": f"if(q0 = 0, {'m1' if name == 'mix' else 0}, {expr})"
            for name, expr in EFFECTS.items()
        },
        "margin_now": "m1",
    }
    select_exprs = (
        f"if(abs({expr}) < {_NOISE_THRESHOLD}D, 0, {expr}) AS {name}"
        for name, expr in bridge_exprs.items()
    )
    return terms.selectExpr(*cells, *select_exprs)


def margin_bridge_by_cell(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    cells: Sequence[str] = BRIDGE_DIMENSIONS,
) -> DataFrame:
    """Attribute each cell's margin change in the last full year to volume, mix, price, cost and yield.

    Volume is the growth in total units, and mix is a cell's growth beyond that. Price and cost are the per-unit
    changes in net price and standard cost. Yield is the change in actual cost per dollar of standard cost.
    """
    columns = (*cells, "order_date", "qty", "net_sales", "cogs_total", "std_cost")
    lines = open_star(spark, source).sales(
        *columns, period=Period.last_full(as_of, YEAR, count=2)
    )
    return compute_margin_bridge(
        lines, cells, Period.last_full(as_of, YEAR).contains("order_date")
    )


def margin_bridge(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    cells: Sequence[str] = BRIDGE_DIMENSIONS,
) -> DataFrame:
    """Return the seven steps of the year-over-year margin waterfall and flag the main driver.

    The steps are the prior margin, the five effects summed over all cells, and the current margin, which equals the
    sum of the first six. ``main_cause`` flags the effect with the largest absolute value.
    """
    effects = {name: f"{name}_effect" for name in EFFECTS}
    steps = {"margin_before": "margin_before", **effects, "margin_now": "margin_now"}
    totals = margin_bridge_by_cell(spark, source, as_of, cells).selectExpr(
        *(f"coalesce(sum({column}), 0) AS {column}" for column in steps.values())
    )
    stack_args = ", ".join(
        f"{position}, '{step}', {column}"
        for position, (step, column) in enumerate(steps.items(), 1)
    )
    waterfall = totals.selectExpr(
        f"stack({len(steps)}, {stack_args}) AS (position, step, amount)"
    )

    running_total = F.sum("amount").over(Window.orderBy("position"))
    magnitude_window = Window.orderBy(
        ~col("step").isin(*EFFECTS), F.abs("amount").desc(), "position"
    )
    return waterfall.select(
        "*",
        when(col("step") == "margin_now", col("amount"))
        .otherwise(running_total)
        .alias("running_total"),
        (row_number().over(magnitude_window) == 1).alias("main_cause"),
    ).orderBy("position")


def net_sales_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly net sales by region with the same month a year earlier, over all lines with an order date.

    If the prior-year month has no lines, the comparison is null; it never falls back to an earlier month.
    """
    dated_metrics = open_metrics(spark, source).during(ALL_TIME).knowing("Order Date")
    monthly_sales = dated_metrics.query(["Region", "Order Month"], ["net_sales"])
    prior_year_sales = lag_by_months("net_sales", ["region_name"], "order_month", YEAR)
    return monthly_sales.withColumn("last_year_net_sales", prior_year_sales).selectExpr(
        "*",
        "net_sales - last_year_net_sales AS sales_change",
        "try_divide(net_sales - last_year_net_sales, last_year_net_sales) AS sales_change_pct",
    )
