"""Publish SQL views, column descriptions and a pre-aggregated metric summary on top of the refreshed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from boardfoot.functions.dates import month_from_key
from boardfoot.operators.joins import union_by_name
from boardfoot.plans.gold import gold_fact_sales
from boardfoot.plans.gold_sales import REPORTING_TABLE
from boardfoot.plans.silver import SILVER_TABLES, silver_docs, write_silver
from boardfoot.semantic.catalog_views import publish_catalog_view
from boardfoot.semantic.definition import SALES_METRICS
from boardfoot.semantic.registry import Definition, resolve_metric_view, open_metrics
from boardfoot.semantic.summaries import publish_summary
from boardfoot.session import run_concurrently
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import DIMENSIONS
from boardfoot.sources.lakehouse import Lakehouse, Target, open_lakehouse
from boardfoot.star import Source, open_star

SALES_COLUMN_DOCS = TableDocs(
    columns={
        "net_sales": "Net price per unit times units, in USD",
        "gross_margin_pct": "Share of net sales left after cost of goods, as a fraction; null without sales",
    }
)

# Roll up the sales metrics catalog view as a SQL user would: sum additive measures, then derive ratios from the totals.
VIEW_QUARTERLY_TOTALS_SQL = """
    SELECT
        order_quarter,
        count(*) AS view_rows,
        sum(net_sales) AS net_sales,
        sum(units) AS units,
        sum(cogs_total) AS cogs_total,
        sum(on_time_count) AS on_time_count,
        sum(order_lines) AS order_lines,
        sum(net_sales) / sum(units) AS avg_selling_price,
        coalesce(try_divide(sum(net_sales) - sum(cogs_total), sum(net_sales)), 0) AS gross_margin_pct,
        sum(on_time_count) / sum(order_lines) AS on_time_pct
    FROM {view}
    GROUP BY order_quarter
"""


def publish_views(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Create or replace the dimension views and the monthly demand view, and document the sales columns.

    The views reference the silver tables by name rather than by file path, so they reflect later refreshes.
    """
    lakehouse.attach()
    views = {
        name: lakehouse.create_view(
            f"gold.{name}",
            f"SELECT * FROM {lakehouse.sql_name(f'silver.{name}')}",
            TableDocs(silver_docs(name).description),
        )
        for name in DIMENSIONS
    }
    views["forecast_series_monthly"] = lakehouse.create_view(
        "gold.forecast_series_monthly",
        f"SELECT {month_from_key('order_date_key')} AS ds, product_id, region_id, double(sum(qty)) AS y"
        f" FROM {lakehouse.sql_name('silver.fact_sales')} GROUP BY ALL",
        TableDocs("Units sold per order month, product and region"),
    )
    lakehouse.table(REPORTING_TABLE).document(SALES_COLUMN_DOCS)
    return views


def gold_views_publish(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the gold views, then query each one to report its columns and row count.

    Views are created directly on a refreshed lakehouse. For raw feeds, the underlying tables are built first.
    """
    lakehouse = _ensure_gold_sales(spark, source, target, SILVER_TABLES)
    return union_by_name(
        view_df.agg(
            lit(name).alias("view_name"),
            lit(",".join(view_df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, view_df in publish_views(lakehouse).items()
    )


def metric_summary_publish(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: date | None = None,
) -> DataFrame:
    """Materialize the sales metric aggregates, so that dashboards and metric queries avoid scanning order lines.

    The summary's grain is day, region, channel, mill, family and grade, regardless of line count. Later
    refreshes keep it up to date. For raw feeds, gold is built first. Returns the measures by year and channel.
    """
    lakehouse = _ensure_gold_sales(spark, source, target)
    publish_summary(lakehouse, open_metrics(spark, lakehouse).view)
    return open_metrics(spark, lakehouse, as_of).query(["Order Year", "Channel"])


def metric_catalog_publish(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: date | None = None,
    definition: Definition = SALES_METRICS,
) -> DataFrame:
    """Publish a metric definition as the catalog view ``gold.NAME`` for SQL and BI users, and return the view.

    The view reflects later refreshes. Without ``as_of``, its reporting period is relative to the query date.
    For raw feeds, gold sales are built first.
    """
    lakehouse = _ensure_gold_sales(spark, source, target)
    return publish_catalog_view(
        lakehouse, resolve_metric_view(definition, lakehouse), as_of
    )


def query_catalog_quarterly_totals(lakehouse: Lakehouse) -> DataFrame:
    """The quarterly totals that a SQL user now gets from ``gold.sales_metrics``, to hold against the library's own."""
    return lakehouse.spark.sql(
        VIEW_QUARTERLY_TOTALS_SQL.format(view=lakehouse.sql_name("gold.sales_metrics"))
    )


def _ensure_gold_sales(
    spark: SparkSession,
    source: Source,
    target: Target,
    silver_tables: Sequence[str] = (),
) -> Lakehouse:
    """Build gold sales and ``silver_tables`` in the target lakehouse, and return it.

    If the source is already a lakehouse and no different target is given, return it unchanged.
    """
    if isinstance(source, Lakehouse) and target in (None, source):
        return source
    star = open_star(spark, source)
    lakehouse = open_lakehouse(spark, target)
    silver_tasks = [
        partial(write_silver, star, lakehouse, name) for name in silver_tables
    ]
    run_concurrently(
        spark, partial(gold_fact_sales, spark, star, lakehouse), *silver_tasks
    )
    return lakehouse
