"""Gold layer: batch rebuilds of the reporting fact tables, enriched with dimension names and derived amounts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from boardfoot.functions.periods import Period
from boardfoot.operators.joins import full_outer_join_summaries
from boardfoot.operators.layout import stage_by_month
from boardfoot.plans.gold_sales import GoldSales
from boardfoot.session import run_concurrently
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import MILL_FACTS
from boardfoot.sources.lakehouse import Lakehouse, Table, Target, open_lakehouse
from boardfoot.star import (
    GOLD_COLUMNS,
    GOLD_DATES,
    Source,
    StarSchema,
    StoredStarSchema,
    open_star,
)
from boardfoot.streaming.sinks import StagedOutput

RECENT_DAYS = 90

_CONTROL_TOTALS = {
    "fact_sales": "net_sales",
    "fact_inventory": "qty_on_hand",
    "fact_production": "qty_produced",
    "fact_logistics": "ship_cost_usd",
}

_DESCRIPTIONS = {
    "fact_inventory": "Stock counts by day, mill and product",
    "fact_production": "Production runs by day, mill, product and shift",
    "fact_logistics": "Shipments with carrier, lead time and freight cost",
}


def gold_fact_sales(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild the sales fact table used by all reports. Lines with no matching dimension row are kept."""
    star = open_star(spark, source).guarded()
    gold_sales = GoldSales(open_lakehouse(spark, target))
    gold_sales.replace(star.silver("fact_sales"), star)
    return gold_sales.twin.read()


def repair_gold_sales(
    spark: SparkSession, source: Source, target: Lakehouse | str
) -> DataFrame:
    """Backfill gold order line attributes from late-arriving dimension rows, and return the repaired lines."""
    return GoldSales(open_lakehouse(spark, target)).repair(
        open_star(spark, source).guarded()
    )


def mill_fact_docs(name: str) -> TableDocs:
    """Return the description and quality tag for a gold mill fact table."""
    return TableDocs(_DESCRIPTIONS[name], {"quality": "gold"})


def stage_mill_fact(
    star: StarSchema, table: Table, name: str, raw: DataFrame
) -> StagedOutput:
    """Enrich a mill feed's rows with mill names and stage them partitioned by month."""
    enriched_df = star.to_gold(raw, GOLD_COLUMNS[name])
    return StagedOutput(
        stage_by_month(table, enriched_df, GOLD_DATES[name]), enriched_df.schema
    )


def write_mill_fact(star: StarSchema, lakehouse: Lakehouse, name: str) -> DataFrame:
    """Overwrite one of the three gold mill fact tables and return it. Rows are enriched but not validated."""
    table = lakehouse.table(f"gold.{name}")
    folders, schema, _ = stage_mill_fact(
        star.guarded("dim_mill"), table, name, star.raw(name)
    )
    table.publish(folders, schema, mill_fact_docs(name))
    return table.read()


def gold_fact_inventory(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish every stock count with its mill's name."""
    return write_mill_fact(
        open_star(spark, source), open_lakehouse(spark, target), "fact_inventory"
    )


def gold_fact_production(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish every production run with its mill's name."""
    return write_mill_fact(
        open_star(spark, source), open_lakehouse(spark, target), "fact_production"
    )


def gold_fact_logistics(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish every shipment with its mill's name as the dashboard's logistics dataset."""
    return write_mill_fact(
        open_star(spark, source), open_lakehouse(spark, target), "fact_logistics"
    )


def gold_layout_by_month(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    period: Period | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the four gold fact tables by month, and report each month's row count, file count and period totals.

    Each file holds a single month, so reading ``period`` (the last 90 days by default) prunes all other months.
    Refreshes and repairs preserve this layout. Rows without a date go into a null month partition.
    """
    star = open_star(spark, source)
    lakehouse = open_lakehouse(spark, target)
    mill_fact_writers = [
        partial(write_mill_fact, star, lakehouse, name) for name in MILL_FACTS
    ]
    run_concurrently(
        spark, partial(gold_fact_sales, spark, star, lakehouse), *mill_fact_writers
    )

    stored_star = StoredStarSchema(lakehouse)
    period = period or Period.trailing_days(as_of, RECENT_DAYS)
    summaries = []
    for name, measure_col in _CONTROL_TOTALS.items():
        keys = lit(name).alias("table_name"), expr(
            f"trunc({GOLD_DATES[name]}, 'month') AS month_start"
        )
        all_by_month = lakehouse.read(f"gold.{name}").groupBy(*keys)
        period_by_month = stored_star.table(
            f"gold.{name}", GOLD_COLUMNS[name], period
        ).groupBy(*keys)
        summaries += [
            all_by_month.agg(
                expr("count(*) row_count"),
                expr("count(DISTINCT _metadata.file_path) file_count"),
            ),
            period_by_month.agg(
                expr("count(*) range_rows"),
                expr(f"double(sum({measure_col})) range_total"),
            ),
        ]
    monthly_df = full_outer_join_summaries(
        summaries, ["table_name", "month_start"]
    ).fillna(0)
    return monthly_df.select(
        "table_name",
        "month_start",
        "row_count",
        "range_rows",
        "range_total",
        "file_count",
    )
