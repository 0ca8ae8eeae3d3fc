"""The calendar dimension."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from boardfoot.functions.dates import date_from_key, is_date_key, key_from_date
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.lakehouse import Target, open_lakehouse
from boardfoot.sources.literals import create_dataframe
from boardfoot.star import Source, open_star


def build_calendar_from_range(date_range_df: DataFrame) -> DataFrame:
    """Generate one calendar row per day from ``first_day`` to ``last_day``, inclusive.

    ``date_range_df`` must have a single row. The result is empty if either bound is null.
    """
    dates_df = date_range_df.where("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS date"
    )
    return dates_df.selectExpr(
        f"{key_from_date('date')} AS date_key",
        "date",
        *(
            f"bigint({part}(date)) AS {part}"
            for part in ("year", "quarter", "month", "day")
        ),
        "date = last_day(date) AS is_month_end",
    )


def build_calendar(spark: SparkSession, start_date: date, num_days: int) -> DataFrame:
    """Build a calendar of ``num_days`` days beginning on ``start_date``."""
    date_range_df = create_dataframe(
        spark,
        [(start_date, start_date + timedelta(days=num_days - 1))],
        "first_day date, last_day date",
    )
    return build_calendar_from_range(date_range_df)


def calendar_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write a contiguous calendar so that every valid order and ship date has a matching row."""
    lines_df = open_star(spark, source).raw("fact_sales")
    valid_keys_sql = ", ".join(
        f"if({is_date_key(key)}, {key}, NULL)"
        for key in ("order_date_key", "ship_date_key")
    )
    key_range_df = lines_df.selectExpr(
        f"min(least({valid_keys_sql})) AS first",
        f"max(greatest({valid_keys_sql})) AS last",
    )
    date_range_df = key_range_df.selectExpr(
        f"{date_from_key('first')} AS first_day", f"{date_from_key('last')} AS last_day"
    )
    table = open_lakehouse(spark, target).table("gold.sales_calendar")
    table.replace(
        build_calendar_from_range(date_range_df),
        TableDocs("Every day from the first to the last order or ship date"),
    )
    return table.read()
