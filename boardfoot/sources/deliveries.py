"""Control totals for reconciling landed data against the totals reported by the sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from boardfoot.functions.dates import utc_date
from boardfoot.sources.feeds import read_landed


def monthly_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Return control totals per UTC landing month for the raw order line files, read recursively without validation."""
    order_lines_df = read_landed(spark, source, "fact_sales")
    return order_lines_df.groupBy(
        expr(f"trunc({utc_date('landed_at')}, 'month') AS landed_month")
    ).agg(
        expr("count(*) AS row_count"),
        expr("count_if(on_time_flag = 1) AS on_time_rows"),
        expr("count_if(on_time_flag IS NULL) AS null_flag_rows"),
        expr("coalesce(sum(qty), 0) AS units"),
    )
