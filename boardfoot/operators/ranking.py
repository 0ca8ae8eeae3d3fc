"""Ranking operators. Every sort order must be a total order, with a key as the tie-breaker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from boardfoot.session import pin


def rank_summary(summary_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``position`` to a summary whose size doesn't grow with the data, such as one row per mill."""
    return summary_df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    return rank_summary(df.orderBy(*order_by).limit(n), order_by)


def rank_all(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a bigint ``position`` to a DataFrame of any size without moving it to a single partition.

    Rows are numbered within each partition after a distributed sort. Per-partition row counts then provide
    the offsets that convert those numbers to global positions.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered_df = pin(df.orderBy(*order_by).withColumns(id_columns), "ranking")
    partition_stats_df = numbered_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets_df = partition_stats_df.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - last AS _shift"
    )
    position = expr("_serial + _shift AS position")
    return numbered_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, position
    )
