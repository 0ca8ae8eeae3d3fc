"""Bronze layer: unmodified raw feeds, ingested by a one-time batch load or incrementally by streaming."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from boardfoot.operators.joins import union_by_name
from boardfoot.operators.layout import cluster_by_keys
from boardfoot.session import map_concurrently
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import DIMENSIONS, FEEDS, read_landed
from boardfoot.sources.lakehouse import Lakehouse, Target, open_lakehouse
from boardfoot.star import Source, open_star
from boardfoot.streaming.ingest import ingest_feed

SALES_CLUSTERING = ("order_date_key", "order_line_id")


def load_if_absent(lakehouse: Lakehouse, source: str, name: str) -> bool:
    """Create a feed's bronze table if it doesn't exist, and return whether it was created."""
    table = lakehouse.table(f"bronze.{name}")
    if table.exists():
        return False
    df = read_landed(lakehouse.spark, source, name)
    if name == "fact_sales":
        df = cluster_by_keys(df, *SALES_CLUSTERING)
    table.replace(df, TableDocs(f"The {name} feed as it landed"))
    return True


def bronze_batch_load(
    spark: SparkSession,
    source: str,
    target: Target = None,
    runs: Sequence[Sequence[str]] = (DIMENSIONS, FEEDS),
) -> DataFrame:
    """Load bronze tables in successive runs: by default the dimensions first, then all remaining feeds.

    The load is idempotent and safe to retry after an interruption, because existing tables are skipped and partial
    writes are never published. Returns one row per run and table with a ``created`` flag and the row count.
    """
    lakehouse = open_lakehouse(spark, target)

    def load_table(run: int, name: str) -> DataFrame:
        created = load_if_absent(lakehouse, source, name)
        return lakehouse.read(f"bronze.{name}").selectExpr(
            f"{run} AS run",
            f"'{name}' AS table_name",
            f"{created} AS created",
            "count(*) AS row_count",
        )

    return union_by_name(
        df
        for run, names in enumerate(runs, 1)
        for df in map_concurrently(spark, partial(load_table, run), names)
    )


def bronze_stream_ingest(
    spark: SparkSession,
    source: str,
    target: Target = None,
    feeds: Sequence[str] = FEEDS,
    include_existing: bool = True,
) -> DataFrame:
    """Append each feed's new files to its bronze table, and profile the tables' columns."""
    lakehouse = open_lakehouse(spark, target)

    def ingest_and_profile(name: str) -> DataFrame:
        ingest_feed(lakehouse, source, name, include_existing=include_existing)
        return profile_columns(lakehouse.read(f"bronze.{name}")).select(
            lit(name).alias("table_name"), "*"
        )

    return union_by_name(map_concurrently(spark, ingest_and_profile, feeds))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and null count, computed in a single scan."""
    profile_exprs = (
        f"named_struct('column_name', '{name}', 'data_type', '{data_type}', 'row_count', count(*),"
        f" 'null_count', count(*) - count(`{name}`))"
        for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def sales_clustered_write(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write all order lines clustered by order date, and return row and file statistics for each date."""
    table = open_lakehouse(spark, target).table("bronze.fact_sales_by_date")
    lines_df = open_star(spark, source).raw("fact_sales")
    table.replace(
        cluster_by_keys(lines_df, *SALES_CLUSTERING),
        TableDocs("Raw order lines, clustered by order date"),
    )
    by_date_and_file = table.read().groupBy("order_date_key", "_metadata.file_name")
    file_stats_df = by_date_and_file.agg(
        count("*").alias("rows"),
        F.sum("qty").alias("units"),
        F.min("order_line_id").alias("first"),
        F.max("order_line_id").alias("last"),
    )
    return file_stats_df.groupBy("order_date_key").agg(
        F.sum("rows").alias("row_count"),
        expr("coalesce(sum(units), 0) AS units"),
        F.min("first").alias("min_line_id"),
        F.max("last").alias("max_line_id"),
        count("*").alias("file_count"),
    )
