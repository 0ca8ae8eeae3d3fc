"""Streaming jobs that validate, enrich, aggregate and upsert order lines and customers as files arrive.

No watermarks are used, because corrections can arrive over a year late and must still be applied. The queries
are stateless: running totals and latest versions are persisted in the target tables.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from boardfoot.functions.dates import utc_date
from boardfoot.operators.merge import ROWS_PER_PARTITION
from boardfoot.plans.gold_sales import GoldSales
from boardfoot.plans.silver import silver_docs
from boardfoot.semantic.registry import open_metrics
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import FILES_PER_BATCH, stream_feed
from boardfoot.sources.lakehouse import Target, TableVersion, open_lakehouse
from boardfoot.star import REPORTED_SALES_COLUMNS, VALID_SALES, open_star, to_silver
from boardfoot.streaming.sinks import StagedOutput, apply_batches, upsert_stream


def stream_silver_sales(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream valid order lines into silver; return the kept and dropped row counts per arrival date.

    Each batch's rows and the updated counts are committed atomically, so both always cover the same files.
    """
    lakehouse = open_lakehouse(spark, target)
    silver_table = lakehouse.table("silver.fact_sales")
    counts_table = lakehouse.table("ops.fact_sales_daily_quality")
    stream_df = stream_feed(spark, source, "fact_sales", files_per_batch)
    daily_schema = _daily_counts(stream_df).schema

    def validate_batch(batch_df: DataFrame, base_version: TableVersion) -> StagedOutput:
        daily_df = _daily_counts(batch_df).unionByName(
            counts_table.read_folders(
                base_version.notes.get("counts", []), daily_schema
            )
        )
        totals_df = daily_df.groupBy("landed_date").sum().toDF(*daily_df.columns)
        valid_df = to_silver("fact_sales", batch_df)
        return StagedOutput(
            [*base_version.folders, *silver_table.stage(valid_df)],
            valid_df.schema,
            {"counts": counts_table.stage(totals_df)},
        )

    def publish_counts() -> None:
        docs = TableDocs("Order lines kept and dropped, by UTC day of arrival")
        counts_table.publish(silver_table.current().notes["counts"], daily_schema, docs)

    apply_batches(
        stream_df,
        silver_table,
        validate_batch,
        "counted-feed",
        silver_docs("fact_sales"),
        follow_up=publish_counts,
    )
    return counts_table.read()


def _daily_counts(lines_df: DataFrame) -> DataFrame:
    is_valid = VALID_SALES.holds()
    return lines_df.select(
        expr(utc_date("landed_at")).alias("landed_date"),
        is_valid.cast("bigint").alias("kept_rows"),
        (~is_valid).cast("bigint").alias("dropped_rows"),
        when(is_valid, col("qty")).otherwise(0).cast("bigint").alias("kept_units"),
    )


def stream_gold_sales(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich incoming order lines and append them to gold; return the table without its drill-down columns."""
    gold_sales = GoldSales(open_lakehouse(spark, target))
    lines_df = to_silver(
        "fact_sales", stream_feed(spark, source, "fact_sales", files_per_batch)
    )
    gold_sales.append_stream(lines_df, open_star(spark, source).guarded())
    return gold_sales.twin.read().select(*REPORTED_SALES_COLUMNS)


def stream_monthly_metrics(
    spark: SparkSession,
    source: str,
    target: Target = None,
    as_of: date | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally maintain the governed measures per order month and region, including late-arriving lines.

    Daily aggregates are stored for all order dates, then filtered to the reporting period after each batch and on
    each run. A later run can therefore use a different ``as_of``, even if no new files have arrived.
    """
    lakehouse = open_lakehouse(spark, target)
    dimensions = ["Order Month", "Region"]
    daily_table = lakehouse.table("gold.daily_region_sums")
    monthly_table = lakehouse.table("gold.monthly_region_metrics")
    metrics = open_metrics(
        spark, open_star(spark, source).guarded("dim_calendar", "dim_region"), as_of
    )
    streaming_star = metrics.star.with_feed(
        "fact_sales", stream_feed(spark, source, "fact_sales", files_per_batch)
    )

    def aggregate_batch(
        batch_df: DataFrame, base_version: TableVersion
    ) -> StagedOutput:
        totals_df = metrics.summarize(dimensions, batch_df)
        if base_version.folders:
            totals_df = metrics.compact(
                totals_df.unionByName(daily_table.read(base_version.number))
            )
        return StagedOutput(daily_table.stage(totals_df), totals_df.schema)

    def publish_monthly_metrics() -> None:
        metadata = {
            "sums_version": daily_table.current().number,
            "as_of": metrics.as_of.isoformat(),
        }
        if monthly_table.current().notes != metadata:
            monthly_df = replace(metrics, summary=daily_table.read()).query(dimensions)
            monthly_table.replace(
                monthly_df, TableDocs("Sales measures by month and region"), metadata
            )

    lines_df = replace(metrics, star=streaming_star).summary_input(dimensions)
    apply_batches(
        lines_df,
        daily_table,
        aggregate_batch,
        docs=TableDocs("Sums of all order lines by day and region"),
        follow_up=publish_monthly_metrics,
    )
    return monthly_table.read()


def stream_sales_upsert(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int = FILES_PER_BATCH,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Upsert new order lines, corrections and cancellations, keeping the latest version of each line.

    Cancelled lines are retained as tombstones, so that a late-arriving older version cannot reinsert them.
    Returns the view ``silver.order_lines_current``, which filters them out for readers.
    """
    lakehouse = open_lakehouse(spark, target)
    table = lakehouse.table("silver.order_lines_latest")
    updates_df = stream_feed(
        spark, source, "fact_sales", files_per_batch, table.current().schema
    )
    upsert_stream(updates_df, table, ["order_line_id"], "landed_at", part_rows)
    lakehouse.attach()
    return lakehouse.create_view(
        "silver.order_lines_current",
        f"SELECT * FROM {table.sql_name} WHERE {VALID_SALES.condition}",
        TableDocs("The latest version of every order line that is still valid"),
    )


def stream_customer_upsert(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int = FILES_PER_BATCH,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Upsert each customer's latest name and segment into a dimension without history (SCD Type 1)."""
    table = open_lakehouse(spark, target).table("silver.dim_customer_current")
    updates_df = stream_feed(
        spark, source, "dim_customer", files_per_batch, table.current().schema
    )
    upsert_stream(updates_df, table, ["customer_id"], "landed_at", part_rows)
    return table.read()
