"""Incremental ingestion of raw files into append-only bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import FILES_PER_BATCH, stream_feed
from boardfoot.sources.lakehouse import Lakehouse, Target, open_lakehouse
from boardfoot.streaming.progress import get_current_origin
from boardfoot.streaming.sinks import AppendResult, append_stream, skip_backlog


def ingest_feed(
    lakehouse: Lakehouse,
    source: str,
    name: str,
    origin: str | None = None,
    include_existing: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> AppendResult:
    """Append a feed's unprocessed files to its bronze table, exactly once and unmodified.

    A new ``origin`` starts from a fresh checkpoint and replaces the table. If ``include_existing`` is false, the
    first run marks existing files as processed without reading their rows. Files are tracked by name rather
    than by time, so a late-arriving file is ingested even if its timestamp is old.
    New feed columns are added to the table schema and are null in existing rows.
    """
    table = lakehouse.table(f"bronze.{name}")
    origin = origin or get_current_origin(table)
    stream_df = stream_feed(
        lakehouse.spark, source, name, files_per_batch, table.current().schema
    )
    if not include_existing:
        skip_backlog(stream_df, table, origin)
    return append_stream(
        stream_df, table, origin, TableDocs(f"The {name} feed as it landed")
    )


def ingest_shipments(
    spark: SparkSession,
    source: str,
    target: Target = None,
    include_existing: bool = True,
) -> DataFrame:
    """Ingest new shipment files and return the bronze table's row count and total freight cost per date key."""
    lakehouse = open_lakehouse(spark, target)
    ingest_feed(lakehouse, source, "fact_logistics", include_existing=include_existing)
    grouped_by_date = lakehouse.read("bronze.fact_logistics").groupBy("date_key")
    return grouped_by_date.agg(
        count("*").alias("row_count"), F.sum("ship_cost_usd").alias("ship_cost_usd")
    )
