"""Monthly totals per region for the current order lines, maintained incrementally from change feeds.

Progress is tracked by file rather than by timestamp, so late rows count regardless of ``landed_at``. Each batch is
compared with the latest stored version of its lines, and only the resulting inserts, updates and deletes are applied.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from boardfoot.operators.changes import change_sign
from boardfoot.operators.joins import full_outer_join_summaries
from boardfoot.operators.merge import (
    compute_batch_extent,
    stored_rows,
    filter_new_versions,
    upsert,
)
from boardfoot.plans.corrections import (
    DEFAULT_SINCE,
    LINE_KEY,
    TOTALS_INPUT_COLUMNS,
    changes_from,
)
from boardfoot.session import pin
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import (
    FILES_PER_BATCH,
    SCHEMAS,
    conform_to_schema,
    stream_feed,
)
from boardfoot.sources.lakehouse import Lakehouse, Target, TableVersion, open_lakehouse
from boardfoot.star import VALID_SALES, StarSchema, open_star
from boardfoot.streaming.progress import Stream

MONTHLY_TOTALS = "gold.monthly_region_totals"
COUNTED_VERSIONS = "silver.monthly_region_totals_lines"

_GROUP_KEYS = ["order_month", "region_id"]
_DOCS = TableDocs(
    "Lines, units and net sales of the current order lines, by order month and region"
)

# Sum monetary amounts as decimals so that repeated incremental updates accumulate no floating-point error.
_MONEY_TYPE = "decimal(38, 8)"


class MonthlyTotals:
    """Maintains the totals table and the order line versions included in it.

    Each version stores its order month, so it is retracted from the same month even if the calendar changes.
    """

    def __init__(self, lakehouse: Lakehouse, star: StarSchema) -> None:
        self.table = lakehouse.table(MONTHLY_TOTALS)
        self.counted = lakehouse.table(COUNTED_VERSIONS)
        self.stream = Stream.into(self.table)
        self.star = star

    def start(self, snapshot_df: DataFrame) -> None:
        """Initialize the totals from an order line snapshot. Later batches may safely redeliver its versions."""
        upsert(self.counted, snapshot_df, LINE_KEY, "landed_at", enrich=self._dated)
        self._publish(
            _select_signed_amounts(VALID_SALES.passing(self.counted.read()), lit(1)),
            -1,
            self.table.current(),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of order line versions idempotently.

        The totals are committed first, together with the batch ID. After a crash between that commit and the upsert,
        the replay skips the totals and repeats only the upsert, which is idempotent.
        """
        base_version = self.table.published()
        new_versions_df = filter_new_versions(
            self.counted, batch_df, *LINE_KEY, "landed_at"
        )
        updates_df = pin(self._dated(new_versions_df), "line-versions")
        extent = compute_batch_extent(updates_df, LINE_KEY, "landed_at")
        if batch_id > base_version.notes["batch"]:
            changes_df = changes_from(stored_rows(self.counted, extent), updates_df)
            self._publish(
                _select_signed_amounts(changes_df, change_sign()).unionByName(
                    self.table.read(base_version.number)
                ),
                batch_id,
                base_version,
            )
        upsert(self.counted, updates_df, LINE_KEY, "landed_at", extent=extent)

    def _dated(self, versions_df: DataFrame) -> DataFrame:
        enriched_df = self.star.with_attributes(versions_df, "order_date")
        return enriched_df.withColumn("order_month", trunc("order_date", "month")).drop(
            "order_date", "order_date_key"
        )

    def _publish(
        self, amounts_df: DataFrame, batch_id: int, base_version: TableVersion
    ) -> None:
        totals_df = amounts_df.groupBy(*_GROUP_KEYS).agg(
            F.sum("order_lines").alias("order_lines"),
            F.sum("units").alias("units"),
            F.sum("net_sales").alias("net_sales"),
        )
        folders = self.table.stage(totals_df.where("order_lines != 0"))
        self.table.publish(
            folders,
            totals_df.schema,
            _DOCS,
            {**self.stream.notes, "batch": batch_id},
            base_version,
        )


def _select_signed_amounts(lines_df: DataFrame, sign: Column) -> DataFrame:
    return lines_df.select(
        *_GROUP_KEYS,
        sign.cast("bigint").alias("order_lines"),
        (sign * col("qty")).alias("units"),
        (sign * col("net_price") * col("qty")).cast(_MONEY_TYPE).alias("net_sales"),
    )


def metrics_from_change_feed(
    spark: SparkSession,
    source: str,
    target: Target = None,
    since: datetime = DEFAULT_SINCE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the monthly totals per region with the changes since the last run.

    The first run initializes the totals as of ``since``; later runs read only new files. Returns the
    totals, along with each group's line count before the changes.
    """
    star = open_star(spark, source).guarded("dim_calendar")
    totals = MonthlyTotals(open_lakehouse(spark, target), star)
    if not totals.stream.resumed:
        totals.start(
            star.raw("fact_sales")
            .select(*TOTALS_INPUT_COLUMNS)
            .where(col("landed_at") < since)
        )
    previous_counts_df = totals.table.read().select(
        *_GROUP_KEYS, col("order_lines").alias("lines_before")
    )

    stream_df = conform_to_schema(
        stream_feed(spark, source, "fact_sales", files_per_batch), SCHEMAS["fact_sales"]
    )
    totals.stream.for_each_batch(stream_df.select(*TOTALS_INPUT_COLUMNS), totals.apply)
    return (
        full_outer_join_summaries(
            [totals.table.read(), previous_counts_df], _GROUP_KEYS
        )
        .where("order_lines IS NOT NULL")
        .withColumn("net_sales", F.round("net_sales", 2).cast("double"))
        .fillna(0, "lines_before")
    )
