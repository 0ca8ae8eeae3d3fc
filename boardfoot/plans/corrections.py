"""Order line corrections and cancellations, which arrive as new versions of a line, ordered by ``landed_at``."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from boardfoot.operators.changes import build_change_feed, latest_per_key
from boardfoot.operators.joins import full_outer_join_summaries
from boardfoot.operators.key_ranges import KeyExtent
from boardfoot.operators.merge import ROWS_PER_PARTITION, upsert
from boardfoot.semantic.registry import open_metrics
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.lakehouse import Target, open_lakehouse
from boardfoot.star import REPORTED_SALES_COLUMNS, VALID_SALES, Source, open_star

LINE_KEY = ["order_line_id"]

DEFAULT_SINCE = datetime(2025, 7, 1, tzinfo=UTC)

CURRENT_SALES = "gold.fact_sales_current"
SALES_CHANGES = "gold.fact_sales_changes"

# Columns needed to select a line's latest version, validate it, and aggregate it by date and region.
TOTALS_INPUT_COLUMNS = (
    "order_line_id",
    "landed_at",
    "order_date_key",
    "region_id",
    "qty",
    "net_price",
    "cogs",
)

# The margin ratio is omitted because it can be derived from the two underlying amounts.
_CURRENT_COLUMNS = (
    *(column for column in REPORTED_SALES_COLUMNS if column != "gross_margin_pct"),
    "landed_at",
)


def merge_sales(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Upsert valid order lines into the gold table that holds one current row per line, and return the table.

    No history is kept and invalid rows are ignored. The merge is idempotent, and batches can be applied in any order.
    """
    star = open_star(spark, source).guarded()
    table = open_lakehouse(spark, target).table(CURRENT_SALES)
    valid_df = VALID_SALES.passing(star.raw("fact_sales"))
    upsert(
        table,
        valid_df,
        LINE_KEY,
        "landed_at",
        part_rows,
        enrich=lambda df: star.to_gold(df, _CURRENT_COLUMNS),
    )
    return table.read()


def get_current_lines(versions_df: DataFrame) -> DataFrame:
    """Return each order line's latest version, dropping the line if that version is invalid (e.g. a cancellation)."""
    return VALID_SALES.passing(latest_per_key(versions_df, LINE_KEY, "landed_at")).drop(
        "landed_at"
    )


def changes_from(history_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build the change feed of current order lines that results from applying ``updates_df`` to ``history_df``."""
    return build_change_feed(
        history_df, updates_df, LINE_KEY, "landed_at", is_live=VALID_SALES.holds()
    )


def build_change_feed_since(versions_df: DataFrame, since: datetime) -> DataFrame:
    """Build the change feed between the order lines' state just before ``since`` and their current state.

    Only lines with a recent version can have changed. Before the single shuffle, the history is therefore pruned to
    those lines' ID ranges, and to their exact IDs if those are small enough to broadcast.
    """
    is_recent = col("landed_at") >= since
    history_df = versions_df.where(~is_recent)
    recent_df = versions_df.where(is_recent)
    return changes_from(
        KeyExtent.of(recent_df, *LINE_KEY).narrow(history_df), recent_df
    )


def sales_change_feed(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Publish order line inserts, updates and deletes since the given timestamp for downstream consumers."""
    table = open_lakehouse(spark, target).table(SALES_CHANGES)
    changes_df = build_change_feed_since(
        open_star(spark, source).raw("fact_sales"), since
    )
    table.replace(
        changes_df,
        TableDocs("Changes to the current order lines"),
        {"since": since.isoformat()},
    )
    return table.read()


def sales_version_overstatement(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report how much duplicate, corrected and cancelled lines overstate governed net sales per order month.

    The governed metrics count every valid version of a line; the ``current_`` columns count only the latest.
    ``overstatement_pct`` is the excess as a fraction of current net sales, or null if current net sales are zero.
    """
    star = open_star(spark, source)
    corrected_star = star.with_feed(
        "fact_sales",
        get_current_lines(star.raw("fact_sales").select(*TOTALS_INPUT_COLUMNS)),
    )

    def get_monthly_totals(sales_source: Source, prefix: str) -> DataFrame:
        totals_df = open_metrics(spark, sales_source, as_of).query(
            ["Order Month"], ["Order Lines", "Total Net Sales"]
        )
        return totals_df.toDF("order_month", f"{prefix}_lines", f"{prefix}_net_sales")

    monthly_df = full_outer_join_summaries(
        [
            get_monthly_totals(star, "reported"),
            get_monthly_totals(corrected_star, "current"),
        ],
        ["order_month"],
    ).fillna(0)
    return monthly_df.withColumn(
        "overstatement_pct", try_divide("reported_net_sales", "current_net_sales") - 1
    )
