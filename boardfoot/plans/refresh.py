"""Scheduled job that refreshes every bronze, silver and gold table from the raw feeds.

Each fact table streams from its upstream table until it has caught up, so cost scales with the amount of new data.
Dimensions are deduplicated by key before gold is updated, so a redelivered file causes no join fan-out.
A full refresh runs the same job with a new origin for the bronze streams. All downstream tables then rebuild
automatically, and readers see the previous version of each table until its replacement is complete.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from boardfoot.operators.integrity import ConflictingRowsError
from boardfoot.operators.joins import full_outer_join_summaries
from boardfoot.plans.dimensions import (
    DimensionState,
    find_changed_keys,
    read_dimension_snapshot,
    refresh_dimension,
)
from boardfoot.plans.gold import mill_fact_docs, stage_mill_fact
from boardfoot.plans.gold_sales import (
    REPORTING_TABLE,
    SALES_DIMENSIONS,
    SALES_TABLE,
    GoldSales,
)
from boardfoot.plans.silver import SILVER_TABLES, silver_docs
from boardfoot.semantic.summaries import refresh_summaries
from boardfoot.session import map_concurrently, unique_id, run_with_timeout
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import FACTS, FEEDS, MILL_FACTS, SCHEMAS, conform_to_schema
from boardfoot.sources.lakehouse import Lakehouse, Target, open_lakehouse
from boardfoot.sources.literals import create_dataframe
from boardfoot.star import LOOKUP_DIMENSIONS, StoredStarSchema, to_silver
from boardfoot.streaming.ingest import ingest_feed
from boardfoot.streaming.progress import (
    Stream,
    derive_origin,
    stop_streams,
    stream_table,
)
from boardfoot.streaming.sinks import AppendResult, append_batches, append_stream

log = logging.getLogger(__name__)

SALES_FEEDS = ("fact_sales", *SALES_DIMENSIONS)

REFRESH_LOG = "ops.refresh_log"
_LOG_SCHEMA = (
    "run_id string, attempt int, logged_at timestamp, layer string, table_name string, outcome string,"
    " new_rows bigint, row_count bigint, dropped_rows bigint, repeated_keys bigint, error string"
)

# Each attempt appends a folder with one row per table. Above this threshold, the log is compacted into one folder.
MAX_LOG_FOLDERS = 50


class _LogEntry(NamedTuple):
    """The outcome for one table in one attempt. A timeout is logged as an entry with no table name."""

    logged_at: datetime
    layer: str | None
    table_name: str | None
    outcome: str
    new_rows: int | None = None
    row_count: int | None = None
    dropped_rows: int | None = None
    repeated_keys: int | None = None
    error: str | None = None


class _RefreshAttempt:
    """A single attempt to refresh the tables in dependency order, with a log entry for each table."""

    def __init__(self, lakehouse: Lakehouse, source: str, origin: str | None) -> None:
        self.lakehouse = lakehouse
        self.source = source
        self.origin = origin
        self.entries: list[_LogEntry] = []
        self._row_counts: dict[str, int] = {}

    def run(self, feeds: Sequence[str]) -> None:
        spark = self.lakehouse.spark
        map_concurrently(spark, self._bronze_and_silver, feeds)
        map_concurrently(spark, self._gold, [name for name in feeds if name in FACTS])
        refresh_summaries(self.lakehouse)

    def _bronze_and_silver(self, name: str) -> None:
        bronze_table = self.lakehouse.table(f"bronze.{name}")
        silver_table = self.lakehouse.table(f"silver.{name}")
        self._step(
            bronze_table.name,
            None,
            partial(ingest_feed, self.lakehouse, self.source, name, self.origin),
        )
        if name in LOOKUP_DIMENSIONS:
            self._step(
                silver_table.name,
                bronze_table.name,
                partial(refresh_dimension, self.lakehouse, name),
            )
        elif name in SILVER_TABLES:
            stream_df = to_silver(name, stream_table(bronze_table))
            origin = derive_origin(bronze_table)
            self._step(
                silver_table.name,
                bronze_table.name,
                partial(
                    append_stream, stream_df, silver_table, origin, silver_docs(name)
                ),
            )

    def _gold(self, name: str) -> None:
        if name in MILL_FACTS:
            self._step(
                f"gold.{name}", f"bronze.{name}", partial(self._gold_mill_fact, name)
            )
        else:
            result = self._step(SALES_TABLE, "silver.fact_sales", self._gold_sales)
            # The reporting table shares the sales table's files and was published with it.
            self._step(REPORTING_TABLE, "silver.fact_sales", lambda: result)

    def _gold_mill_fact(self, name: str) -> AppendResult:
        """Append new rows to a gold mill fact. ``dim_mill`` rarely changes, so any change triggers a full rebuild."""
        bronze_table = self.lakehouse.table(f"bronze.{name}")
        gold_table = self.lakehouse.table(f"gold.{name}")
        origin = f"{derive_origin(bronze_table)}-mills{DimensionState.of(self.lakehouse, 'dim_mill').contents}"
        stage_batch = partial(
            stage_mill_fact, StoredStarSchema(self.lakehouse), gold_table, name
        )
        return append_batches(
            conform_to_schema(stream_table(bronze_table), SCHEMAS[name]),
            gold_table,
            stage_batch,
            origin,
            mill_fact_docs(name),
        )

    def _gold_sales(self) -> AppendResult:
        """Apply dimension changes to existing lines before appending new ones, so that all lines stay consistent."""
        star = StoredStarSchema(self.lakehouse)
        gold_sales = GoldSales(self.lakehouse)
        silver_table = self.lakehouse.table("silver.fact_sales")
        current_states = {
            name: DimensionState.of(self.lakehouse, name) for name in SALES_DIMENSIONS
        }
        if Stream.into(gold_sales.table, derive_origin(silver_table)).resumed:
            previous_states = {
                name: DimensionState(*state)
                for name, state in gold_sales.table.current()
                .notes["dimensions"]
                .items()
            }
            changed_dimensions = [
                name
                for name in current_states
                if current_states[name].contents != previous_states[name].contents
            ]
            changed_keys = {
                name: find_changed_keys(self.lakehouse, name, previous_states[name])
                for name in changed_dimensions
            }
            if changed_keys:
                keys_to_repair = {
                    name: keys_df
                    for name, keys_df in changed_keys.items()
                    if keys_df.head()
                }
                previous_snapshots = {
                    name: read_dimension_snapshot(
                        self.lakehouse, name, previous_states[name]
                    )
                    for name in keys_to_repair
                }
                gold_sales.repair(
                    star,
                    {"dimensions": current_states},
                    keys_to_repair,
                    previous_snapshots,
                )
        return gold_sales.append_stream(
            stream_table(silver_table),
            star,
            derive_origin(silver_table),
            {"dimensions": current_states},
        )

    def _step(
        self,
        table: str,
        upstream_table: str | None,
        update_fn: Callable[[], AppendResult],
    ) -> AppendResult:
        """Update a table and log the outcome. Dropped rows are the row count of ``upstream_table`` minus its own."""
        layer, name = table.split(".")
        try:
            result = update_fn()
        except Exception as error:
            self.entries.append(
                _LogEntry(datetime.now(UTC), layer, name, "failed", error=str(error))
            )
            raise
        self._row_counts[table] = result.total
        dropped_count = (
            self._row_counts[upstream_table] - result.total if upstream_table else 0
        )
        log.info(
            "%s: %d rows, %d of them new; %d dropped",
            table,
            result.total,
            result.added,
            dropped_count,
        )
        duplicate_key_count = (
            self.lakehouse.table(table).current().notes.get("repeated_keys")
            if layer == "silver"
            else None
        )
        if duplicate_key_count:
            log.warning(
                "%s: %d keys were delivered more than once", table, duplicate_key_count
            )
        self.entries.append(
            _LogEntry(
                datetime.now(UTC),
                layer,
                name,
                "refreshed",
                *result,
                dropped_count,
                duplicate_key_count,
            )
        )
        return result


def refresh(
    spark: SparkSession,
    source: str,
    target: Target = None,
    full: bool = False,
    feeds: Sequence[str] = FEEDS,
    retries: int = 2,
    retry_wait_seconds: float = 120,
    time_limit_seconds: float = 7200,
) -> DataFrame:
    """Refresh the lakehouse incrementally from new files, or rebuild it from all files if ``full`` is set.

    An attempt that fails or times out is retried, and resumes where it stopped without duplicating rows.
    Dimension rows are deduplicated, and newer versions replace older ones, including in existing gold rows.
    Conflicting rows for a key fail the run immediately and leave gold unchanged. Each table's outcome and counts
    are appended to ``ops.refresh_log``; the successful attempt's entries are returned. Published metric summaries
    are also refreshed. ``feeds`` may include ``price_list`` and ``audit_log``, which are loaded into bronze only.
    """
    lakehouse = open_lakehouse(spark, target)
    run_id = unique_id()

    def run_attempt(attempt_number: int) -> DataFrame:
        attempt = _RefreshAttempt(
            lakehouse.for_at_most(time_limit_seconds),
            source,
            origin=run_id if full else None,
        )
        try:
            run_with_timeout(spark, time_limit_seconds, partial(attempt.run, feeds))
        except TimeoutError as error:
            stop_streams(lakehouse)
            attempt.entries.append(
                _LogEntry(datetime.now(UTC), None, None, "timed_out", error=str(error))
            )
            raise
        finally:
            entries_df = create_dataframe(
                spark,
                [(run_id, attempt_number, *entry) for entry in attempt.entries],
                _LOG_SCHEMA,
            )
            _append_to_log(lakehouse, entries_df)
        return entries_df

    for attempt_number in range(1, retries + 1):
        try:
            return run_attempt(attempt_number)
        except ConflictingRowsError:
            raise
        except Exception:
            log.warning(
                "attempt %d of refresh %s failed and will be retried",
                attempt_number,
                run_id,
                exc_info=True,
            )
            time.sleep(retry_wait_seconds)
    return run_attempt(retries + 1)


def _append_to_log(lakehouse: Lakehouse, entries_df: DataFrame) -> None:
    table = lakehouse.table(REFRESH_LOG)
    table.append(
        entries_df.coalesce(1), TableDocs("Each table's outcome in each refresh")
    )
    if len(table.current().folders) > MAX_LOG_FOLDERS:
        table.replace(table.read().coalesce(1))


def lakehouse_full_refresh(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild all 22 tables from the ten raw feeds, and return control totals for the written data.

    The totals cover row counts, net sales in the sales tables (which must match across silver and gold), and
    the number of rows with an unknown mill in the gold tables.
    """
    lakehouse = open_lakehouse(spark, target)
    counts_df = refresh(spark, source, lakehouse, full=True).select(
        "layer", "table_name", "row_count", "dropped_rows"
    )
    computed_sales_expr = "coalesce(sum(net_price * qty), 0) AS net_sales"
    stored_sales_expr = "coalesce(sum(net_sales), 0) AS net_sales"
    unknown_mills_expr = "count_if(mill_name IS NULL) AS unknown_mill_rows"
    control_exprs = {
        ("bronze", "fact_sales"): [computed_sales_expr],
        ("silver", "fact_sales"): [computed_sales_expr],
        # The two gold sales tables share their files, so one scan covers both.
        ("gold", "fact_sales", "fact_sales_gold"): [
            stored_sales_expr,
            unknown_mills_expr,
        ],
        **{("gold", name): [unknown_mills_expr] for name in MILL_FACTS},
    }
    totals_dfs = [
        lakehouse.read(f"{layer}.{table_names[0]}")
        .selectExpr(f"'{layer}' AS layer", *agg_exprs)
        .withColumn("table_name", explode(lit(table_names)))
        for (layer, *table_names), agg_exprs in control_exprs.items()
    ]
    return full_outer_join_summaries([counts_df, *totals_dfs], ["layer", "table_name"])


def refresh_sales(spark: SparkSession, source: str, target: Target = None) -> DataFrame:
    """Incrementally refresh bronze, silver and gold sales, and return one row of control totals.

    Existing lines are backfilled with late-arriving products, so gold always matches a full rebuild.
    """
    lakehouse = open_lakehouse(spark, target)
    entries_df = refresh(spark, source, lakehouse, feeds=SALES_FEEDS)
    bronze_entry = entries_df.where(
        "layer = 'bronze' AND table_name = 'fact_sales'"
    ).first()
    return lakehouse.read(REPORTING_TABLE).selectExpr(
        f"bigint({bronze_entry.new_rows}) AS new_rows",
        f"bigint({bronze_entry.row_count}) AS bronze_rows",
        "count(*) AS gold_rows",
        "coalesce(sum(net_sales), 0) AS net_sales",
        "count_if(product_family IS NULL) AS rows_without_family",
    )
