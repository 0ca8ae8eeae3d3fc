"""Rebuild, append and repair operations for the gold sales table.

Order lines are partitioned by order month. Late-arriving dimension rows never block a write: unmatched lines are
stored with null attributes in separate partitions, so a repair rewrites only those and skips most of the table.
All lines retain the join keys needed to enrich them again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from boardfoot.operators.integrity import unmatched_keys
from boardfoot.operators.joins import union_by_name
from boardfoot.operators.layout import (
    rebalance_by_month,
    stage_by_month,
    stage_filtered_copies,
)
from boardfoot.operators.sizes import broadcast_if_small, fits_broadcast
from boardfoot.session import pin
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import DIMENSION_KEYS
from boardfoot.sources.lakehouse import FILE_COLUMN, Lakehouse
from boardfoot.star import AMOUNTS, ATTRIBUTES, GOLD_COLUMNS, GOLD_DATES, StarSchema
from boardfoot.streaming.progress import FEED_ORIGIN
from boardfoot.streaming.sinks import StagedOutput, AppendResult, append_batches

SALES_TABLE = "gold.fact_sales_gold"
REPORTING_TABLE = "gold.fact_sales"

_SALES_DOCS = TableDocs(
    "Valid order lines with dates, names, amounts and margin", {"quality": "gold"}
)
_REPORTING_DOCS = TableDocs(
    "One row per order line; the table for reports and metrics", {"quality": "gold"}
)

_COLUMNS = GOLD_COLUMNS["fact_sales"]

# One attribute per dimension that is null if and only if the line has no matching dimension row.
_JOIN_INDICATOR_COLUMNS = (
    "order_date",
    "region_name",
    "channel_name",
    "mill_name",
    "product_known",
)
SALES_DIMENSIONS = tuple(ATTRIBUTES[name].dimension for name in _JOIN_INDICATOR_COLUMNS)
_DIMENSION_JOIN_KEYS = {
    ATTRIBUTES[name].dimension: ATTRIBUTES[name].key for name in _JOIN_INDICATOR_COLUMNS
}

# Number of a line's join keys with no matching dimension row. Null keys can never match, so they are excluded.
_UNMATCHED_KEY_COUNT_SQL = " + ".join(
    f"int({ATTRIBUTES[name].key} IS NOT NULL AND {name} IS NULL)"
    for name in _JOIN_INDICATOR_COLUMNS
)

# Stored in the data files for repairs, but not part of the published schema.
_REPAIR_FIELDS = (
    StructField("order_date_key", LongType()),
    StructField("channel_id", LongType()),
    StructField("missing_dimensions", IntegerType()),
    StructField("repaired", BooleanType()),
)


class GoldSales:
    """Manages the gold sales table and the reporting table (``twin``), a shallow clone that shares its data files."""

    def __init__(self, lakehouse: Lakehouse) -> None:
        self.table = lakehouse.table(SALES_TABLE)
        self.twin = lakehouse.table(REPORTING_TABLE)
        self._mirrored: int | None = None

    def replace(self, lines: DataFrame, star: StarSchema) -> None:
        """Overwrite the table with silver order lines joined to the star schema's dimensions."""
        base_version = self.table.current()
        folders, schema, _ = self._stage(_enrich_lines(lines, star))
        self.table.publish(folders, schema, _SALES_DOCS, base=base_version)
        self._publish_twin()

    def append_stream(
        self,
        lines: DataFrame,
        star: StarSchema,
        origin: str = FEED_ORIGIN,
        notes: Mapping[str, Any] | None = None,
    ) -> AppendResult:
        """Append a stream's available silver order lines exactly once, recording ``notes`` as commit metadata.

        Each micro-batch is joined as a batch job, so large dimensions get the same skew handling as in a rebuild.
        """

        def stage_batch(batch_df: DataFrame) -> StagedOutput:
            return self._stage(_enrich_lines(batch_df, star))._replace(
                notes=notes or {}
            )

        return append_batches(
            lines,
            self.table,
            stage_batch,
            origin,
            _SALES_DOCS,
            follow_up=self._publish_twin,
        )

    def repair(
        self,
        star: StarSchema,
        notes: Mapping[str, Any] | None = None,
        changed: Mapping[str, DataFrame] | None = None,
        snapshots: Mapping[str, DataFrame | None] | None = None,
    ) -> DataFrame:
        """Re-enrich lines with unmatched dimension keys, and return those that gained a match.

        ``changed`` maps each dimension to its updated or deleted keys. Lines that reference those keys are also
        re-enriched, and the other lines in their folders are copied. ``snapshots`` holds those dimensions as of
        the last enrichment. Without a snapshot, the stored lines are scanned to find the referenced keys.
        """
        base_version = self.table.published()
        stored_schema = StructType([*base_version.schema, *_REPAIR_FIELDS])
        resolved_folders = [
            folder for folder in base_version.folders if "/awaiting=true" not in folder
        ]
        pending_df = self.table.read_folders(
            sorted(set(base_version.folders) - set(resolved_folders)), stored_schema
        )
        if changed and resolved_folders:
            lines = self.table.read_folders(resolved_folders, stored_schema)
            stale_keys = [
                _find_stale_keys(
                    lines, star, name, keys_df, (snapshots or {}).get(name)
                )
                for name, keys_df in changed.items()
            ]
            affected_df, resolved_folders = self._take_out(
                resolved_folders, stored_schema, stale_keys
            )
            pending_df = pending_df.unionByName(affected_df)
        attributes = [name for name in _COLUMNS if name in ATTRIBUTES]

        unenriched_df = pending_df.drop(*attributes)
        enriched_df = star.with_attributes(
            unenriched_df,
            *attributes,
            "base_cost",
            "product_known",
            arrange=_partition_by_month,
        )
        recomputed_df = enriched_df.withColumns(
            {
                "std_cost": expr(AMOUNTS["std_cost"]),
                "repaired": expr(f"{_UNMATCHED_KEY_COUNT_SQL} < missing_dimensions"),
            }
        )
        rewritten_folders, schema, _ = self._stage(recomputed_df.drop("base_cost"))

        folders = [*resolved_folders, *rewritten_folders]
        self.table.publish(
            folders,
            schema,
            _SALES_DOCS,
            {**base_version.notes, **(notes or {})},
            base_version,
        )
        self._publish_twin()
        return (
            self.table.read_folders(rewritten_folders, stored_schema)
            .where("repaired")
            .select(*_COLUMNS)
        )

    def _take_out(
        self, folders: Sequence[str], schema: StructType, stale: Sequence[DataFrame]
    ) -> tuple[DataFrame, list[str]]:
        """Return the lines in ``folders`` to re-enrich, and the existing or newly staged folders that hold the rest.

        If the stale keys are too large to broadcast, separating the lines would also require a shuffle, so every
        folder that references a stale key is reprocessed in full.
        """
        folder_counts = self.table.folders_holding(
            folders,
            schema,
            lambda lines: _flag_stale_files(lines, stale),
            mark="_stale",
        )
        stale_folders = [
            folder for folder, counts in folder_counts.items() if counts.marked
        ]
        lines = self.table.read_folders(stale_folders, schema)
        unaffected_folders = sorted(set(folders) - set(stale_folders))
        if not stale_folders or not all(map(fits_broadcast, stale)):
            return lines, unaffected_folders
        affected_df = union_by_name(
            _exclude_stale_lines(stale[:index], lines).join(
                broadcast(keys_df), keys_df.columns, "left_semi"
            )
            for index, keys_df in enumerate(stale)
        )
        partly_stale_folders = [
            folder
            for folder in stale_folders
            if folder_counts[folder].marked < folder_counts[folder].rows
        ]
        return affected_df, [
            *unaffected_folders,
            *stage_filtered_copies(
                self.table,
                partly_stale_folders,
                schema,
                partial(_exclude_stale_lines, stale),
            ),
        ]

    def _stage(self, df: DataFrame) -> StagedOutput:
        with_missing_count_df = df.withColumn(
            "missing_dimensions", expr(_UNMATCHED_KEY_COUNT_SQL)
        ).drop("product_known")
        flagged_df = with_missing_count_df.withColumn(
            "awaiting", col("missing_dimensions") > 0
        )
        folders = stage_by_month(
            self.table, flagged_df, GOLD_DATES["fact_sales"], "awaiting", gathered=True
        )
        return StagedOutput(folders, StructType([df.schema[name] for name in _COLUMNS]))

    def _publish_twin(self) -> None:
        current = self.table.current()
        if current.number != self._mirrored:
            self.twin.publish(current.folders, current.schema, _REPORTING_DOCS)
            self._mirrored = current.number


def _flag_stale_files(lines: DataFrame, stale: Sequence[DataFrame]) -> DataFrame:
    """Return each line's file, with ``_stale`` set if the line references a stale key.

    If the keys are too large to broadcast, unaffected lines are omitted and the input is deduplicated by file and
    key to reduce the shuffle.
    """
    if not all(map(fits_broadcast, stale)):
        stale_files_df = union_by_name(
            lines.select(FILE_COLUMN, *keys_df.columns)
            .distinct()
            .join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")
            for keys_df in stale
        )
        return stale_files_df.withColumn("_stale", lit(True))
    flagged_df = lines.withColumn("_stale", lit(False))
    for keys_df in stale:
        joined_df = flagged_df.join(
            broadcast(keys_df.toDF("_key")),
            col(*keys_df.columns) == col("_key"),
            "left",
        )
        flagged_df = joined_df.withColumn(
            "_stale", expr("_stale OR _key IS NOT NULL")
        ).drop("_key")
    return flagged_df


def _find_stale_keys(
    lines: DataFrame,
    star: StarSchema,
    dimension: str,
    changed: DataFrame,
    snapshot_df: DataFrame | None,
) -> DataFrame:
    """Return the changed and deleted keys. Deletions are detected from ``snapshot_df``, falling back to ``lines``."""
    join_key = _DIMENSION_JOIN_KEYS[dimension]
    dimension_key = DIMENSION_KEYS[dimension]
    candidates_df = (
        lines
        if snapshot_df is None
        else snapshot_df.select(col(dimension_key).alias(join_key))
    )
    deleted_keys_df = unmatched_keys(
        candidates_df,
        join_key,
        star.silver(dimension).select(dimension_key),
        count("*"),
    ).select("key_value")
    return pin(changed.toDF(join_key).union(deleted_keys_df).distinct(), "stale-keys")


def _exclude_stale_lines(stale: Sequence[DataFrame], lines: DataFrame) -> DataFrame:
    for keys_df in stale:
        lines = lines.join(broadcast(keys_df), keys_df.columns, "left_anti")
    return lines


def _partition_by_month(lines: DataFrame) -> DataFrame:
    return rebalance_by_month(lines, GOLD_DATES["fact_sales"])


def _enrich_lines(lines: DataFrame, star: StarSchema) -> DataFrame:
    return star.to_gold(
        lines,
        (*_COLUMNS, "order_date_key", "channel_id", "product_known"),
        arrange=_partition_by_month,
    )
