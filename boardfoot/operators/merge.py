"""Upsert row versions into a table that stores the latest version per key.

The table consists of partitions, each a folder whose key range is recorded in the table version's metadata. A merge
rewrites only the partitions that contain one of its keys, and writes new keys to new partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index, xxhash64
from pyspark.sql.types import IntegralType, StructType, TimestampType

from boardfoot.operators.changes import (
    DRAWS_PER_TASK,
    latest_per_key,
    deduplicate_hot_keys,
)
from boardfoot.operators.key_ranges import KeyExtent
from boardfoot.operators.sizes import task_capacity_fraction, required_sort_tasks
from boardfoot.sources.lakehouse import FILE_COLUMN, Table, TableVersion
from boardfoot.sources.literals import create_dataframe

ROWS_PER_PARTITION = 16_000_000

# Write at least this many partitions, even if they won't be full, as long as each gets the minimum row count.
_LEAST_PARTS, _LEAST_PART_ROWS = 8, 100_000

# Every small batch adds a small partition. Once there are twice this many, the next merge compacts the smallest ones.
GATHERED_PARTS = 16

_PARTITION_COLUMN = "key_range"


class _PartitionStats(NamedTuple):
    lowest: int
    highest: int
    rows: int


def upsert(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    rows_per_partition: int = ROWS_PER_PARTITION,
    notes: Mapping[str, Any] | None = None,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    extent: KeyExtent | None = None,
) -> None:
    """Merge rows into a table, keeping only the row with the highest ``sequence_col`` for each key.

    Batches may be replayed or arrive out of order, and readers see the previous version until the merge completes.
    No batch constrains later ones. If a batch's keys are small enough to broadcast, the other rows of the affected
    partitions are copied without a shuffle. A partition holds up to about ``rows_per_partition`` rows, and is written
    by enough tasks to keep each task's sort small.

    ``enrich`` maps the changes to the table's schema, preserving their keys and sequence. Put joins there rather than
    in ``changes_df``, whose keys are also read separately. ``extent`` is the result of ``compute_batch_extent`` for
    the changes, if already computed.
    """
    base = table.current()
    changes_df, extent = _prepare_batch(changes_df, keys, sequence_col, extent)
    enriched_df = enrich(changes_df)
    partitions = _get_partitions(base)
    schema = enriched_df.schema
    overlapping_folders = [
        folder
        for folder in _find_overlapping_folders(base, extent)
        if folder in partitions
    ]
    filter_matching_keys = partial(
        extent.matched,
        how="left_semi",
        count=_count_rows(table, base, overlapping_folders),
    )
    # A large batch re-merges affected partitions in full, so avoid needlessly shuffling their sequence values.
    may_be_latest_sql = (
        f"{extent.stamp} >= {extent.earliest or 0}" if extent.is_small else "true"
    )
    folder_matches = table.folders_holding(
        overlapping_folders, schema, filter_matching_keys, mark=may_be_latest_sql
    )

    small_partitions = sorted(
        (stats.rows, folder)
        for folder, stats in partitions.items()
        if stats.rows < rows_per_partition // GATHERED_PARTS
    )
    folders_to_compact = (
        [folder for _, folder in small_partitions[:GATHERED_PARTS]]
        if len(small_partitions) >= 2 * GATHERED_PARTS
        else []
    )
    folders_to_copy = [
        folder
        for folder in folder_matches
        if extent.is_small and folder not in folders_to_compact
    ]
    unchanged_partitions = {
        folder: partitions[folder]
        for folder in sorted(partitions.keys() - {*folder_matches, *folders_to_compact})
    }
    folders_to_repartition = sorted(
        set(base.folders) - {*unchanged_partitions, *folders_to_copy}
    )

    to_repartition_df = table.read_folders(folders_to_repartition, schema)
    row_count = extent.rows + _count_rows(table, base, folders_to_repartition)
    num_partitions = max(
        math.ceil(row_count / rows_per_partition),
        min(_LEAST_PARTS, row_count // _LEAST_PART_ROWS),
        1,
    )
    to_copy_df = (
        table.read_with_files(folders_to_copy, schema)
        .withColumn(_PARTITION_COLUMN, _copy_partition_label())
        .drop(FILE_COLUMN)
    )
    # A matched row older than the entire batch is always superseded, so it needn't be read for deduplication.
    candidates_df = table.read_folders(
        [folder for folder in folders_to_copy if folder_matches[folder].marked], schema
    )
    existing_df = extent.matched(candidates_df, "left_semi").unionByName(
        to_repartition_df
    )
    merged_df = _merge_into_partitions(
        existing_df,
        enriched_df,
        keys,
        sequence_col,
        extent.position,
        num_partitions,
        required_sort_tasks(row_count / num_partitions),
    )
    staged_folders = table.stage(
        merged_df.unionByName(extent.matched(to_copy_df, "left_anti")),
        split_by=_PARTITION_COLUMN,
    )

    remaining_stats = {
        folder: partitions[folder]._replace(
            rows=partitions[folder].rows - folder_matches[folder].rows
        )
        for folder in folders_to_copy
    }
    copied_partitions = _find_copied_partitions(table, staged_folders, remaining_stats)
    new_partitions = _compute_partition_stats(
        table,
        [folder for folder in staged_folders if folder not in copied_partitions],
        schema,
        extent,
    )
    partition_metadata = {
        folder: list(stats)
        for folder, stats in (
            unchanged_partitions | copied_partitions | new_partitions
        ).items()
    }
    table.publish(
        list(partition_metadata),
        schema,
        notes={**base.notes, **(notes or {}), "parts": partition_metadata},
        base=base,
    )


def compute_batch_extent(
    batch_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> KeyExtent:
    """Compute the batch statistics needed for a lookup or merge in one pass. Reject null keys and sequence values."""
    sample_fraction = task_capacity_fraction(DRAWS_PER_TASK)
    version_order_sql = _version_order_sql(batch_df, keys, sequence_col)
    return KeyExtent.of(
        batch_df, keys[0], [*keys, sequence_col], sample_fraction, version_order_sql
    )


def stored_rows(table: Table, extent: KeyExtent) -> DataFrame:
    """Return the rows of a merged table that match a batch's integer keys, reading only overlapping partitions."""
    version = table.published()
    overlapping_folders = _find_overlapping_folders(version, extent)
    return extent.matched(
        table.read_folders(overlapping_folders, version.schema),
        "left_semi",
        _count_rows(table, version, overlapping_folders),
    )


def filter_new_versions(
    table: Table, batch_df: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Drop row versions that a merged table already contains or has superseded. Hot keys keep only their latest."""
    batch_df, extent = _prepare_batch(batch_df, [key], sequence_col)
    version = table.published()
    # Pre-filtering the table rescans the batch, which is only worthwhile if the table is the larger of the two.
    is_table_larger = _count_rows(table, version, version.folders) > extent.rows
    existing_df = (
        stored_rows(table, extent) if is_table_larger else table.read(version.number)
    )
    # Either way, there is at most one stored row per batch row.
    num_tasks = required_sort_tasks(2 * extent.rows)
    existing_versions_df = (
        existing_df.select(key, sequence_col)
        .toDF("_key", "_sequence")
        .repartition(num_tasks, "_key")
    )
    is_stale = (col(key) == col("_key")) & (col(sequence_col) <= col("_sequence"))
    # Avoid an anti join: Spark would run it separately for hot keys and other keys, shuffling the table twice.
    joined_df = batch_df.repartition(num_tasks, key).join(
        existing_versions_df.hint("merge"), is_stale, "left"
    )
    return joined_df.where("_key IS NULL").drop("_key", "_sequence")


def _prepare_batch(
    batch_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    extent: KeyExtent | None = None,
) -> tuple[DataFrame, KeyExtent]:
    """Deduplicate hot keys to avoid skew, and return the batch and its extent. Reject null keys and sequence values."""
    extent = extent or compute_batch_extent(batch_df, keys, sequence_col)
    deduplicated_df = deduplicate_hot_keys(
        batch_df, keys, sequence_col, extent.rows, extent.commonest
    )
    return deduplicated_df, (
        extent
        if deduplicated_df is batch_df
        else KeyExtent.of(deduplicated_df, keys[0], stamp=extent.stamp)
    )


def _version_order_sql(
    batch_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> str:
    """Return SQL for a number that orders rows at the same key position, where a lower value means superseded.

    This requires a single integer key and a timestamp or integer sequence. Otherwise all rows get the same value.
    """
    has_single_integer_key = len(keys) == 1 and isinstance(
        batch_df.schema[keys[0]].dataType, IntegralType
    )
    cast_preserves_order = isinstance(
        batch_df.schema[sequence_col].dataType, IntegralType | TimestampType
    )
    return (
        f"bigint(`{sequence_col}`)"
        if has_single_integer_key and cast_preserves_order
        else "0"
    )


def _get_partitions(version: TableVersion) -> dict[str, _PartitionStats]:
    """Return partition stats by folder. Folders written by batch jobs have none; the next merge repartitions them."""
    return {
        folder: _PartitionStats(*values)
        for folder, values in version.notes.get("parts", {}).items()
    }


def _count_rows(table: Table, version: TableVersion, folders: Sequence[str]) -> int:
    """Count the rows in the given folders of a version, scanning only those without partition stats."""
    partitions = _get_partitions(version)
    folders_to_scan = [folder for folder in folders if folder not in partitions]
    scanned_row_count = (
        table.read_folders(folders_to_scan, version.schema).count()
        if folders_to_scan
        else 0
    )
    return scanned_row_count + sum(
        partitions[folder].rows for folder in folders if folder in partitions
    )


def _find_overlapping_folders(version: TableVersion, extent: KeyExtent) -> list[str]:
    partitions = _get_partitions(version)
    return [
        folder
        for folder in version.folders
        if folder not in partitions or extent.overlaps(*partitions[folder][:2])
    ]


def _merge_into_partitions(
    existing_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    position_sql: str,
    count: int,
    tasks_per_range: int,
) -> DataFrame:
    """Return the latest row per key, labelled with one of ``count`` key ranges of ``tasks_per_range`` tasks each."""
    if count * tasks_per_range == 1:
        return latest_per_key(
            changes_df.unionByName(existing_df), keys, sequence_col
        ).withColumn(_PARTITION_COLUMN, lit("0"))
    combined_df = changes_df.unionByName(existing_df).withColumn(
        "_position", expr(position_sql)
    )
    partitioned_df = combined_df.repartitionByRange(
        count * tasks_per_range, "_position", *keys[1:]
    )
    latest_df = latest_per_key(partitioned_df, ["_position", *keys], sequence_col)
    return latest_df.drop("_position").withColumn(
        _PARTITION_COLUMN, expr(f"string(spark_partition_id() div {tasks_per_range})")
    )


def _copy_partition_label() -> Column:
    """Derive the output label for copied rows from ``FILE_COLUMN``. All files in a partition get the same label."""
    return F.hex(
        xxhash64(substring_index(substring_index(FILE_COLUMN, "/", -3), "/", 2))
    )


def _find_copied_partitions(
    table: Table,
    staged_folders: Sequence[str],
    remaining_stats: Mapping[str, _PartitionStats],
) -> dict[str, _PartitionStats]:
    """Map staged partition copies to their ``remaining_stats``. The source's key range still covers its copy."""
    source_folders_df = create_dataframe(
        table.spark,
        [(folder, f"{folder}/") for folder in remaining_stats],
        f"folder string, {FILE_COLUMN} string",
    )
    labels = source_folders_df.select("folder", _copy_partition_label()).collect()
    stats_by_name = {
        f"{_PARTITION_COLUMN}={label}": remaining_stats[folder]
        for folder, label in labels
    }
    return {
        folder: stats_by_name[name]
        for folder in staged_folders
        if (name := folder.rpartition("/")[2]) in stats_by_name
    }


def _compute_partition_stats(
    table: Table, folders: Sequence[str], schema: StructType, extent: KeyExtent
) -> dict[str, _PartitionStats]:
    position = expr(extent.position)
    folder_name = substring_index(substring_index(FILE_COLUMN, "/", -2), "/", 1)
    stats_df = (
        table.read_with_files(folders, schema)
        .groupBy(folder_name)
        .agg(F.min(position), F.max(position), F.count("*"))
    )
    stats_by_name = {
        label: _PartitionStats(*values) for label, *values in stats_df.collect()
    }
    return {folder: stats_by_name[folder.rpartition("/")[2]] for folder in folders}
