"""Storage layout: file clustering, monthly partitioning and partition pruning."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from boardfoot.functions.periods import ALL_TIME, Period
from boardfoot.operators.sizes import estimated_bytes, get_shuffle_partitions
from boardfoot.session import map_concurrently
from boardfoot.sources.lakehouse import Table

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Above this file count, sampling the range boundaries costs more than having larger files.
_MAX_FILES = 100_000

# Partition values are formatted as YYYYMM. Rows with a null date go to partition 0.
MONTH_PARTITION_COLUMN = "stored_month"


def cluster_by_keys(
    df: DataFrame, *keys: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Range-partition and sort rows so that each output file covers its own key range.

    Range queries can then skip files using Parquet min/max statistics. The input split is the tiebreaker, so a key
    too large for one task spans several files instead of causing skew. The partition count is increased if the
    session's shuffle partitions would produce files larger than ``file_bytes``.
    """
    num_files = min((estimated_bytes(df) or 0) // file_bytes, _MAX_FILES)
    partition_args = (
        [num_files] if num_files > get_shuffle_partitions(df.sparkSession) else []
    )
    partitioned_df = df.withColumn(
        "_input_split", spark_partition_id()
    ).repartitionByRange(*partition_args, *keys, "_input_split")
    return partitioned_df.drop("_input_split").sortWithinPartitions(*keys)


def rebalance_by_month(df: DataFrame, date_sql: str) -> DataFrame:
    """Repartition by the month of ``date_sql``, splitting months that are too large for one task."""
    return (
        df.withColumn(MONTH_PARTITION_COLUMN, _month_key(date_sql))
        .hint("rebalance", MONTH_PARTITION_COLUMN)
        .drop(MONTH_PARTITION_COLUMN)
    )


def stage_by_month(
    table: Table,
    df: DataFrame,
    date_sql: str,
    *outer_partition_columns: str,
    gathered: bool = False,
) -> list[str]:
    """Stage rows partitioned by the month of ``date_sql`` and sorted by that date, and return the folders.

    Rebalancing keeps the file count per month low and splits months that are too large for one task. Set
    ``gathered`` to skip it if ``rebalance_by_month`` has already been applied.
    """
    partition_columns = [*outer_partition_columns, MONTH_PARTITION_COLUMN]
    with_month_df = df.withColumn("_day", expr(date_sql)).withColumn(
        MONTH_PARTITION_COLUMN, _month_key("_day")
    )
    rebalanced_df = (
        with_month_df
        if gathered
        else with_month_df.hint("rebalance", *partition_columns)
    )
    return table.stage(
        rebalanced_df.sortWithinPartitions(*partition_columns, "_day").drop("_day"),
        partition_columns,
    )


def _month_key(date_sql: str) -> Column:
    return expr(f"coalesce(year({date_sql}) * 100 + month({date_sql}), 0)")


def stage_filtered_copies(
    table: Table,
    folders: Sequence[str],
    schema: StructType,
    filter_rows: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Stage copies of partition folders with ``filter_rows`` applied, and return the new folders.

    Rows keep their partition values, so no shuffle or sort is needed. Folders of the same partition are combined.
    The caller must exclude folders in which no rows pass the filter.
    """
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[
            "/".join(segment for segment in folder.split("/") if "=" in segment)
        ].append(folder)

    def copy_partition(partition_path: str) -> str:
        df = table.read_folders(folders_by_partition[partition_path], schema)
        num_files = (estimated_bytes(df) or 0) // TARGET_FILE_BYTES + 1
        return table.stage(filter_rows(df).coalesce(num_files), label=partition_path)[0]

    return map_concurrently(table.spark, copy_partition, folders_by_partition)


def prune_folders_by_period(folders: Sequence[str], period: Period) -> list[str]:
    """Return the folders that may contain rows in ``period``, avoiding a file listing for the rest."""

    def may_overlap_period(folder: str) -> bool:
        month_match = re.search(rf"/{MONTH_PARTITION_COLUMN}=(\d+)$", folder)
        if period == ALL_TIME or not month_match:
            return True
        year, month = divmod(int(month_match[1]), 100)
        return month > 0 and period.meets_month(date(year, month, 1))

    return list(filter(may_overlap_period, folders))
