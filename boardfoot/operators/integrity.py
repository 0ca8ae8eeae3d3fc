"""Table-level checks: required columns, key uniqueness, referential integrity and content checksums."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from boardfoot.operators.sizes import single_partition_if_tiny


class ConflictingRowsError(ValueError):
    """Raised when rows with the same key differ and there is no single latest version."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise a ``ValueError`` listing the missing columns, if any."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} must have the columns {', '.join(missing)}")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null keys with their ``row_count`` and number of ``distinct_rows``."""
    row_counts = (
        df.where(col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    key_counts = row_counts.groupBy(key).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.where("row_count > 1")


def deduplicate_by_key(
    df: DataFrame, key: str, sequence_column: str, dataset_name: str
) -> tuple[DataFrame, int]:
    """Return the deduplicated rows and the number of duplicate keys. All rows with a null key are kept.

    Exact duplicates are collapsed, and the row with the highest ``sequence_column`` is kept if that column exists.
    If a key still has differing rows, raises ``ConflictingRowsError`` listing a few of the affected keys.
    """
    non_null_df = single_partition_if_tiny(df).where(col(key).isNotNull())
    num_duplicate_keys = non_null_df.groupBy(key).count().where("count > 1").count()
    if not num_duplicate_keys:
        return df, 0
    row = struct(*df.columns)
    sort_key = struct(sequence_column if sequence_column in df.columns else key).alias(
        "order"
    )
    versions_df = non_null_df.groupBy(key, sort_key).agg(
        struct(F.min(row).alias("one"), F.max(row).alias("other")).alias("pair")
    )
    latest_df = versions_df.groupBy(key).agg(max_by("pair", "order").alias("pair"))
    if (
        conflicts := latest_df.where("NOT pair.one <=> pair.other")
        .select(key)
        .orderBy(key)
        .take(5)
    ):
        conflicting_keys = ", ".join(str(value) for (value,) in conflicts)
        raise ConflictingRowsError(
            f"{dataset_name} has different rows, none of them the latest, for {key} {conflicting_keys}"
        )
    return (
        latest_df.select("pair.one.*").unionByName(df.where(col(key).isNull())),
        num_duplicate_keys,
    )


def unmatched_keys(
    facts: DataFrame, column: str, known: DataFrame, *totals: Column
) -> DataFrame:
    """Return totals for each ``key_value`` of ``column``, including null, with no match in the one-column ``known``.

    Facts are aggregated by key before the join, so hot keys cause no skew. If the known keys are small enough
    to broadcast, Spark filters out the matching facts before aggregating.
    """
    key_totals = (
        facts.withColumnRenamed(column, "key_value").groupBy("key_value").agg(*totals)
    )
    return key_totals.join(known.toDF("key_value"), "key_value", "left_anti")


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count`` and a ``checksum`` independent of row and column order.

    This allows comparing two tables with one scan of each and no join. The checksum is a sum of 64-bit row hashes,
    so duplicate rows affect it. Spark's hash skips nulls, so each value is hashed together with a null flag.
    """
    hash_inputs = ", ".join(
        f"`{column}` IS NULL, `{column}`" for column in sorted(df.columns)
    )
    checksum = f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0))), 0)"
    return single_partition_if_tiny(df).selectExpr(
        "count(*) AS row_count", f"{checksum} AS checksum"
    )
