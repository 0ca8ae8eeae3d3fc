"""Size estimation and broadcast eligibility. Every table is checked here before it is broadcast."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_KEY = "spark.boardfoot.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Target number of rows per sort task when the task count is derived from the row count.
TASK_ROWS = 500_000

# Catalyst defaults to 2**63 bytes for a source without statistics, and projections reduce that estimate slightly.
_UNKNOWN_SIZE_THRESHOLD = 2**53

_FIELD_BYTES = 8
_SINGLE_PARTITION_MAX_BYTES = 1024 * 1024

# Decoded sizes keyed by plan, files and file size, so a job measures each dimension once rather than per join.
_SIZE_CACHE: dict[tuple, int] = {}
_MAX_SIZE_CACHE_ENTRIES = 1000


def estimated_bytes(rows: DataFrame) -> int | None:
    """Return Catalyst's file-based size estimate, as shown by ``explain("cost")``, or None if it is unknown."""
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < _UNKNOWN_SIZE_THRESHOLD else None


def decoded_bytes(rows: DataFrame) -> int:
    """Compute the in-memory size as eight bytes per value plus the contents of strings, arrays and maps."""
    renamed_df = rows.toDF(*[f"column{index}" for index in range(len(rows.columns))])
    column_sizes = [
        _estimate_size_bytes(col(field.name), field.dataType)
        for field in renamed_df.schema
    ]
    return (
        renamed_df.coalesce(1).agg(F.sum(sum(column_sizes, lit(0)))).collect()[0][0]
        or 0
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is known to fit within the session's ``spark.boardfoot.broadcastLimitBytes``.

    Compressed files can be much larger in memory, so the decoded size is also measured when the estimate fits.
    """
    estimated_size = estimated_bytes(rows)
    limit = _get_broadcast_limit(rows.sparkSession)
    if estimated_size is None or estimated_size > limit:
        return False
    files = tuple(rows.inputFiles())
    if not files:
        return decoded_bytes(rows) <= limit
    cache_key = rows.semanticHash(), tuple(rows.columns), files, estimated_size
    decoded_size = _SIZE_CACHE.get(cache_key)
    if decoded_size is None:
        if len(_SIZE_CACHE) >= _MAX_SIZE_CACHE_ENTRIES:
            _SIZE_CACHE.clear()
        decoded_size = _SIZE_CACHE[cache_key] = decoded_bytes(rows)
    return decoded_size <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits within the broadcast limit; otherwise a join will shuffle it."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def single_partition_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the input files are so small that shuffle overhead would dominate."""
    size = estimated_bytes(rows)
    return (
        rows.coalesce(1)
        if size is not None and size <= _SINGLE_PARTITION_MAX_BYTES
        else rows
    )


def count_fits_broadcast(spark: SparkSession, count: int) -> bool:
    """Return whether ``count`` 64-bit keys alone fit within the broadcast limit (about four million by default)."""
    return count * _FIELD_BYTES <= _get_broadcast_limit(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def required_sort_tasks(rows: float) -> int:
    """Return the number of tasks needed to sort the given number of rows with at most ``TASK_ROWS`` per task."""
    return max(math.ceil(rows / TASK_ROWS), 1)


def task_capacity_fraction(rows: int) -> float:
    """Return the row count as a fraction of a sort task's capacity (``TASK_ROWS``), capped at 1."""
    return min(1.0, rows / TASK_ROWS)


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_size_bytes(column: Column, data_type: DataType) -> Column:
    field_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(column)
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            column,
            field_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_size_bytes(map_keys(column), ArrayType(data_type.keyType))
        content_bytes = key_bytes + _estimate_size_bytes(
            map_values(column), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_size_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            field_bytes,
        )
    else:
        return field_bytes
    return field_bytes + coalesce(content_bytes, lit(0))
