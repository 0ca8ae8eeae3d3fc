"""Deduplication of versioned rows and change data capture between snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from boardfoot.operators.sizes import broadcast_if_small, required_sort_tasks
from boardfoot.session import pin

CHANGE_TYPE = "change_type"
ADDITION_CHANGE_TYPES = ("insert", "update_postimage")

# Sample size per task, and the number of occurrences in the sample that marks a key as hot.
DRAWS_PER_TASK, _HOT_DRAWS = 1000, 20


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the latest row per key by ``sequence_column``, which must be non-null. Other nulls are preserved.

    Uses an aggregation rather than a window, so a key with many versions is reduced to one row
    per task before the shuffle.
    """
    values_sql = ", ".join(f"`{column}`" for column in df.columns if column not in keys)
    latest_df = df.groupBy(*keys).agg(
        expr(f"max_by(struct({values_sql}), `{sequence_column}`) AS _newest")
    )
    return latest_df.selectExpr(
        *(
            f"`{column}`" if column in keys else f"_newest.`{column}`"
            for column in df.columns
        )
    )


def deduplicate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    sequence_column: str,
    count: int,
    max_rows_per_key: int,
) -> DataFrame:
    """Keep only the latest row for each key that has enough versions to overload a task.

    Other rows are neither sorted nor shuffled. If there are no hot keys, ``df`` itself is returned. ``count`` is its
    row count. The input is not scanned if the ``max_rows_per_key`` estimate rules out hot keys.
    """
    num_tasks = required_sort_tasks(count)
    if num_tasks == 1:
        return df
    sample_fraction = min(1.0, num_tasks * DRAWS_PER_TASK / count)
    if max_rows_per_key * sample_fraction < _HOT_DRAWS:
        return df
    sample_df = df.select(*keys).sample(sample_fraction, seed=0)
    key_counts = sample_df.groupBy(*keys).agg(F.count("*").alias("_draws"))
    hot_keys = pin(
        key_counts.where(col("_draws") >= _HOT_DRAWS).select(*keys), "hot-keys"
    )
    if hot_keys.isEmpty():
        return df
    hot_df, other_df = (
        df.join(broadcast_if_small(hot_keys), list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    return other_df.unionByName(latest_per_key(hot_df, keys, sequence_column)).select(
        *(f"`{name}`" for name in df.columns)
    )


def build_change_feed(
    previous_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    sequence_column: str,
    is_live: Column | None = None,
) -> DataFrame:
    """Return the changes to each key's latest row when ``updates_df`` is merged into ``previous_df``.

    The output omits ``sequence_column``. A key whose latest row fails ``is_live`` is treated as absent.
    ``change_type`` is ``insert``, ``delete`` (with the old values), or an ``update_preimage`` and ``update_postimage``
    pair. Comparison is null-safe, and unchanged rows are omitted. Both images come from a single aggregation, so each
    row is shuffled at most once.
    """
    columns = [column for column in updates_df.columns if column != sequence_column]
    values = struct(*(column for column in columns if column not in keys))
    image = values if is_live is None else when(is_live, values)
    versions_df = previous_df.withColumn("_earlier", col(sequence_column)).unionByName(
        updates_df, allowMissingColumns=True
    )
    before_after_df = versions_df.groupBy(*keys).agg(
        max_by(image, "_earlier").alias("before"),
        max_by(image, sequence_column).alias("after"),
    )
    images_df = before_after_df.where("NOT before <=> after").selectExpr(
        *[f"`{key}`" for key in keys],
        "stack(2, if(after IS NULL, 'delete', 'update_preimage'), before,"
        f" if(before IS NULL, 'insert', 'update_postimage'), after) AS ({CHANGE_TYPE}, image)",
    )
    return (
        images_df.where("image IS NOT NULL")
        .select(*keys, "image.*", CHANGE_TYPE)
        .select(*columns, CHANGE_TYPE)
    )


def change_sign() -> Column:
    """Return 1 for inserts and update postimages, and -1 for deletes and update preimages."""
    return when(col(CHANGE_TYPE).isin(*ADDITION_CHANGE_TYPES), 1).otherwise(-1)
