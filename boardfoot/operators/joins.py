"""Fact-to-dimension joins that handle large dimensions and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    grouping,
    spark_partition_id,
)

from boardfoot.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from boardfoot.session import map_concurrently, pin

# Approximate amount of the key column to sample for hot keys. The whole column is used if its size is unknown.
_SAMPLE_BYTES = 64 * 1024 * 1024

# Keep salt buckets well below the average partition size, since two buckets may hash to the same partition.
_SALT_BUCKETS_PER_PARTITION = 4


def star_join(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    narrow: Callable[[DataFrame], DataFrame] | None = None,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left-join facts to ``dimensions``, a mapping from join key to dimension table.

    Small dimensions are broadcast to avoid shuffling the facts. Large ones use a shuffle join with hot keys salted.
    Spark can't push filters past the salt, so in that case ``narrow`` is applied just before salting, after the small
    dimensions are joined. A stream can't be sampled for hot keys; if a dimension is large, join each micro-batch
    instead.

    ``arrange`` is a shuffle that sets the output partitioning. It runs after the large dimensions are joined and
    before the small ones, so the small dimensions' columns are never shuffled.
    """
    broadcastable = map_concurrently(
        facts.sparkSession, fits_broadcast, dimensions.values()
    )
    large_dims = {
        key: dim_df
        for (key, dim_df), is_small in zip(
            dimensions.items(), broadcastable, strict=True
        )
        if not is_small
    }

    def join_small_dims(df: DataFrame) -> DataFrame:
        small_dim_keys = (key for key in dimensions if key not in large_dims)
        return reduce(
            lambda left, key: left.join(broadcast(dimensions[key]), key, "left"),
            small_dim_keys,
            df,
        )

    if arrange:
        return join_small_dims(arrange(star_join(facts, large_dims, narrow)))
    joined_df = join_small_dims(facts)
    if facts.isStreaming or not large_dims:
        return reduce(
            lambda left, key: left.join(large_dims[key], key, "left"),
            large_dims,
            joined_df,
        )

    filtered_df = narrow(joined_df) if narrow else joined_df
    salted_df = filtered_df.withColumn("_input_split", spark_partition_id())
    for key, dim_df in large_dims.items():
        salted_df = _salted_join(
            salted_df, dim_df, key, find_hot_keys(filtered_df if narrow else facts, key)
        )
    return salted_df.drop("_input_split")


def find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Find the keys, including null, that would overload a shuffle partition.

    Returns each ``_hot_key`` with its number of salt buckets in ``_pieces``. At most n keys can each hold more than
    1/n of the rows, so the limit drops no hot keys and bounds the result size by the partition count. The result is
    materialized because both sides of a join must see the same sample.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        facts.sparkSession
    )
    keys_df = facts.select(col(key).alias("_hot_key"))
    sample_df = keys_df.sample(
        min(1.0, _SAMPLE_BYTES / (estimated_bytes(keys_df) or 1)), seed=0
    )
    key_counts = sample_df.rollup("_hot_key").agg(
        count("*").alias("rows"), grouping("_hot_key").alias("total")
    )
    top_keys = key_counts.orderBy(desc("rows")).limit(num_buckets + 1)
    row_fraction = col("rows") / F.max("rows").over(Window.partitionBy())
    bucket_counts = top_keys.withColumn(
        "_pieces", ceil(row_fraction * num_buckets).cast("int")
    )
    return pin(
        bucket_counts.where("total = 0 AND _pieces > 1").select("_hot_key", "_pieces"),
        "hot-keys",
    )


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Left-join with each hot key's facts spread over salt buckets, replicating only hot keys' dimension rows.

    The salt is derived from the row's input split. Unlike a random number it is stable across task retries,
    and unlike a row hash it also separates exact duplicates.
    """

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined_df.withColumn("_salt", expr(salt_sql)).drop("_hot_key", "_pieces")

    salted_facts = add_salt(facts, "_input_split % coalesce(_pieces, 1)")
    replicated_dim = add_salt(
        dimension, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
    # Without the hint, Spark might still broadcast the dimension based on its compressed file size.
    return salted_facts.join(replicated_dim.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_summaries(
    summaries: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe full outer join in a single shuffle. Each summary must have one row per key."""
    union_df = union_by_name(summaries)
    return union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in union_df.columns if name not in keys]
    )
