"""Shared vector search helpers: input filtering, bounded sampling, block partitioning and top-k selection."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from boardfoot.llm.arrays import list_array_to_matrix


def finite_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select a long ``id`` and double ``vector``, dropping rows missing either or with a null or non-finite element."""
    vector = col(vector_column).cast("array<double>")
    vectors = df.select(col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return vectors.where(
        col("id").isNotNull() & forall("vector", lambda value: F.abs(value) < math.inf)
    )


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))


def sample_matrix(
    vectors: DataFrame, count: int, dim: int, sample_rows: int
) -> np.ndarray:
    """Collect up to ``sample_rows`` of the ``count`` vectors into a matrix, sampling by hash for reproducibility."""
    hashed = vectors.withColumn("draw", xxhash64("id", "vector"))
    candidates = hashed.where(pmod("draw", lit(max(count, 1))) < 2 * sample_rows)
    return list_array_to_matrix(
        candidates.orderBy("draw").limit(sample_rows).toArrow()["vector"], dim
    )


def replicate_rows(df: DataFrame, block_column: str, count: int) -> DataFrame:
    """Replicate each row once per block id from 0 to ``count - 1``."""
    return df.withColumn(
        block_column, explode(sequence(lit(0).cast("long"), lit(count - 1)))
    )


def hash_to_block(count: int, *columns: str | Column) -> Column:
    """Hash the columns to distribute rows evenly across ``count`` blocks."""
    return pmod(xxhash64(*columns), lit(count))


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``; tasks keep only their local top k before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth hits that were retrieved, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        retrieved.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
