"""Per-group quantiles for groups too large to fit in a single task.

Spark's exact ``percentile`` collects all distinct values of a group in one task's memory. This module instead
uses a histogram to find the few buckets that contain the target ranks, and refines only those. The full dataset
is never sorted or shuffled: each pass is a scan with map-side aggregation.

Each bucket is a row with its ``_group``, the group's value count (``total``), its own value count (``size``), the
zero-based rank of its first value (``start``), and its minimum and maximum values (``low`` and ``high``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from boardfoot.operators.joins import star_join
from boardfoot.session import pin

FIVE_NUMBER_SUMMARY = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}

# Maximum number of values from one group that a single task has to sort.
MAX_VALUES_PER_TASK = 1_000_000

# Log-scale bucketing: 256 buckets per power of two for each sign, so the value range need not be known up front.
_BY_MAGNITUDE = "floor(log2(abs(_value)) * 256) * 2 + int(_value < 0)"
_BY_EQUAL_WIDTH = "floor(try_divide(_value - low, high - low) * 4096)"
_BY_VALUE = "_value"

_BUCKET_STATISTICS = (
    "count(_value) AS size",
    "min(_value) AS low",
    "max(_value) AS high",
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float] = FIVE_NUMBER_SUMMARY,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's ``count`` of non-null finite values and one quantile column per named probability.

    Quantile p is the value at position p * (count - 1), linearly interpolated between adjacent values. Groups
    with no values are kept with null quantiles. Two scans are enough for about a billion values per group;
    each additional scan narrows the buckets by a factor of about 4,000.
    """
    values_df = df.select(
        struct(*keys).alias("_group"), col(value_col).cast("double").alias("_value")
    )
    has_target_rank = _contains_target_rank(probabilities.values())

    histogram_df = values_df.groupBy("_group", expr(_BY_MAGNITUDE)).agg(
        *map(expr, _BUCKET_STATISTICS)
    )
    with_totals_df = histogram_df.selectExpr(
        "*", "sum(size) OVER (PARTITION BY _group) AS total", "0L AS start"
    )
    buckets_df = pin(
        _with_start_rank(with_totals_df, "_group").where(
            f"total = 0 OR {has_target_rank}"
        ),
        "quantiles",
    )
    empty_groups_df = buckets_df.where("total = 0")

    while not buckets_df.where(
        f"low < high AND size > {max_values_per_task}"
    ).isEmpty():
        buckets_df = pin(
            _subdivide_buckets(values_df, buckets_df, _BY_EQUAL_WIDTH).where(
                has_target_rank
            ),
            "quantiles",
        )
    target_buckets_df = (
        _subdivide_buckets(values_df, buckets_df, _BY_VALUE)
        .where(has_target_rank)
        .unionByName(empty_groups_df)
    )

    quantiles = [
        _interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    summary_df = target_buckets_df.groupBy("_group", "total").agg(*quantiles)
    return summary_df.select("_group.*", col("total").alias("count"), *probabilities)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float] = FIVE_NUMBER_SUMMARY,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles to within ``rank_error`` of their ranks, using one scan and a mergeable sketch.

    Returns the same columns as ``exact_quantiles``. The count, minimum and maximum are exact. The sketch uses
    four times the requested accuracy to allow for the error introduced by merging many partial sketches.
    """
    value = col(value_col).cast("double")
    sketch = percentile_approx(
        value, list(probabilities.values()), round(4 / rank_error)
    )
    exact_bounds = {0.0: F.min(value), 1.0: F.max(value)}
    quantiles = [
        exact_bounds.get(probability, sketch[index]).alias(name)
        for index, (name, probability) in enumerate(probabilities.items())
    ]
    return df.groupBy(*keys).agg(count(value).alias("count"), *quantiles)


def _with_start_rank(buckets_df: DataFrame, partition_by: str) -> DataFrame:
    """Convert ``start`` from the parent bucket's starting rank to each bucket's own starting rank."""
    cumulative_size = f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY low ROWS UNBOUNDED PRECEDING)"
    return buckets_df.selectExpr(
        "_group",
        "total",
        f"start + {cumulative_size} - size AS start",
        "size",
        "low",
        "high",
    )


def _subdivide_buckets(
    values_df: DataFrame, buckets_df: DataFrame, bucket_expr: str
) -> DataFrame:
    """Split each bucket, using the SQL expression ``bucket_expr`` to assign values to sub-buckets."""
    in_range_df = star_join(values_df, {"_group": buckets_df}).where(
        "_value >= low AND _value <= high"
    )
    sub_buckets_df = in_range_df.groupBy(
        "_group", "total", "start", expr(bucket_expr)
    ).agg(*map(expr, _BUCKET_STATISTICS))
    return _with_start_rank(sub_buckets_df, "_group, start")


def _quantile_position(probability: float) -> str:
    return f"({float(probability)!r}D * (total - 1))"


def _contains_rank(rank: str) -> str:
    return f"({rank} >= start AND {rank} < start + size)"


def _contains_target_rank(probabilities: Iterable[float]) -> str:
    ranks = (
        f"{round_fn}{_quantile_position(probability)}"
        for probability in probabilities
        for round_fn in ("floor", "ceil")
    )
    return " OR ".join(map(_contains_rank, ranks))


def _interpolate_quantile(probability: float) -> Column:
    """Build an aggregate that interpolates a group's quantile. Each bucket must hold a single distinct value."""
    position = _quantile_position(probability)
    lower, upper = (
        f"max(if({_contains_rank(round_fn + position)}, low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"({position} - floor{position})"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
