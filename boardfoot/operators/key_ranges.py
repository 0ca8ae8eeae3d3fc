"""Key ranges of a batch, used to prune a much larger table before it is shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, rand, when
from pyspark.sql.types import IntegralType

from boardfoot.operators.sizes import count_fits_broadcast, required_sort_tasks

_NUM_RANGES = 64


@dataclass(frozen=True)
class KeyExtent:
    """Key statistics for a batch. ``position`` is the SQL expression that maps each key to an integer.

    Integer keys map to themselves, which preserves locality. Other keys are hashed. ``commonest`` is the estimated
    maximum row count per position, and ``earliest`` is the minimum of the SQL expression ``stamp``.
    """

    position: str
    positions: DataFrame
    rows: int
    lowest: int | None
    highest: int | None
    commonest: int
    earliest: int | None
    stamp: str

    @classmethod
    def of(
        cls,
        batch_df: DataFrame,
        key: str,
        required_columns: Sequence[str] = (),
        sample_fraction: float = 0,
        stamp: str = "0",
    ) -> KeyExtent:
        """Compute a batch's key statistics in one pass. Raises ``ValueError`` on nulls in ``required_columns``.

        ``commonest`` is estimated from ``sample_fraction`` of the rows, or set to the total row count if sampling
        is disabled. The other statistics are exact.
        """
        is_integer_key = isinstance(batch_df.schema[key].dataType, IntegralType)
        position = f"bigint(`{key}`)" if is_integer_key else f"xxhash64(`{key}`)"
        null_condition = (
            " OR ".join(f"`{column}` IS NULL" for column in required_columns) or "false"
        )
        aggregates = (
            expr(f"count_if({null_condition}) AS refused"),
            expr("count(*) AS size"),
            expr(f"min({position}) AS lowest"),
            expr(f"max({position}) AS highest"),
        )
        earliest = expr(f"min({stamp}) AS earliest")
        if sample_fraction:
            # Unsampled rows form one group, which partial aggregation reduces to a single row per task.
            tagged_df = batch_df.withColumn(
                "_drawn", when(rand(seed=0) < sample_fraction, expr(position))
            )
            grouped_df = tagged_df.groupBy("_drawn").agg(*aggregates, earliest)
            stats_df = grouped_df.selectExpr(
                "sum(refused)",
                "coalesce(sum(size), 0)",
                "min(lowest)",
                "max(highest)",
                f"ceil(coalesce(max(size) FILTER (WHERE _drawn IS NOT NULL), 0) / {sample_fraction}D)",
                "min(earliest)",
            )
        else:
            stats_df = batch_df.agg(*aggregates, F.count("*"), earliest)
        ((invalid_count, *stats),) = stats_df.collect()
        if invalid_count:
            raise ValueError(
                f"every row needs a value in {' and '.join(required_columns)}"
            )
        return cls(
            position, batch_df.selectExpr(f"{position} AS _wanted"), *stats, stamp
        )

    @cached_property
    def ranges(self) -> list[tuple[int, int]]:
        """Up to about 64 inclusive position ranges covering all keys. Ranges separated by small gaps are merged."""
        if self.lowest is None:
            return []
        bucket_width = (self.highest - self.lowest) // _NUM_RANGES + 1
        buckets = self.positions.dropna().groupBy(expr(f"_wanted div {bucket_width}"))
        merged_ranges: list[tuple[int, int]] = []
        for _, start, end in sorted(
            buckets.agg(F.min("_wanted"), F.max("_wanted")).collect()
        ):
            should_merge = (
                merged_ranges
                and start - merged_ranges[-1][1] <= bucket_width // _NUM_RANGES + 1
            )
            merged_ranges.append(
                (merged_ranges.pop()[0] if should_merge else start, end)
            )
        return merged_ranges

    @property
    def is_small(self) -> bool:
        """Whether the positions are small enough to broadcast."""
        return count_fits_broadcast(self.positions.sparkSession, self.rows)

    def overlaps(self, lower_bound: int, upper_bound: int) -> bool:
        """Return whether the batch may have a key within the given inclusive position range."""
        return any(
            start <= upper_bound and lower_bound <= end for start, end in self.ranges
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to the batch's keys without a shuffle, allowing false positives. Range filters are pushed down."""
        predicates = (
            f"{self.position} >= {start}L AND {self.position} <= {end}L"
            for start, end in self.ranges
        )
        in_range_df = df.where(" OR ".join(predicates) or "false")
        return self.matched(in_range_df, "left_semi") if self.is_small else in_range_df

    def matched(self, df: DataFrame, how: str, count: int | None = None) -> DataFrame:
        """Apply a ``left_semi`` or ``left_anti`` join against the positions, broadcasting them if small enough.

        Otherwise the join's parallelism is based on ``count``, the row count of ``df`` (computed if omitted),
        because shuffle bytes are a poor estimate of in-memory size.
        """
        join_condition = expr(f"{self.position} = _wanted")
        if self.is_small:
            return df.join(broadcast(self.positions), join_condition, how)
        num_tasks = required_sort_tasks(
            (df.count() if count is None else count) + self.rows
        )
        positions_df = self.positions.repartition(num_tasks, "_wanted").distinct()
        return df.repartition(num_tasks, expr(self.position)).join(
            positions_df.hint("merge"), join_condition, how
        )
