"""Input preparation for metric queries: filter, join and, where cheaper, pre-aggregate the source."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import IntegralType

from boardfoot.functions.dates import is_date_key
from boardfoot.functions.periods import ALL_TIME, Period, add_months, resolve_as_of
from boardfoot.functions.text import extract_identifiers
from boardfoot.operators.changes import latest_per_key
from boardfoot.operators.joins import star_join
from boardfoot.operators.sizes import fits_broadcast
from boardfoot.semantic.definition import (
    ROLLUPS,
    CURRENT_DATE_PATTERN,
    Field,
    Join,
    MetricView,
    snake_case,
)
from boardfoot.star import Condition, StarSchema

# Filters that call any of these functions must be applied exactly once.
_NONDETERMINISTIC_FUNCTIONS = {"rand", "randn", "random", "uniform", "uuid", "shuffle"}


class AggregationInput(NamedTuple):
    """A query's input rows, with dimensions under their working names, and the SQL for each aggregate."""

    rows: DataFrame
    aggregates: Mapping[Field, str]

    def totals(self) -> list[Column]:
        """Return the aggregate expressions, aliased to their working names."""
        return _alias_aggregates(self.aggregates)

    @property
    def splits(self) -> list[str]:
        """The extra grouping column, if any, for aggregates that must be computed per value of a column."""
        return sorted({f"`{field.per}`" for field in self.aggregates if field.per})

    def across_splits(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Roll up aggregates grouped by ``keys`` and ``splits`` to the grain of ``keys``."""
        if not self.splits:
            return aggregated_df
        return aggregated_df.groupBy(*keys).agg(
            *_alias_aggregates({field: _rollup_sql(field) for field in self.aggregates})
        )


def working_name(item: Field) -> str:
    """Return the temporary column name used for a field during aggregation to avoid source column collisions."""
    return f"_{snake_case(item.column)}"


@dataclass(frozen=True, eq=False)
class MetricRows:
    """A metric view's source rows, filtered by period and conditions.

    ``as_of`` anchors the view's default period and replaces ``current_date()``. ``summary`` is a precomputed
    result of ``summarize``, read instead of the source for any query that it covers.
    ``monthly_summary`` is the same summary with dates truncated to the month.
    """

    view: MetricView
    star: StarSchema
    as_of: date | None = None
    summary: DataFrame | None = None
    chosen_period: Period | None = None
    conditions: Sequence[Condition] = ()
    monthly_summary: DataFrame | None = None

    @property
    def period(self) -> Period:
        """The effective query period."""
        return self.chosen_period or self.view.default_period(self.as_of)

    def summarize(
        self, dimensions: Sequence[str] | None = None, part: DataFrame | None = None
    ) -> DataFrame:
        """Pre-aggregate the source, or the subset ``part``, for the given dimensions (all by default).

        The result has one row per combination of the columns those dimensions reference, ignoring the period and
        conditions. It includes only measures that can be rolled up and don't depend on the as-of date.
        """
        grain, aggregates = self._summary_fields(dimensions)
        return self._summed(
            self.summary_input(dimensions) if part is None else part, grain, aggregates
        )

    def summary_input(self, dimensions: Sequence[str] | None = None) -> DataFrame:
        """Read the source with only the columns that ``summarize`` needs."""
        grain, aggregates = self._summary_fields(dimensions)
        return self.star.table(self.view.source, grain | _referenced_names(aggregates))

    def compact(self, partials_df: DataFrame) -> DataFrame:
        """Merge a union of ``summarize`` results into one row per grouping key."""
        rollup_exprs = {
            field: _rollup_sql(field) for field in self._summary_fields(())[1]
        }
        grain = [
            f"`{name}`"
            for name in partials_df.drop(*map(working_name, rollup_exprs)).columns
        ]
        return (
            partials_df.groupBy(*grain).agg(*_alias_aggregates(rollup_exprs))
            if rollup_exprs
            else partials_df.distinct()
        )

    def _summary_fields(
        self, dimensions: Sequence[str] | None
    ) -> tuple[set[str], list[Field]]:
        keys = (
            self.view.dimensions
            if dimensions is None
            else [self.view.dimension(name) for name in dimensions]
        )
        grain = _referenced_names(keys) | extract_identifiers(
            self.view.filter.condition or "", self.view.filter.date_column or ""
        )
        candidates = self.view.aggregates(self.view.measures)
        return grain, [
            field
            for field in candidates
            if self._rolls_up(field) and not CURRENT_DATE_PATTERN.search(field.expr)
        ]

    def _groupable(
        self,
        keys: Sequence[Field],
        aggregates: Sequence[Field],
        regrouped: bool = False,
    ) -> AggregationInput:
        """Build a query's aggregation input, applying only the joins that a field or condition references.

        The source is pre-aggregated if it will be grouped several ways (``regrouped``) or shuffled for a join. This
        shrinks the input to those steps and avoids skew: a customer with a third of all order lines becomes one row.
        """
        conditions = [
            *self.conditions,
            *self._conditions_for(self.view.filter.condition),
        ]
        pre_join_filters = [
            condition
            for condition in conditions
            if not self._joins_for(condition.reads)
        ]
        post_join_filters = [
            condition for condition in conditions if self._joins_for(condition.reads)
        ]

        grain = _referenced_names(keys).union(
            *(condition.reads for condition in post_join_filters)
        )
        lookups = [
            (join.using, self._linked_table(join))
            for join in self._joins_for(grain | _referenced_names(aggregates))
        ]
        grain |= extract_identifiers(*(join_key for join_key, _ in lookups))
        required_names = grain.union(
            *(condition.reads for condition in pre_join_filters)
        )

        is_preaggregated = self._summary_answers(required_names, aggregates)
        if is_preaggregated:
            df = self._coarsest_summary(
                keys,
                {join_key for join_key, _ in lookups}.union(
                    *(condition.reads for condition in conditions)
                ),
            )
        else:
            pushdown_filters = [
                condition
                for condition in pre_join_filters
                if condition.reads.isdisjoint(_NONDETERMINISTIC_FUNCTIONS)
            ]
            df = self._source(
                required_names | _referenced_names(aggregates), pushdown_filters
            )
        df = _apply_filters(self._in_period(df), pre_join_filters)
        dimension_exprs = [
            f"{self._bound(key.expr)} AS `{working_name(key)}`" for key in keys
        ]
        if not lookups:
            # Grouping by the dimensions instead of their source columns yields fewer rows, e.g. months instead of days.
            df, grain, dimension_exprs = (
                df.selectExpr("*", *dimension_exprs),
                set(map(working_name, keys)),
                [],
            )
        should_preaggregate = regrouped or not all(
            fits_broadcast(lookup_df) for _, lookup_df in lookups
        )
        if (
            not is_preaggregated
            and should_preaggregate
            and aggregates
            and all(map(self._rolls_up, aggregates))
        ):
            df, is_preaggregated = self._summed(df, grain, aggregates), True

        for join_key, lookup_df in lookups:
            df = (
                df.join(lookup_df, join_key, "left")
                if is_preaggregated
                else star_join(df, {join_key: lookup_df})
            )
        agg_exprs = {
            field: _rollup_sql(field) if is_preaggregated else self._bound(field.expr)
            for field in aggregates
        }
        return AggregationInput(
            _apply_filters(df, post_join_filters).selectExpr("*", *dimension_exprs),
            agg_exprs,
        )

    def _conditions_for(self, sql: str | None) -> list[Condition]:
        return (
            [Condition(expr(self._bound(sql)), extract_identifiers(sql))] if sql else []
        )

    def _joins_for(self, names: set[str]) -> list[Join]:
        return [join for join in self.view.joins if join.name.lower() in names]

    def _rolls_up(self, aggregate: Field) -> bool:
        return (
            aggregate.rollup is not None
            and not aggregate.per
            and not self._joins_for(extract_identifiers(aggregate.expr))
        )

    def _summary_answers(self, names: set[str], aggregates: Sequence[Field]) -> bool:
        """Return whether the summary contains the aggregates and every source column in ``names``."""
        if self.summary is None:
            return False
        required_cols = (_lowercase_column_names(self._source(names)) & names) | set(
            map(working_name, aggregates)
        )
        return required_cols <= _lowercase_column_names(self.summary)

    def _coarsest_summary(
        self, keys: Sequence[Field], other_references: set[str]
    ) -> DataFrame:
        """Use the monthly summary unless the query needs daily grain. Partial months always use daily rows."""
        date_col = self.view.filter.date_column
        default_period = self.view.default_period(self.as_of)
        key_exprs = " ".join(
            key.expr for key in keys if key.expr != default_period.sql(date_col)
        )
        remaining_exprs = re.sub(
            rf"trunc\({date_col}, '(month|quarter|year)'\)", "", key_exprs
        )
        if (
            self.monthly_summary is None
            or date_col.lower()
            in extract_identifiers(remaining_exprs) | other_references
        ):
            return self.summary
        bounds = {
            bound
            for period in (self.period, default_period)
            for bound in (period.start, period.end)
            if bound
        }
        partial_months = sorted(
            bound.replace(day=1) for bound in bounds if bound.day > 1
        )
        in_partial_month = (
            " OR ".join(
                Period(month, add_months(month, 1)).sql(date_col)
                for month in partial_months
            )
            or "false"
        )
        return self.monthly_summary.where(
            f"({in_partial_month}) IS NOT TRUE"
        ).unionByName(self.summary.where(in_partial_month))

    def _source(self, columns: set[str], hints: Sequence[Condition] = ()) -> DataFrame:
        if self.period == ALL_TIME:
            return self.star.table(self.view.source, columns, hints=hints)
        date_col = self.view.filter.date_column
        period = self.period if date_col in ("order_date", "date_key") else ALL_TIME
        return self.star.table(self.view.source, {*columns, date_col}, period, hints)

    def _in_period(self, df: DataFrame) -> DataFrame:
        if self.period == ALL_TIME:
            return df
        date_col = self.view.filter.date_column
        if isinstance(df.schema[date_col].dataType, IntegralType):
            return df.where(self.period.contains_key(date_col)).where(
                is_date_key(date_col)
            )
        return df.where(self.period.contains(date_col))

    def _linked_table(self, join: Join) -> DataFrame:
        required_cols = [
            join.using,
            *join.columns,
            *([join.latest_by] if join.latest_by else []),
        ]
        df = self.star.table(join.source, required_cols).select(
            *dict.fromkeys(required_cols)
        )
        if join.latest_by:
            df = latest_per_key(df, [join.using], join.latest_by)
        return df.select(join.using, struct(*join.columns).alias(join.name))

    def _summed(
        self, df: DataFrame, grain: set[str], aggregates: Sequence[Field]
    ) -> DataFrame:
        key_cols = [f"`{column}`" for column in df.columns if column.lower() in grain]
        if not aggregates:
            return df.select(*key_cols).distinct()
        return df.groupBy(*key_cols).agg(
            *_alias_aggregates({field: self._bound(field.expr) for field in aggregates})
        )

    def _bound(self, expression: str) -> str:
        return self.view.bound(expression, resolve_as_of(self.as_of))


def _rollup_sql(item: Field) -> str:
    return ROLLUPS[item.rollup].format(f"`{working_name(item)}`")


def _alias_aggregates(aggregates: Mapping[Field, str]) -> list[Column]:
    return [
        expr(f"{sql} AS `{working_name(field)}`") for field, sql in aggregates.items()
    ]


def _referenced_names(fields: Iterable[Field]) -> set[str]:
    return extract_identifiers(*(f"{field.expr} {field.per or ''}" for field in fields))


def _lowercase_column_names(df: DataFrame) -> set[str]:
    return {column.lower() for column in df.columns}


def _apply_filters(df: DataFrame, conditions: Iterable[Condition]) -> DataFrame:
    for condition in conditions:
        df = condition.applied_to(df)
    return df
