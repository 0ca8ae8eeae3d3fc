"""Metric view query execution: filter, group, aggregate, then compute derived measures."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, desc_nulls_last, expr, when

from boardfoot.functions.periods import ALL_TIME, Period
from boardfoot.functions.text import extract_identifiers
from boardfoot.operators.facets import is_selected
from boardfoot.operators.joins import union_by_name
from boardfoot.semantic.definition import (
    MEASURE_CALL_PATTERN,
    Field,
    MetricError,
    SourcePart,
    snake_case,
)
from boardfoot.semantic.rows import MetricRows, working_name
from boardfoot.star import Condition

_QUOTED_NAME_PATTERN = re.compile(r"`([^`]+)`")
_STRING_LITERAL_PATTERN = re.compile(r"'[^']*'")
_SORT_KEY_PATTERN = re.compile(r"(.+?)(?:\s+(asc|desc))?", re.IGNORECASE)


class Metrics(MetricRows):
    """A metric view bound to a data source, usually created with ``open_metrics``.

    ``during``, ``selecting``, ``knowing`` and ``where`` filter rows; ``query``, ``breakdown`` and ``sql``
    aggregate them::

        metrics.selecting({"Region": "Southeast"}).query(["Mill"], ["Total Net Sales", "asp"])
    """

    def during(self, period: Period | None) -> Metrics:
        """Override the metric view's default period."""
        if period not in (None, ALL_TIME) and not self.view.filter.date_column:
            raise MetricError(
                f"{self.view.name} has no date column to apply a period to"
            )
        return replace(self, chosen_period=period)

    def selecting(self, selections: Mapping[str, Any] | None) -> Metrics:
        """Filter each named dimension to the given value or list of values."""
        conditions = list(self.conditions)
        for name, selection in (selections or {}).items():
            expression = self.view.dimension(name).expr
            conditions.append(
                Condition(
                    is_selected(expr(self._bound(expression)), selection),
                    extract_identifiers(expression),
                )
            )
        return replace(self, conditions=conditions)

    def knowing(self, dimension: str) -> Metrics:
        """Filter to rows where a dimension is not null, e.g. rows that have a calendar date."""
        return self.where(f"`{self.view.dimension(dimension).name}` IS NOT NULL")

    def where(self, condition: str | None) -> Metrics:
        """Filter rows with a SQL predicate on source columns and dimensions (by name, column or alias).

        If a dimension has the same name as a source column, use backticks to reference the dimension.
        """
        dimension_exprs = {
            name: f"({field.expr})"
            for field in self.view.dimensions
            for name in field.spellings
        }
        expanded_sql = _QUOTED_NAME_PATTERN.sub(
            lambda match: dimension_exprs.get(snake_case(match[1]), match[0]),
            condition or "",
        )
        if not expanded_sql:
            return self
        aliases = {
            name: self._bound(field.expr)
            for name, field in _find_referenced_fields(
                expanded_sql, self.view.dimensions
            ).items()
        }
        predicate = Condition(
            expr(self._bound(expanded_sql)),
            extract_identifiers(expanded_sql, *aliases.values()),
            aliases,
        )
        return replace(self, conditions=[*self.conditions, predicate])

    def query(
        self,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] | None = None,
        having: str | None = None,
        order_by: Sequence[str] = (),
        limit: int | None = None,
    ) -> DataFrame:
        """Compute measures (all by default) grouped by ``dimensions``, or as a single row if there are none.

        ``having`` can reference any measure and the requested dimensions by name, column or alias. ``order_by``
        lists requested fields, each optionally followed by ``desc``. Nulls sort last and dimensions break ties,
        so ``limit`` is deterministic.
        """
        keys = self._dimensions(dimensions)
        measure_fields = self._measures(measures)
        if not keys and not measure_fields:
            raise MetricError("a request needs at least one dimension or measure")
        having_measures = _find_referenced_fields(having or "", self.view.measures)
        agg_input = self._groupable(
            keys, self.view.aggregates([*measure_fields, *having_measures.values()])
        )
        key_cols = _working_columns(keys)
        agg_exprs = agg_input.totals()
        if agg_exprs:
            aggregated_df = agg_input.across_splits(
                agg_input.rows.groupBy(*agg_input.splits, *key_cols).agg(*agg_exprs),
                key_cols,
            )
        else:
            aggregated_df = agg_input.rows.select(*key_cols).distinct()
        if having:
            aliases = {
                name: self._value(field)
                for name, field in (
                    having_measures | _find_referenced_fields(having, keys)
                ).items()
            }
            aggregated_df = Condition(
                expr(self._from_totals(having)), set(), aliases
            ).applied_to(aggregated_df)
        result_df = aggregated_df.selectExpr(*self._outputs([*keys, *measure_fields]))

        sort_cols = [
            _parse_sort_key(sort_key, [*keys, *measure_fields]) for sort_key in order_by
        ]
        if keys and (sort_cols or limit is not None):
            result_df = result_df.orderBy(
                *sort_cols, *(_parse_sort_key(key.column, keys) for key in keys)
            )
        return result_df if limit is None else result_df.limit(limit)

    def breakdown(
        self,
        groupings: Mapping[Any, Sequence[str]],
        measures: Sequence[str] | None = None,
        label: str = "grouping",
    ) -> DataFrame:
        """Compute measures for multiple grouping sets in a single scan.

        The ``label`` column holds each row's key in ``groupings``. Dimensions outside a row's grouping set are
        null. Empty groups are omitted, even for a grouping set with no dimensions.
        """
        grouping_sets = {
            name: self._dimensions(dimensions) for name, dimensions in groupings.items()
        }
        keys = list(
            dict.fromkeys(key for fields in grouping_sets.values() for key in fields)
        )
        labels = {
            _grouping_id(fields, keys): name for name, fields in grouping_sets.items()
        }
        if len(labels) < len(grouping_sets):
            raise MetricError("two groupings have the same dimensions")
        measure_fields = self._measures(measures)

        agg_input = self._groupable(
            keys, self.view.aggregates(measure_fields), regrouped=True
        )
        split_cols = agg_input.splits
        key_cols = _working_columns(keys)
        grouped = agg_input.rows.groupingSets(
            [
                split_cols + _working_columns(fields)
                for fields in grouping_sets.values()
            ],
            *split_cols,
            *key_cols,
        )
        label_expr = coalesce(
            *(
                when(F.grouping_id() == grouping_id, name)
                for grouping_id, name in labels.items()
            )
        )
        aggregated_df = agg_input.across_splits(
            grouped.agg(label_expr.alias(label), *agg_input.totals()),
            [f"`{label}`", *key_cols],
        )
        return aggregated_df.selectExpr(
            f"`{label}`", *self._outputs([*keys, *measure_fields])
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL query with the metric view exposed as a table and its measures as aggregates::

            SELECT `Order Month`, measure(`Units Sold`) AS units FROM sales_metrics WHERE qty > 9 GROUP BY ALL

        The table exposes the source columns, plus the dimensions by name and by column. Summary tables are never
        used, because the query may read or count individual rows.
        """
        if any(
            field.per
            for field in self.view.aggregates(self.view.measures_in(statement))
        ):
            raise MetricError(
                "a measure that is computed per value of a column needs query() or breakdown()"
            )
        expanded_sql = self._bound(self.view.over_source(statement))
        referenced_names = extract_identifiers(expanded_sql)
        aliases = {
            alias.lower(): field
            for field in self.view.dimensions
            for alias in (field.name, field.column, *field.aliases)
            if alias.lower() in referenced_names
        }
        # Treat the query as one measure with no rollup so that it gets unaggregated rows and the joins it references.
        query_field = Field(
            name="the whole query", expr=expanded_sql, column="the_whole_query"
        )
        source_df = self._groupable(
            list(dict.fromkeys(aliases.values())), [query_field]
        ).rows
        aliased_df = source_df.withColumns(
            {
                alias: source_df[f"`{working_name(field)}`"]
                for alias, field in aliases.items()
            }
        )

        # Spark substitutes {table} using Python format syntax, so literal braces in the query must be escaped.
        escaped_sql = (
            expanded_sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        return self.star.spark.sql(
            f"WITH `{self.view.name}` AS (SELECT * FROM {{table}}) (\n{escaped_sql}\n)",
            table=aliased_df.drop(*map(working_name, aliases.values())),
        )

    def _dimensions(self, names: Sequence[str]) -> list[Field]:
        return list(dict.fromkeys(map(self.view.dimension, names)))

    def _measures(self, names: Sequence[str] | None) -> list[Field]:
        return list(
            self.view.measures
            if names is None
            else dict.fromkeys(map(self.view.measure, names))
        )

    def _outputs(self, fields: Sequence[Field]) -> list[str]:
        return [f"{self._value(field)} AS `{field.column}`" for field in fields]

    def _value(self, field: Field) -> str:
        return (
            self._from_totals(field.expr)
            if self.view.measures_in(field.expr)
            else f"`{working_name(field)}`"
        )

    def _source(self, columns: set[str], hints: Sequence[Condition] = ()) -> DataFrame:
        parts = self.view.combines
        if not parts:
            return super()._source(columns, hints)
        grain = {*columns, self.view.filter.date_column} & {
            name for part in parts for name in part.dimensions
        }
        referenced_parts = [
            part for part in parts if part.measures.keys() & columns
        ] or parts
        part_dfs = [self._answer_of(part, grain) for part in parts]
        include_flags = [
            part in referenced_parts and grain <= part.dimensions.keys()
            for part in parts
        ]
        return union_by_name(
            df if include else df.limit(0)
            for df, include in zip(part_dfs, include_flags, strict=True)
        )

    def _answer_of(self, part: SourcePart, grain: set[str]) -> DataFrame:
        """Compute a source part's measures, grouped by the ``grain`` columns that it provides."""
        dimensions = {
            column: name for column, name in part.dimensions.items() if column in grain
        }
        shared_params = {
            name: value
            for name, value in self.view.parameters.items()
            if name in part.definition.parameters
        }
        metrics = Metrics(
            part.definition.with_parameters(**shared_params), self.star, self.as_of
        ).during(self.period)
        result_df = metrics.query(
            list(dimensions.values()), list(part.measures.values())
        )
        return result_df.toDF(*dimensions, *part.measures).dropna(
            "all", subset=list(part.measures)
        )

    def _from_totals(self, expression: str) -> str:
        """Recursively expand ``measure(name)`` calls into their underlying aggregate columns."""
        expanded_sql = MEASURE_CALL_PATTERN.sub(
            lambda match: self._value(self.view.measure(match[1] or match[2])),
            expression,
        )
        return f"({self._bound(expanded_sql)})"


def _find_referenced_fields(
    expression: str, fields: Sequence[Field]
) -> dict[str, Field]:
    """Map an expression's identifiers to the fields they may reference, ignoring string literals."""
    names = sorted(extract_identifiers(_STRING_LITERAL_PATTERN.sub("", expression)))
    return {
        name: field
        for name in names
        for field in fields
        if snake_case(name) in field.spellings
    }


def _working_columns(fields: Sequence[Field]) -> list[str]:
    return [f"`{working_name(field)}`" for field in fields]


def _grouping_id(grouping_set: Sequence[Field], keys: Sequence[Field]) -> int:
    """Compute Spark's ``grouping_id()`` bitmask for a grouping set, with one bit set per excluded key."""
    return sum(
        2**bit for bit, key in enumerate(reversed(keys)) if key not in grouping_set
    )


def _parse_sort_key(sort_key: str, fields: Sequence[Field]) -> Column:
    name, direction = _SORT_KEY_PATTERN.fullmatch(sort_key.strip()).groups("asc")
    for field in fields:
        if snake_case(name) in field.spellings:
            sort_fn = desc_nulls_last if direction.lower() == "desc" else asc_nulls_last
            return sort_fn(f"`{field.column}`")
    raise MetricError(f"can't order by {name!r}, which the request doesn't return")
