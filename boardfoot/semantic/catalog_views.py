"""Publish metric definitions as catalog views, for SQL and BI users who don't call the library."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from boardfoot.functions.dates import date_from_key
from boardfoot.semantic.definition import Join, MetricError, MetricView, snake_case
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.lakehouse import Lakehouse


def publish_catalog_view(
    lakehouse: Lakehouse, view: MetricView, as_of: date | None = None
) -> DataFrame:
    """Create the view ``gold.NAME`` with all of the definition's measures, grouped by all of its dimensions.

    The view references tables rather than files, so it reflects every refresh. Without ``as_of``, its period is
    relative to the query date. To roll up to a coarser grain, sum the additive measures and recompute the ratios.
    """
    if view.combines or any(measure.per for measure in view.measures):
        raise MetricError(
            f"the measures of {view.name} can't be added up from the rows of a view"
        )
    lakehouse.attach()
    source = lakehouse.table(view.source)
    fields = (*view.dimensions, *view.measures)
    conditions = [f"({view.filter.condition or 'true'})"]
    if view.filter.trailing_months is not None:
        date_column = view.filter.date_column
        is_date_key = isinstance(
            source.published().schema[date_column].dataType, IntegralType
        )
        date_expr = date_from_key(date_column) if is_date_key else f"`{date_column}`"
        conditions.append(
            f"{date_expr} >= add_months(current_date(), -{view.filter.trailing_months})"
        )

    columns = ", ".join(
        f"{view.over_source(item.expr)} AS `{item.column}`" for item in fields
    )
    joins = " ".join(_join_clause(lakehouse, join) for join in view.joins)
    query = f"SELECT {columns} FROM {source.sql_name} {joins} WHERE {' AND '.join(conditions)} GROUP BY ALL"
    docs = TableDocs(
        view.description,
        view.tags,
        {item.column: item.description or item.name for item in fields},
    )
    return lakehouse.create_view(
        f"gold.{snake_case(view.name)}",
        view.bound(query, as_of),
        docs,
        list(docs.columns),
    )


def _join_clause(lakehouse: Lakehouse, join: Join) -> str:
    row_expr = f"struct({', '.join(f'`{column}`' for column in join.columns)})"
    group_by = ""
    if join.latest_by:
        row_expr = f"max_by({row_expr}, `{join.latest_by}`)"
        group_by = " GROUP BY 1"
    subquery = f"SELECT `{join.using}`, {row_expr} AS `{join.name}` FROM {lakehouse.sql_name(join.source)}{group_by}"
    return f"LEFT JOIN ({subquery}) USING (`{join.using}`)"
