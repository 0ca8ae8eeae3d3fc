"""Facet counts: per-column value counts computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


def is_selected(column: Column, selection: Any) -> Column:
    """Build a predicate that matches the selected value or list of values. Only ``None`` matches null."""
    values = (
        list(selection)
        if isinstance(selection, list | tuple | set | frozenset)
        else [selection]
    )
    matches = column.isin([value for value in values if value is not None])
    return matches | column.isNull() if None in values else matches


def facet_counts(
    counts_df: DataFrame, count: str, selections: Mapping[str, Any] | None = None
) -> DataFrame:
    """Sum ``count`` for each column (``facet``) and ``value``, filtered by the other facets' selections.

    ``counts_df`` holds the facet columns and the row count for each combination. A facet ignores its own selection,
    so its counts show the effect of choosing another value. Values with no matching rows are kept with a count of 0.
    """
    facets = [column for column in counts_df.columns if column != count]
    unknown_columns = [column for column in selections or {} if column not in facets]
    if unknown_columns:
        raise ValueError(
            f"can't select on {', '.join(unknown_columns)}; choose among {', '.join(facets)}"
        )
    predicates = {
        facet: is_selected(col(facet), selection)
        for facet, selection in (selections or {}).items()
    }

    def build_facet_struct(facet: str) -> Column:
        matches_other_facets = reduce(
            and_,
            (predicate for name, predicate in predicates.items() if name != facet),
            lit(True),
        )
        return struct(
            lit(facet).alias("facet"),
            col(facet).cast("string").alias("value"),
            when(matches_other_facets, col(count)).otherwise(0).alias(count),
        )

    unpivoted_df = counts_df.select(inline(array(*map(build_facet_struct, facets))))
    return unpivoted_df.groupBy("facet", "value").agg(F.sum(count).alias(count))
