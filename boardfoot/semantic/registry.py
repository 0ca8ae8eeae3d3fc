"""Lakehouse registry of metric views, so that all jobs and analysts share the same definitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from boardfoot.functions.periods import resolve_as_of
from boardfoot.semantic.definition import (
    SALES_METRICS,
    MetricView,
    bundled_metric_view,
    snake_case,
)
from boardfoot.semantic.query import Metrics
from boardfoot.semantic.summaries import read_current_summaries
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.lakehouse import Lakehouse, Table
from boardfoot.sources.literals import create_dataframe
from boardfoot.star import Source, StoredStarSchema, open_star

# A MetricView instance, a YAML file path, or the name of a registered or bundled view.
Definition = MetricView | str

_DEFINITION_SCHEMA = "kind string, name string, column_name string, expression string, description string"


def open_metrics(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    definition: Definition = SALES_METRICS,
) -> Metrics:
    """Bind a metric view (sales metrics by default) to a lakehouse or a folder of raw feeds."""
    star = open_star(spark, source)
    as_of = resolve_as_of(as_of)
    if not isinstance(star, StoredStarSchema):
        return Metrics(resolve_metric_view(definition), star, as_of)
    view = resolve_metric_view(definition, star.lakehouse)
    return Metrics(view, star, as_of, **read_current_summaries(star.lakehouse, view))


def resolve_metric_view(
    definition: Definition, lakehouse: Lakehouse | None = None
) -> MetricView:
    """Resolve ``definition`` to a metric view, preferring a registered view over a bundled one of the same name."""
    if isinstance(definition, MetricView):
        return definition
    if definition.endswith((".yaml", ".yml")):
        return MetricView.load(definition)
    if lakehouse and _definition_table(lakehouse, definition).exists():
        return load_registered_metric_view(lakehouse, definition)
    return bundled_metric_view(definition)


def register_metric_view(lakehouse: Lakehouse, view: MetricView) -> None:
    """Publish a metric view as ``semantic.NAME`` with its description and tags, replacing any previous version.

    The table documents the dimensions, measures and glossary terms for catalog users and dashboard panels.
    """
    entries = [
        (kind, field.name, field.column, field.expr, field.description or None)
        for kind, fields in (("dimension", view.dimensions), ("measure", view.measures))
        for field in fields
    ]
    entries += [
        ("term", term, None, None, description)
        for term, description in view.glossary.items()
    ]
    _definition_table(lakehouse, view.name).replace(
        create_dataframe(lakehouse.spark, entries, _DEFINITION_SCHEMA).coalesce(1),
        TableDocs(view.description, view.tags),
        {"definition": view.to_json()},
    )


def load_registered_metric_view(lakehouse: Lakehouse, name: str) -> MetricView:
    """Load the latest metric view registered under ``name``."""
    metadata = _definition_table(lakehouse, name).current().notes
    if "definition" not in metadata:
        raise FileNotFoundError(
            f"no metric definition {name!r} has been published in {lakehouse.root.url}"
        )
    return MetricView.from_json(metadata["definition"])


def _definition_table(lakehouse: Lakehouse, name: str) -> Table:
    return lakehouse.table(f"semantic.{snake_case(name)}")
