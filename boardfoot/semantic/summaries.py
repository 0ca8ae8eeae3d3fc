"""Materialized summary tables that let metric queries avoid scanning the source.

A summary has one row per combination of dimensions, regardless of how many refreshes produced the source. It is built
from partial aggregates per source partition, such as finalized order lines and those pending repair. If a partition
has only been appended to, only its new folders are scanned. A summary is used only while its source and definition are
unchanged. A monthly summary, about 1/30 of the size, serves queries that don't need daily grain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from boardfoot.operators.layout import MONTH_PARTITION_COLUMN
from boardfoot.semantic.definition import MetricError, MetricView, snake_case
from boardfoot.semantic.query import Metrics
from boardfoot.session import map_concurrently
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.lakehouse import Lakehouse, Table
from boardfoot.star import StoredStarSchema
from boardfoot.streaming.progress import is_stream_output


def publish_summary(lakehouse: Lakehouse, view: MetricView) -> None:
    """Create or refresh ``semantic.NAME_summary`` for a metric view backed by a lakehouse table."""
    if view.combines:
        raise MetricError(f"{view.name} has no table of its own to summarize")
    if read_current_summaries(lakehouse, view):
        return
    summary_table = _summary_table(lakehouse, view)
    source_table = lakehouse.table(view.source)
    partials_table = lakehouse.table(f"{summary_table.name}_by_section")
    base_version = partials_table.current()
    source_version = source_table.published()
    is_reusable = base_version.notes.get("definition_used") == view.to_json()
    previous_partitions = _group_folders_by_partition(
        source_table.version(base_version.notes["source_version"]).folders
        if is_reusable
        else ()
    )
    partitions = _group_folders_by_partition(source_version.folders)
    metrics = Metrics(view, StoredStarSchema(lakehouse))

    def summarize_folders(folders: Iterable[str]) -> DataFrame:
        return metrics.summarize(
            part=source_table.read_folders(sorted(folders), source_version.schema)
        )

    def stage_partition(partition: str) -> str:
        folders = partitions[partition]
        processed_folders = previous_partitions.get(partition)
        if (
            processed_folders is None
            or not processed_folders <= folders
            or is_stream_output(source_table, min(folders))
        ):
            return partials_table.stage(summarize_folders(folders))[0]
        if processed_folders == folders:
            return base_version.notes["sections"][partition]
        existing_df = partials_table.read_folders(
            [base_version.notes["sections"][partition]], base_version.schema
        )
        return partials_table.stage(
            metrics.compact(
                existing_df.unionByName(summarize_folders(folders - processed_folders))
            )
        )[0]

    staged_folders = dict(
        zip(
            partitions,
            map_concurrently(lakehouse.spark, stage_partition, partitions),
            strict=True,
        )
    )
    metadata = {
        "definition_used": view.to_json(),
        "source_version": source_version.number,
        "sections": staged_folders,
    }
    partials_table.publish(
        list(staged_folders.values()),
        summarize_folders([]).schema,
        TableDocs(f"Partial sums for {view.name}"),
        metadata,
        base_version,
    )
    _publish_grains(lakehouse, metrics, partials_table.read(), source_version.number)


def _publish_grains(
    lakehouse: Lakehouse, metrics: Metrics, partials_df: DataFrame, source_version: int
) -> None:
    """Publish the summaries. The main one records the matching monthly version, so both take effect atomically."""
    view = metrics.view
    date_col = metrics.view.filter.date_column
    metadata = {"summarizes": view.to_json(), "source_version": source_version}
    if dict(partials_df.dtypes).get(date_col) == "date":
        monthly_table = _summary_table(lakehouse, view, "monthly_summary")
        monthly_table.replace(
            metrics.compact(partials_df.withColumn(date_col, trunc(date_col, "month"))),
            TableDocs(f"Months of {view.name}"),
        )
        metadata["monthly_version"] = monthly_table.current().number
    _summary_table(lakehouse, view).replace(
        metrics.compact(partials_df),
        TableDocs(f"The sums behind {view.name}"),
        metadata,
    )


def refresh_summaries(lakehouse: Lakehouse) -> None:
    """Refresh every published summary from its source."""
    for table in lakehouse.tables(["semantic"]):
        if definition := table.current().notes.get("summarizes"):
            publish_summary(lakehouse, MetricView.from_json(definition))


def read_current_summaries(
    lakehouse: Lakehouse, view: MetricView
) -> dict[str, DataFrame]:
    """Read the view's ``summary`` and ``monthly_summary``, omitting any that are missing or stale."""
    summary_version = _summary_table(lakehouse, view).current()
    if summary_version.notes.get("summarizes") != view.to_json():
        return {}
    if (
        summary_version.notes["source_version"]
        != lakehouse.table(view.source).current().number
    ):
        return {}
    versions = {
        "summary": summary_version.number,
        "monthly_summary": summary_version.notes.get("monthly_version"),
    }
    return {
        kind: _summary_table(lakehouse, view, kind).read(version)
        for kind, version in versions.items()
        if version
    }


def _group_folders_by_partition(folders: Iterable[str]) -> dict[str, set[str]]:
    """Group a table's folders by partition values, ignoring the month partition column."""
    partitions = defaultdict(set)
    for folder in folders:
        partition_values = (
            segment
            for segment in folder.split("/")
            if "=" in segment and not segment.startswith(MONTH_PARTITION_COLUMN)
        )
        partitions["/".join(partition_values)].add(folder)
    return dict(partitions)


def _summary_table(
    lakehouse: Lakehouse, view: MetricView, kind: str = "summary"
) -> Table:
    return lakehouse.table(f"semantic.{snake_case(view.name)}_{kind}")
