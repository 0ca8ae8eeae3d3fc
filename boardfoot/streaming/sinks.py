"""Exactly-once streaming sinks: Spark's file sink, idempotent writes by batch id, and upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from boardfoot.operators.merge import ROWS_PER_PARTITION, upsert
from boardfoot.sources.catalog import NO_DOCS, TableDocs
from boardfoot.sources.lakehouse import UNPUBLISHED, Table, TableVersion
from boardfoot.sources.literals import create_dataframe
from boardfoot.streaming.progress import FEED_ORIGIN, Stream

_WRITTEN_KEY = "written"


class AppendResult(NamedTuple):
    """The number of rows a run appended and the table's resulting row count."""

    added: int
    total: int


class StagedOutput(NamedTuple):
    """Staged output folders, their schema, and the metadata to publish with them."""

    folders: Sequence[str]
    schema: StructType
    notes: Mapping[str, Any] = {}


def append_stream(
    rows: DataFrame, table: Table, origin: str = FEED_ORIGIN, docs: TableDocs = NO_DOCS
) -> AppendResult:
    """Append a stream's available rows to a table.

    Spark's file sink logs committed batches, and readers see only the files in that log. Rows are counted as they
    are written, so a run that follows a successful one does not need to scan the table.
    """
    stream = Stream.into(table, origin)
    previous_metadata = (
        table.current().notes if stream.resumed else {"rows": 0, "batches": 0}
    )
    started = stream.begun_batches()
    query = stream.start(
        _file_sink(rows.observe(_WRITTEN_KEY, count("*").alias("rows")), stream)
    )
    query.awaitTermination()

    folder = _output_folder(stream)
    committed = stream.completed_batches()
    progress = [
        batch for batch in query.recentProgress if _WRITTEN_KEY in batch.observedMetrics
    ]
    if previous_metadata.get("batches") == started and [
        batch.batchId for batch in progress
    ] == list(range(started, committed)):
        total_rows = previous_metadata["rows"] + sum(
            batch.observedMetrics[_WRITTEN_KEY].rows for batch in progress
        )
    else:
        # Fall back to a full count: recentProgress omits a crashed run's batches and a very long run's earliest ones.
        total_rows = table.read_folders([folder], rows.schema).count()
    table.publish(
        [folder],
        rows.schema,
        docs,
        {**stream.notes, "rows": total_rows, "batches": committed},
    )
    return AppendResult(total_rows - previous_metadata["rows"], total_rows)


def skip_backlog(rows: DataFrame, table: Table, origin: str = FEED_ORIGIN) -> None:
    """Mark existing input as processed so a new ``append_stream`` skips it. No-op if the stream has already run.

    The backlog is exactly the stream's first batch, so input that arrives later is never skipped, even after a crash.
    """
    stream = Stream.into(table, origin)
    if not stream.resumed and not stream.has_completed_a_batch():
        stream.start(
            _file_sink(rows.where("false"), stream), single_batch=True
        ).awaitTermination()


def _output_folder(stream: Stream) -> str:
    return f"{stream.table.home}/{stream.id}"


def _file_sink(rows: DataFrame, stream: Stream) -> DataStreamWriter:
    return rows.writeStream.format("parquet").option(
        "path", stream.table.lakehouse.root.url_of(_output_folder(stream))
    )


def apply_batches(
    rows: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, TableVersion], StagedOutput],
    origin: str = FEED_ORIGIN,
    docs: TableDocs = NO_DOCS,
    follow_up: Callable[[], None] = lambda: None,
) -> None:
    """Call ``apply_batch`` with each batch and the current table version, and publish the result.

    A new stream starts from ``UNPUBLISHED``. The batch id is published with its result, so replayed batches are
    skipped. The table is the only state. ``follow_up`` updates downstream data; it runs after each batch, and once
    more at the end in case a previous run stopped between publishing and calling it.
    """
    stream = Stream.into(table, origin)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = table.current()
        previous = base if stream.has_published() else UNPUBLISHED
        if "batch" not in previous.notes or batch_id > previous.notes["batch"]:
            folders, schema, metadata = apply_batch(batch_df, previous)
            table.publish(
                folders,
                schema,
                docs,
                {**previous.notes, **metadata, **stream.notes, "batch": batch_id},
                base,
            )
            follow_up()

    stream.for_each_batch(rows, process_batch)
    if not stream.has_published():
        process_batch(create_dataframe(table.spark, [], rows.schema), -1)
    follow_up()


def append_batches(
    rows: DataFrame,
    table: Table,
    stage_batch: Callable[[DataFrame], StagedOutput],
    origin: str = FEED_ORIGIN,
    docs: TableDocs = NO_DOCS,
    follow_up: Callable[[], None] = lambda: None,
) -> AppendResult:
    """Append the folders ``stage_batch`` writes per batch. It runs as a batch job, so it can join and sort freely."""
    initial_rows = (
        table.current().notes["rows"] if Stream.into(table, origin).resumed else 0
    )

    def append_batch(batch_df: DataFrame, previous: TableVersion) -> StagedOutput:
        folders, schema, metadata = stage_batch(batch_df)
        total_rows = (
            previous.notes.get("rows", 0) + table.read_folders(folders, schema).count()
        )
        return StagedOutput(
            [*previous.folders, *folders], schema, {**metadata, "rows": total_rows}
        )

    apply_batches(rows, table, append_batch, origin, docs, follow_up)
    total_rows = table.current().notes["rows"]
    return AppendResult(total_rows - initial_rows, total_rows)


def upsert_stream(
    updates_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    sequence_col: str,
    partition_rows: int = ROWS_PER_PARTITION,
) -> None:
    """Upsert each batch into a table. The table is the only state, so there is no cutoff for late-arriving updates."""
    stream = Stream.into(table)
    stream.for_each_batch(
        updates_df,
        lambda df, _: upsert(
            table, df, keys, sequence_col, partition_rows, stream.notes
        ),
    )
    if not table.exists():
        table.publish([], updates_df.schema, notes=stream.notes)
