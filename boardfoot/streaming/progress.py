"""Checkpoint management and restart logic for streaming queries.

Each stream that writes to a table has an *origin*, which identifies its source data. While the origin is
unchanged, the stream resumes from its checkpoint. If the origin changes or a batch job replaces the table,
the stream restarts in new directories. This lets a full refresh reset progress without deleting anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boardfoot.session import run_with_timeout
from boardfoot.sources.feeds import stream_files
from boardfoot.sources.lakehouse import LAYERS, Lakehouse, Table

# Origin for streams that read directly from a raw feed.
FEED_ORIGIN = "feed"

_STOP_WAIT_SECONDS = 30


@dataclass(frozen=True)
class Stream:
    """A stream that writes to a table. ``resumed`` is true if it wrote the table's current rows."""

    table: Table
    origin: str
    id: str
    resumed: bool

    @classmethod
    def into(cls, table: Table, origin: str = FEED_ORIGIN) -> Stream:
        """Return the table's existing stream if the origin matches, otherwise a new stream."""
        version = table.current()
        if version.notes.get("origin") == origin:
            return cls(table, origin, version.notes["stream"], resumed=True)
        return cls(table, origin, f"{origin}-{version.number}", resumed=False)

    @property
    def notes(self) -> dict[str, str]:
        """Metadata that must be published with the table's rows so the stream can resume."""
        return {"origin": self.origin, "stream": self.id}

    def has_published(self) -> bool:
        """Return whether this stream published the current table version. A stream with no input runs no batches."""
        return self.table.current().notes.get("stream") == self.id

    def has_completed_a_batch(self) -> bool:
        """Return whether the checkpoint has a committed batch. After a crash, the table may not reflect it."""
        return self.completed_batches() > 0

    def completed_batches(self) -> int:
        """Return the number of batches committed across all runs."""
        return self._logged_batches("commits")

    def begun_batches(self) -> int:
        """Return the number of batches started across all runs, committed or not."""
        return self._logged_batches("offsets")

    def start(
        self, writer: DataStreamWriter, single_batch: bool = False
    ) -> StreamingQuery:
        """Start a query over the available input, using the table's catalog name as the query name for monitoring.

        ``single_batch`` processes all input in one batch. If an uncommitted batch exists, only that batch runs.
        """
        self.table.lakehouse.require_time_left()
        configured_writer = (
            writer.trigger(once=True)
            if single_batch
            else writer.trigger(availableNow=True)
        )
        checkpoint_url = self.table.lakehouse.root.url_of(self._checkpoint)
        return configured_writer.start(
            queryName=self.table.sql_name, checkpointLocation=checkpoint_url
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each available batch and its id. A failure may cause the last batch to replay."""
        self.start(stream_df.writeStream.foreachBatch(process_batch)).awaitTermination()

    def _logged_batches(self, log_name: str) -> int:
        file_names = self.table.lakehouse.root.list(f"{self._checkpoint}/{log_name}")
        return max((int(name) + 1 for name in file_names if name.isdigit()), default=0)

    @property
    def _checkpoint(self) -> str:
        return f"{self.table.home}/_checkpoints/{self.id}"


def stop_streams(lakehouse: Lakehouse) -> None:
    """Stop the session's streaming queries that write to a lakehouse, with a timeout in case one hangs."""
    namespaces = tuple(f"{lakehouse.sql_name(layer)}." for layer in LAYERS)
    for query in lakehouse.spark.streams.active:
        if (query.name or "").startswith(namespaces):
            with suppress(TimeoutError):
                run_with_timeout(lakehouse.spark, _STOP_WAIT_SECONDS, query.stop)


def get_current_origin(table: Table) -> str:
    """Return the origin needed to resume a table's stream."""
    return table.current().notes.get("origin", FEED_ORIGIN)


def derive_origin(*tables: Table) -> str:
    """Derive a stream's origin from its source tables. It is stable across appends and changes if one is replaced."""
    versions = [table.published() for table in tables]
    writer_ids = " ".join(
        str(version.notes.get("stream", version.number)) for version in versions
    )
    return hashlib.sha256(writer_ids.encode()).hexdigest()[:12]


def stream_table(table: Table) -> DataFrame:
    """Stream the committed rows of a table written by ``append_stream``."""
    version = table.current()
    (folder,) = version.folders
    return stream_files(
        table.spark, table.lakehouse.root.url_of(folder), version.schema
    )


def is_stream_output(table: Table, folder: str) -> bool:
    """Return whether a table folder is managed by Spark's file sink and may therefore receive more files."""
    return table.lakehouse.root.exists(f"{folder}/_spark_metadata")
