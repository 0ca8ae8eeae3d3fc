"""Versioned tables on plain Parquet: stage data in a new folder, then publish it to readers atomically.

Overwriting a Parquet folder in place exposes partial data if the job fails, so data folders are never
modified or deleted. A small numbered JSON manifest lists the folders that make up each table version,
and creating that manifest publishes the version::

    ROOT/gold/fact_inventory/_versions/00000002.json
    ROOT/gold/fact_inventory/5f0c2a9e41d7/part-....parquet

A job that fails before publishing leaves the table unchanged. Each table supports one writer at a time.
"""

from __future__ import annotations

import copy
import hashlib
import json
import math
import re
import time
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.types import StructType

from boardfoot.session import new_scratch_path, unique_id
from boardfoot.sources import catalog
from boardfoot.sources.catalog import NO_DOCS, TableDocs
from boardfoot.sources.files import Folder
from boardfoot.sources.literals import create_dataframe

LAYERS = ("bronze", "silver", "gold", "semantic", "ml", "ops")

# Column added by ``Table.read_with_files`` to hold each row's source file path.
FILE_COLUMN = "_file"

_TABLE_NAME_PATTERN = re.compile(rf"({'|'.join(LAYERS)})\.(\w+)")


class Lakehouse:
    """A collection of tables under one root folder, each named ``layer.table``.

    In a lakehouse named ``sales``, ``gold.fact_sales`` is registered in the catalog as ``sales_gold.fact_sales``.
    The default name is derived from the root so that catalog entries of different lakehouses never collide.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._deadline = math.inf
        self.name = (
            name
            or f"lakehouse_{hashlib.sha256(self.root.url.encode()).hexdigest()[:10]}"
        )
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} can't be part of a catalog name")

    def for_at_most(self, timeout_seconds: float) -> Lakehouse:
        """Return a copy of this lakehouse that cannot publish or start work once the timeout expires."""
        with_deadline = copy.copy(self)
        with_deadline._deadline = time.monotonic() + timeout_seconds
        return with_deadline

    def require_time_left(self) -> None:
        """Raise ``TimeoutError`` if the deadline set by ``for_at_most`` has passed."""
        if time.monotonic() >= self._deadline:
            raise TimeoutError(f"the time for changing {self.root.url} is over")

    def table(self, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self, name)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def tables(self, layers: Sequence[str] = LAYERS) -> list[Table]:
        """List the published tables in the given layers (all layers by default)."""
        names = (
            f"{layer}.{name}" for layer in layers for name in self.root.list(layer)
        )
        candidates = (
            self.table(name) for name in names if _TABLE_NAME_PATTERN.fullmatch(name)
        )
        return [table for table in candidates if table.exists()]

    def sql_name(self, name: str) -> str:
        """Return the catalog name of a table or view."""
        return f"{self.name}_{name}"

    def create_namespace(self, layer: str) -> None:
        """Create a layer's catalog namespace if it does not exist."""
        catalog.create_namespace(
            self.spark, self.sql_name(layer), self.root.url_of(layer)
        )

    def create_view(
        self,
        name: str,
        query: str,
        docs: TableDocs = NO_DOCS,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a view and return its DataFrame. ``columns`` is required if ``docs`` has column comments."""
        self.create_namespace(name.partition(".")[0])
        catalog.create_view(self.spark, self.sql_name(name), query, docs, columns)
        return self.spark.table(self.sql_name(name))

    def attach(self) -> None:
        """Register stored tables that are missing from the catalog, e.g. in a session without a metastore."""
        for table in self.tables():
            if not self.spark.catalog.tableExists(table.sql_name):
                table.register(table.current())

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders referenced only by expired versions, for a retention job to delete.

        The latest ``keep_versions`` versions of each table are retained, as queries may still be reading them.
        """
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        retained: set[str] = set()
        expired: set[str] = set()
        for table in self.tables():
            latest_number = table.current().number
            for number in range(1, latest_number + 1):
                (
                    retained if latest_number - number < keep_versions else expired
                ).update(table.version(number).folders)
        return [
            self.root.url_of(folder)
            for folder in sorted(expired - retained)
            if self.root.exists(folder)
        ]

    def abandoned_folders(self, older_than: timedelta = timedelta(days=7)) -> list[str]:
        """List unpublished writes and checkpoints of replaced streams, for a retention job to delete.

        ``older_than`` must exceed the longest job run, since staged folders look orphaned until they are published.
        """
        names = (
            f"{layer}.{name}" for layer in LAYERS for name in self.root.list(layer)
        )
        orphaned = []
        for table in (
            self.table(name) for name in names if _TABLE_NAME_PATTERN.fullmatch(name)
        ):
            current = table.current()
            versions = map(table.version, range(1, current.number + 1))
            referenced = {
                folder.split("/")[2]
                for version in versions
                for folder in version.folders
            }
            referenced |= {
                "_versions",
                "_checkpoints",
                f"_checkpoints/{current.notes.get('stream')}",
            }
            checkpoints = (
                f"_checkpoints/{name}"
                for name in self.root.list(f"{table.home}/_checkpoints")
            )
            orphaned += [
                f"{table.home}/{name}"
                for name in {*self.root.list(table.home), *checkpoints} - referenced
            ]
        cutoff = time.time() - older_than.total_seconds()
        return [
            self.root.url_of(folder)
            for folder in sorted(orphaned)
            if self.root.modified_at(folder) <= cutoff
        ]


Target = Lakehouse | str | None


def open_lakehouse(spark: SparkSession, target: Target) -> Lakehouse:
    """Resolve a job's target to a lakehouse, defaulting to a new one in the shared scratch folder."""
    if isinstance(target, Lakehouse):
        return target
    return Lakehouse(spark, target or new_scratch_path(spark, "lakehouse"))


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table.

    ``notes`` holds the writer's commit metadata, such as the last batch applied. It is published atomically
    with the data, which makes replays idempotent.
    """

    number: int
    folders: Sequence[str]
    schema: StructType
    docs: TableDocs
    notes: Mapping[str, Any]


UNPUBLISHED = TableVersion(0, (), StructType(), NO_DOCS, {})


class RowCounts(NamedTuple):
    """A total row count and the number of those rows that match a condition."""

    rows: int
    marked: int


class Table:
    """A versioned Parquet table. Folder paths are relative to the lakehouse root."""

    def __init__(self, lakehouse: Lakehouse, name: str) -> None:
        match = _TABLE_NAME_PATTERN.fullmatch(name)
        if not match:
            raise ValueError(
                f"{name!r} is not layer.table with a layer among {', '.join(LAYERS)}"
            )
        self.lakehouse = lakehouse
        self.spark = lakehouse.spark
        self.name = name
        self.layer = match[1]
        self.home = f"{match[1]}/{match[2]}"
        self.sql_name = lakehouse.sql_name(name)

    def exists(self) -> bool:
        """Return whether any version has been published. Folders from incomplete writes are ignored."""
        return self._has_version(1)

    def current(self) -> TableVersion:
        """Return the latest version, or ``UNPUBLISHED`` if there is none."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few existence checks.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        next_number = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda number: not self._has_version(number),
        )
        return self.version(next_number - 1) if next_number > 1 else UNPUBLISHED

    def published(self) -> TableVersion:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is UNPUBLISHED:
            raise FileNotFoundError(
                f"{self.name} has not been published in {self.lakehouse.root.url}"
            )
        return version

    def version(self, version_number: int) -> TableVersion:
        """Load the given version from its manifest."""
        manifest = json.loads(
            self.lakehouse.root.read_text(self._version_file(version_number))
        )
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(
            version_number,
            manifest["folders"],
            schema,
            TableDocs(**manifest["docs"]),
            manifest["notes"],
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = (
            self.published() if version_number is None else self.version(version_number)
        )
        return self.read_folders(version.folders, version.schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders."""
        if not folders:
            return create_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *map(self.lakehouse.root.url_of, folders)
        )

    def read_with_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders, adding each row's source file path as ``FILE_COLUMN``."""
        file_path = col("_metadata.file_path") if folders else lit("")
        return self.read_folders(folders, schema).withColumn(FILE_COLUMN, file_path)

    def folders_holding(
        self,
        folders: Sequence[str],
        schema: StructType,
        row_filter: Callable[[DataFrame], DataFrame],
        mark: str = "false",
    ) -> dict[str, RowCounts]:
        """Find which of the table's own folders contain rows that pass ``row_filter``. Only referenced columns are read.

        Each folder maps to its filtered row count and the number of those rows that match the SQL predicate ``mark``.
        """
        if not folders:
            return {}
        file_counts_df = (
            row_filter(self.read_with_files(folders, schema))
            .groupBy(FILE_COLUMN)
            .agg(count("*"), count_if(expr(mark)))
        )
        row_counts, marked_counts = Counter(), Counter()
        for file_path, row_count, marked_count in file_counts_df.collect():
            folder = file_path[
                file_path.rindex(f"/{self.home}/") + 1 : file_path.rindex("/")
            ]
            row_counts[folder] += row_count
            marked_counts[folder] += marked_count
        return {
            folder: RowCounts(row_counts[folder], marked_counts[folder])
            for folder in folders
            if folder in row_counts
        }

    def replace(
        self,
        df: DataFrame,
        docs: TableDocs = NO_DOCS,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace the table's contents."""
        self.publish(self.stage(df), df.schema, docs, notes)

    def append(self, df: DataFrame, docs: TableDocs = NO_DOCS) -> None:
        """Append rows, creating the table if it does not exist."""
        base = self.current()
        self.publish(
            [*base.folders, *self.stage(df)],
            df.schema,
            docs,
            {**base.notes, "appended": True},
            base,
        )

    def document(self, docs: TableDocs) -> None:
        """Add descriptions or tags, which persist across later refreshes."""
        base = self.published()
        self.publish(base.folders, base.schema, docs, base.notes, base)

    def stage(
        self, df: DataFrame, split_by: str | Sequence[str] = (), label: str = ""
    ) -> list[str]:
        """Write rows without publishing them: to one new folder, or one per partition of the ``split_by`` columns.

        Partitioning sorts the rows. If they all share one partition, a ``label`` such as ``year=2025`` avoids the sort.
        """
        root = self.lakehouse.root
        partition_columns = [split_by] if isinstance(split_by, str) else list(split_by)
        folders = [f"{self.home}/{unique_id()}/{label}".rstrip("/")]
        df.write.parquet(root.url_of(folders[0]), partitionBy=partition_columns or None)
        for _ in partition_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in root.list(folder)
                if "=" in name
            ]
        return folders

    def publish(
        self,
        folders: Sequence[str],
        schema: StructType,
        docs: TableDocs = NO_DOCS,
        notes: Mapping[str, Any] | None = None,
        base: TableVersion | None = None,
    ) -> None:
        """Commit the folders as the table's contents. No new version is created if nothing has changed.

        A writer that derived its rows from the table passes the version it read as ``base``. If another
        writer has published since, this raises ``FileExistsError`` to prevent a lost update. This is not a
        lock: on file systems where rename overwrites, two concurrent writers can both succeed.
        """
        self.lakehouse.require_time_left()
        base = base or self.current()
        folders = list(folders) or self.stage(create_dataframe(self.spark, [], schema))
        version_fields = (
            folders,
            schema.toNullable(),
            base.docs.updated(docs),
            dict(notes or {}),
        )
        if TableVersion(base.number, *version_fields) == base:
            self.register(base)
            return
        version = TableVersion(base.number + 1, *version_fields)
        manifest = {
            "folders": version.folders,
            "schema": version.schema.jsonValue(),
            "docs": asdict(version.docs),
            "notes": version.notes,
        }
        self.lakehouse.root.create_text(
            self._version_file(version.number), json.dumps(manifest)
        )
        self.register(version)

    def register(self, version: TableVersion) -> None:
        """Point the table's catalog entry at a version."""
        self.lakehouse.create_namespace(self.layer)
        table_root, *folders = map(
            self.lakehouse.root.url_of, (self.home, *version.folders)
        )
        accumulates_folders = (
            "batch" in version.notes
            or "appended" in version.notes
            or "=" in version.folders[0]
        )
        catalog.register(
            self.spark,
            self.sql_name,
            table_root,
            folders,
            version.schema,
            version.docs,
            accumulates_folders,
        )

    def _has_version(self, version_number: int) -> bool:
        return self.lakehouse.root.exists(self._version_file(version_number))

    def _version_file(self, version_number: int) -> str:
        return f"{self.home}/_versions/{version_number:08d}.json"
