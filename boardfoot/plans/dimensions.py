"""Deduplication and change detection for the silver dimensions that facts are joined to."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from boardfoot.operators.integrity import compute_fingerprint
from boardfoot.plans.silver import silver_docs
from boardfoot.session import pin
from boardfoot.sources.feeds import DIMENSION_KEYS, SCHEMAS, conform_to_schema
from boardfoot.sources.lakehouse import Lakehouse
from boardfoot.star import deduplicate_dimension, to_silver
from boardfoot.streaming.sinks import AppendResult


class DimensionState(NamedTuple):
    """A silver dimension's version and content fingerprint. The fingerprint is unchanged if only duplicates arrive."""

    version: int
    contents: str

    @classmethod
    def of(cls, lakehouse: Lakehouse, name: str) -> DimensionState:
        """Return the dimension's current state."""
        current = lakehouse.table(f"silver.{name}").published()
        return cls(
            current.number, current.notes.get("contents", f"version{current.number}")
        )


def refresh_dimension(lakehouse: Lakehouse, name: str) -> AppendResult:
    """Rebuild a silver dimension from the latest bronze row for each key, if bronze has changed.

    The duplicate key count is recorded as ``repeated_keys`` in the version's ``notes``. If ``ConflictingRowsError``
    is raised, the table is left unchanged.
    """
    bronze = lakehouse.table(f"bronze.{name}")
    silver = lakehouse.table(f"silver.{name}")
    bronze_version = bronze.published().number
    base_version = silver.current()
    if base_version.notes.get("bronze_version") == bronze_version:
        return AppendResult(0, base_version.notes["rows"])
    latest_df, duplicate_key_count = deduplicate_dimension(
        name, bronze.read(bronze_version)
    )
    silver_df = to_silver(name, latest_df)
    folders = silver.stage(silver_df)
    ((row_count, checksum),) = compute_fingerprint(
        silver.read_folders(folders, silver_df.schema)
    ).collect()
    notes = {
        "bronze_version": bronze_version,
        "rows": row_count,
        "repeated_keys": duplicate_key_count,
        "contents": f"{checksum:f}",
    }
    silver.publish(folders, silver_df.schema, silver_docs(name), notes, base_version)
    return AppendResult(
        max(row_count - base_version.notes.get("rows", 0), 0), row_count
    )


def read_dimension_snapshot(
    lakehouse: Lakehouse, name: str, state: DimensionState
) -> DataFrame | None:
    """Read a silver dimension as of ``state``, or return None if that version's files no longer exist."""
    silver = lakehouse.table(f"silver.{name}")
    if not all(map(lakehouse.root.exists, silver.version(state.version).folders)):
        return None
    return conform_to_schema(silver.read(state.version), SCHEMAS[name])


def find_changed_keys(
    lakehouse: Lakehouse, name: str, since: DimensionState
) -> DataFrame:
    """Return the keys updated or deleted since the given state, or all current keys if its snapshot is unavailable."""
    previous_df = read_dimension_snapshot(lakehouse, name, since)
    current_df = lakehouse.read(f"silver.{name}")
    key = DIMENSION_KEYS[name]
    if previous_df is None:
        return current_df.select(key)
    return pin(
        previous_df.subtract(conform_to_schema(current_df, SCHEMAS[name])).select(key),
        "changed-keys",
    )
