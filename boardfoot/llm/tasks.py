"""Helpers for running NumPy and Arrow code inside Spark tasks on bounded-size chunks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.util import find_spec
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardfoot.llm.columns import unique_column_name, sanitize_text
from boardfoot.session import get_shared_folder, unique_id
from boardfoot.sources.files import Folder

# Texts are processed in chunks of about this size, which limits a task's arrays to tens of megabytes.
CHUNK_BYTES = 1024 * 1024

# These settings limit an executor's off-heap memory usage, since it shares that memory with its Python workers.
MEMORY_DEFAULTS = {
    # Spark's batches are far larger than a chunk by default, and both the JVM and the worker hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    # On a mounted file system, each vectored read thread holds a buffer as large as a row group's text column.
    "parquet.hadoop.vectored.io.enabled": "false",
}

Columns = Sequence[pa.Array | np.ndarray | list]

_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Apply any ``MEMORY_DEFAULTS`` not set in the session, and ship this package to executors if it is missing."""
    for key, value in MEMORY_DEFAULTS.items():
        if all(
            spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")
        ):
            spark.conf.set(key, value)
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext not in _PREPARED_CONTEXTS and not _is_installed_on_executors(
        spark, package_dir.name
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        folder = Folder(spark, get_shared_folder(spark))
        name = f"{package_dir.name}-{unique_id()}.zip"
        folder.create(name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.url_of(name))
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def _is_installed_on_executors(spark: SparkSession, package: str) -> bool:
    probe = spark.range(1, numPartitions=1)
    return bool(
        probe.mapInArrow(
            lambda rows: (row for row in rows if find_spec(package)), probe.schema
        ).collect()
    )


def chunk_ranges(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that split a batch into chunks of about ``CHUNK_BYTES``, keeping each text intact."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in chunks, based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in chunk_ranges(batch["text"]):
            yield batch[row_slice]


def with_text_results(
    docs: DataFrame, text_column: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` returns for each chunk of texts, replacing existing columns of the same name.

    Only the text column is sent to Python, and no shuffle is required.
    """
    prepare_executors(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    build_batch = _make_batch_builder(schema)

    @arrow_udf(result_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_ranges(texts):
                yield build_batch(func(texts[row_slice])).to_struct_array()
        release_memory()

    # Wrap the UDF in explode so that pushing down a later filter on its result can't evaluate it twice.
    result_column = unique_column_name(docs, "_result")
    with_results = docs.withColumn(
        result_column, explode(array(process_batches(sanitize_text(text_column))))
    )
    return (
        with_results.drop(*result_schema.names)
        .select("*", f"{result_column}.*")
        .drop(result_column)
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns."""
    prepare_executors(rows.sparkSession)
    build_batch = _make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        release_memory()

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns plain columns. The caller must bound the group size."""
    prepare_executors(rows.sparkSession)
    build_batch = _make_batch_builder(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two cogrouped DataFrames; either side of a group may be empty."""
    prepare_executors(left.sparkSession)
    build_batch = _make_batch_builder(schema)
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right_aliased = right.select(*[col(name).alias(name) for name in right.columns])
    groups = left.groupBy(*keys).cogroup(right_aliased.groupBy(*keys))
    return groups.applyInArrow(
        lambda lhs, rhs: pa.Table.from_batches([build_batch(func(lhs, rhs))]), schema
    )


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch
