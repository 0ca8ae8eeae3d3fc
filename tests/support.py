"""Shared test helpers for writing feed files, running reference SQL, and comparing results."""

from __future__ import annotations

import itertools
import math
import os
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import SCHEMAS
from boardfoot.sources.lakehouse import Table


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_feed_file(
    folder: Path, feed: str, rows: Iterable[Mapping | Sequence], subfolder: str = ""
) -> Path:
    """Write the rows to a new Parquet file in the feed's directory and return its path."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[feed]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path = folder / f"{feed}.parquet" / subfolder / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return path


def rewrite_feed_file(
    path: Path, drop: Sequence[str] = (), **columns: pa.DataType | pa.Array
) -> Path:
    """Simulate schema drift between producers by casting, dropping or adding columns in a feed file."""
    table = pq.read_table(path, partitioning=None).drop_columns(list(drop))
    overrides = {
        name: table[name].cast(new) if isinstance(new, pa.DataType) else new
        for name, new in columns.items()
    }
    pq.write_table(
        pa.table(dict(zip(table.column_names, table.columns, strict=True)) | overrides),
        path,
    )
    return path


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each feed in the folder registered as a view of the same name."""
    with duckdb.connect() as connection:
        for feed in SCHEMAS:
            path = Path(folder) / f"{feed}.parquet"
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is None, str(value) if isinstance(value, dict) else value)
        for value in row
        if not _is_float(value)
    ]
    floats = [float(f"{value:.9g}") for value in row if _is_float(value)]
    return [value is None for value in row], exact, floats


def _is_float(value: object) -> bool:
    return isinstance(value, float)


def _is_close(left: object, right: object) -> bool:
    if _is_float(left) and _is_float(right):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _is_identical(left: pa.Table, right: pa.Table) -> bool:
    """Check exact equality, ignoring row order. A fast path for large results, which usually match exactly."""
    if any(pa.types.is_nested(field.type) for field in left.schema):
        return False
    first, second = (
        table.sort_by([(name, "ascending") for name in table.column_names])
        for table in (left, right)
    )
    return first.columns == second.columns


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Sequence[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _is_identical(actual, expected)
    ):
        return
    got = rows_of(actual)
    want = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, Sequence)
        else rows_of(expected)
    )
    assert len(got) == len(
        want
    ), f"{len(got)} rows instead of {len(want)}: {got[:5]} against {want[:5]}"
    for left, right in zip(got, want, strict=True):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), f"{left} is not {right}"


def assert_matches_sql(actual: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that schema and rows match the query, and the plan has no Cartesian/nested loop joins or Python UDFs."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(actual)
    )
    actual_table = actual.toArrow()
    expected_table = run_sql(folder, sql)
    assert _column_types(actual_table) == _column_types(expected_table)
    assert_same_rows(actual_table, expected_table)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented each time one of its rows is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def catalog_entry(table: Table) -> TableDocs:
    """Read a table's description, tags and column comments from the Spark catalog."""
    spark, name = table.spark, table.sql_name
    tags = {
        key.removeprefix("tag."): value
        for key, value in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    }
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(name)
        if column.description
    }
    return TableDocs(spark.catalog.getTable(name).description or "", tags, comments)


def inject_publish_failure(
    monkeypatch: pytest.MonkeyPatch, name: str, call: int = 1, afterwards: bool = False
) -> None:
    """Simulate one crash, just before or just after a table is published for the n-th time."""
    original_publish = Table.publish
    call_counter = itertools.count(1)

    def flaky_publish(table: Table, *args: object, **kwargs: object) -> None:
        should_fail = table.name == name and next(call_counter) == call
        if afterwards or not should_fail:
            original_publish(table, *args, **kwargs)
        if should_fail:
            raise OSError("power cut")

    monkeypatch.setattr(Table, "publish", flaky_publish)
