"""Batch and streaming readers for the raw Parquet feeds.

A feed ``NAME`` is stored in a source folder as ``NAME.parquet`` or ``NAME``. Either may be a single file or a
folder, which is read recursively.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from boardfoot.sources.files import Folder

SCHEMAS = {
    "fact_sales": (
        "order_line_id bigint, order_date_key bigint, ship_date_key bigint, product_id bigint,"
        " region_id bigint, channel_id bigint, mill_id bigint, customer_id bigint, qty bigint,"
        " list_price double, discount_pct double, net_price double, cogs double, on_time_flag bigint,"
        " landed_at timestamp"
    ),
    "fact_inventory": "date_key bigint, mill_id bigint, product_id bigint, qty_on_hand bigint",
    "fact_production": (
        "date_key bigint, mill_id bigint, product_id bigint, shift string, qty_produced bigint,"
        " qty_input bigint"
    ),
    "fact_logistics": (
        "date_key bigint, mill_id bigint, product_id bigint, carrier string, lead_time_days double,"
        " ship_cost_usd double"
    ),
    "dim_product": (
        "product_id bigint, sku string, family string, grade string, base_cost double, landed_at timestamp"
    ),
    "dim_region": "region_id bigint, region_name string, price_multiplier double",
    "dim_channel": "channel_id bigint, channel_name string",
    "dim_mill": "mill_id bigint, mill_name string, state string, yield_baseline_pct double",
    "dim_customer": "customer_id bigint, customer_name string, segment string, landed_at timestamp",
    "dim_calendar": (
        "date_key bigint, date date, year bigint, quarter bigint, month bigint, day bigint,"
        " is_month_end boolean"
    ),
    "price_list": "sku string, list_price_usd double",
    "audit_log": (
        "event_id bigint, event_time timestamp, service_name string, action_name string,"
        " request_params string, user_identity struct<email: string, subject_name: string>"
    ),
}

# Columns whose physical type varies between file producers.
TYPE_HINTS = {
    "dim_calendar": {"date": "date"},
    "fact_sales": {"on_time_flag": "bigint"},
}

# A column's type may vary across files within one of these families. The last type in each can read all the others.
_TYPE_FAMILIES = (
    ("tinyint", "smallint", "int", "bigint"),
    ("float", "double"),
    ("date", "timestamp", "timestamp_ntz"),
)

DIMENSION_KEYS = {
    "dim_product": "product_id",
    "dim_region": "region_id",
    "dim_channel": "channel_id",
    "dim_mill": "mill_id",
    "dim_customer": "customer_id",
    "dim_calendar": "date_key",
}
DIMENSIONS = tuple(DIMENSION_KEYS)
MILL_FACTS = ("fact_inventory", "fact_production", "fact_logistics")
FACTS = ("fact_sales", *MILL_FACTS)
FEEDS = (*FACTS, *DIMENSIONS)

# Limits the work lost to a failure while a stream catches up on a large backlog.
FILES_PER_BATCH = 20_000

# By default Spark silently skips new files modified more than a week before the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def feed_path(spark: SparkSession, source: str, name: str) -> str:
    """Return the path of a feed in the source folder."""
    folder = Folder(spark, source)
    for candidate in (f"{name}.parquet", name):
        if folder.exists(candidate):
            return folder.url_of(candidate)
    raise FileNotFoundError(f"{folder.url} has neither {name}.parquet nor {name}")


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the merged schema of all files under a path. This reads every Parquet footer on the executors."""
    schema = _try_infer_merged_schema(spark, [path])
    if schema is not None:
        return schema
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .inputFiles()
    )
    return _infer_schema_by_bisection(
        spark,
        sorted(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files),
    )


def _try_infer_merged_schema(
    spark: SparkSession, paths: Sequence[str]
) -> StructType | None:
    """Return the merged schema, or None if the files have conflicting types, which Spark can read but won't merge."""
    try:
        return spark.read.parquet(
            *paths, recursiveFileLookup=True, mergeSchema=True
        ).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _infer_schema_by_bisection(spark: SparkSession, files: Sequence[str]) -> StructType:
    """Infer a schema by recursively bisecting the sorted file list and merging the results.

    Files from the same producer sort together, so a few splits yield groups with compatible schemas.
    """
    halves = files[: len(files) // 2], files[len(files) // 2 :]
    return _merge_schemas(
        _try_infer_merged_schema(spark, half) or _infer_schema_by_bisection(spark, half)
        for half in halves
    )


def _merge_schemas(schemas: Iterable[StructType]) -> StructType:
    merged_fields: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        existing = merged_fields.get(field.name.lower(), field)
        merged_fields[field.name.lower()] = StructField(
            existing.name,
            _resolve_common_type(field.name, existing.dataType, field.dataType),
        )
    return StructType(list(merged_fields.values()))


def _resolve_common_type(column: str, left: DataType, right: DataType) -> DataType:
    if isinstance(left, StructType) and isinstance(right, StructType):
        return _merge_schemas([left, right])
    type_names = {left.simpleString(), right.simpleString()}
    if len(type_names) == 1:
        return left
    for family in _TYPE_FAMILIES:
        if type_names <= set(family):
            return DataType.fromDDL(family[-1])
    raise ValueError(
        f"the column {column} comes both as {' and as '.join(sorted(type_names))}"
    )


def _build_read_schema(
    schema: StructType | str, type_hints: Mapping[str, str]
) -> StructType | str:
    """Widen non-string columns hinted as dates to ``timestamp_ntz`` for reading.

    That type also reads dates, and casting it to a date gives a timestamp's UTC day.
    """
    date_columns = [
        column for column, type_name in type_hints.items() if type_name == "date"
    ]
    if not date_columns:
        return schema
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ntz_columns = [
        field.name
        for field in fields
        if field.name in date_columns and field.dataType.simpleString() != "string"
    ]
    return _merge_schemas(
        [
            fields,
            StructType([StructField(name, TimestampNTZType()) for name in ntz_columns]),
        ]
    )


def _apply_type_hints(df: DataFrame, type_hints: Mapping[str, str]) -> DataFrame:
    casts = {
        name: col(name).cast(type_hints[name])
        for name, dtype in df.dtypes
        if type_hints.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def read_raw(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    type_hints: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under a path and cast the columns listed in ``type_hints``.

    The schema is inferred if not provided. Columns missing from a file are null for that file's rows.
    """
    read_schema = _build_read_schema(
        schema or infer_schema(spark, path), type_hints or {}
    )
    df = spark.read.schema(read_schema).parquet(path, recursiveFileLookup=True)
    return _apply_type_hints(df, type_hints) if type_hints else df


def read_feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a feed with its declared schema. No file is opened until an action runs."""
    return read_raw(
        spark, feed_path(spark, source, name), SCHEMAS[name], TYPE_HINTS.get(name)
    )


def infer_feed_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """Infer a feed's schema from its files, falling back to the declared schema if none have landed."""
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    try:
        inferred_schema = infer_schema(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared_schema
    positions = {
        column: position for position, column in enumerate(declared_schema.names)
    }
    return StructType(
        sorted(
            inferred_schema, key=lambda field: positions.get(field.name, len(positions))
        )
    )


def read_landed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a feed with every column present in its files."""
    path = feed_path(spark, source, name)
    return read_raw(
        spark, path, infer_feed_schema(spark, path, name), TYPE_HINTS.get(name)
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match a schema exactly. As in ``read_raw``, missing columns are null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_exprs = {
        field: f"`{field.name}`" if field.name in df.columns else "NULL"
        for field in fields
    }
    return df.selectExpr(
        *(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field, expr in source_exprs.items()
        )
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Stream the Parquet files at a path, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(path)
    )


def stream_feed(
    spark: SparkSession,
    source: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
    stored_schema: StructType | None = None,
) -> DataFrame:
    """Stream a feed's files recursively, merging their inferred schema with ``stored_schema``."""
    path = feed_path(spark, source, name)
    type_hints = TYPE_HINTS.get(name, {})
    landed_schema = infer_feed_schema(spark, path, name)
    retained_schema = StructType(
        [
            field
            for field in stored_schema or ()
            if field.name not in type_hints.keys() & landed_schema.names
        ]
    )
    read_schema = _build_read_schema(
        _merge_schemas([landed_schema, retained_schema]), type_hints
    )
    stream_df = stream_files(
        spark,
        path,
        read_schema,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return _apply_type_hints(stream_df, type_hints)
