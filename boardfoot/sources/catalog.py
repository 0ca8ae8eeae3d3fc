"""Register stored tables in the catalog, with descriptions and tags, for SQL users and BI tools."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

# Table properties reserved by Spark. A tag with one of these names is stored as "tag.NAME".
_RESERVED_PROPERTIES = {
    "collation",
    "comment",
    "external",
    "is_managed_location",
    "location",
    "owner",
    "path",
    "provider",
}


@dataclass(frozen=True)
class TableDocs:
    """Catalog metadata for a table: its description, tags and column comments."""

    description: str = ""
    tags: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def updated(self, overrides: TableDocs) -> TableDocs:
        """Return a merged copy in which values set in ``overrides`` take precedence."""
        return TableDocs(
            overrides.description or self.description,
            {**self.tags, **overrides.tags},
            {**self.columns, **overrides.columns},
        )


NO_DOCS = TableDocs()

_FOLDER_COLUMN = "stored_folder"
_INDEX_DOCS = TableDocs(
    "Current and superseded folders together; query the view named as before __folders instead"
)


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_string(location)}"
    )


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    docs: TableDocs = NO_DOCS,
    columns: Sequence[str] = (),
) -> None:
    """Atomically create or replace a view. ``columns`` is required if ``docs`` has column comments."""
    comments = {
        column: f" COMMENT {_quote_string(comment)}"
        for column, comment in docs.columns.items()
    }
    column_list = ", ".join(
        f"`{column}`{comments.get(column, '')}" for column in columns
    )
    view_spec = f"{name} ({column_list})" if column_list else name
    spark.sql(f"CREATE OR REPLACE VIEW {view_spec} {_docs_clauses(docs)} AS {query}")


def register(
    spark: SparkSession,
    name: str,
    table_root: str,
    folders: Sequence[str],
    schema: StructType,
    docs: TableDocs,
    grows: bool,
) -> None:
    """Register Parquet folders in the catalog: as an external table for one folder, or a view for several.

    Neither owns its files, so replacing the entry never deletes data. An existing view is replaced atomically and
    stays a view. A table that accumulates folders (``grows``) is a view from the start, so readers never find the
    name missing. ``table_root`` is the base path under which the table's own folders are written.
    """
    relation_type = _get_relation_type(spark, name)
    commented_schema = StructType(
        [_with_column_comment(column, docs) for column in schema]
    )
    if len(folders) > 1 or grows or relation_type == "VIEW":
        if len(folders) > 1 or grows:
            query = _register_folder_partitions(
                spark, name, table_root, folders, schema
            )
        else:
            # Unlike a partition location, a table location respects the metadata log of a streaming file sink.
            register(
                spark,
                f"{name}__folder",
                table_root,
                folders,
                schema,
                NO_DOCS,
                grows=False,
            )
            query = f"SELECT * FROM {name}__folder"
        if relation_type == "TABLE":
            spark.sql(f"DROP TABLE {name}")
        create_view(spark, name, query, docs, schema.names)
    elif relation_type == "TABLE" and spark.table(name).schema == commented_schema:
        _set_table_location(spark, name, folders[0], docs)
    else:
        if relation_type:
            spark.sql(f"DROP {relation_type} {name}")
        location = _quote_string(folders[0])
        spark.sql(
            f"CREATE TABLE {name} ({commented_schema.toDDL()}) USING parquet LOCATION {location} {_docs_clauses(docs)}"
        )


def _get_relation_type(spark: SparkSession, name: str) -> str | None:
    """Return TABLE, VIEW or None. Raise for a managed table, since dropping it would delete its data."""
    if not spark.catalog.tableExists(name):
        return None
    relation_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(name).tableType
    )
    if relation_type is None:
        raise ValueError(f"{name} is a table that this lakehouse doesn't own")
    return relation_type


def _set_table_location(
    spark: SparkSession, name: str, location: str, docs: TableDocs
) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_string(location)}")
    if docs.description:
        spark.sql(f"COMMENT ON TABLE {name} IS {_quote_string(docs.description)}")
    if docs.tags:
        spark.sql(f"ALTER TABLE {name} SET {_docs_clauses(TableDocs(tags=docs.tags))}")


def _register_folder_partitions(
    spark: SparkSession,
    name: str,
    table_root: str,
    folders: Sequence[str],
    schema: StructType,
) -> str:
    """Add the folders as partitions of an external table and return a query that selects only those partitions.

    Each schema gets its own table, so the existing view keeps working until it is replaced.
    """
    index_table = f"{name}__folders_{_digest(schema.json())}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {index_table} ({schema.toDDL()}, {_FOLDER_COLUMN} string) USING parquet"
        f" PARTITIONED BY ({_FOLDER_COLUMN}) LOCATION {_quote_string(table_root)} {_docs_clauses(_INDEX_DOCS)}"
    )
    partition_values = {folder: _quote_string(_digest(folder)) for folder in folders}
    partition_specs = (
        f"PARTITION ({_FOLDER_COLUMN} = {value}) LOCATION {_quote_string(folder)}"
        for folder, value in partition_values.items()
    )
    spark.sql(
        f"ALTER TABLE {index_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
    )
    return f"SELECT * EXCEPT ({_FOLDER_COLUMN}) FROM {index_table} WHERE {_FOLDER_COLUMN} IN ({', '.join(partition_values.values())})"


def _with_column_comment(column: StructField, docs: TableDocs) -> StructField:
    metadata = (
        {"comment": docs.columns[column.name]} if column.name in docs.columns else {}
    )
    return StructField(column.name, column.dataType, metadata=metadata)


def _docs_clauses(docs: TableDocs) -> str:
    comment_clause = (
        f"COMMENT {_quote_string(docs.description)}" if docs.description else ""
    )
    properties = {
        f"tag.{tag}" if tag.lower() in _RESERVED_PROPERTIES else tag: value
        for tag, value in docs.tags.items()
    }
    properties_sql = ", ".join(
        f"{_quote_string(key)} = {_quote_string(value)}"
        for key, value in properties.items()
    )
    return (
        f"{comment_clause} TBLPROPERTIES ({properties_sql})"
        if properties_sql
        else comment_clause
    )


def _digest(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()[:16]


def _quote_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
