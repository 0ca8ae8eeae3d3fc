"""Tests for atomic table writes and catalog synchronization."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest

from boardfoot import Lakehouse
from boardfoot.sources.catalog import TableDocs
from tests.support import assert_same_rows, catalog_entry


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_updates_current_version_and_keeps_old_versions_readable(
    spark, lakehouse
):
    table = lakehouse.table("gold.numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))

    assert collect_ids(table.read()) == collect_ids(spark.table(table.sql_name)) == [5]
    assert collect_ids(snapshot_df) == collect_ids(table.read(1)) == [0, 1]


def test_current_returns_latest_version(spark, lakehouse):
    table = lakehouse.table("gold.numbers")
    folders = table.stage(spark.range(1))
    for version in range(1, 19):
        table.publish(folders, spark.range(1).schema, notes={"run": version})
        assert (table.current().number, table.current().notes) == (
            version,
            {"run": version},
        )


def test_failed_write_preserves_previous_version(spark, lakehouse):
    table = lakehouse.table("gold.numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert (
        collect_ids(table.read()) == collect_ids(spark.table(table.sql_name)) == [0, 1]
    )


def test_unpublished_files_do_not_create_table(spark, lakehouse):
    table = lakehouse.table("gold.numbers")
    table.stage(spark.range(2))
    lakehouse.root.create_text("gold/read me.txt", "A stray file")
    assert not table.exists()
    assert lakehouse.tables() == []
    with pytest.raises(FileNotFoundError, match="gold.numbers"):
        table.read()


def test_publish_from_stale_version_fails_and_preserves_concurrent_write(
    spark, lakehouse
):
    table = lakehouse.table("gold.numbers")
    table.replace(spark.range(1))
    stale = table.current()
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.publish(
            [*stale.folders, *table.stage(spark.range(9, 10))], stale.schema, base=stale
        )
    assert collect_ids(table.read()) == [0, 1]


def test_catalog_reflects_append_replace_and_schema_evolution(spark, lakehouse):
    table = lakehouse.table("ops.numbers")
    docs = TableDocs(
        "The mill's numbers \\ tests", {"owner": "O'Neill"}, {"id": "It's a number"}
    )
    table.replace(spark.range(1), docs)
    table.append(spark.range(1, 3))
    assert collect_ids(spark.table(table.sql_name)) == [0, 1, 2]
    assert catalog_entry(table) == docs

    table.replace(spark.range(7, 8))
    table.replace(spark.range(8, 9).selectExpr("id", "'new' AS note"))
    assert_same_rows(spark.table(table.sql_name), [(8, "new")])
    assert catalog_entry(table) == docs


def test_multi_folder_table_reads_only_current_folders(spark, lakehouse):
    table = lakehouse.table("gold.numbers")

    def publish_partitioned(df):
        table.publish(
            table.stage(df.withColumn("odd", df.id % 2), split_by="odd"), df.schema
        )
        return spark.table(table.sql_name)

    snapshot_df = publish_partitioned(spark.range(2))
    assert collect_ids(publish_partitioned(spark.range(2, 5))) == [2, 3, 4]
    assert collect_ids(snapshot_df) == [0, 1]

    for folder in lakehouse.superseded_folders(keep_versions=1):
        shutil.rmtree(folder.removeprefix("file:"))
    assert collect_ids(spark.table(table.sql_name)) == [2, 3, 4]
    assert_same_rows(
        publish_partitioned(spark.range(2).selectExpr("id", "'new' AS note")),
        [(0, "new"), (1, "new")],
    )


def test_document_is_idempotent(spark, lakehouse):
    table = lakehouse.table("gold.numbers")
    table.replace(spark.range(1), TableDocs(tags={"quality": "gold"}))
    for _ in range(2):
        table.document(TableDocs("Numbers", {"owner": "sales"}))
    assert table.current().number == 2
    assert catalog_entry(table) == TableDocs(
        "Numbers", {"quality": "gold", "owner": "sales"}
    )


def test_attach_registers_existing_tables_in_catalog(spark, tmp_path):
    root = str(tmp_path / "with space")
    Lakehouse(spark, root).table("silver.numbers").replace(spark.range(2))
    Lakehouse(spark, root).table("silver.numbers").append(spark.range(2, 3))
    Lakehouse(spark, root).table("gold.numbers").replace(spark.range(1))
    Lakehouse(spark, root, name="reopened").attach()
    assert collect_ids(spark.table("reopened_silver.numbers")) == [0, 1, 2]
    assert collect_ids(spark.table("reopened_gold.numbers")) == [0]


def test_replace_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE NAMESPACE foreign_gold")
    spark.range(3).write.saveAsTable("foreign_gold.numbers")
    with pytest.raises(ValueError, match="doesn't own"):
        Lakehouse(spark, str(tmp_path), name="foreign").table("gold.numbers").replace(
            spark.range(1)
        )
    assert collect_ids(spark.table("foreign_gold.numbers")) == [0, 1, 2]


def test_superseded_folders_exclude_recent_versions_and_shared_files(spark, lakehouse):
    table = lakehouse.table("gold.numbers")
    for row_count in range(1, 5):
        table.replace(spark.range(row_count))
    v1, v2 = table.version(1), table.version(2)
    lakehouse.table("gold.twin").publish(v1.folders, v1.schema)
    assert lakehouse.superseded_folders(keep_versions=2) == [
        lakehouse.root.url_of(v2.folders[0])
    ]


def test_abandoned_folders_include_failed_writes_and_stale_checkpoints_after_retention(
    spark, lakehouse
):
    table = lakehouse.table("gold.numbers")
    table.replace(spark.range(1), notes={"stream": "new"})
    unpublished = [
        *table.stage(spark.range(1)),
        *lakehouse.table("gold.never").stage(spark.range(1)),
    ]
    for stream in ("old", "new"):
        lakehouse.root.create_text(f"gold/numbers/_checkpoints/{stream}/metadata", "")

    assert lakehouse.abandoned_folders() == []
    expected = sorted(
        map(lakehouse.root.url_of, [*unpublished, "gold/numbers/_checkpoints/old"])
    )
    assert lakehouse.abandoned_folders(older_than=timedelta(0)) == expected


def test_catalog_view_remains_view_after_append_and_replace(spark, lakehouse):
    table = lakehouse.table("gold.numbers")
    table.replace(spark.range(1), notes={"batch": 0})
    for write in (table.append, table.replace):
        assert spark.catalog.getTable(table.sql_name).tableType == "VIEW"
        write(spark.range(5, 6))
    assert (
        spark.catalog.getTable(table.sql_name).tableType,
        collect_ids(spark.table(table.sql_name)),
    ) == ("VIEW", [5])


def test_table_stays_queryable_during_append_and_schema_evolution(
    spark, lakehouse, monkeypatch
):
    table = lakehouse.table("ops.numbers")
    original_sql = spark.sql
    snapshots = []
    table.append(spark.range(1))

    def run_sql_and_record_ids(statement):
        result = original_sql(statement)
        snapshots.append(tuple(collect_ids(spark.table(table.sql_name))))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_ids)
    table.append(spark.range(1, 2))
    table.append(spark.range(2, 3).selectExpr("id", "'new' AS note"))

    assert list(dict.fromkeys(snapshots)) == [(0,), (0, 1), (0, 1, 2)]
    assert_same_rows(spark.table(table.sql_name), [(0, None), (1, None), (2, "new")])


@pytest.mark.parametrize(
    "name", ["numbers", "platinum.numbers", "gold.../escape", "gold.a b"]
)
def test_rejects_invalid_table_names(lakehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        lakehouse.table(name)
