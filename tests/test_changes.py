"""Tests for change feeds and upserts into tables that store the latest row per key."""

from __future__ import annotations

import random
from datetime import timedelta
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from boardfoot.operators.changes import build_change_feed
from boardfoot.operators.key_ranges import KeyExtent
from boardfoot.operators.merge import (
    ROWS_PER_PARTITION,
    compute_batch_extent,
    filter_new_versions,
    upsert,
)
from boardfoot.plans.corrections import merge_sales, sales_version_overstatement
from boardfoot.sources.literals import create_dataframe
from tests.samples import LATE, line, write_dimensions
from tests.support import (
    assert_same_rows,
    write_feed_file,
    largest_partition_fraction,
    with_read_counter,
)

VERSIONS_SCHEMA = "id bigint, sequence int, value string"

snapshots = st.dictionaries(
    st.integers(-2, 6),
    st.tuples(st.sampled_from([None, "", "a", "A"]), st.sampled_from([None, 0.0, 1.5])),
)


def create_versions_df(spark, rows, sequence, deleted=()):
    live = [(key, *values) for key, values in rows.items()]
    tombstones = [(key, "gone", None) for key in deleted]
    return create_dataframe(
        spark, live + tombstones, "id int, name string, price double"
    ).withColumn("sequence", lit(sequence))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(old=snapshots, new=snapshots)
def test_change_feed_matches_snapshot_diff(spark, old, new):
    sides = (old, new, "delete", "update_preimage"), (
        new,
        old,
        "insert",
        "update_postimage",
    )
    expected = [
        (key, *rows[key], matched_type if key in other else unmatched_type)
        for rows, other, unmatched_type, matched_type in sides
        for key in rows
        if rows[key] != other.get(key)
    ]
    old_df = create_versions_df(spark, old, 0)
    new_df = create_versions_df(spark, new, 1, deleted=old.keys() - new.keys())
    stale_df = create_versions_df(spark, dict.fromkeys(old, ("stale", 9.0)), -1)
    feed_df = build_change_feed(
        old_df,
        new_df.union(stale_df),
        ["id"],
        "sequence",
        is_live=expr("NOT name <=> 'gone'"),
    )
    assert_same_rows(feed_df, expected)


@pytest.mark.parametrize("batches_fit", [True, False])
@pytest.mark.parametrize("part_rows", [ROWS_PER_PARTITION, 20])
def test_upsert_is_idempotent_and_order_independent(
    request, spark, lakehouse, part_rows, batches_fit
):
    if not batches_fit:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(3)
    versions = [
        (key, sequence, rng.choice([None, "a", "b"]))
        for key in range(-10, 50)
        for sequence in range(3)
    ]
    rng.shuffle(versions)
    batches = [versions[start::3] * 2 for start in range(3)]
    table = lakehouse.table("silver.current")

    for batch in (batches[2], [], batches[0], batches[1], batches[2]):
        upsert(
            table,
            create_dataframe(spark, batch, VERSIONS_SCHEMA),
            ["id"],
            "sequence",
            part_rows,
        )

    latest = [row for row in versions if row[1] == 2]
    assert_same_rows(table.read(), latest)
    assert_same_rows(spark.table(table.sql_name), latest)


def test_upsert_rewrites_only_affected_partitions_regardless_of_initial_batch(
    spark, lakehouse
):
    table = lakehouse.table("silver.current")

    def upsert_and_count_files(batch_df):
        files_before = set(table.read().inputFiles()) if table.exists() else set()
        upsert(table, batch_df, ["id"], "sequence")
        return len(files_before - set(table.read().inputFiles())), len(files_before)

    upsert_and_count_files(
        create_dataframe(
            spark, [(key * 10**9, 0, "old") for key in range(1, 6)], VERSIONS_SCHEMA
        )
    )
    assert upsert_and_count_files(
        spark.range(10**6).selectExpr("id", "0 AS sequence", "'old' AS value")
    ) == (0, 1)
    assert upsert_and_count_files(
        create_dataframe(spark, [(250_000, 1, "new")], VERSIONS_SCHEMA)
    ) == (1, 9)
    assert upsert_and_count_files(
        create_dataframe(spark, [(3 * 10**9 + 1, 0, "added")], VERSIONS_SCHEMA)
    ) == (0, 10)
    assert_same_rows(
        table.read().groupBy("value").count(),
        [("old", 10**6 + 4), ("new", 1), ("added", 1)],
    )


@pytest.mark.usefixtures("no_broadcasts", "small_tasks")
def test_large_partition_write_is_split_across_tasks(spark, lakehouse):
    table = lakehouse.table("silver.current")
    for sequence, step in ((0, 1), (1, 10)):
        upsert(
            table,
            spark.range(0, 2000, step).withColumn("sequence", lit(sequence)),
            ["id"],
            "sequence",
            1500,
        )
        assert len(table.current().folders) == 2
        assert (
            table.read()
            .groupBy("_metadata.file_path")
            .count()
            .where("count > 200")
            .isEmpty()
        )
    assert_same_rows(table.read(), [(key, int(key % 10 == 0)) for key in range(2000)])


@pytest.mark.usefixtures("no_broadcasts", "small_tasks")
def test_large_batch_semi_join_is_split_across_tasks(spark):
    matched_df = KeyExtent.of(spark.range(0, 4000, 2), "id").matched(
        spark.range(2000), "left_semi"
    )
    assert largest_partition_fraction(matched_df) < 0.1
    assert_same_rows(matched_df, spark.range(0, 2000, 2))


def test_batch_extent_computes_exact_stats_and_detects_hot_key_in_one_pass(spark):
    batch_df, rows_read = with_read_counter(
        spark.range(10**6).selectExpr("if(id % 5 = 1, 7, id) AS id", "id AS sequence")
    )
    extent = compute_batch_extent(batch_df, ["id"], "sequence")
    assert (rows_read.value, extent.rows, extent.lowest, extent.highest) == (
        10**6,
        10**6,
        0,
        10**6 - 1,
    )
    assert extent.commonest == pytest.approx(200_000, rel=0.25)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("batch_fits", [True, False])
def test_filter_new_versions_scans_backlog_exactly_twice(
    request, spark, lakehouse, batch_fits
):
    table = lakehouse.table("silver.current")
    upsert(table, spark.range(300).withColumn("sequence", lit(0)), ["id"], "sequence")
    if not batch_fits:
        request.getfixturevalue("no_broadcasts")
    backlog_df, rows_read = with_read_counter(
        spark.range(400).withColumn("sequence", lit(0))
    )

    assert_same_rows(
        filter_new_versions(table, backlog_df, "id", "sequence"),
        [(key, 0) for key in range(300, 400)],
    )
    assert rows_read.value == 2 * 400


@pytest.mark.parametrize("stored_keys", [3, 30])
def test_filter_new_versions_keeps_only_newer_rows_regardless_of_table_size(
    spark, lakehouse, stored_keys
):
    table = lakehouse.table("silver.current")
    newer = [(2, 6, None), (2, 6, None), (2, 7, ""), (-1, 0, "added")]
    table.replace(
        create_dataframe(
            spark, [(key, 5, "held") for key in range(stored_keys)], VERSIONS_SCHEMA
        )
    )

    def filter_batch(rows):
        return filter_new_versions(
            table, create_dataframe(spark, rows, VERSIONS_SCHEMA), "id", "sequence"
        )

    assert_same_rows(filter_batch([(0, 5, "held"), (1, 4, "replaced"), *newer]), newer)
    assert filter_batch([]).isEmpty()
    with pytest.raises(ValueError, match="id and sequence"):
        filter_batch([*newer, (None, 9, "a")])


def test_rewritten_partitions_have_correct_stats_without_rescan(
    spark, lakehouse, monkeypatch
):
    table = lakehouse.table("silver.current")
    upsert(
        table,
        create_dataframe(
            spark, [(key, 0, "old") for key in range(60)], VERSIONS_SCHEMA
        ),
        ["id"],
        "sequence",
        20,
    )
    read_spy = Mock(wraps=table.read_folders)
    monkeypatch.setattr(table, "read_folders", read_spy)
    changes = [(key, 1, None) for key in (*range(25), 59, 70)]

    upsert(
        table, create_dataframe(spark, changes * 2, VERSIONS_SCHEMA), ["id"], "sequence"
    )

    version = table.current()
    scanned = {folder for call in read_spy.call_args_list for folder in call.args[0]}
    assert (len(version.folders), len(scanned & set(version.folders))) == (3, 1)
    for folder, (min_key, max_key, row_count) in version.notes["parts"].items():
        ids = [row.id for row in table.read_folders([folder], version.schema).collect()]
        assert len(ids) == row_count and min_key <= min(ids) and max(ids) <= max_key
    assert_same_rows(
        table.read(), [*changes, *((key, 0, "old") for key in range(25, 59))]
    )


@pytest.mark.parametrize(
    ("kind", "older", "newer"),
    [("timestamp", LATE, LATE + timedelta(microseconds=1)), ("string", "10", "9")],
)
def test_upsert_ignores_older_timestamp_and_string_sequences(
    spark, lakehouse, kind, older, newer
):
    table = lakehouse.table("silver.current")
    for row in ((1, newer, "kept"), (1, older, "late")):
        upsert(
            table,
            create_dataframe(spark, [row], f"id int, sequence {kind}, value string"),
            ["id"],
            "sequence",
        )
    assert_same_rows(table.read().select("value"), [("kept",)])


def test_upsert_compacts_small_partitions(spark, lakehouse, monkeypatch):
    monkeypatch.setattr("boardfoot.operators.merge.GATHERED_PARTS", 2)
    table = lakehouse.table("silver.current")
    rows = [(key, 0, "a") for key in range(6)]
    for row in rows:
        upsert(
            table, create_dataframe(spark, [row], VERSIONS_SCHEMA), ["id"], "sequence"
        )
    assert len(table.current().folders) <= 4
    assert_same_rows(table.read(), rows)


def test_hashed_keys_do_not_overpartition_table(spark, lakehouse):
    table = lakehouse.table("silver.current")
    for sequence in (0, 1):
        upsert(
            table,
            spark.range(5000).selectExpr(
                "xxhash64(id) AS id", f"{sequence} AS sequence"
            ),
            ["id"],
            "sequence",
        )
    assert len(table.current().folders) == 1
    assert_same_rows(table.read().groupBy("sequence").count(), [(1, 5000)])


def test_upsert_into_batch_written_table_with_string_key(spark, lakehouse):
    table = lakehouse.table("silver.prices")
    schema = "sku string, sequence int"
    table.replace(create_dataframe(spark, [("a", 1), ("b", 5)], schema))
    upsert(
        table,
        create_dataframe(spark, [("a", 2), ("b", 4), ("c", 0)], schema),
        ["sku"],
        "sequence",
    )
    assert_same_rows(table.read(), [("a", 2), ("b", 5), ("c", 0)])


def test_upsert_matches_on_full_composite_key(spark, lakehouse):
    table = lakehouse.table("silver.stock")
    schema = "product bigint, mill int, sequence int"
    for batch in ([(1, 1, 0), (1, 2, 0), (2, 1, 0)], [(1, 2, 5), (1, 3, 5)]):
        upsert(
            table,
            create_dataframe(spark, batch, schema),
            ["product", "mill"],
            "sequence",
        )
    assert_same_rows(table.read(), [(1, 1, 0), (1, 2, 5), (1, 3, 5), (2, 1, 0)])


@pytest.mark.parametrize("row", [(None, 1, "a"), (1, None, "a")])
def test_upsert_rejects_null_key_or_sequence(spark, lakehouse, row):
    table = lakehouse.table("silver.current")
    with pytest.raises(ValueError, match="id and sequence"):
        upsert(
            table,
            create_dataframe(spark, [(2, 0, "b"), row], VERSIONS_SCHEMA),
            ["id"],
            "sequence",
        )
    assert not table.exists()


def test_failed_upsert_leaves_table_unchanged(spark, lakehouse):
    table = lakehouse.table("silver.current")
    upsert(
        table,
        create_dataframe(spark, [(1, 0, "old")], VERSIONS_SCHEMA),
        ["id"],
        "sequence",
    )
    failing_df = spark.range(50).selectExpr(
        "id", "1 AS sequence", "if(id = 49, raise_error('lost'), 'new') AS value"
    )
    with pytest.raises(Exception, match="lost"):
        upsert(table, failing_df, ["id"], "sequence")
    assert_same_rows(table.read(), [(1, 0, "old")])


def test_merge_sales_overwrites_with_nulls_and_ignores_invalid_corrections(
    spark, lakehouse, landing, tmp_path
):
    write_feed_file(landing, "fact_sales", [line(1), line(2)])
    corrections_dir = write_dimensions(tmp_path / "later")
    corrected = line(1, mill_id=None, qty=3, landed_at=LATE)
    cancelled = line(2, qty=0, landed_at=LATE)
    write_feed_file(corrections_dir, "fact_sales", [corrected, cancelled, line(3)])

    merge_sales(spark, str(corrections_dir), lakehouse)
    merged_df = merge_sales(spark, str(landing), lakehouse)

    assert "gross_margin_pct" not in merged_df.columns
    expected = [(1, None, 30.0), (2, "Aldermoss", 100.0), (3, "Aldermoss", 100.0)]
    assert_same_rows(
        merged_df.select("order_line_id", "mill_name", "net_sales"), expected
    )


def test_duplicates_and_cancelled_lines_are_reported_as_overstatement(spark, landing):
    april = {"order_date_key": 20250401}
    write_feed_file(
        landing,
        "fact_sales",
        [line(1), line(1), line(2), line(3, **april), line(3, qty=0, landed_at=LATE)],
    )
    report_df = sales_version_overstatement(spark, str(landing)).drop("order_month")
    assert_same_rows(report_df, [(3, 300.0, 2, 200.0, 0.5), (1, 100.0, 0, 0.0, None)])
