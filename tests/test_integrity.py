"""Tests for table-level integrity checks and lakehouse acceptance checks."""

from __future__ import annotations

import shutil

import pyarrow as pa

from boardfoot.operators.integrity import find_duplicate_keys, compute_fingerprint
from boardfoot.plans.acceptance import lakehouse_acceptance
from boardfoot.plans.refresh import SALES_FEEDS, refresh
from boardfoot.sources.literals import create_dataframe
from tests.support import assert_same_rows, write_feed_file, rewrite_feed_file


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        (1, None),
        (1, None),
        (2, "a"),
        (2, None),
        (2, "a"),
        (3, "a"),
        (None, "a"),
        (None, "a"),
    ]
    duplicates_df = find_duplicate_keys(
        create_dataframe(spark, rows, "key int, name string"), "key"
    )
    assert_same_rows(duplicates_df, [(1, 2, 1), (2, 3, 2)])


def test_fingerprint_is_order_independent_but_sensitive_to_nulls_and_duplicates(spark):
    def fingerprint_rows(rows, schema="a int, b int"):
        return compute_fingerprint(create_dataframe(spark, rows, schema)).first()

    assert fingerprint_rows([(1, None), (2, 3)]) == fingerprint_rows(
        [(3, 2), (None, 1)], "b int, a int"
    )
    assert fingerprint_rows([(1, None)]) != fingerprint_rows([(None, 1)])
    assert fingerprint_rows([(1, 1), (1, 1)]) != fingerprint_rows([(2, 2), (2, 2)])
    assert fingerprint_rows([]) == (0, 0)


def test_acceptance_detects_missing_tables_and_file_modified_after_ingest(
    spark, lakehouse, awkward_feeds, tmp_path
):
    landing = shutil.copytree(awkward_feeds, tmp_path / "landing")
    ingested_file = write_feed_file(landing, "dim_channel", [(7, "Storefront")])
    refresh(
        spark,
        str(landing),
        lakehouse,
        feeds=[*SALES_FEEDS, "fact_inventory", "fact_production"],
        retries=0,
    )
    shutil.copyfile(
        write_feed_file(tmp_path, "dim_channel", [(7, "Yard")]), ingested_file
    )

    report = lakehouse_acceptance(spark, str(landing), lakehouse).collect()

    failures = [row for row in report if not row.accepted]
    missing = {row.table_name for row in failures if row.stored_rows is None}
    changed = {
        row.table_name for row in failures if row.stored_rows == row.expected_rows
    }
    assert missing == {
        "bronze.dim_customer",
        "silver.dim_customer",
        "bronze.fact_logistics",
        "gold.fact_logistics",
    }
    assert changed == {
        "bronze.dim_channel",
        "silver.dim_channel",
        "gold.fact_sales",
        "gold.fact_sales_gold",
    }
    assert (len(report), len(failures)) == (22, 8)


def test_acceptance_allows_duplicate_dimension_rows_but_flags_corrupt_tables(
    spark, lakehouse, awkward_feeds, tmp_path
):
    landing = shutil.copytree(awkward_feeds, tmp_path / "landing")
    write_feed_file(landing, "dim_channel", [(1, "Contract")])
    rewrite_feed_file(
        write_feed_file(landing, "fact_inventory", [(20250101, 1, 101, 5)]),
        counted_by=pa.array(["night shift"]),
    )
    refresh(spark, str(landing), lakehouse, retries=0)
    gold = lakehouse.table("gold.fact_sales_gold")
    bronze = lakehouse.table("bronze.fact_inventory")
    gold.replace(gold.read().limit(1))
    bronze.replace(bronze.read().drop("counted_by"))

    failures_df = lakehouse_acceptance(spark, str(landing), lakehouse).where(
        "NOT accepted"
    )

    assert_same_rows(failures_df.select("table_name"), [(gold.name,), (bronze.name,)])
