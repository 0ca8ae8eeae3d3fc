"""Tests for the tables and catalog entries written by the bronze, silver and gold batch jobs."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from boardfoot import open_star
from boardfoot.plans.bronze import bronze_batch_load
from boardfoot.plans.gold import (
    gold_fact_sales,
    gold_layout_by_month,
    repair_gold_sales,
)
from boardfoot.plans.gold_sales import GoldSales
from boardfoot.plans.silver import silver_dimensions, silver_fact_sales
from boardfoot.plans.views import gold_views_publish
from tests.samples import LATE, calendar_row, line
from tests.support import (
    assert_same_rows,
    catalog_entry,
    write_feed_file,
    physical_plan,
)


def test_batch_load_reloads_partial_table_and_skips_complete_table(
    spark, lakehouse, landing
):
    bronze_batch_load(spark, str(landing), lakehouse, runs=[["dim_channel"]])
    write_feed_file(landing, "dim_channel", [(4, "Storefront")])
    write_feed_file(
        landing, "fact_sales", [line(1), line(1), line(2, qty=None)], "nested/deeply"
    )
    lakehouse.table("bronze.fact_sales").stage(spark.range(1))

    report_df = bronze_batch_load(
        spark, str(landing), lakehouse, runs=[["dim_channel", "fact_sales"]]
    )

    assert_same_rows(
        report_df, [(1, "dim_channel", False, 3), (1, "fact_sales", True, 3)]
    )


def test_tables_have_descriptions_and_tags(spark, lakehouse, landing):
    write_feed_file(
        landing, "fact_sales", [line(1), line(2, qty=0), line(3, product_id=999)]
    )
    gold_views_publish(spark, str(landing), lakehouse)

    for name in (
        "silver.dim_product",
        "silver.fact_sales",
        "gold.fact_sales_gold",
        "gold.fact_sales",
    ):
        entry = catalog_entry(lakehouse.table(name))
        assert entry.description
        assert entry.tags == {"quality": name.partition(".")[0]}
    notes = lakehouse.table("silver.fact_sales").current().notes
    assert (notes["passed"], notes["failed"]) == (2, 1)

    gold_df = gold_fact_sales(spark, str(landing), lakehouse)
    assert set(catalog_entry(lakehouse.table("gold.fact_sales")).columns) == {
        "net_sales",
        "gross_margin_pct",
    }
    for name in ("gold.fact_sales_gold", "gold.fact_sales"):
        assert_same_rows(spark.table(lakehouse.sql_name(name)), gold_df)


def test_views_reflect_refreshes_and_publish_is_idempotent(spark, lakehouse, landing):
    write_feed_file(landing, "fact_sales", [line(1)])
    first_result = gold_views_publish(spark, str(landing), lakehouse).collect()
    versions = [table.current().number for table in lakehouse.tables()]
    assert gold_views_publish(spark, lakehouse).collect() == first_result
    assert [table.current().number for table in lakehouse.tables()] == versions

    write_feed_file(landing, "dim_channel", [(4, "Storefront")])
    write_feed_file(
        landing, "fact_sales", [line(2, qty=5), line(3, order_date_key=20240631)]
    )
    silver_dimensions(spark, str(landing), lakehouse)
    silver_fact_sales(spark, str(landing), lakehouse)

    assert spark.table(lakehouse.sql_name("gold.dim_channel")).count() == 4
    demand_df = spark.table(lakehouse.sql_name("gold.forecast_series_monthly"))
    assert_same_rows(
        demand_df, [(date(2025, 3, 1), 101, 1, 15.0), (None, 101, 1, 10.0)]
    )


@pytest.mark.parametrize("dimensions_fit", [True, False])
def test_repair_matches_rebuild_without_rewriting_resolved_lines(
    request, spark, lakehouse, landing, dimensions_fit
):
    late_dimension_lines = [
        line(2, product_id=900),
        line(2, product_id=900),
        line(3, product_id=901, region_id=77),
        line(4, channel_id=4),
        line(5, order_date_key=20251224),
    ]
    unmatched_lines = [
        line(6, product_id=902),
        line(7, product_id=999),
        line(8, product_id=None),
    ]
    write_feed_file(
        landing, "fact_sales", [line(1), *late_dimension_lines, *unmatched_lines]
    )
    initial_df = gold_fact_sales(spark, str(landing), lakehouse)
    assert initial_df.where("order_line_id = 2").select(
        "product_family", "std_cost"
    ).first() == (None, None)
    (resolved_dir,) = (
        name
        for name in lakehouse.table("gold.fact_sales").current().folders
        if "awaiting=false" in name
    )

    products = [
        (900, "X", "Glulam", "B", 2.0, LATE),
        (901, "Y", None, None, None, LATE),
        (902, None, "OSB", "A", 1.0, LATE),
    ]
    write_feed_file(landing, "dim_product", products)
    write_feed_file(landing, "dim_channel", [(4, "Storefront")])
    write_feed_file(landing, "dim_calendar", [calendar_row(date(2025, 12, 24))])
    rebuilt_df = gold_fact_sales(spark, str(landing))
    if not dimensions_fit:
        request.getfixturevalue("no_broadcasts")
    repaired_df = repair_gold_sales(spark, str(landing), lakehouse)

    assert sorted(row.order_line_id for row in repaired_df.collect()) == [2, 2, 3, 4, 5]
    assert_same_rows(lakehouse.read("gold.fact_sales"), rebuilt_df)
    assert resolved_dir in lakehouse.table("gold.fact_sales").current().folders
    assert repair_gold_sales(spark, str(landing), lakehouse).isEmpty()
    assert_same_rows(lakehouse.read("gold.fact_sales"), rebuilt_df)


def spy_on_gold(lakehouse, monkeypatch):
    gold = GoldSales(lakehouse)
    monkeypatch.setattr(gold.table, "stage", Mock(wraps=gold.table.stage))
    return gold


def test_lines_are_repartitioned_by_month_before_enrichment(
    spark, lakehouse, landing, monkeypatch
):
    write_feed_file(landing, "fact_sales", [line(1)])
    gold = spy_on_gold(lakehouse, monkeypatch)
    star = open_star(spark, str(landing))

    gold.replace(star.silver("fact_sales"), star)

    nodes = physical_plan(gold.table.stage.call_args.args[0]).split("\n\n")
    (shuffle,) = (node for node in nodes if "hashpartitioning" in node)
    assert not any(
        column in shuffle
        for column in ("mill_name", "product_family", "net_sales", "std_cost")
    )


@pytest.mark.parametrize("keys_fit", [True, False])
def test_repair_shuffles_only_lines_with_changed_or_deleted_keys(
    request, spark, lakehouse, landing, monkeypatch, keys_fit
):
    affected = [
        line(1),
        line(1),
        line(2, channel_id=4),
        line(3, product_id=102, channel_id=4),
    ]
    april_line = line(4, order_date_key=20250401)
    unaffected = [line(5, product_id=102), line(6, product_id=None)]
    write_feed_file(landing, "fact_sales", [*affected, april_line, *unaffected])
    channel_file = write_feed_file(landing, "dim_channel", [(4, "Storefront")])
    gold_fact_sales(spark, str(landing), lakehouse)
    channel_file.unlink()
    write_feed_file(landing, "dim_product", [(101, "OSB-0101", "OSB", "C", 7.0, LATE)])
    rebuilt_df = gold_fact_sales(spark, str(landing))
    gold = spy_on_gold(lakehouse, monkeypatch)
    if not keys_fit:
        request.getfixturevalue("no_broadcasts")

    changed_keys = {
        "dim_product": spark.range(101, 102),
        "dim_channel": spark.range(2, 3),
    }
    gold.repair(open_star(spark, str(landing)).guarded(), changed=changed_keys)

    assert_same_rows(gold.twin.read(), rebuilt_df)
    assert_same_rows(spark.table(gold.twin.sql_name), rebuilt_df)
    staged_dfs = [call.args[0] for call in gold.table.stage.call_args_list]
    (shuffled_df,) = (df for df in staged_dfs if " Exchange" in physical_plan(df))
    assert (len(staged_dfs), shuffled_df.count()) == ((2, 5) if keys_fit else (1, 7))


def test_monthly_layout_keeps_undated_rows_and_reads_only_date_range(spark, landing):
    date_keys = [20251002, 20251003, 20251003, 20251224, 20251131]
    write_feed_file(
        landing,
        "fact_sales",
        [line(1, order_date_key=date_key) for date_key in date_keys],
    )
    write_feed_file(
        landing, "fact_inventory", [(date_key, 1, 101, 5) for date_key in date_keys]
    )
    write_feed_file(
        landing,
        "fact_production",
        [(20300101, 1, 101, None, None, None), (20230101, 1, 101, None, 7, 7)],
    )
    write_feed_file(landing, "fact_logistics", [])
    write_feed_file(landing, "dim_mill", [(1, "Aldermoss", "Varrow", 0.9)])

    assert_same_rows(
        gold_layout_by_month(spark, str(landing)),
        [
            ("fact_sales", date(2025, 10, 1), 3, 2, 200.0, 1),
            ("fact_sales", None, 2, 0, 0.0, 1),
            ("fact_inventory", date(2025, 10, 1), 3, 2, 10.0, 1),
            ("fact_inventory", date(2025, 12, 1), 1, 1, 5.0, 1),
            ("fact_inventory", None, 1, 0, 0.0, 1),
            ("fact_production", date(2030, 1, 1), 1, 1, 0.0, 1),
            ("fact_production", date(2023, 1, 1), 1, 0, 0.0, 1),
        ],
    )
