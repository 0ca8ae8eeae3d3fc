"""Tests that physical plans contain the optimizations the jobs rely on to scale."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from boardfoot import open_metrics, open_star
from boardfoot.forecasting import seasonal
from boardfoot.forecasting.jobs import SERIES_KEYS, forecast_series_monthly
from boardfoot.operators.integrity import unmatched_keys
from boardfoot.operators.merge import filter_new_versions, upsert
from boardfoot.operators.sizes import BROADCAST_LIMIT_KEY
from boardfoot.plans.corrections import build_change_feed_since
from boardfoot.plans.gold import gold_fact_sales
from boardfoot.reports.dashboard import (
    dashboard_cross_filter,
    dashboard_refresh,
    family_kpis_last_90_days,
    top_bottom_customers,
)
from boardfoot.reports.logistics import lead_time_box_plot
from boardfoot.reports.margins import (
    margin_at_fixed_channel_mix,
    margin_bridge,
    net_sales_year_over_year,
)
from boardfoot.semantic.jobs import (
    metrics_by_dimension,
    metrics_by_period,
    metrics_drill_region_mill,
)
from tests.samples import LATE
from tests.support import assert_same_rows, physical_plan


def find_table_scans(plan, table):
    """Return the description of each plan node that scans the given table."""
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"^Location: .*/{table}\b", node, re.MULTILINE)
    ]


def columns_read(scan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", scan)[1]))


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "5000")


@pytest.mark.parametrize("dimensions_fit", [True, False])
def test_report_pushes_down_filters_and_prunes_columns_and_dimensions(
    request, spark, awkward_feeds, dimensions_fit
):
    if not dimensions_fit:
        request.getfixturevalue("no_broadcasts")
    plan = physical_plan(family_kpis_last_90_days(spark, awkward_feeds))

    (scan,) = find_table_scans(plan, "fact_sales")
    assert columns_read(scan) == {
        "order_date_key",
        "product_id",
        "qty",
        "net_price",
        "cogs",
    }
    assert "GreaterThanOrEqual(order_date_key,20251003)" in scan
    assert "GreaterThan(qty,0)" in scan
    assert not re.search("dim_region|dim_channel|dim_mill", plan)
    assert ("SortMergeJoin" in plan) != dimensions_fit


def test_report_on_materialized_gold_uses_one_scan_and_no_joins(
    spark, awkward_feeds, lakehouse
):
    gold_fact_sales(spark, awkward_feeds, lakehouse)
    plan = physical_plan(family_kpis_last_90_days(spark, lakehouse))

    (scan,) = find_table_scans(plan, "fact_sales_gold")
    assert "GreaterThanOrEqual(order_date,2025-10-03)" in scan
    assert "Join" not in plan


@pytest.mark.parametrize(
    "report",
    [
        metrics_by_period,
        metrics_by_dimension,
        metrics_drill_region_mill,
        dashboard_cross_filter,
        dashboard_refresh,
        margin_at_fixed_channel_mix,
        margin_bridge,
        net_sales_year_over_year,
    ],
)
def test_multi_part_reports_scan_fact_sales_once(spark, awkward_feeds, report):
    assert (
        len(find_table_scans(physical_plan(report(spark, awkward_feeds)), "fact_sales"))
        == 1
    )


def test_top_and_bottom_customers_share_one_shuffle(spark, awkward_feeds):
    report_df = top_bottom_customers(spark, awkward_feeds)
    report_df.collect()
    assert "ReusedExchange" in physical_plan(report_df)
    assert "TakeOrderedAndProject" in physical_plan(report_df)


def test_exact_quartiles_do_not_buffer_groups_in_memory(spark, awkward_feeds):
    assert not re.search(
        "percentile|collect_list",
        physical_plan(lead_time_box_plot(spark, awkward_feeds)),
    )


def test_seasonal_fit_adds_one_shuffle_to_series_plan(spark, awkward_feeds):
    model_df = seasonal.fit(forecast_series_monthly(spark, awkward_feeds), SERIES_KEYS)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan(model_df), re.MULTILINE))
        == 2
    )


def test_small_change_feed_filters_out_unchanged_history_before_shuffle(
    spark, awkward_feeds
):
    tree = physical_plan(
        build_change_feed_since(open_star(spark, awkward_feeds).raw("fact_sales"), LATE)
    ).split("\n\n")[0]
    above_join, below_join = tree.split("BroadcastHashJoin LeftSemi")
    assert "Exchange" in above_join
    assert "Exchange" not in below_join.split("Scan parquet")[0]


@pytest.mark.parametrize("batch_fits", [True, False])
def test_small_upsert_copies_unmatched_rows_without_shuffle(
    request, spark, lakehouse, monkeypatch, batch_fits
):
    table = lakehouse.table("silver.current")
    upsert(
        table, spark.range(100).selectExpr("id", "0 AS sequence"), ["id"], "sequence"
    )
    if not batch_fits:
        request.getfixturevalue("no_broadcasts")
    stage_spy = Mock(wraps=table.stage)
    monkeypatch.setattr(table, "stage", stage_spy)

    upsert(table, spark.range(3).selectExpr("id", "1 AS sequence"), ["id"], "sequence")

    tree = physical_plan(stage_spy.call_args.args[0]).split("\n\n")[0]
    assert ("BroadcastHashJoin LeftAnti" in tree) == batch_fits
    assert (tree.index("Union") < tree.index("Exchange")) == batch_fits


@pytest.mark.parametrize(
    ("sequence", "scans"), [(6, 1), (5, 2), (4, 2)], ids=["newer", "replayed", "older"]
)
def test_upsert_reads_matched_target_rows_only_if_batch_is_not_newer(
    spark, lakehouse, monkeypatch, sequence, scans
):
    table = lakehouse.table("silver.current")
    upsert(
        table, spark.range(100).selectExpr("id", "5 AS sequence"), ["id"], "sequence"
    )
    stage_spy = Mock(wraps=table.stage)
    monkeypatch.setattr(table, "stage", stage_spy)

    upsert(
        table,
        spark.range(3).selectExpr("id", f"{sequence} AS sequence"),
        ["id"],
        "sequence",
    )

    assert (
        len(find_table_scans(physical_plan(stage_spy.call_args.args[0]), "current"))
        == scans
    )
    assert_same_rows(
        table.read(), [(key, max(sequence, 5) if key < 3 else 5) for key in range(100)]
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_large_upsert_reads_only_key_columns_to_find_affected_files(
    spark, lakehouse, monkeypatch
):
    table = lakehouse.table("silver.current")
    batch_df = spark.range(100).selectExpr("id", "0 AS sequence")
    plans = []
    upsert(table, batch_df, ["id"], "sequence")
    collect = type(batch_df).collect
    monkeypatch.setattr(
        type(batch_df),
        "collect",
        lambda df: plans.append(physical_plan(df)) or collect(df),
    )

    upsert(table, batch_df, ["id"], "sequence")

    (semi_join_plan,) = (plan for plan in plans if "LeftSemi" in plan)
    assert list(map(columns_read, find_table_scans(semi_join_plan, "current"))) == [
        {"id"}
    ]


@pytest.mark.usefixtures("small_tasks")
def test_skewed_batch_joins_target_table_once(spark, lakehouse):
    table = lakehouse.table("silver.current")
    upsert(
        table, spark.range(100).selectExpr("id", "id AS sequence"), ["id"], "sequence"
    )
    batch_df = spark.range(200).selectExpr(
        "if(id > 100, 7, id) AS id", "id AS sequence"
    )

    new_versions_df = filter_new_versions(table, batch_df, "id", "sequence")

    assert len(find_table_scans(physical_plan(new_versions_df), "current")) == 1
    assert_same_rows(new_versions_df, [(7, 199), (100, 100)])


def test_small_dimension_filters_out_matched_keys_before_shuffle(spark):
    unmatched_df = unmatched_keys(
        spark.range(1000).selectExpr("id % 7 AS key"), "key", spark.range(5), count("*")
    )
    tree = physical_plan(unmatched_df).split("\n\n")[0]
    assert tree.index(" Exchange") < tree.index("BroadcastHashJoin LeftAnti")


@pytest.mark.usefixtures("no_broadcasts")
def test_large_change_feed_pushes_down_history_filter_and_shuffles_once(
    spark, awkward_feeds
):
    plan = physical_plan(
        build_change_feed_since(open_star(spark, awkward_feeds).raw("fact_sales"), LATE)
    )
    (history_scan,) = [
        scan
        for scan in find_table_scans(plan, "fact_sales")
        if "LessThan(landed_at" in scan
    ]
    assert "GreaterThanOrEqual(order_line_id," in history_scan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "Join" not in plan


def test_filters_are_pushed_down_through_salted_dimension_join(
    spark, awkward_feeds, configure
):
    def build_query():
        metrics = open_metrics(spark, awkward_feeds).where(
            "customer_id = 2 AND net_sales > 5"
        )
        return (
            metrics.selecting({"Region": "Southeast"})
            .where("family != 'Lumber'")
            .query(["family"])
        )

    broadcast_df = build_query()
    configure(BROADCAST_LIMIT_KEY, "-1")
    salted_df = build_query()

    (scan,) = find_table_scans(physical_plan(salted_df), "fact_sales")
    assert "EqualTo(customer_id,2)" in scan
    assert "SortMergeJoin" in physical_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)
