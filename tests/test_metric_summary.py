"""Tests that summary tables match fact table results and are used only when that is guaranteed."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from boardfoot import Lakehouse, open_metrics
from boardfoot.plans.gold import gold_fact_logistics, gold_fact_sales
from boardfoot.plans.refresh import SALES_FEEDS, refresh
from boardfoot.plans.views import metric_summary_publish
from boardfoot.reports.dashboard import dashboard_refresh
from boardfoot.semantic.definition import Field, bundled_metric_view
from boardfoot.semantic.query import Metrics
from boardfoot.semantic.registry import register_metric_view
from boardfoot.semantic.summaries import publish_summary
from tests.samples import LATE, line
from tests.support import assert_same_rows, write_feed_file


def reads_only_the_summary(df):
    return all("_summary/" in file for file in df.inputFiles())


@pytest.fixture(scope="module")
def summarized(spark, awkward_feeds, tmp_path_factory):
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("summarized")))
    metric_summary_publish(spark, awkward_feeds, lakehouse)
    return lakehouse


@pytest.mark.parametrize(
    ("condition", "from_summary"), [("net_sales > 50", False), ("grade != 'B'", True)]
)
def test_row_level_filter_falls_back_to_fact_table(
    spark, awkward_feeds, summarized, condition, from_summary
):
    actual_df, expected_df = (
        open_metrics(spark, source, date(2026, 2, 14))
        .where(condition)
        .query(["Region"])
        for source in (summarized, awkward_feeds)
    )
    assert reads_only_the_summary(actual_df) == from_summary
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("as_of", "reads_days"), [(date(2026, 1, 1), False), (date(2027, 12, 10), True)]
)
def test_dashboard_reads_daily_summary_only_for_partial_months(
    spark, awkward_feeds, summarized, as_of, reads_days
):
    gold_fact_logistics(spark, awkward_feeds, summarized)
    actual_df, expected_df = (
        dashboard_refresh(spark, source, as_of)
        for source in (summarized, awkward_feeds)
    )
    tables = {
        file.split("/")[-3] for file in actual_df.inputFiles() if "/semantic/" in file
    }
    assert tables == {
        "sales_metrics_monthly_summary",
        *["sales_metrics_summary"] * reads_days,
    }
    assert not any("fact_sales" in file for file in actual_df.inputFiles())
    assert_same_rows(actual_df, expected_df)


def test_summary_is_bypassed_after_source_or_definition_changes(
    spark, lakehouse, landing
):
    def query_units():
        result_df = open_metrics(spark, lakehouse).query([], ["units"])
        return result_df.first().units, reads_only_the_summary(result_df)

    write_feed_file(landing, "fact_sales", [line(1)])
    metric_summary_publish(spark, str(landing), lakehouse)
    write_feed_file(landing, "fact_sales", [line(2)])
    gold_fact_sales(spark, str(landing), lakehouse)
    assert query_units() == (20, False)

    for _ in range(2):
        metric_summary_publish(spark, lakehouse)
    assert query_units() == (20, True)
    assert lakehouse.table("semantic.sales_metrics_summary").current().number == 2

    halved_measures = [Field("Units Sold", "sum(qty div 2)", "units", rollup="sum")]
    register_metric_view(
        lakehouse,
        replace(bundled_metric_view("sales_metrics"), measures=halved_measures),
    )
    assert query_units() == (10, False)


def test_refresh_updates_summaries_incrementally(
    spark, lakehouse, landing, monkeypatch
):
    def write_and_refresh(sales, shipment):
        write_feed_file(landing, "fact_sales", sales)
        write_feed_file(landing, "fact_logistics", [shipment])
        refresh(
            spark,
            str(landing),
            lakehouse,
            feeds=[*SALES_FEEDS, "fact_logistics"],
            retries=0,
        )

    write_and_refresh(
        [line(1), line(2, product_id=900)], (20250101, 1, 101, "Rail", 2.0, 10.0)
    )
    for name in ("sales_metrics", "logistics_metrics"):
        publish_summary(lakehouse, bundled_metric_view(name))
    resolved_dir = lakehouse.table("gold.fact_sales").current().folders[0]
    summarize_spy = Mock(wraps=Metrics.summarize)
    monkeypatch.setattr(
        Metrics, "summarize", lambda metrics, **kwargs: summarize_spy(metrics, **kwargs)
    )

    write_feed_file(
        landing, "dim_product", [(900, "Glulam-0900", "Glulam", "B", 2.0, LATE)]
    )
    write_and_refresh([line(3)], (20250102, 1, 101, "Rail", 5.0, None))

    families = open_metrics(spark, lakehouse).query(["family"], ["units"])
    transit = open_metrics(spark, lakehouse, definition="logistics_metrics").query(
        ["Carrier"], ["Average Lead Time"]
    )
    assert_same_rows(families, [("OSB", 20), ("Glulam", 10)])
    assert_same_rows(transit, [("Rail", 3.5)])
    assert reads_only_the_summary(families)
    assert reads_only_the_summary(transit)
    aggregated_files = [
        file
        for call in summarize_spy.call_args_list
        for file in call.kwargs["part"].inputFiles()
    ]
    assert aggregated_files and not any(
        resolved_dir in file for file in aggregated_files
    )
    assert lakehouse.read("semantic.sales_metrics_summary").count() == 2


def test_non_rollup_and_time_dependent_measures_are_not_materialized(
    spark, lakehouse, landing
):
    measures = [
        Field("Buyers", "count(DISTINCT customer_id)", "buyers"),
        Field(
            "Oldest",
            "max(datediff(current_date(), order_date))",
            "oldest",
            rollup="max",
        ),
        Field("Largest", "max(qty)", "largest", rollup="max"),
    ]
    view = replace(
        bundled_metric_view("sales_metrics"), name="trial", measures=measures
    )
    write_feed_file(landing, "fact_sales", [line(1), line(2, mill_id=2, qty=30)])
    gold_fact_sales(spark, str(landing), lakehouse)
    publish_summary(lakehouse, view)

    results = [
        open_metrics(spark, lakehouse, date(2025, 3, 15), view).query([], [field.name])
        for field in measures
    ]

    assert [df.first()[0] for df in results] == [1, 5, 30]
    assert [reads_only_the_summary(df) for df in results] == [False, False, True]
