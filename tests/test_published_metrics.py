"""Tests for multi-fact measures, the catalog view, aliases in filter conditions, and the default as-of date."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest

from boardfoot import open_metrics
from boardfoot.functions.periods import AS_OF_ENV_VAR
from boardfoot.plans.gold import gold_fact_sales
from boardfoot.plans.refresh import SALES_FEEDS, refresh
from boardfoot.plans.views import metric_catalog_publish, query_catalog_quarterly_totals
from boardfoot.semantic.definition import MetricError, bundled_metric_view
from boardfoot.semantic.jobs import metric_view_adhoc_query, operations_metrics_publish
from boardfoot.semantic.registry import load_registered_metric_view
from tests.samples import calendar_row, make_date_key, line
from tests.support import assert_same_rows, catalog_entry, write_feed_file


@pytest.fixture
def operations(landing):
    """Write the fact feeds, with daily inventory snapshots worth $20 and $40 for Aldermoss and $20 for Cedarfen."""
    sales = [
        line(1, ship_date_key=20250313),
        line(2, ship_date_key=20250314, qty=30, mill_id=2, region_id=2),
    ]
    write_feed_file(landing, "fact_sales", [*sales, line(3, order_date_key=20231231)])
    inventory = [
        (20250301, 1, 101, 4),
        (20250302, 1, 101, 8),
        (20250303, 2, 102, 5),
        (20250401, 4, 105, 9),
    ]
    write_feed_file(landing, "fact_inventory", inventory)
    write_feed_file(
        landing,
        "fact_production",
        [(20250301, 1, 101, None, 9, 10), (20250501, None, 999, None, 0, 0)],
    )
    return str(landing)


def test_fill_rate_turns_and_yield_by_every_dimension(spark, operations):
    assert_same_rows(
        operations_metrics_publish(spark, operations),
        [
            ("month", "2025-03", 0.25, 240.0, 50.0, 4.8, 0.9),
            ("month", "2025-05", None, 0.0, None, None, None),
            ("mill_name", "Aldermoss", 1.0, 60.0, 30.0, 2.0, 0.9),
            ("mill_name", "Cedarfen", 0.0, 180.0, 20.0, 9.0, None),
            ("mill_name", None, None, 0.0, None, None, None),
            ("product_family", "OSB", 0.25, 240.0, 30.0, 8.0, 0.9),
            ("product_family", "Plywood", None, 0.0, 20.0, 0.0, None),
            ("product_family", None, None, 0.0, None, None, None),
            ("region_name", "Southeast", 1.0, 60.0, None, None, None),
            ("region_name", "Cañón Sur", 0.0, 180.0, None, None, None),
        ],
    )


def test_published_definition_applies_its_fill_window_to_other_queries(
    spark, lakehouse, operations
):
    operations_metrics_publish(spark, operations, lakehouse, window_days=4)
    metrics = open_metrics(
        spark,
        operations,
        definition=load_registered_metric_view(lakehouse, "operations_metrics"),
    )

    fill_rate_df = metrics.query(["Grade"], ["Region Fill Rate"])
    assert_same_rows(fill_rate_df, [("A", 1.0)])
    assert not any("fact_inventory" in file for file in fill_rate_df.inputFiles())
    assert_same_rows(
        metrics.where("mill != 'Cedarfen'").query([], ["Inventory Turns"]), [(2.0,)]
    )
    with pytest.raises(MetricError, match="per value"):
        metrics.sql("SELECT measure(turns) FROM operations_metrics")


@pytest.mark.parametrize("values", [{"window": 3}, {"fill_window_days": "3) OR (true"}])
def test_rejects_unknown_parameters_and_non_numeric_values(values):
    with pytest.raises(MetricError, match="parameter"):
        bundled_metric_view("fill_metrics").with_parameters(**values)


@pytest.mark.parametrize(
    "condition",
    [
        {"where": "family = 'OSB'"},
        {
            "where": "order_month = DATE '2025-03-01' AND month(order_date) = 3 AND Month IS NOT NULL"
        },
        {"having": "asp > 5"},
        {
            "having": "`Total Net Sales` > 50 AND measure(units) > 0 AND region = 'Southeast'"
        },
    ],
)
def test_filter_conditions_accept_names_and_aliases(spark, landing, condition):
    excluded_line = line(
        2, product_id=102, order_date_key=20250401, net_price=1.0, region_id=2
    )
    write_feed_file(landing, "fact_sales", [line(1), excluded_line])
    result_df = metric_view_adhoc_query(
        spark, str(landing), ["Region"], ["units"], **condition
    )
    assert_same_rows(result_df, [("Southeast", 10)])


def test_catalog_view_has_metadata_and_reflects_refreshes(spark, lakehouse, landing):
    def write_and_refresh(*lines):
        write_feed_file(landing, "fact_sales", lines)
        refresh(
            spark,
            str(landing),
            lakehouse,
            feeds=[*SALES_FEEDS, "dim_customer"],
            retries=0,
        )

    write_and_refresh(line(1), line(2, order_date_key=20231231))
    for definition in ("sales_metrics", "customer_metrics"):
        metric_catalog_publish(
            spark, lakehouse, as_of=date(2026, 1, 1), definition=definition
        )
    write_and_refresh(
        line(3, on_time_flag=0), line(4, mill_id=None, customer_id=3, qty=20)
    )

    assert_same_rows(
        query_catalog_quarterly_totals(lakehouse),
        [(date(2025, 1, 1), 2, 400.0, 40, 240.0, 2, 3, 10.0, 0.4, 2 / 3)],
    )
    segments_df = spark.sql(
        f"SELECT segment, sum(units) FROM {lakehouse.sql_name('gold.customer_metrics')} GROUP BY 1"
    )
    assert_same_rows(segments_df, [("Exporter", 20), (" builder", 20)])
    entry = catalog_entry(lakehouse.table("gold.sales_metrics"))
    assert (
        entry.description
        and entry.tags["governed"] == "true"
        and entry.columns["units"] == "Boards ordered"
    )


def test_as_of_date_defaults_to_current_date(spark, lakehouse, tmp_path, monkeypatch):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    days = [
        datetime.now(UTC).date() - timedelta(days=days_ago) for days_ago in (725, 735)
    ]
    for name in SALES_FEEDS:
        write_feed_file(tmp_path, name, [])
    write_feed_file(tmp_path, "dim_calendar", map(calendar_row, days))
    write_feed_file(
        tmp_path,
        "fact_sales",
        [line(1, order_date_key=make_date_key(day)) for day in days],
    )
    gold_fact_sales(spark, str(tmp_path), lakehouse)

    assert_same_rows(open_metrics(spark, lakehouse).query(["Date"], []), [(days[0],)])
    assert_same_rows(
        metric_catalog_publish(spark, lakehouse).select("order_date"), [(days[0],)]
    )
    assert (
        "current_date()"
        in spark.sql(
            f"SHOW CREATE TABLE {lakehouse.sql_name('gold.sales_metrics')}"
        ).first()[0]
    )
