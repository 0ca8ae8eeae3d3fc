"""Tests for reports, using non-default arguments and datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from boardfoot.reports.audit import audit_recent_activity
from boardfoot.reports.dashboard import (
    dashboard_cross_filter,
    dashboard_refresh,
    top_bottom_customers,
    top_mills,
)
from boardfoot.reports.margins import (
    margin_at_fixed_channel_mix,
    margin_bridge,
    net_sales_year_over_year,
)
from boardfoot.reports.service import on_time_slip, region_fill_rate
from tests.samples import line
from tests.support import assert_same_rows, write_feed_file

LAST_YEAR_DATE_KEY = 20240310


def write_sales_lines(landing, *lines):
    write_feed_file(landing, "fact_sales", lines)
    return str(landing)


@pytest.mark.parametrize(
    ("this_year", "cause", "amount"),
    [
        ({"qty": 20}, "volume", 40),
        ({"net_price": 9.0}, "price", -10),
        ({"product_id": 107, "cogs": 3.6}, "cost", 24),
        ({"cogs": 7.0}, "yield", -10),
        ({"product_id": 102, "net_price": 15.0}, "mix", 50),
        ({}, "volume", 0),
    ],
)
def test_margin_bridge_attributes_variance_to_changed_driver(
    spark, landing, this_year, cause, amount
):
    steps = margin_bridge(
        spark,
        write_sales_lines(
            landing, line(1, order_date_key=LAST_YEAR_DATE_KEY), line(2, **this_year)
        ),
    ).collect()
    assert [row.step for row in steps if row.main_cause] == [cause]
    effects = {row.step: row.amount for row in steps[1:6]}
    assert effects == pytest.approx({**dict.fromkeys(effects, 0), cause: amount})


@pytest.mark.parametrize(
    "cells", [["product_family", "region_name"], ["customer_id", "mill_name"]]
)
def test_margin_bridge_reconciles_when_groups_are_added_or_removed(
    spark, awkward_feeds, cells
):
    steps = margin_bridge(
        spark, awkward_feeds, as_of=date(2025, 6, 1), cells=cells
    ).collect()
    assert steps[5].running_total == pytest.approx(steps[6].amount, abs=0.01)


def test_fixed_channel_mix_removes_mix_effect_from_margin(spark, landing):
    high_margin = {"channel_id": 1, "cogs": 5.0}
    low_margin = {"channel_id": 2, "cogs": 9.0}
    osb_lines = [line(1, qty=9, **high_margin), line(2, qty=1, **low_margin)]
    plywood_lines = [
        line(3, product_id=102, qty=1, **high_margin),
        line(4, product_id=102, qty=9, **low_margin),
    ]
    report_df = margin_at_fixed_channel_mix(
        spark, write_sales_lines(landing, *osb_lines, *plywood_lines)
    )
    assert_same_rows(
        report_df,
        [
            ("Southeast", "OSB", 100.0, 0.46, 0.3),
            ("Southeast", "Plywood", 100.0, 0.14, 0.3),
        ],
    )


def test_missing_months_do_not_shift_year_over_year_comparison(spark, landing):
    date_keys = [20230301, 20240201, 20250201, 20250301]
    report_df = net_sales_year_over_year(
        spark,
        write_sales_lines(
            landing, *(line(key, order_date_key=key) for key in date_keys)
        ),
    )
    assert [
        row.last_year_net_sales for row in report_df.orderBy("order_month").collect()
    ] == [None, None, 100.0, None]


def test_cross_filter_ignores_its_own_selection(spark, landing):
    other_region_lines = [
        line(2, region_id=2),
        line(3, region_id=2, channel_id=2),
        line(4, region_id=9),
    ]
    source = write_sales_lines(landing, line(1), *other_region_lines)
    counts_df = dashboard_cross_filter(
        spark, source, {"Region": "Southeast", "channel_name": ["Contract"]}
    )
    assert_same_rows(
        counts_df.where(
            "filter_name IN ('region_name', 'channel_name', 'order_month')"
        ).drop("filter_name"),
        [
            ("Southeast", 1),
            ("Cañón Sur", 1),
            (None, 1),
            ("Contract", 1),
            ("Wholesale", 0),
            ("2025-03", 1),
        ],
    )


def test_selections_filter_every_sales_tile(spark, landing):
    write_feed_file(landing, "fact_logistics", [])
    selected_line = line(2, region_id=2, mill_id=2, qty=1)
    undated_line = line(3, region_id=2, order_date_key=0)
    source = write_sales_lines(landing, line(1), selected_line, undated_line)
    tiles_df = dashboard_refresh(
        spark, source, selections={"Region": "Cañón Sur", "Order Month": "2025-03"}
    )
    assert_same_rows(
        tiles_df.where("tile LIKE 'sales%' OR label = 'net_sales'").drop("tile"),
        [("net_sales", 10.0), ("2025-03", 10.0), ("OSB", 10.0), ("Cedarfen", 10.0)],
    )


def test_rankings_break_ties_by_ascending_key_with_nulls_last(spark, landing):
    source = write_sales_lines(
        landing, *(line(1, mill_id=key, customer_id=key) for key in (None, 4, 5, 6))
    )
    mills = top_mills(spark, source, size=3).orderBy("position").collect()
    names_by_code_point = ["Zellbrook", "du Saulaie", "Érablemont"]
    assert [(row.mill_name, row.share) for row in mills] == [
        (name, 1 / 3) for name in names_by_code_point
    ]
    customers = (
        top_bottom_customers(spark, source).orderBy("side", "position").collect()
    )
    assert [row.customer_id for row in customers] == [4, 5, 6, None] * 2


def test_on_time_slip_is_relative_to_as_of_date(spark, landing):
    february_lines = [
        line(1, order_date_key=20250228),
        line(2, order_date_key=20250228, mill_id=2),
    ]
    march_lines = [
        line(3),
        line(4, on_time_flag=None),
        line(5, mill_id=3),
        line(6, mill_id=4, on_time_flag=0),
    ]
    report_df = on_time_slip(
        spark,
        write_sales_lines(landing, *february_lines, *march_lines),
        as_of=date(2025, 4, 30),
    )
    assert_same_rows(report_df, [("Southeast", "Aldermoss", 1, 2, 1.0, 0.5, -0.5)])


@pytest.mark.parametrize(("window_days", "rate"), [(0, 0.2), (3, 0.4), (400, 0.6)])
def test_fill_rate_window_is_configurable(spark, landing, window_days, rate):
    lines = [
        line(1, ship_date_key=key)
        for key in (20250301, 20250313, 20260201, 20250332, None)
    ]
    assert (
        region_fill_rate(spark, write_sales_lines(landing, *lines), window_days)
        .first()
        .fill_rate
        == rate
    )


def test_recent_activity_is_sorted_newest_first(spark, awkward_feeds):
    sort_keys = [
        (row.event_time, row.event_id)
        for row in audit_recent_activity(spark, awkward_feeds).collect()
    ]
    assert len(sort_keys) == 100
    assert sort_keys == sorted(sort_keys, reverse=True)
