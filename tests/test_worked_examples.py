"""Test reports on small datasets against manually calculated expected values.

By default, a sales line has 10 units, net sales of 100 and costs of 60, and was ordered on 2025-03-10.
All users, email addresses and questions are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date

from boardfoot.forecasting.jobs import forecast_family_region, forecast_vs_inventory
from boardfoot.plans import quality
from boardfoot.reports import audit, dashboard, logistics, mills, pricing, service
from tests.samples import HUGE_ID, utc_datetime, line
from tests.support import assert_same_rows, write_feed_file

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
ADA, BO = "ada@mills.invalid", "bo@mills.invalid"
SUNDAY = utc_datetime("2025-12-28 23:59:59")
MONDAY = utc_datetime("2025-12-29")


def check(spark, landing, report, expected, **feeds):
    for name, rows in feeds.items():
        write_feed_file(landing, name, rows)
    assert_same_rows(report(spark, str(landing)), expected)


def event(
    event_id,
    action,
    event_time=MONDAY,
    email=ADA,
    service_name="assistant",
    raw=None,
    **params,
):
    identity = {"email": email, "subject_name": None}
    return (
        event_id,
        event_time,
        service_name,
        action,
        raw or json.dumps({"space_id": "a", **params}),
        identity,
    )


def test_fact_orphan_keys(spark, landing):
    sales = [
        line(1, product_id=103),
        line(2, product_id=999, qty=0),
        line(2, product_id=999, mill_id=None),
    ]
    valid_key_columns = [
        "order_date_key",
        "ship_date_key",
        "region_id",
        "channel_id",
        "customer_id",
    ]
    mill_columns = ["date_key", "mill_id", "product_id"]
    expected = [
        ("fact_sales", "product_id", 3, 0, 3, 2),
        ("fact_sales", "mill_id", 3, 1, 0, 0),
        *(("fact_sales", column, 3, 0, 0, 0) for column in valid_key_columns),
        ("fact_inventory", "date_key", 1, 0, 1, 1),
        ("fact_inventory", "mill_id", 1, 0, 0, 0),
        ("fact_inventory", "product_id", 1, 1, 0, 0),
        *(
            (table, column, 0, 0, 0, 0)
            for table in ("fact_production", "fact_logistics")
            for column in mill_columns
        ),
    ]
    feeds = {
        "fact_sales": sales,
        "fact_inventory": [(0, 1, None, 5)],
        "fact_production": [],
        "fact_logistics": [],
    }
    check(spark, landing, quality.fact_orphan_keys, expected, **feeds)


def test_missing_dimension_rows(spark, landing):
    sales = [
        line(1, order_date_key=20251224, ship_date_key=20251224),
        line(2, ship_date_key=20251224, qty=1, product_id=103),
        line(3, mill_id=None),
        line(4, mill_id=41, qty=0),
    ]
    expected = [
        ("dim_calendar", "order_date_key", 20251224, 1, 100.0),
        ("dim_calendar", "ship_date_key", 20251224, 2, 110.0),
        ("dim_product", "product_id", 103, 1, 10.0),
    ]
    check(spark, landing, quality.missing_dimension_rows, expected, fact_sales=sales)


def test_sales_row_reconciliation(spark, landing):
    invalid = [line(1, qty=-3, order_date_key=0), line(2, net_price=None)]
    sales = [
        *invalid,
        line(3, order_date_key=20231231),
        *[line(4, order_date_key=20240101)] * 2,
    ]
    expected = [
        ("failed_expectation", 2, 7, -30.0),
        ("no_order_date", 0, 0, 0.0),
        ("before_window", 1, 10, 100.0),
        ("reported", 2, 20, 200.0),
    ]
    check(spark, landing, quality.sales_row_reconciliation, expected, fact_sales=sales)


def test_on_time_flag_check(spark, landing):
    sales = [
        line(1, ship_date_key=20250631, on_time_flag=2),
        line(2, on_time_flag=None),
        line(3, ship_date_key=20250311),
        line(4, on_time_flag=0),
        line(5),
        line(6, ship_date_key=20300101, on_time_flag=0, mill_id=None),
    ]
    expected = [(1, 5, 1, 1, 1, 1, 1), (None, 1, 0, 0, 0, 0, 1)]
    check(spark, landing, quality.on_time_flag_check, expected, fact_sales=sales)


def test_product_family_mix(spark, landing):
    zero_priced = [
        line(1, net_price=0.0, order_date_key=20250101),
        line(2, net_price=0.0, qty=30, product_id=103),
    ]
    expected_zero_sales = [("OSB", 0.0, 10, 0.0, 0.25), (None, 0.0, 30, 0.0, 0.75)]
    check(
        spark,
        landing,
        dashboard.product_family_mix,
        expected_zero_sales,
        fact_sales=zero_priced,
    )

    additional_sales = [
        line(3, product_id=106),
        line(4, qty=30),
        line(5, order_date_key=20241231),
    ]
    expected = [
        ("OSB", 300.0, 40, 0.75, 0.5),
        ("osb ", 100.0, 10, 0.25, 0.125),
        (None, 0.0, 30, 0.0, 0.375),
    ]
    check(
        spark,
        landing,
        dashboard.product_family_mix,
        expected,
        fact_sales=additional_sales,
    )


def test_price_list_discount_by_region(spark, landing):
    prices = [
        ("OSB-0101", 10.0),
        ("OSB-0101", 10.0),
        ("OSB-0101", 22.0),
        ("osb-0101", 99.0),
        ("Plywood-0102", 0.0),
    ]
    southeast = [line(1), line(2, region_id=3, product_id=103, net_price=14.0)]
    sales = [
        *southeast,
        line(3, region_id=2, product_id=102),
        line(4, region_id=9, product_id=999),
    ]
    expected = [
        ("Southeast", 2, 1, 240.0, 16.0, 0.25),
        ("Cañón Sur", 1, 1, 100.0, 0.0, 0.0),
        (None, 1, 0, 100.0, None, None),
    ]
    check(
        spark,
        landing,
        pricing.price_list_discount_by_region,
        expected,
        fact_sales=sales,
        price_list=prices,
    )


def test_realized_vs_list_discount(spark, landing):
    sales = [
        line(1, list_price=8.0),
        line(2, list_price=None),
        line(3, list_price=None, channel_id=2),
        line(4, list_price=0.0, channel_id=None),
    ]
    expected = [
        ("Contract", 80.0, 100.0, -0.25),
        ("Wholesale", None, None, None),
        (None, 0.0, 100.0, None),
    ]
    check(spark, landing, pricing.realized_vs_list_discount, expected, fact_sales=sales)


def test_on_time_slip_customers(spark, landing):
    november = [
        line(1, order_date_key=20251110, mill_id=None),
        line(2, order_date_key=20251110, on_time_flag=0),
    ]
    late_orders = [
        (7, 1, 0),
        (7, 1, None),
        (5, 10, 2),
        (4, 10, 0),
        (6, 11, 0),
        (None, 50, 0),
    ]
    slipped = [
        line(
            3,
            order_date_key=20251210,
            mill_id=None,
            customer_id=customer_id,
            qty=qty,
            on_time_flag=flag,
        )
        for customer_id, qty, flag in late_orders
    ]
    not_slipped = line(4, order_date_key=20251210, on_time_flag=0, customer_id=9)
    expected = [(7, 2, 2, 1), (6, 1, 11, 2), (4, 1, 10, 3), (5, 1, 10, 4)]
    check(
        spark,
        landing,
        service.on_time_slip_customers,
        expected,
        fact_sales=[*november, *slipped, not_slipped],
    )


def test_mill_yield_margin_change(spark, landing):
    prior, current = 20250930, 20251001
    runs = [
        (day, mill, 101, "Early", units, 100)
        for mill in (None, 1)
        for day, units in ((prior, 50), (current, 75))
    ]
    runs += [
        (current, 1, 101, "Early", 500, None),
        (prior, 2, 101, None, 0, 0),
        (current, 3, 101, None, 9, 10),
    ]
    sales = [
        line(1, order_date_key=prior),
        line(2, order_date_key=current, net_price=0.0),
    ]
    expected = [
        ("Aldermoss", 0.5, 0.75, 0.25, 0.4, 0.0, -0.4, 1),
        (None, 0.5, 0.75, 0.25, None, None, None, 2),
        ("Cedarfen", None, 0.9, None, None, None, None, 3),
    ]
    check(
        spark,
        landing,
        mills.mill_yield_margin_change,
        expected,
        fact_sales=sales,
        fact_production=runs,
    )


def test_inventory_turns(spark, landing):
    aldermoss = [
        (20250101, 1, 101, 4),
        (20250101, 1, 101, 4),
        (20251231, 1, 102, 5),
        (20250601, 1, 105, 99),
    ]
    inventory = [
        *aldermoss,
        (20260101, 1, 101, 99),
        (20250101, 2, 101, 3),
        (20250101, 3, 101, -3),
    ]
    sales = [line(1), line(2, mill_id=None), line(3, order_date_key=20241231)]
    expected = [
        ("Aldermoss", 60.0, 2, 30.0, 2.0),
        ("Cedarfen", 0.0, 1, 0.0, None),
        (None, 60.0, 0, None, None),
    ]
    check(
        spark,
        landing,
        mills.inventory_turns,
        expected,
        fact_sales=sales,
        fact_inventory=inventory,
    )


def test_mill_yield_monthly(spark, landing):
    included = [
        (20250301, 2, 101, None, 10, 10),
        (20250331, 3, 101, None, 100, 90),
        (20250401, 41, 101, None, 0, 0),
    ]
    excluded = [
        (20250301, 2, 101, None, None, 50),
        (20250501, 1, 101, None, 5, None),
        (0, 1, 101, None, 1, 1),
    ]
    expected = [("Cedarfen", MARCH, 110, 100, 1.1), (None, APRIL, 0, 0, None)]
    check(
        spark,
        landing,
        mills.mill_yield_monthly,
        expected,
        fact_production=included + excluded,
    )


def test_yield_vs_baseline(spark, landing):
    sales = [
        line(1, cogs=6.25),
        line(2, product_id=104),
        line(3, mill_id=2, cogs=10.0),
        line(4, mill_id=3, cogs=0.0),
    ]
    expected = [
        (1, "Aldermoss", 0.9, 1, 0.8, -0.1),
        (2, "Cedarfen", None, 1, 0.5, None),
        (3, "Cedarfen", 0.85, 1, None, None),
        (4, "Érablemont", 0.8, 0, None, None),
        (5, "du Saulaie", 0.88, 0, None, None),
        (6, "Zellbrook", 0.88, 0, None, None),
    ]
    check(
        spark,
        landing,
        mills.yield_vs_baseline,
        expected,
        fact_sales=[*sales, line(5, mill_id=41)],
    )


def test_inventory_daily(spark, landing):
    cedarfen = [
        (20250301, 2, 101, 10),
        (20250301, 3, 101, -2),
        (20250301, 2, 103, 7),
        (20250301, 2, None, 1),
    ]
    unmatched_date_rows = [(0, None, 101, None), (20251224, 41, 102, None)]
    expected = [("Cedarfen", MARCH, 2, 16, 40.0), (None, None, 2, None, None)]
    check(
        spark,
        landing,
        mills.inventory_daily,
        expected,
        fact_inventory=cedarfen + unmatched_date_rows,
    )


def test_production_by_shift(spark, landing):
    shift_output = [
        (2, "Early", 30),
        (3, "Early", 30),
        (2, "early ", 20),
        (2, None, None),
        (None, "Night", 0),
    ]
    expected = [
        ("Cedarfen", "Early", 2, 60, 0.75),
        ("Cedarfen", "early ", 1, 20, 0.25),
        ("Cedarfen", None, 1, 0, 0.0),
        (None, "Night", 1, 0, None),
    ]
    runs = [(0, mill, 101, shift, units, 1) for mill, shift, units in shift_output]
    check(spark, landing, mills.production_by_shift, expected, fact_production=runs)


def test_mill_monthly_scorecard(spark, landing):
    feeds = {
        "fact_sales": [line(1), line(1), line(2, order_date_key=0)],
        "fact_production": [
            (20250301, 1, 101, None, 7, None),
            (20250302, 1, 101, None, 8, 9),
        ],
        "fact_inventory": [
            (20250301, 1, 101, 4),
            (20250301, 1, 102, 6),
            (20250302, 1, 101, 2),
            (20250303, 1, 1, None),
        ],
        "fact_logistics": [
            (20250301, 1, 101, "Rail", 1.0, 5.0),
            (20250302, 1, 101, "Rail", 4.0, None),
            (20250401, None, 101, None, None, None),
        ],
    }
    expected = [
        ("Aldermoss", MARCH, 20, 200.0, 15, 6.0, 5.0, 2.5),
        (None, APRIL, *[None] * 6),
    ]
    check(spark, landing, mills.mill_monthly_scorecard, expected, **feeds)


def test_logistics_summary(spark, landing):
    rail = [
        (0, 2, 101, "Rail", -1.0, 10.0),
        (20250301, 3, 101, "Rail", 4.0, 30.0),
        (0, 2, 101, "Rail", 6.0, None),
    ]
    others = [(0, 2, 101, "RAIL", 1.0, 1.0), (0, 41, 101, None, None, None)]
    expected = [
        ("Cedarfen", "Rail", 3, 3.0, 40.0, 20.0),
        ("Cedarfen", "RAIL", 1, 1.0, 1.0, 1.0),
        (None, None, 1, None, None, None),
    ]
    check(
        spark,
        landing,
        logistics.logistics_summary,
        expected,
        fact_logistics=rail + others,
    )


def test_audit_usage_by_user(spark, landing):
    events = [
        *[event(1, "ask_question", SUNDAY)] * 2,
        event(2, "update_space", email=f" {ADA.upper()} "),
        event(3, "ask_question", service_name="dashboards"),
        event(4, "Ask_question", email=None),
        event(5, "ask_question", email=BO, service_name="Assistant"),
    ]
    expected = [(ADA, 3, 1, 1, 1, SUNDAY, MONDAY), (None, 1, 0, 0, 0, MONDAY, MONDAY)]
    check(spark, landing, audit.audit_usage_by_user, expected, audit_log=events)


def test_audit_weekly_feedback(spark, landing):
    # The last two JSON payloads are deliberately malformed: one is truncated, the other has trailing characters.
    events = [
        event(1, "ask_question", SUNDAY, rating="down"),
        *[event(2, "rate_answer", rating="down")] * 2,
        event(3, "rate_answer", rating="Down"),
        event(4, "rate_answer", raw='{"space_id": "a", "rating": "down"'),
        event(5, "ask_question", raw='{"space_id":"a"},{}]'),
    ]
    expected = [
        (date(2025, 12, 22), "a", 1, 0, 0, None),
        (date(2025, 12, 29), "a", 0, 2, 1, 0.5),
        (date(2025, 12, 29), None, 1, 1, 0, 0.0),
    ]
    check(spark, landing, audit.audit_weekly_feedback, expected, audit_log=events)


def test_audit_thumbs_down_questions(spark, landing):
    events = [
        event(9, "ask_question", SUNDAY, question="earlier"),
        event(1, "rate_answer", rating="down"),
        *[event(2, "ask_question", question="tied, before")] * 2,
        *[event(3, "rate_answer", rating="down")] * 2,
        event(4, "ask_question", question="tied, after"),
        event(5, "rate_answer", rating="up"),
        event(6, "rate_answer", rating="down", space_id="b"),
        event(7, "ask_question", email=None, question="by nobody"),
        event(8, "rate_answer", email=None, rating="down"),
    ]
    expected = [
        (1, MONDAY, "a", ADA, SUNDAY, "earlier"),
        (3, MONDAY, "a", ADA, MONDAY, "tied, before"),
        (6, MONDAY, "b", ADA, None, None),
        (8, MONDAY, "a", None, None, None),
    ]
    check(spark, landing, audit.audit_thumbs_down_questions, expected, audit_log=events)


def test_forecast_vs_inventory(spark, landing):
    southeast = [
        line(1),
        line(2, order_date_key=20250401, qty=20),
        line(3, region_id=3, qty=5),
    ]
    inventory = [
        (20250101, 1, 101, 900),
        (20260101, 1, 101, 12),
        (20260101, 1, 101, 3),
        (20260102, 1, 101, 900),
        (20230101, 2, 101, -2),
        (20250101, None, 101, 900),
        (20250101, 1, 107, 8),
        (20250101, 1, HUGE_ID, 8),
    ]
    expected = [
        (101, 20.0, 10, 0.5),
        (107, 0.0, 8, None),
        *((product, 0.0, 0, None) for product in (104, 1234, 12345)),
    ]
    sales = [*southeast, line(4, region_id=4)]
    check(
        spark,
        landing,
        forecast_vs_inventory,
        expected,
        fact_sales=sales,
        fact_inventory=inventory,
    )


def test_forecast_family_region(spark, landing):
    # January averages 34 and other months 10, so the mean of monthly means and the trailing 12-month mean are both 12.
    months = [
        (year * 10000 + month * 100 + 1, month)
        for year in (2024, 2025)
        for month in range(1, 13)
    ]
    long_history = [
        line(1, order_date_key=date_key, qty=34 if month == 1 else 10)
        for date_key, month in months
    ]
    short_history = [
        line(2, product_id=102),
        line(3, product_id=102, order_date_key=20250401, qty=4),
    ]
    excluded = [
        line(4, order_date_key=20260101),
        line(5, region_id=9),
        line(6, product_id=105),
    ]
    expected = [
        (family, "Southeast", date(2026, month, 1), units)
        for month in range(1, 13)
        for family, units in (("OSB", 34.0 if month == 1 else 10.0), ("Plywood", 7.0))
    ]
    check(
        spark,
        landing,
        forecast_family_region,
        expected,
        fact_sales=long_history + short_history + excluded,
    )
