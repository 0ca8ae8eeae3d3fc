"""Tests for column expressions and reporting periods."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from boardfoot.functions.dates import (
    date_from_key,
    key_from_date,
    month_from_key,
    utc_date,
)
from boardfoot.functions.numbers import ratio_or_zero, round_to_cents
from boardfoot.functions.periods import (
    ALL_TIME,
    MONTH,
    QUARTER,
    YEAR,
    Period,
    add_months,
)
from boardfoot.functions.text import parse_json_fields, build_sku
from boardfoot.plans.calendar import build_calendar
from boardfoot.sources.literals import create_dataframe
from tests.samples import DAYS, utc_datetime, calendar_row
from tests.support import assert_same_rows


def evaluate(spark, schema, rows, expression):
    column = expr(expression) if isinstance(expression, str) else expression
    return [
        row[0]
        for row in create_dataframe(spark, rows, schema)
        .repartition(1)
        .select(column)
        .collect()
    ]


def parse_date_key(key):
    try:
        return (
            date(key // 10000, key // 100 % 100, key % 100)
            if len(str(key)) == 8
            else None
        )
    except (TypeError, ValueError):
        return None


def test_date_keys_match_gregorian_calendar(spark):
    years = (999, 1000, 1900, 2000, 2023, 2024, 9999, 10000)
    keys = [
        year * 10000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    keys += [None, 0, -1, 250704, -20240101, 2**63 - 1, -(2**63)]
    df = create_dataframe(spark, [(key,) for key in keys], "key bigint").repartition(2)
    result_df = df.selectExpr(
        "key", f"{date_from_key('key')} AS day", month_from_key("key")
    )
    expected = [
        (key, day, day and day.replace(day=1), day and key)
        for key in keys
        for day in [parse_date_key(key)]
    ]
    assert_same_rows(result_df.selectExpr("*", key_from_date("day")), expected)


def test_utc_date_ignores_session_time_zone(spark):
    for timestamp in (
        utc_datetime("2025-06-30 23:59:59.999999"),
        utc_datetime("2025-07-01"),
        utc_datetime("1969-12-31 23:59:59.5"),
    ):
        assert evaluate(
            spark, "moment timestamp", [(timestamp,)], utc_date("moment")
        ) == [timestamp.date()]


def test_build_calendar_handles_quarters_month_ends_and_leap_days(spark):
    assert_same_rows(
        build_calendar(spark, DAYS[0], len(DAYS)), [calendar_row(day) for day in DAYS]
    )
    assert build_calendar(spark, DAYS[0], 0).isEmpty()


@pytest.mark.parametrize(
    ("as_of", "length", "start", "end"),
    [
        (date(2026, 1, 1), MONTH, date(2025, 12, 1), date(2026, 1, 1)),
        (date(2026, 3, 31), MONTH, date(2026, 2, 1), date(2026, 3, 1)),
        (date(2026, 3, 31), QUARTER, date(2025, 10, 1), date(2026, 1, 1)),
        (date(2026, 8, 15), QUARTER, date(2026, 4, 1), date(2026, 7, 1)),
        (date(2026, 12, 31), YEAR, date(2025, 1, 1), date(2026, 1, 1)),
    ],
)
def test_last_full_period(as_of, length, start, end):
    assert Period.last_full(as_of, length) == Period(start, end)


@given(
    st.dates(date(1990, 1, 1), date(2100, 1, 1)),
    st.sampled_from([MONTH, QUARTER, YEAR]),
)
def test_as_of_date_falls_in_period_after_last_full_period(as_of, length):
    end = Period.last_full(as_of, length).end
    assert end <= as_of < add_months(end, length)


def test_trailing_months_from_leap_day():
    assert Period.trailing_months(date(2024, 2, 29), 24) == Period(date(2022, 2, 28))


def test_periods_are_half_open_and_only_all_time_includes_null_dates(spark):
    days = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 31),
        date(2025, 2, 1),
        None,
    ]
    df = create_dataframe(spark, [(day,) for day in days], "day date").selectExpr(
        "day", f"{key_from_date('day')} key"
    )
    january = Period(date(2025, 1, 1), date(2025, 2, 1))
    for condition in (january.contains("day"), january.contains_key("key")):
        assert_same_rows(df.where(condition).select("day"), [(days[1],), (days[2],)])
    assert df.where(ALL_TIME.contains("day")).count() == 5


@pytest.mark.parametrize(
    ("top", "bottom", "ratio"), [(1.0, 4.0, 0.25), (1.0, 0.0, 0.0), (1.0, None, None)]
)
def test_ratio_or_zero(spark, top, bottom, ratio):
    assert evaluate(
        spark, "a double, b double", [(top, bottom)], ratio_or_zero(col("a"), col("b"))
    ) == [ratio]


@pytest.mark.parametrize(
    ("amount", "cents"), [(1.005, 1.01), (0.125 - 1e-12, 0.13), (0.1249, 0.12)]
)
def test_round_to_cents_rounds_half_up_despite_floating_point_error(
    spark, amount, cents
):
    assert evaluate(spark, "amount double", [(amount,)], round_to_cents("amount")) == [
        cents
    ]


@pytest.mark.parametrize(
    ("family", "number", "sku"),
    [("OSB", 7, "OSB-0007"), ("OSB", 12345, "OSB-12345"), (None, 7, None)],
)
def test_build_sku_zero_pads_without_truncating(spark, family, number, sku):
    assert evaluate(
        spark, "family string, id bigint", [(family, number)], build_sku("family", "id")
    ) == [sku]


def test_parse_json_fields_requires_single_complete_object(spark):
    # The malformed JSON strings are synthetic test data.
    cases = [
        (' {"a": "x"} ', "x"),
        ('{"a": ""}', ""),
        ('{"a": 12}', "12"),
        ('{"a": true}', "true"),
        ('{"a": {"b":[1,2]}}', '{"b":[1,2]}'),
        ('{"a": null}', None),
        ('{"A": "x"}', None),
        ('{"b": {"a": "x"}}', None),
        ('{"a": "x"', None),
        ('{"a": "x", "b": [1', None),
        ('{"a": "x", "b": "cu', None),
        ('{"a": "x"} more', None),
        ('{"a": "x"},{"a": "y"}', None),
        ('[{"a": "x"}]', None),
        ("{'a': 'x'}", None),
        ("", None),
        (None, None),
    ]
    json_df = create_dataframe(spark, [case[:1] for case in cases], "text string")
    assert_same_rows(json_df.select("text", parse_json_fields("text", "a")["a"]), cases)
