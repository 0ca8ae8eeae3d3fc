"""Tests for the seasonal model against a reference implementation, and for training, scoring and backtesting."""

from __future__ import annotations

import random
from datetime import date
from statistics import fmean

import pytest

from boardfoot.forecasting import seasonal
from boardfoot.forecasting.jobs import (
    MODEL_TABLE,
    forecast_backtest,
    forecast_next_months,
    score_requests,
    score_requests_with_metadata,
    train,
)
from boardfoot.functions.periods import add_months
from boardfoot.sources.literals import create_dataframe
from tests.samples import HUGE_ID, make_date_key, line
from tests.support import assert_same_rows, write_feed_file

SERIES_SCHEMA = "product_id bigint, region_id bigint, ds date, y double"
KEYS = ["product_id", "region_id"]


def month(offset):
    return add_months(date(2023, 1, 1), offset)


def fit_reference_model(history):
    """Compute the level and seasonal factors for one series, given as a month-to-value dict."""
    if len(history) < 18:
        return fmean(history.values()), [1.0] * 12
    means = {
        day.month: fmean(y for other, y in history.items() if other.month == day.month)
        for day in history
    }
    grand_mean = fmean(means.values())
    factors = [
        means[number] / grand_mean if number in means and grand_mean else 1.0
        for number in range(1, 13)
    ]
    return fmean(history[day] for day in sorted(history)[-12:]), factors


@pytest.fixture
def trained(spark, lakehouse):
    """Return a lakehouse with a model trained on one series whose demand is 10 times the calendar month number."""
    rows = [
        (HUGE_ID, 1, month(offset), 10.0 * month(offset).month) for offset in range(24)
    ]
    train(create_dataframe(spark, rows, SERIES_SCHEMA), lakehouse)
    return lakehouse


def test_fit_matches_per_series_reference_model(spark):
    rng = random.Random(5)
    month_offsets = [
        [0],
        range(17),
        range(18),
        range(36),
        rng.sample(range(60), 25),
        [offset for offset in range(72) if offset % 12 < 4],
    ]
    histories = [
        {month(offset): float(rng.randint(1, 500)) for offset in offsets}
        for offsets in month_offsets
    ]
    histories.append({month(offset): 0.0 for offset in range(20)})
    rows = [
        (key, 1, day, y)
        for key, history in enumerate(histories)
        for day, y in history.items()
    ]
    invalid_rows = [
        (1, 1, None, 9.0),
        (1, 1, month(40), None),
        (None, 1, month(0), 9.0),
        (1, None, month(0), 9.0),
    ]

    model = (
        seasonal.fit(create_dataframe(spark, rows + invalid_rows, SERIES_SCHEMA), KEYS)
        .orderBy("product_id")
        .collect()
    )

    for row, history in zip(model, histories, strict=True):
        level, factors = fit_reference_model(history)
        assert (row.observations, row.level, *row.seasonal) == pytest.approx(
            (len(history), level, *factors)
        )
        assert sum(row.seasonal) == pytest.approx(12)


def test_fills_gaps_from_first_sale_to_last_complete_month(spark):
    rows = [
        (1, 1, month(0), 5.0),
        (1, 1, month(2), 7.0),
        (1, 1, month(4), 9.0),
        (2, 1, month(5), 1.0),
    ]
    filled_df = seasonal.fill_gaps(
        create_dataframe(spark, rows, SERIES_SCHEMA), KEYS, until=date(2023, 5, 20)
    )
    assert_same_rows(
        filled_df,
        [(1, 1, month(offset), y) for offset, y in enumerate([5.0, 0.0, 7.0, 0.0])],
    )


def test_scoring_starts_next_month_and_predicts_zero_for_unknown_series(spark, trained):
    first_day = date(2025, 11, 1)
    last_day = date(2025, 11, 30)
    known = [
        (HUGE_ID, 1, first_day, 2),
        (HUGE_ID, 1, last_day, None),
        (HUGE_ID, 1, last_day, 0),
    ]
    unknown = [(7, 1, last_day, 1), (None, 1, last_day, 1)]
    requests_df = create_dataframe(
        spark, known + unknown, "product_id bigint, region_id int, ds date, horizon int"
    )
    predictions_df = score_requests(requests_df, trained)
    december = date(2025, 12, 1)
    assert_same_rows(
        predictions_df,
        [
            (HUGE_ID, 1, first_day, 1, december, 120.0),
            (HUGE_ID, 1, first_day, 2, date(2026, 1, 1), 10.0),
            (HUGE_ID, 1, last_day, 1, december, 120.0),
            (7, 1, last_day, 1, december, 0.0),
            (None, 1, last_day, 1, december, 0.0),
        ],
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_scoring_handles_missing_horizon_and_empty_input(spark, trained):
    requests_df = create_dataframe(
        spark,
        [(HUGE_ID, 1, "2025-08-31")] * 3,
        "product_id bigint, region_id bigint, ds string",
    )
    predictions_df = score_requests(requests_df, trained)
    empty_df = score_requests(requests_df.limit(0), trained)
    assert_same_rows(
        predictions_df, [(HUGE_ID, 1, date(2025, 8, 31), 1, date(2025, 9, 1), 90.0)] * 3
    )
    assert empty_df.isEmpty()
    assert empty_df.dtypes == predictions_df.dtypes


def test_train_rejects_invalid_data_and_keeps_previous_model(spark, trained):
    with pytest.raises(ValueError, match="must have the columns region_id, y"):
        train(create_dataframe(spark, [], "product_id bigint, ds date"), trained)
    with pytest.raises(ValueError, match="no training data"):
        train(create_dataframe(spark, [(1, 1, None, 5.0)], SERIES_SCHEMA), trained)
    assert trained.read(MODEL_TABLE).first().product_id == HUGE_ID


def test_published_forecast_respects_as_of_and_horizon(spark, lakehouse, tmp_path):
    write_feed_file(
        tmp_path, "fact_sales", [line(1), line(2, order_date_key=20250401, qty=30)]
    )
    forecast_next_months(spark, str(tmp_path), lakehouse)
    forecast_df = forecast_next_months(
        spark, str(tmp_path), lakehouse, as_of=date(2025, 11, 30), horizon=2
    )
    assert_same_rows(
        forecast_df,
        [(101, 1, date(2025, 12, 1), 20.0), (101, 1, date(2026, 1, 1), 20.0)],
    )


def test_backtest_predicts_stable_seasonality_without_holdout_leakage(spark, tmp_path):
    def make_sale(region_id, offset, multiplier=1):
        day = month(offset)
        return line(
            offset,
            region_id=region_id,
            order_date_key=make_date_key(day),
            qty=day.month * multiplier,
        )

    stable_sales = [make_sale(1, offset) for offset in range(37)]
    doubled_sales = [
        make_sale(2, offset, multiplier=2 if offset >= 33 else 1)
        for offset in range(37)
    ]
    write_feed_file(tmp_path, "fact_sales", stable_sales + doubled_sales)

    errors_df = forecast_backtest(spark, str(tmp_path)).select(
        "region_id", "forecast_units", "wape"
    )

    expected = [
        (region, units, wape)
        for region, wape in ((1, 0.0), (2, 0.5))
        for units in (10.0, 11.0, 12.0)
    ]
    assert_same_rows(errors_df, expected)


def test_pinned_model_version_can_be_scored_after_retraining(spark, lakehouse):
    schema = "product_id bigint, region_id bigint, ds date, y double"
    day = date(2025, 1, 1)
    train(create_dataframe(spark, [(1, 1, day, 4.0)], schema), lakehouse)
    requests_df = create_dataframe(spark, [(1, 1, day, 9.0), (2, 1, day, 0.0)], schema)
    train(requests_df, lakehouse)

    def score_with_version(version):
        predictions_df = score_requests_with_metadata(requests_df, lakehouse, version)
        return predictions_df.select(
            "model_version", "product_id", "yhat", "known_series"
        )

    assert_same_rows(score_with_version(1), [(1, 1, 4.0, True), (1, 2, 0.0, False)])
    assert_same_rows(score_with_version(None), [(2, 1, 9.0, True), (2, 2, 0.0, True)])
    for missing_version in (0, 3):
        with pytest.raises(FileNotFoundError, match=f"no version {missing_version}"):
            score_with_version(missing_version)
