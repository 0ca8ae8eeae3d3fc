"""Tests for row-level data quality rules, their metrics, and the warn, drop, quarantine and fail modes."""

from __future__ import annotations

import pytest

from boardfoot.operators.expectations import Expectation, ExpectationError
from boardfoot.sources.literals import create_dataframe
from boardfoot.star import VALID_SALES
from tests.support import assert_same_rows

VALID_ROWS = [(1, 5, 2.0, 1.0), (2, 1, 0.0, 0.0)]
INVALID_ROWS = [
    (3, 0, 2.0, 1.0),
    (4, None, 2.0, 1.0),
    (5, 5, -1.0, None),
    (5, 5, -1.0, None),
]


@pytest.fixture
def lines(spark):
    return create_dataframe(
        spark,
        VALID_ROWS + INVALID_ROWS,
        "id int, qty bigint, net_price double, cogs double",
    )


def test_metrics_treat_nulls_as_failures_and_count_every_violated_rule(lines):
    expected = [
        ("qty_positive", 4, 2, 1, 2 / 6),
        ("net_price_not_negative", 4, 2, 0, 2 / 6),
        ("cogs_not_negative", 4, 2, 2, 2 / 6),
        ("valid_values", 2, 4, 3, 4 / 6),
    ]
    assert_same_rows(VALID_SALES.metrics(lines), expected)


@pytest.mark.parametrize(
    ("mode", "kept"), [("warn", VALID_ROWS + INVALID_ROWS), ("drop", VALID_ROWS)]
)
def test_load_records_counts_in_table_metadata(lakehouse, lines, mode, kept):
    table = lakehouse.table("silver.lines")
    result = VALID_SALES.load(lines, table, mode)
    assert_same_rows(table.read(), kept)
    assert (result.rows, result.violations) == (6, 4)
    assert table.current().notes == {
        "passed": 2,
        "failed": 4,
        "failed_by_rule": dict.fromkeys(VALID_SALES.rules, 2),
    }


def test_quarantine_stores_invalid_rows_with_failure_reasons(lakehouse, lines):
    table = lakehouse.table("silver.lines")
    quarantine = lakehouse.table("ops.lines")
    VALID_SALES.load(lines, table, "quarantine", quarantine)
    reasons = ["qty_positive"] * 2 + ["net_price_not_negative,cogs_not_negative"] * 2
    assert_same_rows(table.read(), VALID_ROWS)
    assert_same_rows(
        quarantine.read(),
        [(*row, reason) for row, reason in zip(INVALID_ROWS, reasons, strict=True)],
    )


def test_fail_mode_reports_violated_rule_and_leaves_table_unchanged(lakehouse, lines):
    table = lakehouse.table("silver.lines")
    expectation = Expectation(
        "sane", {"has_id": "id IS NOT NULL", "has_cost": "cogs IS NOT NULL"}
    )
    expectation.load(lines.where("id < 3"), table, "fail")

    with pytest.raises(ExpectationError, match=r"2 of 6 rows break has_cost \(2\)$"):
        expectation.load(lines, table, "fail")
    assert_same_rows(table.read(), VALID_ROWS)


@pytest.mark.parametrize("mode", ["ignore", "quarantine"])
def test_load_rejects_unknown_mode_or_missing_quarantine_table(lakehouse, lines, mode):
    with pytest.raises(ValueError, match="mode"):
        VALID_SALES.load(lines, lakehouse.table("silver.lines"), mode)
