"""Tests for monthly totals maintained incrementally from change feeds."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from boardfoot.operators.key_ranges import KeyExtent
from boardfoot.plans.monthly_totals import (
    COUNTED_VERSIONS,
    MONTHLY_TOTALS,
    metrics_from_change_feed,
)
from boardfoot.session import pin
from tests.samples import LATE, utc_datetime, calendar_row, line
from tests.support import (
    assert_same_rows,
    write_feed_file,
    inject_publish_failure,
    largest_partition_fraction,
)

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
AUGUST = utc_datetime("2025-08-01")


@pytest.mark.parametrize("crash_after", [MONTHLY_TOTALS, COUNTED_VERSIONS])
def test_totals_apply_updates_and_cancellations_exactly_once_after_crash(
    spark, lakehouse, landing, monkeypatch, crash_after
):
    moved = line(1, order_date_key=20250401, qty=1, landed_at=LATE)
    cancelled = line(2, qty=0, landed_at=LATE)
    write_feed_file(
        landing,
        "fact_sales",
        [
            line(1),
            line(2, region_id=2),
            line(3),
            moved,
            cancelled,
            line(3, landed_at=LATE),
        ],
    )
    inject_publish_failure(monkeypatch, crash_after, call=2, afterwards=True)

    with pytest.raises(Exception, match="power cut"):
        metrics_from_change_feed(spark, str(landing), lakehouse)
    totals_df = metrics_from_change_feed(spark, str(landing), lakehouse)

    assert_same_rows(
        totals_df.drop("lines_before"),
        [(MARCH, 1, 1, 10, 100.0), (APRIL, 1, 1, 1, 10.0)],
    )


def test_new_files_are_processed_regardless_of_arrival_timestamp(
    spark, lakehouse, landing
):
    def write_and_refresh(*lines):
        write_feed_file(landing, "fact_sales", lines)
        return metrics_from_change_feed(spark, str(landing), lakehouse).drop(
            "order_month", "region_id"
        )

    same_ts_line = line(2, qty=20, landed_at=LATE)
    older_ts_line = line(3, qty=4)
    assert_same_rows(write_and_refresh(line(1, landed_at=LATE)), [(1, 10, 100.0, 0)])
    assert_same_rows(
        write_and_refresh(same_ts_line, older_ts_line, line(1, qty=99)),
        [(3, 34, 340.0, 1)],
    )
    assert_same_rows(
        write_and_refresh(*(line(n, qty=0, landed_at=AUGUST) for n in (2, 3))),
        [(1, 10, 100.0, 3)],
    )
    assert_same_rows(
        write_and_refresh(same_ts_line, older_ts_line), [(1, 10, 100.0, 1)]
    )


def test_cancellation_retracts_from_original_month_after_calendar_update(
    spark, lakehouse, landing
):
    write_feed_file(landing, "fact_sales", [line(1, order_date_key=20251224)])
    assert_same_rows(
        metrics_from_change_feed(spark, str(landing), lakehouse),
        [(None, 1, 1, 10, 100.0, 1)],
    )
    write_feed_file(landing, "dim_calendar", [calendar_row(date(2025, 12, 24))])
    write_feed_file(landing, "fact_sales", [line(1, qty=0, landed_at=LATE)])
    assert metrics_from_change_feed(spark, str(landing), lakehouse).isEmpty()


def test_change_feed_and_merge_share_key_extent_and_keep_null_groups(
    spark, lakehouse, landing, monkeypatch
):
    null_group = line(1, order_date_key=None, region_id=None, landed_at=LATE)
    null_price = line(3, net_price=None)
    write_feed_file(
        landing,
        "fact_sales",
        [line(1), line(2), line(2), null_group, null_group, null_price],
    )
    key_extent_spy = Mock(wraps=KeyExtent.of)
    monkeypatch.setattr(KeyExtent, "of", key_extent_spy)

    totals_df = metrics_from_change_feed(spark, str(landing), lakehouse)

    assert_same_rows(
        totals_df, [(MARCH, 1, 1, 10, 100.0, 2), (None, None, 1, 10, 100.0, 0)]
    )
    # One call each for the snapshot, the batch, and the batch's new row versions.
    assert key_extent_spy.call_count == 3


@pytest.mark.usefixtures("small_tasks")
def test_backlog_is_compared_with_counted_versions_in_small_partitions(
    spark, lakehouse, landing, monkeypatch
):
    moved = [line(key, order_date_key=20250401, landed_at=LATE) for key in range(400)]
    write_feed_file(
        landing,
        "fact_sales",
        [*map(line, range(1000)), *moved, *[line(0, qty=0, landed_at=AUGUST)] * 500],
    )
    pin_spy = Mock(wraps=pin)
    monkeypatch.setattr("boardfoot.plans.monthly_totals.pin", pin_spy)

    totals_df = metrics_from_change_feed(spark, str(landing), lakehouse)

    assert_same_rows(
        totals_df,
        [(MARCH, 1, 600, 6000, 60_000.0, 1000), (APRIL, 1, 399, 3990, 39_900.0, 0)],
    )
    assert largest_partition_fraction(pin_spy.call_args.args[0]) < 0.1
