"""Tests that an incremental refresh matches a full rebuild, regardless of earlier runs or failures."""

from __future__ import annotations

import queue
import shutil
import threading
from datetime import date
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boardfoot import Period, open_star
from boardfoot.operators.integrity import ConflictingRowsError, unmatched_keys
from boardfoot.plans.gold import gold_fact_inventory, gold_fact_sales
from boardfoot.plans.refresh import REFRESH_LOG, SALES_FEEDS, refresh, refresh_sales
from boardfoot.plans.streams import stream_gold_sales, stream_silver_sales
from boardfoot.reports.dashboard import family_kpis_last_90_days
from boardfoot.sources.lakehouse import Table
from tests.samples import DIMENSION_ROWS, LATE, line, write_dimensions
from tests.support import (
    assert_same_rows,
    write_feed_file,
    inject_publish_failure,
    rewrite_feed_file,
)

FEEDS = [*SALES_FEEDS, "fact_inventory"]


def get_table_versions(lakehouse):
    return {
        table.name: table.current().number
        for table in lakehouse.tables()
        if table.name != REFRESH_LOG
    }


def test_incremental_refresh_ingests_only_new_files_and_matches_rebuild(
    spark, lakehouse, landing
):
    source = str(landing)
    write_feed_file(
        landing, "fact_sales", [line(1), line(2, product_id=900), line(3, qty=0)]
    )
    assert refresh_sales(spark, source, lakehouse).first() == (3, 3, 2, 200.0, 1)

    write_feed_file(landing, "fact_sales", [line(1), line(4, product_id=900)], "later")
    write_feed_file(
        landing, "dim_product", [(900, "Glulam-0900", "Glulam", "B", 2.0, LATE)]
    )
    assert refresh_sales(spark, source, lakehouse).first() == (2, 5, 4, 400.0, 0)
    assert_same_rows(lakehouse.read("gold.fact_sales"), gold_fact_sales(spark, source))

    versions_before = get_table_versions(lakehouse)
    assert refresh_sales(spark, source, lakehouse).first() == (0, 5, 4, 400.0, 0)
    assert get_table_versions(lakehouse) == versions_before


def test_late_arriving_mill_is_backfilled_and_full_refresh_drops_deleted_files(
    spark, lakehouse, landing
):
    source = str(landing)
    write_feed_file(landing, "fact_sales", [line(1)])
    file_to_delete = write_feed_file(landing, "fact_sales", [line(2)])
    write_feed_file(landing, "fact_inventory", [(20250101, 41, 101, 5)])
    refresh(spark, source, lakehouse, feeds=FEEDS, retries=0)

    write_feed_file(landing, "dim_mill", [(41, "Newmill", None, None)])
    write_feed_file(landing, "fact_inventory", [(20250102, 1, 101, 6)])
    file_to_delete.unlink()
    refresh(spark, source, lakehouse, feeds=FEEDS, retries=0)
    assert_same_rows(
        lakehouse.read("gold.fact_inventory"), gold_fact_inventory(spark, source)
    )
    assert lakehouse.read("gold.fact_sales").count() == 2

    refresh(spark, source, lakehouse, full=True, feeds=FEEDS, retries=0)
    for name in ("bronze.fact_sales", "silver.fact_sales", "gold.fact_sales"):
        assert (
            lakehouse.read(name).count()
            == spark.table(lakehouse.sql_name(name)).count()
            == 1
        )


def test_batch_rebuild_between_refreshes_creates_no_duplicates(
    spark, lakehouse, landing
):
    (landing / "fact_sales.parquet").mkdir()
    assert refresh_sales(spark, str(landing), lakehouse).first() == (0, 0, 0, 0.0, 0)
    write_feed_file(landing, "fact_sales", [line(1)])
    assert refresh_sales(spark, str(landing), lakehouse).first() == (1, 1, 1, 100.0, 0)

    write_feed_file(landing, "fact_sales", [line(2)])
    gold_fact_sales(spark, str(landing), lakehouse)
    assert refresh_sales(spark, str(landing), lakehouse).first() == (1, 2, 2, 200.0, 0)


def test_streaming_raw_files_between_refreshes_creates_no_duplicates(
    spark, lakehouse, landing
):
    write_feed_file(landing, "fact_sales", [line(1)])
    for job in (refresh_sales, stream_silver_sales, stream_gold_sales, refresh_sales):
        job(spark, str(landing), lakehouse)
        assert (
            lakehouse.read("silver.fact_sales").count()
            == lakehouse.read("gold.fact_sales").count()
            == 1
        )


def test_gold_is_updated_after_dimension_only_rebuild(spark, lakehouse, landing):
    write_feed_file(landing, "fact_sales", [line(1, channel_id=4)])
    file_with_typo = write_feed_file(landing, "dim_channel", [(4, "Storfront")])
    refresh_sales(spark, str(landing), lakehouse)

    file_with_typo.unlink()
    write_feed_file(landing, "dim_channel", [(4, "Storefront")])
    refresh(spark, str(landing), lakehouse, full=True, feeds=["dim_channel"], retries=0)
    refresh_sales(spark, str(landing), lakehouse)

    assert_same_rows(
        lakehouse.read("gold.fact_sales").select("channel_name"), [("Storefront",)]
    )


def test_failed_attempts_are_logged_and_retried_without_duplicates(
    spark, lakehouse, landing, monkeypatch
):
    write_feed_file(landing, "fact_sales", [line(1), line(1), line(2, cogs=None)])
    inject_publish_failure(monkeypatch, "silver.fact_sales")
    inject_publish_failure(monkeypatch, "gold.fact_sales")

    refresh(
        spark,
        str(landing),
        lakehouse,
        full=True,
        feeds=SALES_FEEDS,
        retry_wait_seconds=0,
    )

    assert lakehouse.read("gold.fact_sales").count() == 2
    log_df = lakehouse.read(REFRESH_LOG).where("table_name LIKE 'fact_sales%'")
    assert_same_rows(
        log_df.where("error LIKE '%power cut%'").select("attempt", "layer"),
        [(1, "silver"), (2, "gold")],
    )
    assert_same_rows(
        log_df.where("attempt = 3").select(
            "layer", "outcome", "row_count", "dropped_rows"
        ),
        [
            ("bronze", "refreshed", 3, 0),
            ("silver", "refreshed", 2, 1),
            *[("gold", "refreshed", 2, 0)] * 2,
        ],
    )


@pytest.mark.parametrize("log_folders", [1, 3])
def test_refresh_fails_after_three_attempts(
    spark, lakehouse, tmp_path, monkeypatch, log_folders
):
    monkeypatch.setattr("boardfoot.plans.refresh.MAX_LOG_FOLDERS", log_folders)
    with pytest.raises(FileNotFoundError, match="dim_mill"):
        refresh(
            spark, str(tmp_path), lakehouse, feeds=["dim_mill"], retry_wait_seconds=0
        )
    outcomes_df = lakehouse.read(REFRESH_LOG).select("attempt", "outcome")
    assert_same_rows(outcomes_df, [(1, "failed"), (2, "failed"), (3, "failed")])
    assert len(lakehouse.table(REFRESH_LOG).current().folders) == log_folders


def test_refresh_accepts_feeds_missing_landed_at_or_qty_input(
    spark, lakehouse, landing
):
    sales_file = write_feed_file(landing, "fact_sales", [line(1)])
    production_file = write_feed_file(
        landing, "fact_production", [(20250101, 1, 101, "Early", 90, 100)]
    )
    for file, column in ((sales_file, "landed_at"), (production_file, "qty_input")):
        pq.write_table(pq.read_table(file).drop_columns(column), file)

    refresh(
        spark,
        str(landing),
        lakehouse,
        feeds=[*SALES_FEEDS, "fact_production"],
        retries=0,
    )

    assert "qty_input" not in lakehouse.read("bronze.fact_production").columns
    assert_same_rows(
        lakehouse.read("gold.fact_production"),
        [(20250101, "Aldermoss", 101, "Early", 90, None)],
    )
    assert lakehouse.read("gold.fact_sales").first().net_sales == 100


def test_redelivered_dimension_rows_are_deduplicated_to_latest_version(
    spark, lakehouse, landing
):
    unaffected_line = line(2, product_id=102, order_date_key=20250601)
    write_feed_file(
        landing,
        "fact_sales",
        [line(1), line(1), unaffected_line, line(3, product_id=107)],
    )
    write_feed_file(landing, "fact_inventory", [(20250101, 1, 101, 5)])
    refresh(spark, str(landing), lakehouse, feeds=FEEDS, retries=0)
    files_before = {
        name: set(lakehouse.read(f"gold.{name}").inputFiles())
        for name in ("fact_sales", "fact_inventory")
    }

    write_dimensions(landing)
    write_feed_file(
        landing,
        "dim_product",
        [(101, "OSB-0101", "OSB", "C", 7.0, LATE), (107, None, "OSB", "B", 3.0, LATE)],
    )
    write_feed_file(landing, "fact_sales", [line(4)])
    log_df = refresh(spark, str(landing), lakehouse, feeds=FEEDS, retries=0)

    gold_df = lakehouse.read("gold.fact_sales")
    expected = [
        (1, "C", 70.0),
        (1, "C", 70.0),
        (2, "B", 40.0),
        (3, None, None),
        (4, "C", 70.0),
    ]
    assert_same_rows(gold_df.select("order_line_id", "grade", "std_cost"), expected)
    assert_same_rows(gold_df, gold_fact_sales(spark, str(landing)))
    assert [
        file.split("/")[-2]
        for file in files_before["fact_sales"] & set(gold_df.inputFiles())
    ] == ["stored_month=202506"]
    assert (
        set(lakehouse.read("gold.fact_inventory").inputFiles())
        == files_before["fact_inventory"]
    )
    assert (
        lakehouse.read("bronze.dim_product").count()
        == 2 * len(DIMENSION_ROWS["dim_product"]) + 2
    )
    duplicate_counts_df = log_df.where("repeated_keys > 0").select(
        "table_name", "repeated_keys"
    )
    assert_same_rows(
        duplicate_counts_df,
        [(name, len(DIMENSION_ROWS[name])) for name in SALES_FEEDS[1:]],
    )


@pytest.mark.parametrize("old_products_kept", [True, False])
def test_single_scan_finds_folders_to_repair_and_copy(
    spark, lakehouse, landing, tmp_path, monkeypatch, old_products_kept
):
    regraded_line = line(1)
    orphaned_line = line(2, product_id=107, order_date_key=20250401)
    other_lines = [
        line(3, product_id=None),
        line(4, product_id=102, mill_id=None),
        line(5, product_id=900),
    ]
    write_feed_file(
        landing,
        "fact_sales",
        [regraded_line, regraded_line, orphaned_line, *other_lines],
    )
    refresh(spark, str(landing), lakehouse, feeds=SALES_FEEDS, retries=0)
    if not old_products_kept:
        shutil.rmtree(
            tmp_path
            / "lakehouse"
            / lakehouse.table("silver.dim_product").current().folders[0]
        )
    write_feed_file(
        landing,
        "dim_product",
        [(101, "OSB-0101", "OSB", "C", 7.0, LATE), (107, None, "OSB", "B", 3.0, LATE)],
    )
    scan_spy = Mock(wraps=Table.read_with_files)
    unmatched_keys_spy = Mock(wraps=unmatched_keys)
    monkeypatch.setattr(Table, "read_with_files", lambda *args: scan_spy(*args))
    monkeypatch.setattr("boardfoot.plans.gold_sales.unmatched_keys", unmatched_keys_spy)

    refresh(spark, str(landing), lakehouse, feeds=SALES_FEEDS, retries=0)

    assert scan_spy.call_count == 1
    assert (
        all(
            "/silver/" in file
            for file in unmatched_keys_spy.call_args.args[0].inputFiles()
        )
        == old_products_kept
    )
    assert_same_rows(
        lakehouse.read("gold.fact_sales"), gold_fact_sales(spark, str(landing))
    )


def test_conflicting_dimension_rows_fail_refresh_and_leave_gold_unchanged(
    spark, lakehouse, landing
):
    write_feed_file(landing, "fact_sales", [line(1)])
    refresh_sales(spark, str(landing), lakehouse)
    write_feed_file(landing, "fact_sales", [line(2)])
    write_feed_file(landing, "dim_channel", [(2, "Retail")])

    with pytest.raises(ConflictingRowsError, match="dim_channel .* channel_id 2"):
        refresh_sales(spark, str(landing), lakehouse)

    assert lakehouse.read("gold.fact_sales").count() == 1
    assert_same_rows(
        lakehouse.read(REFRESH_LOG).where("outcome = 'failed'").select("table_name"),
        [("dim_channel",)],
    )


def test_hung_attempt_times_out_and_cannot_publish(
    spark, lakehouse, landing, monkeypatch
):
    publish = Table.publish
    first_call_lock = threading.Lock()
    resume_event = threading.Event()
    errors = queue.Queue()

    def hang_once(table, *args):
        if not first_call_lock.acquire(blocking=False):
            return publish(table, *args)
        resume_event.wait()
        with pytest.raises(TimeoutError) as exc_info:
            publish(table, *args)
        errors.put(exc_info.value)
        raise exc_info.value

    monkeypatch.setattr(Table, "publish", hang_once)
    write_feed_file(landing, "price_list", [("OSB-0101", 12.0)])
    refresh(
        spark,
        str(landing),
        lakehouse,
        feeds=["price_list"],
        retry_wait_seconds=0,
        time_limit_seconds=10,
    )
    resume_event.set()

    assert "is over" in str(errors.get(timeout=60))
    assert_same_rows(
        lakehouse.read(REFRESH_LOG).select("attempt", "outcome"),
        [(1, "timed_out"), (2, "refreshed")],
    )
    assert lakehouse.read("bronze.price_list").count() == 1


def test_recent_reports_prune_older_partitions_even_after_repair(
    spark, lakehouse, landing
):
    date_keys = [20240110, 20250930, 20251002, 20251003, 20251201, 0]
    for product_id in (101, 900):
        write_feed_file(
            landing,
            "fact_sales",
            [line(1, order_date_key=key, product_id=product_id) for key in date_keys],
        )
        write_feed_file(
            landing,
            "fact_inventory",
            [(key, 1, 101, 5) for key in (*date_keys, 20251131)],
        )
        refresh(spark, str(landing), lakehouse, feeds=FEEDS, retries=0)
    write_feed_file(
        landing, "dim_product", [(900, "Glulam-0900", "Glulam", "B", 2.0, LATE)]
    )
    refresh(spark, str(landing), lakehouse, feeds=FEEDS, retries=0)

    report_df = family_kpis_last_90_days(spark, lakehouse)
    inventory_df = open_star(spark, lakehouse).mill_fact(
        "fact_inventory", "date_key", period=Period(date(2025, 10, 3))
    )
    assert_same_rows(
        report_df.select("product_family", "units"), [("OSB", 20), ("Glulam", 20)]
    )
    assert_same_rows(inventory_df, [(20251003,), (20251201,)] * 2)
    for df in (report_df, inventory_df):
        assert {file.split("/")[-2] for file in df.inputFiles()} == {
            "stored_month=202510",
            "stored_month=202512",
        }


def test_schema_evolution_propagates_new_columns_to_bronze_silver_and_gold(
    spark, lakehouse, landing
):
    feeds = [*SALES_FEEDS, "fact_production"]
    write_feed_file(landing, "fact_sales", [line(1)])
    rewrite_feed_file(
        write_feed_file(
            landing, "fact_production", [(20250101, 1, 101, "Early", 90, 100)]
        ),
        drop=["qty_input"],
    )
    refresh(spark, str(landing), lakehouse, feeds=feeds, retries=0)

    rewrite_feed_file(
        write_feed_file(landing, "fact_sales", [line(2)]), coupon=pa.array(["SPRING"])
    )
    write_feed_file(landing, "fact_production", [(20250102, 1, 101, "Early", 80, 95)])
    refresh(spark, str(landing), lakehouse, feeds=feeds, retries=0)

    for layer in ("bronze", "silver"):
        sales_df = spark.table(lakehouse.sql_name(f"{layer}.fact_sales"))
        assert_same_rows(
            sales_df.select("order_line_id", "coupon"), [(1, None), (2, "SPRING")]
        )
    assert_same_rows(
        lakehouse.read("gold.fact_production").select("qty_input"), [(None,), (95,)]
    )
