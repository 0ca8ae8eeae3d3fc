"""Tests for discovering and reading raw feed files with varying directory layouts and schemas."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boardfoot.plans.bronze import load_if_absent
from boardfoot.sources.deliveries import monthly_deliveries
from boardfoot.sources.feeds import read_feed, read_landed
from boardfoot.streaming.ingest import ingest_feed
from tests.samples import utc_datetime, calendar_row, line
from tests.support import assert_same_rows, write_feed_file, rewrite_feed_file


def test_reads_nested_files_with_mixed_integer_widths(spark, tmp_path):
    january = [
        line(1, landed_at=utc_datetime("2025-01-31 23:00")),
        line(2, landed_at=utc_datetime("2025-01-01"), on_time_flag=None),
    ]
    rewrite_feed_file(
        write_feed_file(tmp_path, "fact_sales", january, "a/b [1]/c"),
        on_time_flag=pa.int32(),
    )
    write_feed_file(
        tmp_path,
        "fact_sales",
        [line(3, landed_at=utc_datetime("2025-02-01"), on_time_flag=2**40, qty=None)],
        "z",
    )

    assert (
        dict(read_landed(spark, str(tmp_path), "fact_sales").dtypes)["on_time_flag"]
        == "bigint"
    )
    totals = [(date(2025, 1, 1), 2, 1, 1, 20), (date(2025, 2, 1), 1, 0, 0, 0)]
    assert_same_rows(monthly_deliveries(spark, str(tmp_path)), totals)


def test_reads_feed_with_unsuffixed_directory_and_extra_columns(spark, tmp_path):
    (tmp_path / "dim_channel").mkdir()
    channels = pa.table(
        {"channel_id": [1], "channel_name": ["Online"], "owner": ["web"]}
    )
    pq.write_table(channels, tmp_path / "dim_channel" / "0.parquet")

    assert_same_rows(read_feed(spark, str(tmp_path), "dim_channel"), [(1, "Online")])
    assert_same_rows(
        read_landed(spark, str(tmp_path), "dim_channel"), [(1, "Online", "web")]
    )


def test_empty_feed_uses_declared_schema(spark, tmp_path):
    (tmp_path / "dim_channel").mkdir()
    assert read_landed(spark, str(tmp_path), "dim_channel").columns == [
        "channel_id",
        "channel_name",
    ]


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_mill"):
        read_feed(spark, str(tmp_path), "dim_mill")


@pytest.mark.parametrize("load", [load_if_absent, ingest_feed])
@pytest.mark.parametrize(("lacking", "having"), ["ab", "ba"])
def test_bronze_merges_schemas_regardless_of_file_order(
    lakehouse, tmp_path, load, lacking, having
):
    old_file = write_feed_file(
        tmp_path, "fact_production", [(1, 1, 101, "Early", 90, 100)], lacking
    )
    rewrite_feed_file(old_file, drop=["qty_input"], qty_produced=pa.int16())
    write_feed_file(
        tmp_path, "fact_production", [(2, 1, 101, "Night", 2**40, 95)], having
    )

    load(lakehouse, str(tmp_path), "fact_production")

    expected = [(1, 1, 101, "Early", 90, None), (2, 1, 101, "Night", 2**40, 95)]
    assert_same_rows(lakehouse.read("bronze.fact_production"), expected)


def test_ingested_column_is_retained_after_source_file_is_deleted(lakehouse, tmp_path):
    first_file = rewrite_feed_file(
        write_feed_file(tmp_path, "dim_channel", [(1, "Online")]),
        owner=pa.array(["web"]),
    )
    ingest_feed(lakehouse, str(tmp_path), "dim_channel")
    first_file.unlink()
    write_feed_file(tmp_path, "dim_channel", [(2, "Contract")])
    ingest_feed(lakehouse, str(tmp_path), "dim_channel")
    assert_same_rows(
        lakehouse.read("bronze.dim_channel"),
        [(1, "Online", "web"), (2, "Contract", None)],
    )


@pytest.mark.parametrize("load", [load_if_absent, ingest_feed])
def test_date_schema_hint_yields_utc_date_regardless_of_source_type(
    spark, lakehouse, tmp_path, load
):
    days = [date(2025, 3, day) for day in (1, 2, 3)]
    raw_values = [
        days[0],
        utc_datetime("2025-03-02 23:00"),
        utc_datetime("2025-03-03").replace(tzinfo=None),
    ]
    for day, raw_value in zip(days, raw_values, strict=True):
        rewrite_feed_file(
            write_feed_file(tmp_path, "dim_calendar", [calendar_row(day)]),
            date=pa.array([raw_value]),
        )

    load(lakehouse, str(tmp_path), "dim_calendar")

    for calendar_df in (
        lakehouse.read("bronze.dim_calendar"),
        read_feed(spark, str(tmp_path), "dim_calendar"),
    ):
        assert_same_rows(calendar_df.select("date"), [(day,) for day in days])


def test_incompatible_types_error_includes_column_name(spark, tmp_path):
    write_feed_file(tmp_path, "dim_channel", [(1, "Online")])
    rewrite_feed_file(
        write_feed_file(tmp_path, "dim_channel", [(2, "Contract")]),
        channel_id=pa.string(),
    )
    with pytest.raises(
        ValueError, match="channel_id comes both as bigint and as string"
    ):
        read_landed(spark, str(tmp_path), "dim_channel")
