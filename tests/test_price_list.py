"""Tests for the ERP JDBC source. No database is started: all URLs and credentials are fake."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader

from boardfoot.reports.pricing import federated_price_discount
from boardfoot.sources.literals import create_dataframe
from boardfoot.sources.price_list import PriceListDatabase
from tests.samples import line
from tests.support import assert_same_rows, write_feed_file

URL = "jdbc:nosuchdatabase://erp.invalid/pricing"


@pytest.fixture
def credentials(monkeypatch):
    monkeypatch.setenv("BOARDFOOT_ERP_USER", "made-up-user")
    monkeypatch.setenv("BOARDFOOT_ERP_PASSWORD", "made-up-password")


@pytest.mark.usefixtures("credentials")
def test_configured_database_uses_partitioned_jdbc_read_instead_of_export(
    spark, landing, configure, monkeypatch
):
    jdbc_calls = []

    def fake_jdbc(_, url, table, **options):
        jdbc_calls.append((url, table, options))
        prices = [("OSB-0101", Decimal("12.50")), ("OSB-9999", Decimal("80.25"))]
        df = create_dataframe(
            spark, prices, "SKU string, LIST_PRICE_USD decimal(10, 2)"
        )
        return (
            df.selectExpr("min(list_price_usd)", "max(list_price_usd)")
            if "MIN(" in table
            else df
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    configure("spark.boardfoot.priceList.url", URL)
    configure("spark.boardfoot.priceList.table", "public.prices")
    write_feed_file(landing, "fact_sales", [line(1)])

    assert_same_rows(
        federated_price_discount(spark, str(landing)),
        [("Southeast", "OSB", 100.0, 12.5, 0.2)],
    )
    url, table, options = jdbc_calls[-1]
    assert (url, table) == (URL, "public.prices")
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == (
        12,
        81,
        8,
    )
    assert options["properties"]["password"] == "made-up-password"


@pytest.mark.usefixtures("credentials")
def test_credentials_do_not_leak_in_repr_or_errors(spark):
    database = PriceListDatabase(URL)
    with pytest.raises(Exception, match="No suitable") as exc_info:
        database.read(spark)
    assert "made-up" not in f"{database!r} {exc_info.value}"


@pytest.mark.parametrize(
    "url", [f"{URL}?password=made-up", "jdbc:mysql://user:made-up@erp.invalid/pricing"]
)
def test_rejects_password_in_url_without_leaking_it(url):
    with pytest.raises(ValueError, match="BOARDFOOT_ERP_PASSWORD") as exc_info:
        PriceListDatabase(url)
    assert "made-up" not in str(exc_info.value)


def test_long_ids_and_duplicate_skus_cause_no_false_matches_or_fan_out(spark, landing):
    write_feed_file(
        landing,
        "fact_sales",
        [line(1, product_id=12345), line(2, product_id=1234, region_id=2)],
    )
    write_feed_file(
        landing,
        "price_list",
        [("OSB-1234", 10.0), ("OSB-1234", 10.0), ("OSB-1234", 30.0)],
    )
    rows = federated_price_discount(spark, str(landing)).collect()
    assert rows == [
        ("Cañón Sur", "OSB", 100.0, 20.0, 0.5),
        ("Southeast", "OSB", 100.0, None, None),
    ]
