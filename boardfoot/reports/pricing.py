"""Discount reports comparing realized prices with ERP and order line list prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from boardfoot.functions.numbers import ratio_or_zero
from boardfoot.functions.periods import ALL_TIME, Period
from boardfoot.functions.text import build_sku
from boardfoot.semantic.registry import open_metrics
from boardfoot.sources.price_list import PriceListDatabase
from boardfoot.star import Source, StarSchema, open_star

PriceList = PriceListDatabase | DataFrame | None


def get_sku_prices(star: StarSchema, price_list: PriceList = None) -> DataFrame:
    """Return one ``price`` per SKU, the mean of its distinct prices, so duplicate SKUs can't cause join fan-out.

    ``price_list`` defaults to the database in the session config, falling back to the file export if none is set.
    """
    if price_list is None:
        price_list = PriceListDatabase.configured(star.spark) or star.raw("price_list")
    if isinstance(price_list, PriceListDatabase):
        price_list = price_list.read(star.spark)
    distinct_prices = price_list.select("sku", "list_price_usd").dropna().distinct()
    return distinct_prices.groupBy("sku").agg(avg("list_price_usd").alias("price"))


def _compute_discounts(
    star: StarSchema,
    products: DataFrame,
    prices: DataFrame,
    group_keys: Sequence[str],
    period: Period,
) -> DataFrame:
    """Compute realized sales and the average discount from SKU list prices, grouped by ``group_keys``.

    Lines are pre-aggregated by region and product before joining the product and price tables, which can grow
    large. This also avoids skew, as even a best-selling product has at most one row per region.
    """
    lines = star.sales("region_name", "product_id", "qty", "net_sales", period=period)
    product_sales = lines.groupBy("region_name", "product_id").agg(
        count("*").alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("net_sales").alias("sales"),
    )
    sales_with_prices = product_sales.join(
        products.join(prices, "sku", "left").drop("sku"), "product_id", "left"
    )
    totals = sales_with_prices.groupBy(*group_keys).agg(
        expr("sum(lines) AS order_lines"),
        expr("sum(if(price IS NULL, 0, lines)) AS priced_lines"),
        expr("sum(sales) AS realized_sales"),
        expr(
            "try_divide(sum(price * lines), sum(if(price IS NULL, 0, lines))) AS avg_list_price"
        ),
        expr("sum(sales) / sum(units) AS realized_price"),
    )
    discount = ratio_or_zero(
        expr("avg_list_price - realized_price"), col("avg_list_price")
    )
    return totals.withColumn("avg_discount_pct", discount).drop("realized_price")


def federated_price_discount(
    spark: SparkSession, source: Source, price_list: PriceList = None
) -> DataFrame:
    """Compute the all-time discount from ERP list prices by region and family, joining on a derived SKU.

    The SKU is derived from family and product id, so products that have changed family don't match.
    ``price_list_discount_by_region`` joins on the stored SKU instead.
    """
    star = open_star(spark, source)
    products = (
        star.silver("dim_product")
        .where("family IS NOT NULL")
        .select(
            "product_id",
            col("family").alias("product_family"),
            build_sku("family", "product_id").alias("sku"),
        )
    )
    group_keys = ["region_name", "product_family"]
    discounts = _compute_discounts(
        star, products, get_sku_prices(star, price_list), group_keys, ALL_TIME
    )
    return discounts.drop("order_lines", "priced_lines").orderBy(*group_keys)


def price_list_discount_by_region(
    spark: SparkSession,
    source: Source,
    price_list: PriceList = None,
    as_of: date | None = None,
) -> DataFrame:
    """Compute each region's discount from ERP list prices and its priced line count over the governed period.

    The discount compares net sales per unit with the mean list price of the priced lines. It is unreliable
    for regions where few lines have a list price.
    """
    star = open_star(spark, source)
    products = star.silver("dim_product").select("product_id", "sku")
    period = open_metrics(spark, star, as_of).period
    return _compute_discounts(
        star, products, get_sku_prices(star, price_list), ["region_name"], period
    )


def realized_vs_list_discount(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute the realized discount per channel for lines in the governed period that have a list price.

    The discount compares net sales with the same units at list price, ignoring the recorded ``discount_pct``.
    Channels with no list prices are kept, with null measures.
    """
    star = open_star(spark, source)
    period = open_metrics(spark, star, as_of).period
    lines = star.to_gold(
        star.silver("fact_sales"),
        ["channel_name", "list_price", "qty", "net_sales"],
        period,
    )
    totals = lines.groupBy("channel_name").agg(
        expr("sum(list_price * qty) AS list_sales"),
        expr("sum(net_sales) FILTER (WHERE list_price IS NOT NULL) AS net_sales"),
    )
    return totals.withColumn(
        "realized_discount_pct", expr("1 - try_divide(net_sales, list_sales)")
    )
