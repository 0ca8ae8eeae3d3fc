"""Demand forecasting jobs: training, publishing, scoring, backtesting and comparison with inventory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, trunc, try_divide

from boardfoot.forecasting import seasonal
from boardfoot.functions.dates import month_from_key
from boardfoot.functions.periods import MONTH, Period, add_months, resolve_as_of
from boardfoot.operators.joins import full_outer_join_summaries
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import read_raw
from boardfoot.sources.lakehouse import Lakehouse, Target, open_lakehouse
from boardfoot.star import Source, StarSchema, open_star

SERIES_KEYS = ("product_id", "region_id")

MODEL_TABLE = "ml.demand_model"
FORECAST_TABLE = "ml.demand_forecast"


def aggregate_monthly_demand(
    sales_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sum silver order line quantities by key and month. Invalid date keys produce a null month."""
    month = expr(f"{month_from_key('order_date_key')} AS ds")
    return sales_df.groupBy(month, *keys).agg(expr("double(sum(qty)) AS y"))


def train(
    series_df: DataFrame, lakehouse: Lakehouse, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Fit a model and publish it atomically as a new version. Earlier versions are unchanged."""
    model_df = seasonal.fit(series_df, keys)
    table = lakehouse.table(MODEL_TABLE)
    staged = table.stage(model_df)
    if table.read_folders(staged, model_df.schema).isEmpty():
        raise ValueError(
            "there is no training data: no series has a month with a value"
        )
    table.publish(
        staged,
        model_df.schema,
        TableDocs("A level and twelve monthly factors per series"),
        {"keys": list(keys)},
    )
    return table.read()


def score_requests(
    requests_df: DataFrame, lakehouse: Lakehouse, version: int | None = None
) -> DataFrame:
    """Score a batch of forecast requests with a stored model (the latest by default); see ``seasonal.score``."""
    return score_requests_with_metadata(requests_df, lakehouse, version).drop(
        "known_series", "model_version"
    )


def score_requests_with_metadata(
    requests_df: DataFrame, lakehouse: Lakehouse, version: int | None = None
) -> DataFrame:
    """Score forecast requests and include the ``model_version`` (1-based) and ``known_series`` columns."""
    table = lakehouse.table(MODEL_TABLE)
    latest_version = table.published().number
    if version is not None and not 1 <= version <= latest_version:
        raise FileNotFoundError(
            f"{MODEL_TABLE} has no version {version}; its newest is {latest_version}"
        )
    model_version = table.version(version or latest_version)
    predictions_df = seasonal.score(
        requests_df, table.read(model_version.number), model_version.notes["keys"]
    )
    return predictions_df.withColumn("model_version", lit(model_version.number))


def score_request_files(
    spark: SparkSession,
    source: str,
    target: Lakehouse | str,
    version: int | None = None,
) -> DataFrame:
    """Score forecast requests from a Parquet directory with a model stored in the lakehouse.

    Pin ``version`` to keep getting the same forecasts after the model is retrained.
    """
    return score_requests(
        read_raw(spark, source), open_lakehouse(spark, target), version
    )


def forecast_series_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly demand by product and region used to train the forecast model.

    ``ds`` is the first day of the month and ``y`` is the total units. Months without order lines are omitted.
    """
    return aggregate_monthly_demand(open_star(spark, source).silver("fact_sales"))


def forecast_train(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Fit and store the model, returning one row per product, region and month of the year.

    A series' monthly forecast is its ``level`` times that month's ``seasonal`` factor. Series with fewer than
    18 observed months get no seasonality. With no training data, the job fails and the previous model is retained.
    """
    model_df = train(
        forecast_series_monthly(spark, source), open_lakehouse(spark, target)
    )
    factors_df = model_df.selectExpr("*", "posexplode(seasonal) AS (place, factor)")
    return factors_df.selectExpr(
        *SERIES_KEYS,
        "place + 1 AS month_of_year",
        "observations",
        "level",
        "factor AS seasonal",
    )


def forecast_next_months(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    as_of: date | None = None,
    horizon: int = 3,
) -> DataFrame:
    """Publish demand forecasts by product and region for the months after the ``as_of`` month."""
    model_df = seasonal.fit(forecast_series_monthly(spark, source), SERIES_KEYS)
    as_of = resolve_as_of(as_of)
    table = open_lakehouse(spark, target).table(FORECAST_TABLE)
    table.replace(
        seasonal.forecast(model_df, SERIES_KEYS, as_of, horizon),
        TableDocs("Forecast units per product, region and month"),
        {"as_of": as_of.isoformat()},
    )
    return table.read()


def forecast_backtest(
    spark: SparkSession, source: Source, as_of: date | None = None, months: int = 3
) -> DataFrame:
    """Measure forecast error by region and month, using the last full months as a holdout set.

    ``wape`` is total absolute error divided by total actual units; ``mape`` is the mean absolute relative error.
    """
    holdout = Period.last_full(as_of, MONTH, count=months)
    sales_df = open_star(spark, source).silver("fact_sales")
    train_df, actuals_df = (
        aggregate_monthly_demand(sales_df.where(period.contains_key("order_date_key")))
        for period in (Period(end=holdout.start), holdout)
    )
    predictions_df = seasonal.predict_for_actuals(
        seasonal.fit(train_df, SERIES_KEYS), actuals_df, SERIES_KEYS
    )
    return predictions_df.groupBy("region_id", "ds").agg(
        expr("count(*) AS points"),
        expr("sum(bigint(y)) AS actual_units"),
        expr("sum(yhat) AS forecast_units"),
        expr("sum(abs(y - yhat)) / sum(y) AS wape"),
        expr("avg(abs(y - yhat) / y) AS mape"),
    )


def _aggregate_closed_month_demand(
    star: StarSchema, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Aggregate monthly demand by the given gold columns, for months before the ``as_of`` month."""
    sales_df = star.sales(
        *keys, "order_date", "qty", period=Period(end=as_of.replace(day=1))
    )
    return sales_df.groupBy(*keys, trunc("order_date", "month").alias("ds")).agg(
        F.sum("qty").alias("y")
    )


def forecast_gap_filled(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Forecast next month's demand, zero-filling missing months so slow-moving products aren't overestimated."""
    as_of = resolve_as_of(as_of)
    series_df = _aggregate_closed_month_demand(
        open_star(spark, source), SERIES_KEYS, as_of
    )
    model_df = seasonal.fit(
        seasonal.fill_gaps(series_df, SERIES_KEYS, as_of), SERIES_KEYS
    )
    seasonal_factor = col("seasonal")[add_months(as_of, 1).month - 1]
    return model_df.withColumn("seasonal", seasonal_factor).withColumn(
        "yhat", expr("level * seasonal")
    )


def forecast_family_region(
    spark: SparkSession,
    source: Source,
    keys: Sequence[str] = ("product_family", "region_name"),
    as_of: date | None = None,
    horizon: int = 12,
) -> DataFrame:
    """Forecast demand at the planning grain defined by the given gold columns, starting with the ``as_of`` month."""
    as_of = resolve_as_of(as_of)
    model_df = seasonal.fit(
        _aggregate_closed_month_demand(open_star(spark, source), keys, as_of), keys
    )
    return seasonal.forecast(model_df, keys, add_months(as_of, -1), horizon)


def get_stock_on_hand(
    star: StarSchema, products_df: DataFrame, as_of: date
) -> DataFrame:
    """Return ``units_on_hand`` for the given products, summing each mill's latest snapshot up to ``as_of``.

    Ties on the snapshot date are broken by the highest quantity.
    """
    inventory_df = star.raw("fact_inventory").where(
        Period(end=as_of + timedelta(days=1)).contains_key("date_key")
    )
    valid_df = star.with_attributes(inventory_df, "date").dropna(
        subset=["date", "mill_id", "qty_on_hand"]
    )
    latest_df = valid_df.groupBy("product_id", "mill_id").agg(
        F.max(struct("date", "qty_on_hand")).alias("latest")
    )
    matched_df = latest_df.join(products_df, "product_id", "left_semi")
    return matched_df.groupBy("product_id").agg(
        F.sum("latest.qty_on_hand").alias("units_on_hand")
    )


def forecast_vs_inventory(
    spark: SparkSession,
    source: Source,
    family: str = "OSB",
    region: str = "Southeast",
    as_of: date | None = None,
) -> DataFrame:
    """Compare next month's regional forecast for a family's products with inventory across all mills.

    ``cover_months`` below 1 indicates a shortfall. The family semi join is applied after aggregation, which is
    safe for any number of products. When there are few products, Spark pushes it down ahead of the shuffle.
    """
    star = open_star(spark, source)
    as_of = resolve_as_of(as_of)
    products_df = (
        star.silver("dim_product").where(col("family") == family).select("product_id")
    )
    sales_df = star.with_attributes(star.silver("fact_sales"), "region_name").where(
        col("region_name") == region
    )
    model_df = seasonal.fit(
        aggregate_monthly_demand(sales_df).join(products_df, "product_id", "left_semi"),
        SERIES_KEYS,
    )
    forecast_df = seasonal.forecast(model_df, SERIES_KEYS, as_of, horizon=1)
    demand_df = forecast_df.groupBy("product_id").agg(
        F.sum("yhat").alias("forecast_units")
    )
    joined_df = full_outer_join_summaries(
        [products_df, demand_df, get_stock_on_hand(star, products_df, as_of)],
        ["product_id"],
    ).fillna(0)
    return joined_df.withColumn(
        "cover_months", try_divide("units_on_hand", "forecast_units")
    )
