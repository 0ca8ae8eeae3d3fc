"""A multiplicative level-and-seasonality model that fits any number of monthly time series at once.

A series table has key columns, ``ds`` (any date in the month) and ``y``, with one row per key and month. A
model table has the keys, ``observations``, ``level`` and ``seasonal`` (twelve factors, January to December).
Each key has at most one row per month, so a series always fits in one task regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from boardfoot.operators.integrity import require_columns
from boardfoot.operators.joins import star_join

MONTHS = range(1, 13)

# Series with fewer observations get a flat forecast equal to their mean.
MIN_SEASONAL_OBSERVATIONS = 18

# Number of most recent observations averaged to estimate the level of a seasonal series.
LEVEL_OBSERVATIONS = 12

_YHAT = "coalesce(level * element_at(seasonal, month(ds)), 0) AS yhat"


def observations(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the valid training rows: those with non-null keys, month and value."""
    require_columns(series_df, ["ds", *keys, "y"], "a demand series")
    typed_df = series_df.select(
        *keys, expr("trunc(date(ds), 'month') AS ds"), expr("double(y) AS y")
    )
    return typed_df.where(
        " AND ".join(f"`{column}` IS NOT NULL" for column in typed_df.columns)
    )


def fill_gaps(series_df: DataFrame, keys: Sequence[str], until: date) -> DataFrame:
    """Return each series before the ``until`` month, zero-filling missing months after its first observation."""
    end = lit(until.replace(day=1))
    next_ds = coalesce(lead("ds").over(Window.partitionBy(*keys).orderBy("ds")), end)
    intervals_df = (
        observations(series_df, keys)
        .where(col("ds") < end)
        .withColumn("_following", next_ds)
    )
    months_df = intervals_df.withColumn(
        "_gap", expr("explode(sequence(0, int(months_between(_following, ds)) - 1))")
    )
    return months_df.select(
        *keys, expr("add_months(ds, _gap) AS ds"), expr("if(_gap = 0, y, 0) AS y")
    )


def fit(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit all series with a single shuffle.

    A calendar month's seasonal factor is its mean divided by the average of all observed monthly means. The
    factor defaults to 1 for unobserved months, and for all months if the series is too short or averages 0.
    """
    window = Window.partitionBy(*keys).orderBy(desc("ds"))
    ranked_df = observations(series_df, keys).withColumns(
        {"_age": row_number().over(window), "_month": F.month("ds")}
    )
    stats_df = ranked_df.groupBy(*keys).agg(
        expr("count(*) AS observations"),
        expr("avg(y) AS _overall"),
        expr(f"avg(if(_age <= {LEVEL_OBSERVATIONS}, y, NULL)) AS _recent"),
        *(
            expr(f"avg(if(_month = {month}, y, NULL)) AS _mean{month}")
            for month in MONTHS
        ),
    )
    sum_of_means = " + ".join(f"coalesce(_mean{month}, 0)" for month in MONTHS)
    num_months = " + ".join(f"int(_mean{month} IS NOT NULL)" for month in MONTHS)
    has_min_history = f"observations >= {MIN_SEASONAL_OBSERVATIONS}"
    factors = ", ".join(
        f"coalesce(try_divide(_mean{month}, _typical), 1)" for month in MONTHS
    )
    return stats_df.withColumn(
        "_typical",
        expr(f"if({has_min_history}, ({sum_of_means}) / ({num_months}), NULL)"),
    ).select(
        *keys,
        "observations",
        expr(f"if({has_min_history}, _recent, _overall) AS level"),
        expr(f"array({factors}) AS seasonal"),
    )


def forecast(
    model_df: DataFrame, keys: Sequence[str], as_of: date, horizon: int
) -> DataFrame:
    """Predict ``yhat`` for every series in each of the ``horizon`` months after the ``as_of`` month."""
    requests_df = model_df.withColumns(
        {"request_ds": lit(as_of), "horizon": lit(horizon)}
    )
    return _expand_forecast_steps(requests_df).select(*keys, "ds", expr(_YHAT))


def score(
    requests_df: DataFrame, model_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score requests containing the keys, a date ``ds`` and an optional ``horizon`` (default 1).

    Each request produces one row per ``step``, starting with the month after ``ds``. Unknown series are
    scored as 0; use ``known_series`` to distinguish them from a true forecast of 0.
    """
    require_columns(requests_df, [*keys, "ds"], "forecast requests")
    horizon = "coalesce(int(horizon), 1)" if "horizon" in requests_df.columns else "1"
    join_key = struct(
        *(col(key).cast(model_df.schema[key].dataType).alias(key) for key in keys)
    ).alias("_series")
    normalized_df = requests_df.select(
        join_key, expr("date(ds) AS request_ds"), expr(f"{horizon} AS horizon")
    )
    joined_df = star_join(
        normalized_df, {"_series": model_df.select(join_key, "level", "seasonal")}
    )
    is_known_series = "level IS NOT NULL AS known_series"
    return _expand_forecast_steps(joined_df).selectExpr(
        "_series.*", "request_ds", "step", "ds", _YHAT, is_known_series
    )


def predict_for_actuals(
    model_df: DataFrame, actuals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each observation with the model's ``yhat``, which is 0 for unknown series."""
    return (
        observations(actuals_df, keys)
        .join(model_df, list(keys), "left")
        .select(*keys, "ds", "y", expr(_YHAT))
    )


def _expand_forecast_steps(requests_df: DataFrame) -> DataFrame:
    steps_df = requests_df.where("horizon > 0").withColumn(
        "step", expr("explode(sequence(1, horizon))")
    )
    return steps_df.withColumn(
        "ds", expr("add_months(trunc(request_ds, 'month'), step)")
    )
