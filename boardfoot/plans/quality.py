"""Data quality jobs that find problems in the raw feeds and measure their impact on the reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, isnull, lit, when

from boardfoot.functions.dates import is_date_key
from boardfoot.operators.expectations import MODES, Expectation, ExpectationError
from boardfoot.operators.integrity import find_duplicate_keys, unmatched_keys
from boardfoot.operators.joins import union_by_name
from boardfoot.semantic.registry import open_metrics
from boardfoot.session import map_concurrently
from boardfoot.sources.feeds import DIMENSION_KEYS, FACTS
from boardfoot.sources.lakehouse import Table, Target, open_lakehouse
from boardfoot.sources.literals import create_dataframe
from boardfoot.star import AMOUNTS, VALID_SALES, Source, StarSchema, open_star

log = logging.getLogger(__name__)

# Maps each foreign key column in the fact tables to the dimension it references.
FOREIGN_KEYS = {
    "order_date_key": "dim_calendar",
    "ship_date_key": "dim_calendar",
    **{key: dimension for dimension, key in DIMENSION_KEYS.items()},
}


def sales_expectation_metrics(
    spark: SparkSession, source: Source, expectation: Expectation = VALID_SALES
) -> DataFrame:
    """Count the raw order lines that pass and fail validation, per rule and overall.

    A line may fail several rules. ``null_rows`` separates missing values from invalid ones, as their causes differ.
    """
    return expectation.metrics(open_star(spark, source).raw("fact_sales"))


def sales_quarantine(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    expectation: Expectation = VALID_SALES,
) -> DataFrame:
    """Split the raw order lines into clean and quarantine tables; return the quarantined rows with failure reasons.

    Every input row goes to exactly one of the two tables, so rejected lines can be corrected and redelivered.
    """
    lakehouse = open_lakehouse(spark, target)
    clean_table = lakehouse.table("silver.fact_sales_clean")
    quarantine_table = lakehouse.table("ops.fact_sales_quarantine")
    expectation.load(
        open_star(spark, source).raw("fact_sales"),
        clean_table,
        "quarantine",
        quarantine_table,
    )
    return quarantine_table.read()


def sales_expectation_modes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    expectation: Expectation = VALID_SALES,
    modes: Sequence[str] = MODES,
) -> DataFrame:
    """Load the order lines once per violation-handling mode, and report each outcome and the resulting row counts.

    A load rejected in ``fail`` mode is reported in its result row and doesn't stop the other loads.
    """
    lakehouse = open_lakehouse(spark, target)
    lines_df = open_star(spark, source).raw("fact_sales")

    def count_rows(table: Table) -> Column:
        return table.read().agg(count("*")).scalar() if table.exists() else expr("0L")

    def load_with_mode(mode: str) -> DataFrame:
        table = lakehouse.table(f"silver.fact_sales_{mode}")
        quarantine_table = lakehouse.table(f"ops.fact_sales_{mode}_rejects")
        try:
            validation_result, succeeded = (
                expectation.load(lines_df, table, mode, quarantine_table),
                True,
            )
        except ExpectationError as error:
            log.warning("%s", error)
            validation_result, succeeded = error.verdict, False
        result_rows = [(mode, succeeded, validation_result.violations)]
        return create_dataframe(
            spark, result_rows, "mode string, succeeded boolean, violations bigint"
        ).withColumns(
            {
                "rows_written": count_rows(table),
                "rows_quarantined": count_rows(quarantine_table),
            }
        )

    return union_by_name(map_concurrently(spark, load_with_mode, modes))


def dimension_key_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys in the dimensions and the price list, which would fan out fact rows in a join.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    star = open_star(spark, source)
    return union_by_name(
        find_duplicate_keys(star.raw(name), key).selectExpr(
            f"'{name}' AS table_name",
            f"string({key}) AS key_value",
            "row_count",
            "distinct_rows",
        )
        for name, key in {**DIMENSION_KEYS, "price_list": "sku"}.items()
    )


def _get_dimension_keys(star: StarSchema) -> dict[str, DataFrame]:
    """Map each column in ``FOREIGN_KEYS`` to the keys of the silver dimension it references."""
    keys_by_dimension = {
        dimension: star.silver(dimension).select(key)
        for dimension, key in DIMENSION_KEYS.items()
    }
    return {
        column: keys_by_dimension[dimension]
        for column, dimension in FOREIGN_KEYS.items()
    }


def fact_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw fact rows with a null or orphaned key, for each foreign key column.

    Each check reads only its own column, so the total cost is one scan of the key columns.
    """
    star = open_star(spark, source)
    dimension_keys = _get_dimension_keys(star)
    count_expr = count("*").alias("rows")
    row_count_dfs, unmatched_dfs = [], []
    for table in FACTS:
        fact_df = star.raw(table)
        fk_columns = [column for column in fact_df.columns if column in FOREIGN_KEYS]
        row_count_df = fact_df.selectExpr(
            f"'{table}' AS table_name", "count(*) AS row_count"
        )
        row_count_dfs.append(
            row_count_df.withColumn("column_name", explode(lit(fk_columns)))
        )
        for column in fk_columns:
            unmatched_df = unmatched_keys(
                fact_df, column, dimension_keys[column], count_expr
            )
            unmatched_dfs.append(
                unmatched_df.selectExpr(
                    f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
                )
            )

    grouped = union_by_name(
        [union_by_name(row_count_dfs), union_by_name(unmatched_dfs)]
    ).groupBy("table_name", "column_name")
    return grouped.agg(
        expr("max(row_count) AS row_count"),
        expr("sum(rows) FILTER (WHERE key_value IS NULL) AS null_rows"),
        expr("sum(rows) FILTER (WHERE key_value IS NOT NULL) AS orphan_rows"),
        expr("count(key_value) AS orphan_keys"),
    ).fillna(0)


def missing_dimension_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the dimension keys used by valid order lines but missing from silver, with line counts and net sales.

    Use it to prioritize master data fixes: the keys with the highest sales distort reports the most.
    A date that is missing both as an order date and as a ship date has a row for each ``column_name``.
    """
    star = open_star(spark, source)
    lines_df = star.silver("fact_sales")
    dimension_keys = _get_dimension_keys(star)
    fk_columns = [column for column in lines_df.columns if column in FOREIGN_KEYS]
    agg_exprs = count("*").alias("order_lines"), F.sum(
        expr(AMOUNTS["net_sales"])
    ).alias("net_sales")
    unmatched_df = union_by_name(
        unmatched_keys(lines_df, column, dimension_keys[column], *agg_exprs).selectExpr(
            f"'{FOREIGN_KEYS[column]}' AS dimension", f"'{column}' AS column_name", "*"
        )
        for column in fk_columns
    )
    return unmatched_df.where("key_value IS NOT NULL")


def sales_row_reconciliation(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Reconcile raw order lines and sales by outcome: invalid, undated, before the reporting window, or reported.

    This explains why the dashboard totals are lower than the source system's. Each line is assigned the first
    matching outcome, so the four rows sum to the raw table's totals.
    """
    star = open_star(spark, source)
    outcome_conditions = {
        "failed_expectation": ~VALID_SALES.holds(),
        "no_order_date": isnull("order_date"),
        "before_window": ~open_metrics(spark, star, as_of).period.contains(
            "order_date"
        ),
        "reported": lit(True),
    }
    first_outcome = coalesce(
        *(when(condition, outcome) for outcome, condition in outcome_conditions.items())
    )
    totals_df = (
        star.with_attributes(star.raw("fact_sales"), "order_date")
        .groupBy(first_outcome.alias("outcome"))
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(qty) AS units"),
            expr("sum(net_price * qty) net_sales"),
        )
    )
    all_outcomes_df = create_dataframe(
        spark, [(outcome,) for outcome in outcome_conditions], "outcome string"
    )
    return all_outcomes_df.join(totals_df, "outcome", "left").fillna(0)


def on_time_flag_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check each valid order line's on-time flag against its dates, and count the results per mill.

    The on-time measure relies on this flag, so the counts show how reliable it is for each mill.
    """
    # Each line is assigned the first matching category. Valid date keys sort in date order.
    category_conditions = {
        "undated": f"({is_date_key('order_date_key')} AND {is_date_key('ship_date_key')}) IS NOT TRUE",
        "bad_flag": "(on_time_flag IN (0, 1)) IS NOT TRUE",
        "wrongly_on_time": "on_time_flag = 1 AND ship_date_key > order_date_key",
        "wrongly_late": "on_time_flag = 0 AND ship_date_key <= order_date_key",
        "consistent": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(category_conditions.values())
    )
    lines_df = (
        open_star(spark, source)
        .silver("fact_sales")
        .selectExpr("mill_id", f"CASE {when_clauses} END AS finding")
    )
    count_exprs = (
        expr(f"count_if(finding = {index}) AS {name}")
        for index, name in enumerate(category_conditions)
    )
    return lines_df.groupBy("mill_id").agg(
        count("*").alias("order_lines"), *count_exprs
    )
