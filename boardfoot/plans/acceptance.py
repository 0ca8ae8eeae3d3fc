"""Lakehouse acceptance test that reconciles every stored table against the raw feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boardfoot.operators.integrity import compute_fingerprint
from boardfoot.operators.joins import full_outer_join_summaries
from boardfoot.plans.gold_sales import REPORTING_TABLE, SALES_TABLE
from boardfoot.plans.refresh import refresh
from boardfoot.plans.silver import SILVER_TABLES
from boardfoot.sources.feeds import FEEDS, MILL_FACTS, conform_to_schema, read_landed
from boardfoot.sources.lakehouse import Target, open_lakehouse
from boardfoot.star import GOLD_COLUMNS, DerivedStarSchema, open_star


def build_expected_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Derive the expected tables from the raw feeds, keyed by name. Bronze and silver include every landed column."""
    landed_star = DerivedStarSchema(spark, partial(read_landed, spark, source))
    silver_star = landed_star.guarded()
    gold_star = open_star(spark, source).guarded()
    return {
        **{f"bronze.{name}": landed_star.raw(name) for name in FEEDS},
        **{f"silver.{name}": silver_star.silver(name) for name in SILVER_TABLES},
        **{f"gold.{name}": gold_star.mill_fact(name) for name in MILL_FACTS},
        **dict.fromkeys(
            [SALES_TABLE, REPORTING_TABLE], gold_star.sales(*GOLD_COLUMNS["fact_sales"])
        ),
    }


def lakehouse_acceptance(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Reconcile the contents of each bronze, silver and gold table against the raw feeds without rewriting it.

    Detects drift that incremental refreshes miss, such as a raw file that was modified or deleted after
    ingestion. A full refresh resolves such drift. ``stored_rows`` is null for a missing table. With no target,
    this runs as an installation smoke test by first loading the feeds into a new lakehouse.
    """
    lakehouse = open_lakehouse(spark, target)
    if target is None:
        refresh(spark, source, lakehouse)

    def fingerprint_table(name: str, df: DataFrame, prefix: str) -> DataFrame:
        return (
            compute_fingerprint(df)
            .toDF(f"{prefix}_rows", f"{prefix}_checksum")
            .withColumn("table_name", lit(name))
        )

    fingerprints = []
    for name, expected_df in build_expected_tables(spark, source).items():
        fingerprints.append(fingerprint_table(name, expected_df, "expected"))
        if lakehouse.table(name).exists():
            fingerprints.append(
                fingerprint_table(
                    name,
                    conform_to_schema(lakehouse.read(name), expected_df.schema),
                    "stored",
                )
            )

    accepted_expr = "expected_rows <=> stored_rows AND expected_checksum <=> stored_checksum AS accepted"
    return full_outer_join_summaries(fingerprints, ["table_name"]).selectExpr(
        "table_name", "expected_rows", "stored_rows", accepted_expr
    )
