"""Silver layer: curated dimensions and validated order lines, rebuilt in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardfoot.operators.joins import union_by_name
from boardfoot.session import map_concurrently
from boardfoot.sources.catalog import TableDocs
from boardfoot.sources.feeds import DIMENSION_KEYS, DIMENSIONS
from boardfoot.sources.lakehouse import Lakehouse, Target, open_lakehouse
from boardfoot.star import LOOKUP_DIMENSIONS, VALID_SALES, Source, StarSchema, open_star

SILVER_TABLES = ("fact_sales", *DIMENSIONS)

_DESCRIPTIONS = {
    "dim_product": "Products that have a sku",
    "dim_region": "Sales regions",
    "dim_channel": "Sales channels",
    "dim_mill": "Mills and their baseline yields",
    "dim_customer": "Every version of every customer; names are sensitive",
    "dim_calendar": "One row per day",
    "fact_sales": "Order lines with a positive quantity and no negative price or cost",
}

# Select expressions that map each dimension to the common schema returned by silver_dimensions.
_LISTING_COLUMNS = {
    "dim_product": (
        "sku AS name",
        "family AS category",
        "grade",
        "base_cost AS amount",
    ),
    "dim_region": ("region_name AS name", "price_multiplier AS amount"),
    "dim_channel": ("channel_name AS name",),
    "dim_mill": (
        "mill_name AS name",
        "state AS category",
        "yield_baseline_pct AS amount",
    ),
    "dim_customer": ("customer_name AS name", "segment AS category"),
    "dim_calendar": ("string(date) AS name",),
}


def silver_docs(name: str) -> TableDocs:
    """Return the description and quality tag for a silver table."""
    return TableDocs(_DESCRIPTIONS[name], {"quality": "silver"})


def write_silver(star: StarSchema, lakehouse: Lakehouse, name: str) -> DataFrame:
    """Overwrite a silver table and return it. For order lines, record pass and fail counts in the table metadata."""
    table = lakehouse.table(f"silver.{name}")
    if name == "fact_sales":
        VALID_SALES.load(
            star.raw(name).drop("landed_at"), table, "drop", docs=silver_docs(name)
        )
    else:
        validated_star = star.guarded(name) if name in LOOKUP_DIMENSIONS else star
        table.replace(validated_star.silver(name), silver_docs(name))
    return table.read()


def silver_dimensions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the six curated dimensions, and return the union of their rows in a common schema."""
    star = open_star(spark, source)
    lakehouse = open_lakehouse(spark, target)

    def rebuild_dimension(name: str) -> DataFrame:
        dimension_df = write_silver(star, lakehouse, name)
        return dimension_df.selectExpr(
            f"'{name}' AS dimension",
            f"{DIMENSION_KEYS[name]} AS id",
            *_LISTING_COLUMNS[name],
        )

    return union_by_name(map_concurrently(spark, rebuild_dimension, DIMENSIONS))


def silver_fact_sales(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the curated order lines, dropping and counting those that fail validation."""
    return write_silver(
        open_star(spark, source), open_lakehouse(spark, target), "fact_sales"
    )
