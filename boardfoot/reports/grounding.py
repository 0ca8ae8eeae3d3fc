"""Value dictionaries: the distinct dimension values that analysts can query, with their frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boardfoot.functions.periods import ALL_TIME
from boardfoot.operators.sampling import sample_file_rows
from boardfoot.reports.dashboard import count_lines_by_facet
from boardfoot.semantic.registry import open_metrics
from boardfoot.star import Source, open_star

# Allowlist of columns whose values may be listed. It excludes anything that identifies a customer.
SAFE_COLUMNS = (
    "product_family",
    "region_name",
    "mill_name",
    "channel_name",
    "order_month",
)


def value_dictionary(
    spark: SparkSession, source: Source, columns: Sequence[str] = SAFE_COLUMNS
) -> DataFrame:
    """Count order lines per non-null value of the given allowlisted columns, formatting months as yyyy-MM."""
    disallowed = [column for column in columns if column not in SAFE_COLUMNS]
    if disallowed:
        raise ValueError(
            f"values of {', '.join(disallowed)} may not be listed, only of {', '.join(SAFE_COLUMNS)}"
        )
    counts = count_lines_by_facet(open_metrics(spark, source).during(ALL_TIME), columns)
    return counts.where("value IS NOT NULL").withColumnRenamed("facet", "column_name")


def value_dictionary_sampled(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = SAFE_COLUMNS,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate value frequencies from a deterministic sample of the order lines.

    Only sampled lines are joined and counted. Rare values may be missed.
    """
    star = open_star(spark, source)
    sampled_star = star.with_feed(
        "fact_sales", sample_file_rows(star.raw("fact_sales"), rate, seed)
    )
    estimate = F.round(col("order_lines") / rate).cast("bigint")
    return value_dictionary(spark, sampled_star, columns).select(
        "column_name", "value", estimate.alias("estimated_lines")
    )
