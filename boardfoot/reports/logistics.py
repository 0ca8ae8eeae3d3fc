"""Lead time and freight cost reports. Shipments are not filtered by date or value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardfoot.operators.quantiles import (
    FIVE_NUMBER_SUMMARY,
    approximate_quantiles,
    exact_quantiles,
)
from boardfoot.semantic.registry import open_metrics
from boardfoot.star import Source, open_star

_LEAD_TIME_QUANTILES = {
    f"lead_{name}": probability for name, probability in FIVE_NUMBER_SUMMARY.items()
}


def lead_time_box_plot(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of each carrier's lead times.

    Used for the dashboard's box plots. Carriers with no lead times are kept, with null quantiles.
    """
    shipments = open_star(spark, source).mill_fact(
        "fact_logistics", "carrier", "lead_time_days"
    )
    summary = exact_quantiles(
        shipments, ["carrier"], "lead_time_days", _LEAD_TIME_QUANTILES
    )
    return summary.withColumnRenamed("count", "timed_shipments")


def lead_time_box_plot_approx(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``lead_time_box_plot`` in a single scan, with quartile ranks accurate to within ``rank_error``."""
    shipments = open_star(spark, source).mill_fact(
        "fact_logistics", "carrier", "lead_time_days"
    )
    summary = approximate_quantiles(
        shipments, ["carrier"], "lead_time_days", _LEAD_TIME_QUANTILES, rank_error
    )
    return summary.withColumnRenamed("count", "timed_shipments")


def logistics_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise shipments, lead time and freight cost by mill and carrier."""
    measures = [
        "Shipments",
        "Average Lead Time",
        "Total Ship Cost",
        "Average Ship Cost",
    ]
    return open_metrics(spark, source, definition="logistics_metrics").query(
        ["Mill", "Carrier"], measures
    )
