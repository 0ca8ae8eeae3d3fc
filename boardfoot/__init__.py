"""PySpark sales lakehouse analytics for a wood-products manufacturer."""

from boardfoot.functions.periods import ALL_TIME, Period
from boardfoot.semantic.definition import MetricView
from boardfoot.semantic.query import Metrics
from boardfoot.semantic.registry import open_metrics
from boardfoot.session import build_session
from boardfoot.sources.lakehouse import Lakehouse
from boardfoot.star import open_star

__all__ = [
    "ALL_TIME",
    "Lakehouse",
    "MetricView",
    "Metrics",
    "Period",
    "build_session",
    "open_metrics",
    "open_star",
]
