"""Tests that each job with a reference SQL query matches that query's rows and schema."""

from __future__ import annotations

import inspect

import pytest

from boardfoot import Lakehouse
from boardfoot.jobs import JOBS
from boardfoot.plain_sql import get_reference_sql
from boardfoot.plans.refresh import refresh
from boardfoot.session import map_concurrently
from boardfoot.sources.feeds import SCHEMAS
from tests.support import assert_matches_sql, data_folder

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Training raises an error on empty input.
JOBS_REQUIRING_ROWS = ["forecast_train"]

# These jobs write to their source when it is a lakehouse, so they can't share one with the other jobs.
JOBS_WRITING_TO_SOURCE = ["gold_views_publish", "metric_summary_publish"]

# Together, these jobs cover every dimension join path.
JOBS_WITH_JOINS = [
    "gold_fact_sales",
    "metrics_by_dimension",
    "metrics_by_customer_segment",
    "kpi_counters_filtered",
    "dashboard_refresh",
    "margin_bridge_by_cell",
    "federated_price_discount",
    "realized_vs_list_discount",
    "on_time_slip_customers",
    "inventory_turns",
    "sales_row_reconciliation",
    "sales_change_feed",
    "forecast_vs_inventory",
    "audit_usage_by_user",
    "audit_thumbs_down_questions",
    "missing_dimension_rows",
    "mill_monthly_scorecard",
    "stream_gold_sales",
    "stream_monthly_metrics",
]


@pytest.fixture(scope="module")
def refreshed(spark, awkward_feeds, tmp_path_factory):
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh(spark, awkward_feeds, lakehouse, feeds=list(SCHEMAS), retries=0)
    return lakehouse


def check(spark, name, source, feeds):
    """Assert that a job's output on ``source`` matches its reference SQL over the underlying raw ``feeds``."""
    try:
        assert_matches_sql(
            JOBS[name](spark, source), feeds, get_reference_sql(JOBS[name])
        )
    except Exception as exc:
        exc.add_note(f"{name} was run on {source}")
        raise


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_across_sources(
    spark, awkward_feeds, empty_feeds, refreshed, name
):
    folders = [
        data_folder("sf0.01"),
        awkward_feeds,
        *([] if name in JOBS_REQUIRING_ROWS else [empty_feeds]),
    ]
    cases = [(folder, folder) for folder in folders]
    accepts_lakehouse = (
        inspect.signature(JOBS[name]).parameters["source"].annotation == "Source"
    )
    if accepts_lakehouse and name not in JOBS_WRITING_TO_SOURCE:
        cases.append((refreshed, awkward_feeds))
    map_concurrently(spark, lambda case: check(spark, name, *case), cases)
