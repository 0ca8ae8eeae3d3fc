"""Tests for the Spark session configuration that the operators require."""

from __future__ import annotations

import pytest

from boardfoot.llm.tasks import MEMORY_DEFAULTS, prepare_executors

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def test_applies_defaults_for_unset_memory_config(spark):
    session = spark.newSession()
    prepare_executors(session)
    assert {key: session.conf.get(key) for key in MEMORY_DEFAULTS} == MEMORY_DEFAULTS


@pytest.mark.parametrize("key", [VECTORED_READS, f"spark.hadoop.{VECTORED_READS}"])
def test_preserves_existing_session_config(spark, key):
    session = spark.newSession()
    session.conf.set(key, "true")
    prepare_executors(session)
    assert session.conf.get(VECTORED_READS, "true") == "true"
