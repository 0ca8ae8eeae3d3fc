"""Tests for the shared checkpoint directory, timeouts and concurrent jobs."""

from __future__ import annotations

import threading
import time
from types import SimpleNamespace

import pytest

from boardfoot.session import map_concurrently, pin, get_shared_folder, run_with_timeout


def test_pin_materializes_to_configured_checkpoint_dir(spark):
    materialized_df = pin(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_job_exceeding_timeout_raises_and_is_cancelled(spark):
    done_event = threading.Event()
    df = spark.range(0, 2**62, numPartitions=1)

    def run_long_job():
        try:
            map_concurrently(
                spark, lambda _: df.selectExpr("max(hash(id))").head(), [0]
            )
        finally:
            done_event.set()

    assert run_with_timeout(spark, 600, spark.range(3).count) == 3
    with pytest.raises(TimeoutError, match="3 seconds"):
        run_with_timeout(spark, 3, run_long_job)
    assert done_event.wait(60)


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []

    def run_job(seconds):
        if not seconds:
            raise OSError("first job fails at once")
        time.sleep(seconds)
        finished.append(seconds)

    with pytest.raises(OSError, match="at once"):
        map_concurrently(spark, run_job, [0, 0.2])
    assert finished == [0.2]
