"""Spark session defaults, shared scratch storage, and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default, INT96, has no min/max statistics, which prevents data skipping for filters on landed_at.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each stream runs in a cloned session. With isolation enabled, each would recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Tables have one or two folders per month. Listing them on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Capturing the Python call site of every column operation accounts for a sixth of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library defaults. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("boardfoot").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boardfoot-"))
    return sc.getCheckpointDir()


def unique_id() -> str:
    """Generate a short random ID for a folder or run."""
    return uuid.uuid4().hex[:12]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{unique_id()}"


def pin(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in shared storage so that it is computed once and survives executor loss."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables don't leave the cluster underutilized.

    All jobs finish before the first failure is raised, so a retry never races a job that is still running.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, with the same semantics as ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)


def run_with_timeout(
    spark: SparkSession, timeout_seconds: float, job: Callable[[], Result]
) -> Result:
    """Run ``job``, cancelling its Spark jobs and raising ``TimeoutError`` if it exceeds the timeout.

    The thread can't be killed, so the caller must ensure it is safe for the job to resume after the timeout.
    """
    sc = spark.sparkContext
    job_tag = f"time-limit-{unique_id()}"
    future = Future()

    def run_job() -> None:
        try:
            sc.addJobTag(job_tag)
            sc.setInterruptOnCancel(True)
            future.set_result(job())
        except Exception as error:
            future.set_exception(error)

    threading.Thread(
        target=inheritable_thread_target(spark)(run_job), daemon=True
    ).start()
    if wait([future], timeout_seconds).not_done:
        sc.cancelJobsWithTag(job_tag)
        raise TimeoutError(f"gave up after {timeout_seconds:g} seconds")
    return future.result()
