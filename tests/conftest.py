"""Shared fixtures for the Spark session, sample feeds and test lakehouses."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from boardfoot import Lakehouse, build_session
from boardfoot.functions.periods import AS_OF_ENV_VAR
from boardfoot.operators.sizes import BROADCAST_LIMIT_KEY
from tests import samples


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a large UTC offset to expose time zone bugs. Failed tasks are retried once."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def fixed_today() -> Iterator[None]:
    """Pin the as-of date used for relative periods in the sample data and SQL statements."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_ENV_VAR, "2026-01-01")
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, str], None]) -> None:
    """Treat every dimension as too large to broadcast."""
    configure(BROADCAST_LIMIT_KEY, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the per-task sort limit to 100 rows."""
    monkeypatch.setattr("boardfoot.operators.sizes.TASK_ROWS", 100)


@pytest.fixture
def lakehouse(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lakehouse"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    """Create a landing directory with the sample dimensions. Tests add their own facts."""
    return samples.write_dimensions(tmp_path / "landing")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(samples.write_edge_case_feeds(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(samples.write_empty_feeds(tmp_path_factory.mktemp("empty")))
