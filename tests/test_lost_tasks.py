"""Tests that results stay correct when tasks fail partway and are retried, as happens on executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col

from boardfoot.operators.expectations import Expectation
from boardfoot.operators.joins import star_join
from boardfoot.operators.layout import cluster_by_keys
from boardfoot.operators.merge import upsert
from boardfoot.operators.ranking import rank_all
from boardfoot.sources.feeds import stream_files
from boardfoot.streaming.sinks import append_stream
from tests.support import assert_same_rows


def with_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    return spark.range(0, 900, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 200) AS key"
    )


def test_load_counts_and_writes_rows_exactly_once(lakehouse, rows):
    table = lakehouse.table("silver.rows")
    result = Expectation("cold", {"not_hot": "id % 3 != 0"}).load(
        with_task_failures(rows), table
    )
    assert (result.rows, result.violations) == (900, 300)
    assert_same_rows(table.read(), rows.where("id % 3 != 0"))


def test_stream_appends_rows_exactly_once(spark, lakehouse, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "files"))
    table = lakehouse.table("bronze.rows")
    assert append_stream(
        with_task_failures(stream_files(spark, str(tmp_path / "files"), rows.schema)),
        table,
    ) == (900, 900)
    assert_same_rows(table.read(), rows)


def test_upsert_and_clustered_write_lose_no_rows(lakehouse, rows):
    merged_table = lakehouse.table("silver.merged")
    clustered_table = lakehouse.table("bronze.arranged")
    upsert(merged_table, with_task_failures(rows), ["key"], "id")
    clustered_table.replace(cluster_by_keys(with_task_failures(rows), "key"))
    assert_same_rows(
        merged_table.read().select("key", "id"), rows.groupBy("key").agg(F.max("id"))
    )
    assert_same_rows(clustered_table.read(), rows)


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_and_ranking_are_unaffected_by_retries(spark, rows):
    dim_df = spark.range(100).selectExpr("id AS key", "-id AS attribute")
    assert_same_rows(
        star_join(with_task_failures(rows), {"key": dim_df}),
        rows.join(dim_df, "key", "left"),
    )
    assert_same_rows(
        rank_all(with_task_failures(rows), [asc("id")]),
        rows.withColumn("position", col("id") + 1),
    )
