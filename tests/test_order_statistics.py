"""Tests for quantiles, ranking, clustering and sampling against brute-force reference results."""

from __future__ import annotations

import math
import random
import shutil
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from boardfoot.operators.layout import cluster_by_keys
from boardfoot.operators.quantiles import FIVE_NUMBER_SUMMARY, exact_quantiles
from boardfoot.operators.ranking import rank_all, top_n
from boardfoot.plans.bronze import sales_clustered_write
from boardfoot.reports.grounding import value_dictionary, value_dictionary_sampled
from boardfoot.reports.logistics import lead_time_box_plot_approx
from boardfoot.sources.feeds import read_feed
from boardfoot.sources.literals import create_dataframe
from tests.samples import line
from tests.support import (
    assert_same_rows,
    data_folder,
    write_feed_file,
    largest_partition_fraction,
    run_sql,
)


@pytest.mark.parametrize("max_values_per_task", [1_000_000, 3])
def test_exact_quantiles_match_numpy(spark, max_values_per_task):
    rng = random.Random(1)
    groups = {
        "spread": [
            rng.lognormvariate(1, 2) * rng.choice([1, 1, -1]) for _ in range(4001)
        ],
        "within one bucket": [1000 + rng.random() * 1e-7 for _ in range(3000)]
        + [1000.5],
        "neighbouring doubles": [1.0, math.nextafter(1.0, 2)] * 50,
        "tied": [rng.choice([0.0, -0.0, 2.0, 2.0, 5.0]) for _ in range(1000)],
        "extreme": [-1e300, -5e-324, 0.0, 5e-324, 1e-300, 1e300],
        "pair": [1.0, 2.0],
        "single": [-4.0],
        None: [3.0, 1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    df = create_dataframe(spark, rows, "name string, value double").repartition(4)

    result_df = exact_quantiles(
        df, ["name"], "value", max_values_per_task=max_values_per_task
    )

    actual = {row[0]: row[1:] for row in result_df.collect()}
    assert actual.pop("empty") == (0, None, None, None, None, None)
    for name, values in groups.items():
        quantiles = np.quantile(values, list(FIVE_NUMBER_SUMMARY.values()))
        assert actual[name] == pytest.approx(
            (len(values), *quantiles), rel=1e-15, abs=1e-320
        ), name


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, awkward_feeds, scale):
    folder = awkward_feeds if scale == "awkward" else data_folder(scale)
    sql = "SELECT carrier, list(lead_time_days) AS times FROM fact_logistics GROUP BY carrier"
    lead_times_by_carrier = {
        row["carrier"]: sorted(time for time in row["times"] if time is not None)
        for row in run_sql(folder, sql).to_pylist()
    }
    summaries = lead_time_box_plot_approx(spark, folder).collect()

    assert {row.carrier for row in summaries} == set(lead_times_by_carrier)
    for carrier, count, *quantiles in summaries:
        lead_times = lead_times_by_carrier[carrier]
        assert count == len(lead_times)
        if not lead_times:
            assert quantiles == [None] * 5
            continue
        assert quantiles == sorted(quantiles)
        assert (quantiles[0], quantiles[-1]) == (lead_times[0], lead_times[-1])
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), quantiles[1:4], strict=True
        ):
            min_rank = max(1, math.floor((probability - 0.001) * count))
            max_rank = min(count, math.ceil((probability + 0.001) * count + 1))
            assert lead_times[min_rank - 1] <= quartile <= lead_times[max_rank - 1]


def test_ranks_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, 0, id * 7919 % 101) AS score"
    )
    order_by = [desc("score"), asc("id")]
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    expected = [(*row, position) for position, row in enumerate(sorted_rows, 1)]

    ranked_df = rank_all(df, order_by)

    assert len(ranked_df.inputFiles()) > 1
    assert_same_rows(ranked_df, expected)
    assert_same_rows(top_n(df, order_by, 20), expected[:20])


def test_clustered_files_overlap_in_at_most_one_date(
    spark, configure, lakehouse, awkward_feeds
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report_df = sales_clustered_write(spark, awkward_feeds, lakehouse)

    clustered_df = lakehouse.read("bronze.fact_sales_by_date")
    assert_same_rows(clustered_df, read_feed(spark, awkward_feeds, "fact_sales"))
    keys_by_file = {}
    for file, key in clustered_df.select(
        "_metadata.file_name", "order_date_key"
    ).collect():
        keys_by_file.setdefault(file, set()).add(-math.inf if key is None else key)
    ranges = sorted((min(keys), max(keys)) for keys in keys_by_file.values())
    assert len(ranges) == 8
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(ranges))

    totals_sql = """
        SELECT order_date_key, count(*), coalesce(sum(qty), 0)::BIGINT, min(order_line_id), max(order_line_id)
        FROM fact_sales GROUP BY 1
    """
    assert_same_rows(report_df.drop("file_count"), run_sql(awkward_feeds, totals_sql))
    assert report_df.agg(F.sum("file_count")).first()[0] == sum(
        map(len, keys_by_file.values())
    )


def test_clustering_splits_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 40_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 500, id % 1000) AS key"
    )
    assert largest_partition_fraction(cluster_by_keys(df, "key")) < 0.25


def test_clustering_exceeds_default_partition_count_for_large_table(spark):
    assert (
        cluster_by_keys(
            spark.range(40_000), "id", file_bytes=16_000
        ).rdd.getNumPartitions()
        == 20
    )


def test_sampled_frequencies_are_within_tolerance_and_deterministic(spark, configure):
    folder = data_folder("sf0.1")
    exact = {
        (column, value): count
        for column, value, count in value_dictionary(spark, folder).collect()
    }
    sampled = value_dictionary_sampled(spark, folder).collect()

    estimates = {(column, value): count for column, value, count in sampled}
    assert set(estimates) <= set(exact)
    assert {key for key, count in exact.items() if count >= 200} <= set(estimates)
    assert all(
        abs(estimates[key] - exact[key]) <= 30 + 20 * math.sqrt(exact[key])
        for key in estimates
    )

    assert sorted(value_dictionary_sampled(spark, folder, seed=1).collect()) != sorted(
        sampled
    )
    configure("spark.sql.files.maxPartitionBytes", "1m")
    assert sorted(value_dictionary_sampled(spark, folder).collect()) == sorted(sampled)


def test_duplicate_lines_are_sampled_independently(spark, landing):
    write_feed_file(landing, "fact_sales", [line(1)] * 4000)
    ((_, _, estimate),) = value_dictionary_sampled(
        spark, str(landing), ["mill_name"], rate=0.25
    ).collect()
    assert 3500 < estimate < 4500


def test_duplicate_files_with_same_name_are_sampled_independently_regardless_of_feed_path(
    spark, landing, tmp_path
):
    source_file = write_feed_file(tmp_path, "fact_sales", [line(1)])
    for folder in range(300):
        (landing / "fact_sales" / str(folder)).mkdir(parents=True)
        shutil.copyfile(
            source_file, landing / "fact_sales" / str(folder) / "part-0.parquet"
        )
    copy_dir = shutil.copytree(landing, tmp_path / "some where else")

    original, copied = (
        value_dictionary_sampled(spark, str(path), ["mill_name"]).collect()
        for path in (landing, copy_dir)
    )

    assert original == copied and 150 < original[0].estimated_lines < 450


@pytest.mark.parametrize("dictionary", [value_dictionary, value_dictionary_sampled])
def test_value_dictionary_rejects_sensitive_columns(spark, awkward_feeds, dictionary):
    with pytest.raises(ValueError, match="customer_name"):
        dictionary(spark, awkward_feeds, ["region_name", "customer_name"])
