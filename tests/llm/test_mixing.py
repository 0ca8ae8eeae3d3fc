"""Tests for source mixing: per-source targets, document-level sampling and the quota-splitting tree."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from boardfoot.llm.mixing import hypergeometric, mix_sources, split_quotas
from boardfoot.llm.queries import source_mix_report
from boardfoot.sources.literals import create_dataframe
from tests.llm.corpus import documents, with_clashing_columns, words_of
from tests.support import physical_plan, rows_of

# With weights 1, 2, 3, 1, 2, source "c" reaches its repeat cap. Source "d" has no words.
SIZES = {
    "a": [10] * 300,
    "b": [5, 20, 75] * 7,
    "c": [4] * 25,
    "d": [0, 0],
    None: [1] * 600 + [600],
}
SOURCES_AND_SIZES = [
    (source, size) for source, sizes in SIZES.items() for size in sizes
]
ROWS = [
    (doc_id, "w\t" * size or None, None, source)
    for doc_id, (source, size) in enumerate(SOURCES_AND_SIZES)
]


def test_report_meets_capped_targets_regardless_of_row_order_and_partitioning(
    spark, tmp_path, configure
):
    documents(spark, ROWS).write.parquet(str(tmp_path / "first" / "documents.parquet"))
    documents(spark, ROWS[::-1]).write.parquet(
        str(tmp_path / "second" / "documents.parquet")
    )
    report_df = source_mix_report(spark, str(tmp_path / "first"))
    result_rows = report_df.collect()

    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(report_df)
    )
    assert sorted((row.doc_id, row.size) for row in result_rows) == [
        (row[0], len(words_of(row[1]))) for row in ROWS
    ]
    targets = {"a": 940, "b": 1880, "c": 300, "d": 0, None: 1880}
    for source, target in targets.items():
        source_rows = [row for row in result_rows if row.source == source]
        repeat_counts = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sum(SIZES[source]), target)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )

    configure("spark.sql.shuffle.partitions", "3")
    assert sorted(
        source_mix_report(spark, str(tmp_path / "second")).collect()
    ) == sorted(result_rows)


def test_shuffled_rows_match_placements_and_preserve_input_columns(spark):
    edge_case_rows = [(7, "same words", None, "b")] * 2 + [
        (None, "x " * 50_000, None, "long"),
        (8, "unweighted", None, "z"),
    ]
    docs_df = with_clashing_columns(documents(spark, ROWS[:300] + edge_case_rows))
    weights = {"a": 1, "b": 1, "long": 100}
    mix = mix_sources(
        docs_df,
        weights,
        total_words=104_508,
        max_repeats=2,
        block_words=50,
        min_shards=5,
    )
    shuffled_df = mix.shuffled_rows()
    result_rows = shuffled_df.collect()

    assert sorted(shuffled_df.columns) == sorted(docs_df.columns)
    assert Counter(row.source for row in result_rows) == {"a": 450, "b": 4, "long": 2}
    assert {(row.key, row._key) for row in result_rows} == {("mine", "mine")}
    for shard in range(5):
        doc_ids = [
            row.doc_id
            for row in result_rows
            if row.shard == shard and row.source == "a"
        ]
        assert len(doc_ids) > 20 and doc_ids != sorted(doc_ids)
    assert rows_of(
        mix.placements.groupBy("key", "epoch").count().select("count").distinct()
    ) == [(1,)]


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, []), {"a": 1}, min_shards=2)
        .shuffled_rows()
        .collect()
        == []
    )


def test_split_quotas_preserves_totals_and_balances_shards(spark):
    block_counts = {"hot": 3_000_000_000, "small": 1000, "single": 1, None: 77}
    quotas = split_quotas(
        create_dataframe(spark, block_counts.items(), "source string, blocks long"),
        11,
        seed=3,
    ).collect()

    source_totals = defaultdict(int)
    shard_totals = Counter()
    for row in sorted(quotas, key=lambda row: row.shard):
        assert row.first == source_totals[row.source]
        source_totals[row.source] += row.quota
        shard_totals[row.shard] += row.quota
    assert source_totals == block_counts
    assert (
        sorted(shard_totals) == list(range(11))
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )
    assert 5 < len(
        {row.quota for row in quotas if row.source == "small" and 50 < row.quota < 135}
    )


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, draws = (lit(number).cast("long") for number in (7, 20, 16))
    counts_df = (
        spark.range(20_000)
        .groupBy(hypergeometric(successes, population, draws, col("id")))
        .count()
    )
    expected = {
        k: 20_000 * math.comb(7, k) * math.comb(13, 16 - k) / math.comb(20, 16)
        for k in range(3, 8)
    }
    assert dict(counts_df.collect()) == {
        k: pytest.approx(n, abs=4 * math.sqrt(n)) for k, n in expected.items()
    }
