"""Tests for exact and approximate vector search against a brute-force baseline."""

from __future__ import annotations

import math
from itertools import zip_longest

import duckdb
import numpy as np
import pytest

from boardfoot.llm.exact_search import (
    build_pivot_index,
    find_candidate_pages,
    search_exact,
)
from boardfoot.llm.hamming_search import (
    SUBSTRING_BITS,
    MultiIndex,
    build_hamming_index,
    count_blocks,
    fit_hasher,
    search_nearest,
)
from boardfoot.llm.queries import nearest_neighbours, top_inner_products
from boardfoot.llm.vectors import recall
from boardfoot.plain_sql import get_reference_sql
from boardfoot.sources.literals import create_dataframe
from tests.llm.corpus import read_test_rows, with_clashing_columns
from tests.support import assert_same_rows, data_folder

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]
EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [2.0, 0.0]),
    (3, [2.0, 0.0]),
    (3, [2.0, 0.0]),
    (-4, [-1.0, 0.5, 3.0]),
    (5, [0.001]),
]
HITS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def vectors(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def generate_clustered_vectors(count, dim, spread):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    points += spread * rng.normal(size=(count, dim))
    points[::3] = points[0]
    return list(enumerate(points.tolist()))


def dot(left, right):
    return sum(a * b for a, b in zip_longest(left, right, fillvalue=0))


def integer_product(left, right):
    return dot(
        *([math.floor(256 * value) for value in vector] for vector in (left, right))
    )


def cosine(left, right):
    return dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))


def brute_force_top_k(rows, queries, score_fn, k=5):
    hits = []
    for query_id, query in dict(queries).items():
        top_k = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return hits


def test_exact_search_handles_many_pages_and_duplicate_vectors(spark):
    rows = generate_clustered_vectors(900, 6, spread=0.1)
    index = build_pivot_index(vectors(spark, rows), annulus_rows=2)
    result_df = search_exact(index, vectors(spark, rows[::20]), block_rows=8)
    assert_same_rows(result_df, brute_force_top_k(rows, rows[::20], integer_product))

    max_norm_vec = max(
        (vector for _, vector in rows), key=lambda vector: dot(vector, vector)
    )
    query = [
        (
            0,
            [math.floor(256 * value) for value in max_norm_vec],
            integer_product(max_norm_vec, max_norm_vec) * 99 // 100,
        )
    ]
    candidates_df = find_candidate_pages(
        create_dataframe(spark, query, "block long, vector array<long>, floor long"),
        index,
    )
    assert (
        0 < candidates_df.count() < index.annuli.select("page").distinct().count() / 2
    )


def test_exact_search_handles_edge_cases_and_scores_beyond_double_precision(spark):
    rows = [
        *EDGE_CASE_VECTORS,
        (6, [0.0, 0.0]),
        (7, []),
        (8, [4000000.004, 1.0]),
        (9, [4000000.012, 0.004]),
    ]
    vectors_df = vectors(spark, rows + INVALID_VECTORS)
    assert_same_rows(
        search_exact(build_pivot_index(vectors_df), vectors_df, k=20),
        brute_force_top_k(rows, rows, integer_product, 20),
    )


def test_exact_search_raises_on_score_overflow(spark):
    vectors_df = vectors(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(ValueError, match="overflow"):
        search_exact(build_pivot_index(vectors_df), vectors_df)


@pytest.mark.parametrize(
    ("build", "search"),
    [(build_pivot_index, search_exact), (build_hamming_index, search_nearest)],
)
def test_empty_index_returns_no_hits(spark, build, search):
    assert (
        search(build(vectors(spark, [])), vectors(spark, EDGE_CASE_VECTORS)).collect()
        == []
    )


def test_top_inner_products_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            get_reference_sql(top_inner_products)
        ).to_arrow_table()
    assert_same_rows(top_inner_products(spark, data_dir), expected)


def test_multi_index_retrieves_all_codes_at_each_hamming_distance():
    codes = (
        np.random.default_rng(2)
        .integers(2**SUBSTRING_BITS, size=(3000, 3))
        .astype(np.int16)
    )
    codes[:50] = codes[0] ^ np.arange(50, dtype=np.int16)[:, None]
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    retrieved = [sorted(indices) for indices in MultiIndex(codes).by_distance(codes[0])]
    assert retrieved == [
        np.flatnonzero(distances == radius).tolist()
        for radius in range(3 * SUBSTRING_BITS + 1)
    ]


def test_learned_rotation_increases_distance_to_hyperplanes():
    rng = np.random.default_rng(3)
    hypercube_vertices = rng.choice([-1.0, 1.0], size=(2000, 14)) / math.sqrt(14)
    unit_vectors = hypercube_vertices @ np.linalg.qr(rng.normal(size=(14, 14))).Q
    planes = fit_hasher(unit_vectors, 14).planes
    assert planes.T @ planes == pytest.approx(np.eye(14))
    assert np.abs(unit_vectors @ planes).mean() > 1.02 * np.abs(unit_vectors).mean()


def test_approximate_search_meets_target_recall_across_shards_and_blocks(spark):
    rows = [
        (vec_id, [value + 2 for value in vector])
        for vec_id, vector in generate_clustered_vectors(1500, 24, spread=1.0)
    ]
    index = build_hamming_index(vectors(spark, rows), shard_rows=500)
    queries_df = vectors(spark, rows[::20])
    exact_hits = brute_force_top_k(rows, rows[::20], cosine)
    assert (
        recall(
            search_nearest(index, queries_df, block_rows=30),
            create_dataframe(spark, exact_hits, HITS_SCHEMA),
        )
        >= 0.9
    )
    assert_same_rows(search_nearest(index, queries_df, target_recall=1), exact_hits)


@pytest.mark.parametrize(
    ("queries", "shards", "blocks"),
    [(0, 1, 1), (2000, 7, 2), (20_000, 62, 4), (2_000_000, 6104, 123)],
)
def test_uses_small_query_blocks_only_when_task_count_is_low(queries, shards, blocks):
    assert count_blocks(queries, 2**SUBSTRING_BITS, shards, wanted_tasks=200) == blocks


def test_query_block_size_does_not_affect_results(spark):
    rows = generate_clustered_vectors(600, 16, spread=1.0)
    index = build_hamming_index(vectors(spark, rows), shard_rows=200)
    queries_df = vectors(spark, rows[::20])
    assert_same_rows(
        search_nearest(index, queries_df, block_rows=7),
        search_nearest(index, queries_df),
    )


def test_approximate_search_returns_all_valid_candidates_on_edge_cases(spark):
    vectors_df = vectors(
        spark,
        [
            *EDGE_CASE_VECTORS,
            *INVALID_VECTORS,
            (6, [0.0, 0.0]),
            (7, []),
            (8, [3e300, 4e300]),
            (9, [0.0, 1e-300]),
        ],
    )
    rows = [*EDGE_CASE_VECTORS, (8, [3.0, 4.0]), (9, [0.0, 1.0])]
    assert_same_rows(
        search_nearest(build_hamming_index(vectors_df), vectors_df, k=20),
        brute_force_top_k(rows, rows, cosine, 20),
    )


def test_nearest_neighbours_report_meets_target_recall(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_test_rows("embeddings", "sf0.1")
    ]
    exact_hits = brute_force_top_k(
        rows, [row for row in rows if row[0] % 50 == 0], cosine
    )
    assert (
        recall(
            nearest_neighbours(spark, data_folder("sf0.1")),
            create_dataframe(spark, exact_hits, HITS_SCHEMA),
        )
        >= 0.9
    )
