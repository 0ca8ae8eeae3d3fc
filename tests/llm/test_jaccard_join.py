"""Tests for the Jaccard join and its components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boardfoot.llm.components import connected_components
from boardfoot.llm.jaccard_join import jaccard_join
from boardfoot.llm.lsh_forest import DEPTH, DIGIT_BITS, LshForest, Shingles
from boardfoot.llm.queries import near_duplicate_classes
from boardfoot.sources.literals import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, data_folder


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def brute_force_similar_pairs(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_of, texts)
    ]
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - intersection_size
        if 5 * intersection_size >= 4 * union_size:
            yield left, right, intersection_size / union_size


def brute_force_clusters(rows):
    clusters = [{index} for index in range(len(rows))]
    degrees = Counter()
    for left, right, _ in brute_force_similar_pairs([text for _, text in rows]):
        degrees.update((left, right))
        merged = clusters[left] | clusters[right]
        for member in merged:
            clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, cluster_ids[index], degrees[index])
        for index, (doc_id, _) in enumerate(rows)
    ]


LONG_TEXT = generate_text(1, 60_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        f"{numbered_words('crowd', 0, 60)} {numbered_words(f'own{member}_', 0, member % 12)}"
        for member in range(90)
    ],
    *[numbered_words("chain", 8 * step, 8 * step + 100) for step in range(12)],
    *[numbered_words("edge", 0, end) for end in (44, 54, 55)],
    *[
        f"{numbered_words('passage', 0, 50)} {generate_text(seed, 12)}"
        for seed in range(40)
    ],
    *[generate_text(7, 30)] * 70,
    *[
        LONG_TEXT,
        f"{LONG_TEXT} more",
        f"{LONG_TEXT[:200_000]} {generate_text(2, 30_000)}",
        " one\n",
        "One",
    ],
]
ROWS = [
    *enumerate(TEXTS),
    (3, "one"),
    (5, "the same id"),
    (None, TEXTS[20]),
    *[(None, "without any id")] * 2,
]


@pytest.fixture(scope="module")
def joined(spark):
    return jaccard_join(with_clashing_columns(documents(spark, ROWS)), block_texts=16)


def test_clusters_and_degrees_match_brute_force(joined):
    assert_same_rows(joined.classes(), brute_force_clusters(ROWS))


def test_pairs_of_distinct_texts_match_brute_force(joined):
    first_id_by_text = {
        text or "": doc_id for doc_id, text in reversed(list(enumerate(TEXTS)))
    }
    ids = list(first_id_by_text.values())
    expected = [
        (*sorted((ids[left], ids[right])), similarity)
        for left, right, similarity in brute_force_similar_pairs(list(first_id_by_text))
    ]
    assert 0.8 in {similarity for _, _, similarity in expected}
    assert_same_rows(joined.pairs(), expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(joined):
    deduped_df = joined.without_duplicates().select("doc_id", "_row", "digest")
    # Two unrelated texts share doc_id 5, so two clusters have that id.
    cluster_ids = [5, *{cluster_id for _, cluster_id, _ in brute_force_clusters(ROWS)}]
    assert_same_rows(
        deduped_df, [(cluster_id, "mine", "mine") for cluster_id in cluster_ids]
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    near_duplicates = [
        (doc_id, f"{numbered_words('crowd', 0, 100)} own{doc_id}")
        for doc_id in range(1500)
    ]
    result = jaccard_join(
        documents(spark, [*near_duplicates, (1500, numbered_words("crowd", 0, 85))]),
        block_texts=32,
    )
    neighbourhoods = result.neighbourhoods

    assert neighbourhoods.tiles(neighbourhoods.cores(0.9)).count() < 2 * len(
        near_duplicates
    )
    assert_same_rows(result.classes(), [(doc_id, 0, 1500) for doc_id in range(1501)])


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).classes().collect() == []


@pytest.mark.parametrize("tables_fit", [True, False])
def test_near_duplicate_report_matches_brute_force(request, spark, tables_fit):
    if not tables_fit:
        request.getfixturevalue("no_broadcasts")
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_rows("documents", "sf0.001")
    ]
    assert_same_rows(
        near_duplicate_classes(spark, data_folder("sf0.001")),
        brute_force_clusters(rows),
    )


def test_prefix_collision_rate_at_threshold_matches_predicted_recall():
    forest = LshForest(trees=4, target_recall=0.5)
    short_text_labels, long_text_labels = (
        forest.labels(
            Shingles.of(
                pa.array([numbered_words(f"w{pair}_", 0, end) for pair in range(2000)]),
                5,
            )
        )
        for end in (44, 54)
    )
    for depth in (DEPTH, 5, 2):
        collisions = (
            (short_text_labels ^ long_text_labels) >> (DEPTH - depth) * DIGIT_BITS == 0
        ).any(axis=1)
        assert collisions.mean() == pytest.approx(forest.recall(0.8, depth), abs=0.035)


def test_prefix_is_shortened_only_as_needed_for_min_similarity():
    forest = LshForest()
    query_labels = np.arange(forest.trees)[None] << DEPTH * DIGIT_BITS
    indexed_labels = query_labels + (
        1 << DIGIT_BITS * (DEPTH - forest.shortest_prefix) - 1
    )
    eligible_mask = np.ones((1, 1), bool)
    assert forest.candidates(
        query_labels, indexed_labels, eligible_mask, least=np.full((1, 1), 0.8)
    ).all()
    assert not forest.candidates(
        query_labels, indexed_labels, eligible_mask, least=np.full((1, 1), 0.9)
    ).any()


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="recall"):
        LshForest(threshold=0.1, trees=2)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
        (200, 150),
    ]
    result_df = connected_components(create_dataframe(spark, edges, "a long, b long"))
    assert_same_rows(
        result_df,
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in range(101, 201)),
        ],
    )
