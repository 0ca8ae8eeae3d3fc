"""Tests for the Bloom filter language model against a reference model that stores exact counts in dictionaries."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from boardfoot.llm.bloom import (
    FINGERPRINT,
    CountFilter,
    build_shard,
    expected_counts,
    quantise,
    assign_shards,
)
from boardfoot.llm.language_model import score_texts, train_ngram_model
from boardfoot.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, data_folder, rows_of
from tests.test_lost_tasks import with_task_failures

SENTENCE = "The cat sat on the mat and É looked"
TRAINING_TEXTS = [
    *[SENTENCE] * 2000,
    *(generate_text(seed, 80) for seed in range(40)),
    *EDGE_CASE_TEXTS,
]
TEXTS_TO_SCORE = [
    SENTENCE,
    " ".join(sorted(SENTENCE.split())),
    "THE é unseen unseen",
    generate_text(99, 120_000),
    *EDGE_CASE_TEXTS,
]


def reference_tokens(text):
    return [*words_of((text or "").encode().lower().decode()), ""]


def reference_unigram_score(text, counts):
    tokens = reference_tokens(text)
    total = counts.total() + len(counts) + 1
    num_known = sum(token in counts for token in tokens)
    return (
        len(tokens),
        num_known,
        sum(math.log10((counts[token] + 1) / total) for token in tokens),
    )


def reference_ngram_score(text, training_texts, order):
    def iter_ngrams(text):
        padded = ["", *reference_tokens(text)]
        for end in range(2, len(padded) + 1):
            yield [
                tuple(padded[end - size : end])
                for size in range(1, min(order, end) + 1)
            ]

    exact_counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    total = (
        sum(count + 1 for ngram, count in exact_counts.items() if len(ngram) == 1) + 1
    )
    counts = Counter(
        dict(
            zip(
                exact_counts,
                expected_counts(quantise(np.array(list(exact_counts.values())))),
                strict=True,
            )
        )
    )
    score = 0.0
    for unigram, *higher_order_ngrams in iter_ngrams(text):
        probability = (counts[unigram] + 1) / total
        for ngram in higher_order_ngrams:
            if context_count := counts[ngram[:-1]]:
                weight = 0.5 * context_count / (context_count + 1000)
                probability = (
                    weight * counts[ngram] / context_count + (1 - weight) * probability
                )
        score += math.log10(probability)
    return score


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(
        with_clashing_columns(documents(spark, enumerate(TRAINING_TEXTS))),
        order=3,
        shard_ngrams=5000,
    )


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    keys = np.random.default_rng(1).integers(2**64, size=40_000, dtype=np.uint64)
    counts = np.arange(len(keys)) % 2 * (1 + np.arange(len(keys)) % 300)
    shards = [
        build_shard(
            keys[assign_shards(keys, 3) == shard],
            counts[assign_shards(keys, 3) == shard],
        )
        for shard in range(3)
    ]
    level_errors = CountFilter(b"".join(shards), list(map(len, shards))).levels(
        keys
    ) - quantise(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.025
    assert quantise(np.array([0, 1, 2, 3, 4, 7, 8])).tolist() == [0, 1, 2, 2, 3, 3, 4]


def test_fingerprints_and_keys_are_interchangeable_within_shard():
    keys = np.random.default_rng(2).integers(2**64, size=1000, dtype=np.uint64)
    counts = np.arange(1000)
    bits = build_shard(keys.astype(FINGERPRINT), counts)
    bloom = CountFilter(bits, [len(bits)])
    assert bits == build_shard(keys, counts)
    assert (
        bloom.levels(keys.astype(FINGERPRINT)).tolist() == bloom.levels(keys).tolist()
    )


def test_scores_approximate_reference_and_baseline_matches_exactly(spark, model):
    rows = [*enumerate(TEXTS_TO_SCORE), (0, SENTENCE), (None, "the")]
    results = score_texts(
        with_clashing_columns(documents(spark, rows)), model, max_shared_words=12
    ).toArrow()
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokens(text)
    )

    assert_same_rows(
        results.drop_columns("score"),
        [(doc_id, *reference_unigram_score(text, counts)) for doc_id, text in rows],
    )
    scores = dict(rows_of(results.select(["doc_id", "score"])))
    assert scores == {
        doc_id: pytest.approx(reference_ngram_score(text, TRAINING_TEXTS, 3), rel=0.03)
        for doc_id, text in rows
    }
    assert scores[0] > scores[1] + 5


def test_scores_match_with_and_without_broadcast(spark, model):
    docs_df = documents(spark, enumerate(TEXTS_TO_SCORE))
    assert_same_rows(
        score_texts(docs_df, model, max_broadcast_bytes=0), score_texts(docs_df, model)
    )


def test_shuffled_lookups_tolerate_task_failures_across_edge_case_batches(
    spark, model, configure
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, SENTENCE)] * 3,
        *((seed, generate_text(seed, 50)) for seed in range(60)),
    ]
    docs_df = documents(spark, rows)
    expected = score_texts(docs_df, model).toArrow()

    configure("spark.sql.execution.arrow.maxBytesPerBatch", "500")
    assert_same_rows(
        score_texts(with_task_failures(docs_df), model, max_broadcast_bytes=0), expected
    )
    assert (
        score_texts(documents(spark, []), model, max_broadcast_bytes=0).collect() == []
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = train_ngram_model(documents(spark, []))
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), empty_model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), empty_model).collect() == []


def test_model_outperforms_baseline_on_held_out_documents(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_test_rows("documents", "sf0.001")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokens(texts[doc_id])
    )
    results = language_model_scores(spark, data_folder("sf0.001")).collect()

    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference_unigram_score(texts[row.doc_id], counts)
        )
    assert sum(row.score - row.base_score for row in results if row.held_out) > 0
