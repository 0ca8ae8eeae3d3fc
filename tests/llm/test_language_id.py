"""Tests for language identification: spans, scripts, edge cases and held-out accuracy."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from boardfoot.llm.arrays import bounds_from_sizes
from boardfoot.llm.language_id import identify_languages, train_language_profiles
from boardfoot.llm.queries import language_report
from boardfoot.llm.viterbi import viterbi
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    read_test_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_folder


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, generate_text(3, 500, "ru"), None),
    ]
    return train_language_profiles(
        with_clashing_columns(documents(spark, rows + invalid_rows))
    )


def run_language_id(spark, profiles, *texts):
    return identify_languages(
        with_clashing_columns(documents(spark, enumerate(texts))), profiles
    ).collect()


@pytest.mark.parametrize("stretch", [1, 3, 256])
def test_viterbi_finds_optimal_path_for_each_sequence(stretch):
    bounds = bounds_from_sizes(np.array([3, 0, 7, 1, 7, 5, 0]))
    scores = np.random.default_rng(4).normal(size=(bounds[-1], 3))
    labels = viterbi(scores, bounds, 0.8, stretch)
    for start, end in zip(bounds, bounds[1:], strict=False):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        path_scores = scores[np.arange(start, end), paths].sum(axis=1) - 0.8 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert labels[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_viterbi_accumulates_small_score_differences_across_chunks():
    scores = np.repeat([[0, -0.01], [-0.01, 0], [0, -0.01]], [3000, 2000, 400], axis=0)
    assert (
        viterbi(scores, np.array([0, 5400]), 15.0).tolist() == [0] * 3000 + [1] * 2400
    )
    assert viterbi(scores[:0], np.array([0, 0]), 15.0).tolist() == []


def test_splits_mixed_text_into_spans_but_ignores_single_loanword(spark, profiles):
    english = generate_text(50, 60) + " thing"
    german = "schung " + generate_text(51, 20, "de")
    russian = generate_text(52, 10, "ru")
    mixed, with_loanword = run_language_id(
        spark,
        profiles,
        f"😀 {english}. {german}, {russian}!",
        f"{english} schüpf {english}",
    )

    assert [(span.lang, mixed.text[span.start : span.end]) for span in mixed.spans] == [
        ("en", english),
        ("de", german),
        ("ru", russian),
    ]
    letter_counts = [len(part.replace(" ", "")) for part in (english, german, russian)]
    assert (mixed.lang_pred, mixed.score) == (
        "en",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert [span.lang for span in with_loanword.spans] == ["en"]


def test_falls_back_to_script_for_unseen_character_sequences(spark, profiles):
    cyrillic, greek = run_language_id(spark, profiles, "фэю", "αβγ δεζ")
    assert profiles.languages == ("de", "en", "ru")
    assert (cyrillic.lang_pred, cyrillic.score) == ("ru", pytest.approx(1))
    assert (greek.lang_pred, greek.score) == ("de", pytest.approx(1 / 3))


def test_handles_edge_case_duplicate_and_very_long_texts(spark, profiles):
    long_text = f"{generate_text(1, 20_000)} {generate_text(2, 30_000, 'de').upper()}"
    results = run_language_id(
        spark, profiles, *EDGE_CASE_TEXTS, "12 + 3", long_text, long_text
    )
    undetermined = [
        (row.text, row.score, row.spans) for row in results if row.lang_pred == "und"
    ]
    assert undetermined == [(text, 0, []) for text in (None, "", " \t\n ", "12 + 3")]
    assert all(0 <= row.score <= 1 for row in results)
    assert [row.lang_pred for row in results[-2:]] == ["de", "de"]


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    (row,) = run_language_id(
        spark, train_language_profiles(documents(spark, [])), "some words"
    )
    assert (row.lang_pred, row.score) == ("und", 0)
    assert run_language_id(spark, profiles) == []


def test_held_out_accuracy_meets_threshold(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_test_rows("documents")}
    held_out = language_report(spark, data_folder("sf0.01")).where("held_out").collect()
    assert len(held_out) > 150
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98
