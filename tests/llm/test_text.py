"""Tests for the vectorized text splitters and lookup tables against regex and plain Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from boardfoot.llm import tasks
from boardfoot.llm.arrays import group_sums
from boardfoot.llm.text import PRETOKEN_PATTERN, Words, split_pretokens, split_words
from boardfoot.llm.vocabulary import WordTable, most_frequent_words
from boardfoot.sources.literals import create_dataframe
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.text("' \n\t\x0b stremvldé日1½.😀", max_size=20), min_size=1, max_size=5
)


def unflatten_words(words: Words) -> list[list[str]]:
    flat_words = words.distinct.take(words.index).to_pylist()
    return [
        flat_words[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@given(TEXTS)
@settings(max_examples=500, deadline=None)
def test_split_pretokens_matches_reference_regex(texts):
    sliced_array = pa.array(["skipped", *texts])[1:]
    assert unflatten_words(split_pretokens(sliced_array)) == [
        regex.findall(PRETOKEN_PATTERN, text) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    assert unflatten_words(split_words(pa.array(texts))) == list(map(words_of, texts))


@given(
    st.lists(st.text("abé", max_size=4), unique=True),
    st.lists(st.text("abé", max_size=4)),
)
@settings(deadline=None)
def test_word_table_returns_index_or_minus_one(vocabulary, lookup_words):
    indices = WordTable(pa.array(vocabulary, pa.string())).find(
        pa.array(lookup_words, pa.string())
    )
    assert indices.tolist() == [
        vocabulary.index(word) if word in vocabulary else -1 for word in lookup_words
    ]


def test_large_word_table_is_built_in_batches():
    words = pa.array([f"w{number}" for number in range(100_000)])
    assert WordTable(words[:70_000]).find(words).tolist() == [
        *range(70_000),
        *[-1] * 30_000,
    ]


def test_most_frequent_words_respects_limit(spark):
    rows = [("the", 90), ("x" * 100, 80), ("of", 20), ("tied", 3), ("also", 3)]
    counts_df = create_dataframe(spark, rows, "word string, count long")
    assert {row.word for row in most_frequent_words(counts_df, 3).collect()} == {
        "the",
        "of",
    }


def test_chunks_cover_batch_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 10)
    texts = pa.array(["", "abc", "x" * 35, "", "defg", "hi"])
    chunks = [texts[row_slice].to_pylist() for row_slice in tasks.chunk_ranges(texts)]
    assert chunks == [["", "abc"], ["x" * 35, ""], ["defg", "hi"]]


def test_empty_groups_sum_to_zero():
    assert group_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
