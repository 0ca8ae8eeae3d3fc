"""Exact token counts for a byte-level BPE tokenizer, computed without a shuffle.

A text's token count is the sum over its pre-tokens, most of which are a small set of frequent words. Counts for those
come from a broadcast hash table. The rest come from a per-worker cache that falls back to the tokenizer on a miss.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from boardfoot.llm.arrays import bounds_from_sizes, group_sums
from boardfoot.llm.columns import sanitize_text
from boardfoot.llm.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    with_text_results,
)
from boardfoot.llm.text import split_pretokens
from boardfoot.llm.vocabulary import MAX_TABLE_WORD_BYTES, WordTable

# Only texts up to this size are sampled, so the row count bounds the sample's size in bytes.
_MAX_SAMPLED_TEXT_BYTES = 16 * 1024


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text_column: str = "text",
    table_words: int = 2**17,
    cache_words: int = 2**19,
    sample_rows: int = 5000,
) -> DataFrame:
    """Add ``n_tokens``: each text's token count per the ``tokenizers`` library, with no extra tokens or truncation.

    A special token that appears in a text counts as one token. Null or empty texts have a count of 0. All rows are
    preserved, including duplicates, and an existing ``n_tokens`` column is replaced.

    The lookup table holds the ``table_words`` most frequent pre-tokens from about ``sample_rows`` texts, and each
    worker caches up to ``cache_words`` more. These parameters affect memory usage and speed, but never the counts.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_plain_byte_level(json.loads(definition))
    top_words = _frequent_pretokens(
        docs.select(sanitize_text(text_column).alias("text")), table_words, sample_rows
    )
    counter = docs.sparkSession.sparkContext.broadcast(
        _TokenCounter(definition, top_words, cache_words)
    )
    return with_text_results(
        docs, text_column, lambda texts: [counter.value.count(texts)], "n_tokens long"
    )


def _require_plain_byte_level(definition: dict) -> None:
    """Validate that the tokenizer splits texts exactly as this module does, so pre-token counts can be summed."""
    config = definition["pre_tokenizer"] or {}
    is_plain = (
        config.get("type") == "ByteLevel"
        and config.get("use_regex", True)
        and not config["add_prefix_space"]
    )
    has_flags = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in definition["added_tokens"]
    )
    if (
        not is_plain
        or has_flags
        or definition["normalizer"]
        or definition["model"].get("dropout")
    ):
        raise ValueError(
            "only byte-level tokenizers without normalizer, prefix space or dropout are supported"
        )


def _frequent_pretokens(
    texts: DataFrame, table_words: int, sample_rows: int
) -> pa.Array:
    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = split_pretokens(chunk["text"])
            is_short = (
                pc.binary_length(words.distinct).to_numpy() <= MAX_TABLE_WORD_BYTES
            )
            yield words.distinct.filter(is_short), words.counts()[is_short]

    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    short_texts = sample.where(octet_length("text") <= _MAX_SAMPLED_TEXT_BYTES)
    partial_counts = map_batches(
        short_texts, count_pretokens, "word string, count long"
    )
    totals = partial_counts.toArrow().group_by("word").aggregate([("count", "sum")])
    return totals.sort_by([("count_sum", "descending")])["word"][
        :table_words
    ].combine_chunks()


class _TokenCounter:
    """Broadcast token counter. Workers reuse their copy of a broadcast, so the cache persists across tasks."""

    def __init__(self, definition: str, top_words: pa.Array, cache_words: int) -> None:
        self._definition = definition
        special_tokens = sorted(
            (token["content"] for token in json.loads(definition)["added_tokens"]),
            key=len,
        )
        self._special_pattern = "|".join(map(re.escape, reversed(special_tokens)))
        self._table = WordTable(top_words)
        self._table_lengths = _encoded_lengths(
            _load_tokenizer(definition), top_words.to_pylist()
        ).astype(np.uint8)
        self._cache_words = cache_words
        self._cache: dict[str, int] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._special_pattern:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special_pattern)
        n_segments = segments.value_lengths().to_numpy()
        return (
            group_sums(
                self._count_ordinary(segments.flatten()), bounds_from_sizes(n_segments)
            )
            + n_segments
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        words = split_pretokens(texts)
        positions = self._table.find(words.distinct)
        is_miss = positions < 0
        lengths = np.empty(len(positions), np.int64)
        lengths[~is_miss] = self._table_lengths[positions[~is_miss]]
        lengths[is_miss] = self._cached_lengths(
            words.distinct.filter(is_miss).to_numpy(zero_copy_only=False)
        )
        return group_sums(lengths[words.index], words.bounds)

    def _cached_lengths(self, words: np.ndarray) -> np.ndarray:
        lengths = np.array([self._cache.get(word, -1) for word in words], np.int64)
        uncached_words = words[lengths < 0].tolist()
        lengths[lengths < 0] = new_lengths = _encoded_lengths(
            self._tokenizer, uncached_words
        )
        entries = zip(uncached_words, new_lengths.tolist(), strict=True)
        self._cache.update(
            entry for entry in entries if len(entry[0]) <= MAX_TABLE_WORD_BYTES
        )
        if len(self._cache) > self._cache_words:
            self._cache.clear()
        return lengths


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded_lengths(tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
