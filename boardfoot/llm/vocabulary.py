"""Corpus word counts and a compact, broadcastable lookup table for the most frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, octet_length
from pyspark.sql.pandas.types import to_arrow_schema

from boardfoot.llm.arrays import compress, decompress
from boardfoot.llm.checkpoints import checkpoint_to_storage
from boardfoot.llm.columns import sanitize_text
from boardfoot.llm.tasks import Columns, map_batches, release_memory, iter_text_chunks
from boardfoot.llm.text import Words, hash_strings

# Longer words are excluded from lookup tables, so a table's word count bounds its size in bytes.
MAX_TABLE_WORD_BYTES = 48

_LEVELS_PER_DOUBLING = 8

# Insert in batches because the temporary arrays are several times larger than the table's slot array.
_INSERT_BATCH_SIZE = 2**15


def count_words(
    docs: DataFrame, text_column: str, tokenize: Callable[[pa.Array], Words]
) -> DataFrame:
    """Return each distinct ``word`` with its exact ``count``, checkpointed to shared storage.

    Counts are pre-aggregated, so each task shuffles a word only once regardless of its frequency.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = tokenize(chunk["text"])
            yield words.distinct, words.counts()

    partial_counts = map_batches(
        docs.select(sanitize_text(text_column).alias("text")),
        count_chunks,
        "word string, count long",
    )
    return checkpoint_to_storage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def most_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short words, using a histogram cutoff to avoid a sort."""
    short_words = counts.where(octet_length("word") <= MAX_TABLE_WORD_BYTES)
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    cumulative_count = 0
    for bucket_id, bucket_size in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += bucket_size
        if cumulative_count > max_words:
            return short_words.where(bucket > bucket_id)
    return short_words


class WordTable:
    """An open-addressing hash table mapping distinct words to their indices, backed by two flat arrays.

    Hash matches are verified by comparing the words, so lookups are exact.
    """

    def __init__(self, words: pa.Array) -> None:
        self._words = words.cast(pa.string())
        self._slots = np.full(2 << len(words).bit_length(), -1, np.int32)
        for offset in range(0, len(words), _INSERT_BATCH_SIZE):
            self._insert(words.slice(offset, _INSERT_BATCH_SIZE), offset)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the array the table was built from, or -1 if it is missing."""
        indices = np.full(len(words), -1)
        pending = np.arange(len(words))
        slots = self._home_slots(words)
        while len(pending):
            entries = self._slots[slots]
            is_occupied = entries >= 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = entries[is_occupied]
            is_match = pc.equal(
                self._words.take(entries), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_match]] = entries[is_match]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        return indices

    def _insert(self, words: pa.Array, offset: int) -> None:
        pending = offset + np.arange(len(words))
        slots = self._home_slots(words)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _home_slots(self, words: pa.Array) -> np.ndarray:
        return (hash_strings(words) & np.uint64(len(self._slots) - 1)).astype(np.int64)


class WordValueLookup:
    """A broadcastable word-to-value lookup for a bounded vocabulary.

    Rows are compressed on the executors and decompressed lazily on a worker's first lookup.
    """

    def __init__(self, rows: DataFrame) -> None:
        compressed_rows = map_batches(
            rows.toDF("word", "value"), _compress_batches, "packed binary"
        ).collect()
        self._packed = [row.packed for row in compressed_rows]
        self._schema = to_arrow_schema(rows.toDF("word", "value").schema.toNullable())

    def of(self, words: pa.Array) -> pa.Array:
        """Return each word's value, or null for out-of-vocabulary words."""
        table, values = self._unpacked
        indices = table.find(words)
        return values.take(pa.array(indices, mask=indices < 0))

    @cached_property
    def _unpacked(self) -> tuple[WordTable, pa.Array]:
        """The word table and its values, decompressed one column at a time to avoid holding two full copies."""
        words, values = self._column(0), self._column(1)
        self._packed.clear()
        release_memory()
        return WordTable(words), values

    def _column(self, index: int) -> pa.Array:
        data_type = self._schema.types[index]
        chunks = [
            decompress(compressed, [index])[0].cast(data_type)
            for compressed in self._packed
        ]
        return pa.concat_arrays([pa.array([], data_type), *chunks])


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield [[compress(batch)]]
