"""Byte-level BPE encoding and decoding, with merges implemented using Spark higher-order functions.

``merge_word`` folds over a word's bytes, applying merges in rank order using a literal rank map. ``encode`` applies it
to distinct words only: once per corpus for frequent words, whose token ids are then broadcast, and once per text for
that text's remaining words. Neither the texts nor their word sequences are shuffled.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    from_json,
    get,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from boardfoot.llm.arrays import groups_to_list_array, bounds_from_sizes
from boardfoot.llm.columns import unique_column_name
from boardfoot.llm.tasks import with_text_results
from boardfoot.llm.text import split_pretokens
from boardfoot.llm.vocabulary import WordValueLookup, count_words, most_frequent_words

Ranks = Mapping[bytes, int]

# The Spark fold is quadratic in word length. Longer words use an equivalent heap-based implementation.
MAX_FOLDED_BYTES = 255

# A token boundary is packed into one integer (rank in the high bits, position in the low), so the minimum merges next.
_POSITION_BITS = 9
_NO_RANK = 2**21


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_column: str = "text",
    max_shared_words: int = 2**20,
) -> DataFrame:
    """Add ``token_ids`` by splitting each full text into pre-tokens and encoding each one, without special tokens.

    Null or empty texts produce no ids. All rows are preserved, including duplicates, and an existing ``token_ids``
    column is replaced. On equal ranks, the leftmost pair merges first. ``max_shared_words`` limits the size of the
    broadcast lookup table of frequent words; it affects performance only, not the result.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_RANK
    ):
        raise ValueError(
            f"a byte-level vocabulary needs all 256 single bytes, and ranks below {_NO_RANK}"
        )
    spark = docs.sparkSession
    rank_map = _build_rank_map(ranks)

    frequent_words = most_frequent_words(
        count_words(docs, text_column, split_pretokens), max_shared_words
    )
    encoded_words = frequent_words.select(
        "word",
        _let(rank_map, lambda lookup: merge_word(col("word"), lookup)).alias("ids"),
    )
    broadcast_encoder = spark.sparkContext.broadcast(
        _WordLookupEncoder(WordValueLookup(encoded_words), dict(ranks))
    )

    draft_column = unique_column_name(docs, "_draft")
    schema = f"{draft_column} struct<runs: array<array<int>>, gaps: array<int>, words: array<string>>"
    partially_encoded = with_text_results(
        docs, text_column, lambda texts: [broadcast_encoder.value.draft(texts)], schema
    )
    return partially_encoded.withColumn(
        "token_ids", _encode_remaining_words(col(draft_column), rank_map)
    ).drop(draft_column)


def decode(token_ids: Column, ranks: Ranks) -> Column:
    """Decode token ids to bytes. Null input returns null, and out-of-vocabulary ids decode to U+FFFD."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return concat_token_bytes(
        token_ids, [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
    )


def concat_token_bytes(
    token_ids: Column, token_bytes: Sequence[bytes | None]
) -> Column:
    """Look up the bytes of each token id and concatenate them."""
    base64_tokens = [
        None if token is None else base64.b64encode(token).decode()
        for token in token_bytes
    ]
    # Casts between binary and string preserve the bytes, and only strings can be joined in linear time.
    lookup = from_json(lit(json.dumps(base64_tokens)), "array<binary>").cast(
        "array<string>"
    )
    return array_join(
        transform(token_ids, lambda token_id: get(lookup, token_id)), "", "�"
    ).cast("binary")


def merge_word(word: Column, rank_map: Column) -> Column:
    """Encode a word of up to ``MAX_FOLDED_BYTES`` by merging its lowest-ranked pair until no merge applies."""
    return _let(
        F.hex(word).cast("binary"),
        lambda hex_digits: _merge_bytes(hex_digits, rank_map),
    )


def _merge_bytes(hex_digits: Column, rank_map: Column) -> Column:
    """Apply BPE merges to a hex-encoded word and return its token ids.

    The accumulator holds a null sentinel followed by the boundaries before, between and after the tokens. Each
    boundary stores the merge rank of the two tokens that follow it. Positions are 1-based and count hex digits.
    """

    def lookup_rank(start: Column, end: Column) -> Column:
        token = substring(hex_digits, start, end - start)
        return get(rank_map, (crc32(token) % size(rank_map)).cast("int"))[token]

    def pack_boundary(start: Column, end: Column) -> Column:
        return shiftleft(
            coalesce(lookup_rank(start, end), lit(_NO_RANK)), _POSITION_BITS
        ).bitwiseOR(start)

    def get_position(boundaries: Column, index: Column) -> Column:
        return get(boundaries, index).bitwiseAND(2**_POSITION_BITS - 1)

    def remove_boundary(boundaries: Column, index: Column) -> Column:
        previous = pack_boundary(
            get_position(boundaries, index - 2), get_position(boundaries, index + 1)
        )
        merged = pack_boundary(
            get_position(boundaries, index - 1), get_position(boundaries, index + 2)
        )
        return concat(
            F.slice(boundaries, 1, index - 2),
            array(previous, merged),
            F.slice(boundaries, index + 2, size(boundaries)),
        )

    def merge_best_pair(boundaries: Column, _: Column) -> Column:
        best = array_min(boundaries)
        merged = _let(
            array_position(boundaries, best).cast("int"),
            lambda index: remove_boundary(boundaries, index),
        )
        return when(best < _NO_RANK << _POSITION_BITS, merged).otherwise(boundaries)

    def to_token_ids(boundaries: Column) -> Column:
        token_indices = sequence(lit(1), size(boundaries) - 2)
        return transform(
            token_indices,
            lambda index: lookup_rank(
                get_position(boundaries, index), get_position(boundaries, index + 1)
            ),
        )

    end = length(hex_digits) + 1
    starts = sequence(lit(1), end, lit(2))
    byte_boundaries = transform(
        starts, lambda start: pack_boundary(start, when(start + 4 <= end, start + 4))
    )
    initial_state = concat(array(lit(None).cast("int")), byte_boundaries)
    steps = array_repeat(lit(0), shiftright(end, 1) - 1)
    word_rank = lookup_rank(lit(1), end)
    return when(word_rank.isNotNull(), array(word_rank)).otherwise(
        aggregate(steps, initial_state, merge_best_pair, to_token_ids)
    )


def _build_rank_map(ranks: Ranks) -> Column:
    """Build a literal rank lookup, bucketed into small maps by CRC32 because Spark map lookups are linear scans."""
    buckets: list[dict[str, int]] = [{} for _ in range(len(ranks) // 2)]
    for token, rank in ranks.items():
        hex_digits = token.hex().upper()
        buckets[zlib.crc32(hex_digits.encode()) % len(buckets)][hex_digits] = rank
    return from_json(lit(json.dumps(buckets)), "array<map<string, int>>").cast(
        "array<map<binary, int>>"
    )


def _encode_remaining_words(draft: Column, rank_map: Column) -> Column:
    def interleave(encoded_words: Column) -> Column:
        def append_gap_ids(run: Column, gap: Column) -> Column:
            return when(gap.isNull(), array(run)).otherwise(
                array(run, get(encoded_words, gap))
            )

        return flatten(flatten(zip_with(draft["runs"], draft["gaps"], append_gap_ids)))

    return _let(
        _let(
            rank_map,
            lambda lookup: transform(
                draft["words"], lambda word: merge_word(word, lookup)
            ),
        ),
        interleave,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return get(transform(array(value), body), 0)


@dataclass(frozen=True)
class _WordLookupEncoder:
    frequent: WordValueLookup
    ranks: Ranks

    def draft(self, texts: pa.Array) -> pa.StructArray:
        """Partially encode each text as ``runs`` of ids, with ``gaps`` indexing its distinct unencoded ``words``."""
        words = split_pretokens(texts)
        encoded = self._ids_of(words.distinct).take(words.index)
        id_bounds = bounds_from_sizes(encoded.value_lengths().fill_null(0).to_numpy())

        gaps = np.flatnonzero(encoded.is_null().to_numpy(zero_copy_only=False))
        gap_bounds = np.searchsorted(gaps, words.bounds)
        runs = groups_to_list_array(
            encoded.flatten(), id_bounds[np.sort(np.concatenate([words.bounds, gaps]))]
        )

        gap_text_indices = np.searchsorted(words.bounds, gaps, "right") - 1
        stride = len(words.distinct) + 1
        unencoded_keys, key_indices = np.unique(
            gap_text_indices * stride + words.index[gaps], return_inverse=True
        )
        unencoded_bounds = np.searchsorted(
            unencoded_keys // stride, np.arange(len(texts) + 1)
        )
        fields = {
            "runs": groups_to_list_array(runs, gap_bounds + np.arange(len(texts) + 1)),
            "gaps": groups_to_list_array(
                key_indices - unencoded_bounds[gap_text_indices], gap_bounds
            ),
            "words": groups_to_list_array(
                words.distinct.take(unencoded_keys % stride), unencoded_bounds
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for frequent and very long words, and null for words left to ``merge_word``."""
        ids = self.frequent.of(words)
        long_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() > MAX_FOLDED_BYTES
        )
        long_ids = [
            _merge_long_word(word.encode(), self.ranks)
            for word in words.take(long_indices).to_pylist()
        ]
        order = np.arange(len(words))
        order[long_indices] = len(words) + np.arange(len(long_indices))
        return pa.concat_arrays([ids, pa.array(long_ids, ids.type)]).take(order)


def _merge_long_word(word: bytes, ranks: Ranks) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
