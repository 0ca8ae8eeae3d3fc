"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Texts are tokenised into ASCII-lowercased words followed by one end token. Every n-gram of every training text is
counted and stored, with no pruning. The filter is built in shards and broadcast. If it exceeds the broadcast limit,
lookups are shuffled to the shards instead, which gives the same scores.

In addition to the model score, each text gets an exact add-one unigram score as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from boardfoot.llm.arrays import (
    groups_to_list_array,
    bounds_from_sizes,
    compress,
    decompress,
    extend_hash,
    group_sums,
    group_ids_from_bounds,
)
from boardfoot.llm.bloom import (
    FINGERPRINT,
    CountFilter,
    build_shard,
    expected_counts,
    assign_shards,
)
from boardfoot.llm.checkpoints import checkpoint_to_storage
from boardfoot.llm.columns import sanitize_text
from boardfoot.llm.tasks import (
    Columns,
    chunk_ranges,
    map_batches,
    map_cogroups,
    map_groups,
    iter_text_chunks,
)
from boardfoot.llm.text import Words, hash_strings, split_words
from boardfoot.llm.vocabulary import WordValueLookup, count_words, most_frequent_words

# Words are never empty, so the end token cannot collide with one. It is also the context of a text's first word.
END_TOKEN = ""

# The maximum interpolation weight of a context's own estimate, and the context count at which it gets half that weight.
_MAX_CONTEXT_WEIGHT = 0.5
_HALF_WEIGHT_COUNT = 1000.0

# Each task pre-aggregates counts over this many chunks, so frequent n-grams are shuffled less often.
_CHUNKS_PER_MESSAGE = 8

# Sharded lookups are deduplicated across this many chunks, so frequent n-grams are requested less often.
_CHUNKS_PER_GROUP = 4

_SCORES_SCHEMA = "n_tokens long, score double, n_known long, log_counts double, rare array<struct<word: string, uses: long>>"

Probe = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """Filter shards (``shard``, ``bits``) and exact word counts (``word``, ``count``), held in shared storage."""

    order: int
    tokens: int
    distinct_tokens: int
    shard_count: int
    shards: DataFrame
    word_counts: DataFrame


def train_ngram_model(
    docs: DataFrame,
    order: int = 2,
    text_column: str = "text",
    shard_ngrams: int = 2**19,
) -> NgramModel:
    """Train on all n-grams up to ``order``. Null texts are treated as empty, and duplicate rows count each time.

    N-grams are hash-partitioned into shards of about ``shard_ngrams`` each, so no context or source is a hot key.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    word_counts = count_words(docs, text_column, tokenise)
    num_tokens, vocab_size = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    shard_count = (num_tokens * (order - 1) + vocab_size) // shard_ngrams + 1

    def emit_unigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield _build_count_messages(
                hash_strings(batch["word"]), batch["count"].to_numpy(), shard_count
            )

    def emit_higher_order_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for chunks in batched(iter_text_chunks(batches), _CHUNKS_PER_MESSAGE):
            ngram_keys = [
                keys[is_complete]
                for chunk in chunks
                for keys, is_complete in _hash_ngrams(tokenise(chunk["text"]), order)[
                    1:
                ]
            ]
            if ngram_keys:
                yield _build_count_messages(
                    *np.unique(np.concatenate(ngram_keys), return_counts=True),
                    shard_count,
                )

    def build_shard_from_messages(messages: pa.Table) -> Columns:
        keys = _unpack(messages["keys"], FINGERPRINT)
        counts = _unpack(messages["counts"], np.float32)
        distinct_keys, index = np.unique(keys, return_inverse=True)
        return [messages["shard"][0].as_py()], [
            build_shard(distinct_keys, np.bincount(index, counts))
        ]

    schema = "shard long, keys binary, counts binary"
    shard_placeholders = docs.sparkSession.range(shard_count, numPartitions=1).select(
        "id", lit(b""), lit(b"")
    )
    texts = docs.select(sanitize_text(text_column).alias("text"))
    messages = map_batches(texts, emit_higher_order_counts, schema).union(
        map_batches(word_counts, emit_unigram_counts, schema)
    )
    shards = checkpoint_to_storage(
        map_groups(
            messages.union(shard_placeholders),
            ["shard"],
            build_shard_from_messages,
            "shard long, bits binary",
        ),
        "ngram-filter",
    )
    return NgramModel(order, num_tokens, vocab_size, shard_count, shards, word_counts)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_bytes: int = 256 * 1024 * 1024,
    max_shared_words: int = 2**19,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text: each order's relative frequency, interpolated with
    the next lower order. ``base_score`` is the log10 probability under exact add-one unigrams; to compute it, the
    counts of the ``max_shared_words`` most frequent words are broadcast, and the rest are joined.

    A null or empty text contains only the end token. Duplicate rows and null ids are scored normally, and other
    columns are ignored. A model trained on no texts assigns probability 1 to every text.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    frequent_counts = WordValueLookup(
        most_frequent_words(model.word_counts, max_shared_words)
    )
    scorer = sc.broadcast(
        _Scorer(model.order, model.tokens + model.distinct_tokens + 1, frequent_counts)
    )

    if model.shards.agg(F.sum(length("bits"))).first()[0] <= max_broadcast_bytes:
        bloom = sc.broadcast(_collect_filter(model.shards))

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
            return (
                scorer.value.score(chunk, bloom.value.levels)
                for chunk in iter_text_chunks(batches)
            )

        scored = map_batches(texts, score_batches, schema)
    else:
        scored = _score_with_sharded_filter(texts, model, scorer, schema)
    return _with_baseline(scored, model).withColumnRenamed("id", id_column)


def tokenise(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased words and append ``END_TOKEN``."""
    words = split_words(pc.ascii_lower(texts))
    index = np.insert(words.index, words.bounds[1:], len(words.distinct))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        index,
        words.bounds + np.arange(len(texts) + 1),
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    unigram_total: int
    frequent_counts: WordValueLookup

    def score(self, chunk: pa.RecordBatch, probe: Probe) -> Columns:
        """Return model scores, the partial baseline from frequent words, and the ``rare`` words left to look up."""
        tokens = tokenise(chunk["text"])
        exact_counts = self.frequent_counts.of(tokens.distinct).fill_null(0).to_numpy()
        is_frequent = (exact_counts > 0)[tokens.index]
        vocab_size = len(tokens.distinct)
        text_word_keys, occurrences = np.unique(
            (group_ids_from_bounds(tokens.bounds) * vocab_size + tokens.index)[
                ~is_frequent
            ],
            return_counts=True,
        )
        rare_words = pa.StructArray.from_arrays(
            [tokens.distinct.take(text_word_keys % vocab_size), pa.array(occurrences)],
            ["word", "uses"],
        )
        return (
            chunk["id"],
            np.diff(tokens.bounds),
            group_sums(np.log10(self._probabilities(tokens, probe)), tokens.bounds),
            group_sums(is_frequent, tokens.bounds),
            group_sums(np.log10(exact_counts + 1.0)[tokens.index], tokens.bounds),
            groups_to_list_array(
                rare_words,
                np.searchsorted(
                    text_word_keys // vocab_size, np.arange(len(chunk) + 1)
                ),
            ),
        )

    def _probabilities(self, tokens: Words, probe: Probe) -> np.ndarray:
        counts = expected_counts(probe(hash_strings(tokens.distinct)))[tokens.index]
        probabilities = (counts + 1) / self.unigram_total
        for keys, is_complete in _hash_ngrams(tokens, self.order)[1:]:
            # Prefix and suffix counts bound an n-gram's count, which saves probes and removes most false positives.
            context_counts = np.roll(counts, 1) * is_complete
            counts = np.minimum(context_counts, counts)
            candidates = np.flatnonzero(counts)
            counts[candidates] = np.minimum(
                counts[candidates], expected_counts(probe(keys[candidates]))
            )
            weight_per_count = _MAX_CONTEXT_WEIGHT / (
                context_counts + _HALF_WEIGHT_COUNT
            )
            probabilities += weight_per_count * (
                counts - context_counts * probabilities
            )
        return np.minimum(probabilities, 1.0)


def _hash_ngrams(tokens: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order, return the hash of the n-gram ending at each token and a mask of tokens with enough context."""
    token_hashes = hash_strings(tokens.distinct)[tokens.index]
    positions = np.arange(len(token_hashes)) - np.repeat(
        tokens.bounds[:-1], np.diff(tokens.bounds)
    )
    ngrams = [(token_hashes, positions >= 0)]
    for min_position in range(order - 1):
        ngrams.append(
            (
                extend_hash(np.roll(ngrams[-1][0], 1), token_hashes),
                positions >= min_position,
            )
        )
    return ngrams


def _build_count_messages(
    keys: np.ndarray, counts: np.ndarray, shard_count: int
) -> Columns:
    """Pack keys and counts by shard. Counts use float32, which is far more precise than the filter's quantised levels."""
    sort_idx = np.argsort(keys, kind="stable")
    return _pack_by_shard(
        shard_count, keys[sort_idx], counts[sort_idx].astype(np.float32)
    )


def _pack_by_shard(
    shard_count: int, sorted_keys: np.ndarray, *values: np.ndarray
) -> Columns:
    """Return one row per shard, with its key fingerprints and their values packed as bytes."""
    shards, shard_starts = np.unique(
        assign_shards(sorted_keys, shard_count), return_index=True
    )
    arrays = sorted_keys.astype(FINGERPRINT), *values
    return shards, *(
        [part.tobytes() for part in np.split(array, shard_starts)[1:]]
        for array in arrays
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _collect_filter(shards: DataFrame) -> CountFilter:
    """Stream the shards into a preallocated buffer, so the driver holds only one copy of the filter."""
    sizes = [
        size for _, size in sorted(shards.select("shard", length("bits")).collect())
    ]
    buffer = bytearray(sum(sizes))
    bounds = bounds_from_sizes(np.array(sizes))
    for shard, bits in shards.toLocalIterator():
        buffer[bounds[shard] : bounds[shard + 1]] = bits
    return CountFilter(buffer, sizes)


def _get_probe_keys(texts: pa.Array, order: int) -> np.ndarray:
    """Return the sorted, distinct keys of all n-grams that may be probed when scoring the texts."""
    chunks = (
        _hash_ngrams(tokenise(texts[rows]), order) for rows in chunk_ranges(texts)
    )
    sorted_keys = np.sort(
        np.concatenate(
            [keys[is_complete] for ngrams in chunks for keys, is_complete in ngrams]
        )
    )
    return sorted_keys[np.append(True, sorted_keys[1:] != sorted_keys[:-1])]


def _score_with_sharded_filter(
    texts: DataFrame, model: NgramModel, scorer: Broadcast, schema: str
) -> DataFrame:
    """Score texts in groups, with one shard lookup per distinct n-gram in each group.

    Each group is packed map-side into one compressed row and shuffled only once, to cogroup it with its lookup results.
    """
    order = model.order
    shard_count = model.shard_count

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunks in batched(iter_text_chunks(batches), _CHUNKS_PER_GROUP):
            yield [[compress(pa.concat_batches(chunks))]]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for group, packed in zip(batch["group"], batch["packed"], strict=True):
                shards, keys = _pack_by_shard(
                    shard_count,
                    _get_probe_keys(decompress(packed.as_py())["text"], order),
                )
                yield shards, keys, pa.repeat(group, len(shards))

    def probe_shard(requests: pa.Table, shard: pa.Table) -> Columns:
        bits = shard["bits"][0].as_py()
        bloom = CountFilter(bits, [len(bits)])
        packed_keys = requests["keys"].to_pylist()
        levels = [
            bloom.levels(np.frombuffer(keys, FINGERPRINT)).tobytes()
            for keys in packed_keys
        ]
        return (
            requests["group"].combine_chunks(),
            requests["shard"].combine_chunks(),
            levels,
        )

    def score_group(group: pa.Table, responses: pa.Table) -> Columns:
        rows = decompress(group["packed"][0].as_py())
        probe_keys = _get_probe_keys(rows["text"], order)
        levels = _unpack(responses.sort_by("shard")["levels"], np.uint8)
        return scorer.value.score(
            rows, lambda keys: levels[np.searchsorted(probe_keys, keys)]
        )

    # Checkpoint because a retried task could produce different groups, which would no longer match the responses.
    with_group_ids = map_batches(texts, pack_groups, "packed binary").withColumn(
        "group", monotonically_increasing_id()
    )
    grouped = checkpoint_to_storage(with_group_ids, "ngram-texts")
    requests = map_batches(
        grouped, build_requests, "shard long, keys binary, group long"
    )
    responses = map_cogroups(
        requests,
        model.shards,
        ["shard"],
        probe_shard,
        "group long, shard long, levels binary",
    )
    return map_cogroups(grouped, responses, ["group"], score_group, schema)


def _with_baseline(scored: DataFrame, model: NgramModel) -> DataFrame:
    rows = checkpoint_to_storage(
        scored.withColumn("row", monotonically_increasing_id()), "ngram-scores"
    )
    known_rare_words = rows.select("row", inline("rare")).join(
        model.word_counts, "word"
    )
    rare_totals = known_rare_words.groupBy("row").agg(
        F.sum("uses").alias("rare_known"),
        F.sum(col("uses") * log10(col("count") + 1)).alias("rare_logs"),
    )
    log_denominators = col("n_tokens") * math.log10(
        model.tokens + model.distinct_tokens + 1
    )
    return rows.join(rare_totals, "row", "left").select(
        "id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (col("log_counts") + zeroifnull("rare_logs") - log_denominators).alias(
            "base_score"
        ),
        "score",
    )
