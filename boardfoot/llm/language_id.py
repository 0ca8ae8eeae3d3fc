"""Language identification with support for mixed-language texts.

A word's script determines its candidate languages. Character n-gram models score the word for each candidate, and the
Viterbi algorithm finds the best label sequence for the text, with a penalty for each language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from boardfoot.llm.arrays import groups_to_list_array, group_sums, group_ids_from_bounds
from boardfoot.llm.columns import sanitize_text
from boardfoot.llm.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    with_text_results,
)
from boardfoot.llm.text import LETTER, Characters, Words, character_classes
from boardfoot.llm.viterbi import viterbi

UNDETERMINED = "und"

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# With the fixed number of n-gram buckets, this keeps a model within 64 MiB.
MAX_LANGUAGES = 256

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 4

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01

# Weight for interpolating each language's n-gram model with the mean over all languages.
_SMOOTHING = 0.05

# Per-word penalties in nats: the cap on the n-gram penalty, and the penalty for a script the language does not use.
_MAX_SPELLING_COST = 6.0
_FOREIGN_SCRIPT_COST = 50.0

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained model. ``log_probabilities`` is indexed by (n-gram bucket, language), ``scripts`` by (script, language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return log-likelihoods by (word, language), relative to the best candidate; all 0 for an unknown script."""
        buckets, bounds, scripts = _extract_features(words)
        scores = group_sums(
            sum(
                self.log_probabilities.take(bucket_ids, axis=0)
                for bucket_ids in buckets
            ),
            bounds,
        )
        is_candidate = self.scripts[scripts]
        best_scores = scores.max(
            axis=1, where=is_candidate, initial=-np.inf, keepdims=True
        )
        # Each character appears in several overlapping n-grams, so rescale to avoid overcounting its evidence.
        spelling_scores = np.maximum(
            (scores - best_scores) / _MAX_NGRAM_LENGTH, -_MAX_SPELLING_COST
        )
        foreign_script_scores = np.float32(-_FOREIGN_SCRIPT_COST) * is_candidate.any(
            axis=1, keepdims=True
        )
        return np.where(is_candidate, spelling_scores, foreign_script_scores)


def train_language_profiles(
    docs: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageProfiles:
    """Train on n-gram and script counts from all labelled texts containing a letter. Duplicate rows count each time."""
    labelled = docs.select(
        sanitize_text(text_column).alias("text"),
        col(label_column).cast("string").alias("label"),
    )
    counts = map_batches(
        labelled.dropna(), _count_features, "label string, feature int, count long"
    )
    totals = counts.groupBy("label", "feature").agg(F.sum("count").alias("count"))
    per_language = totals.groupBy("label").agg(
        collect_list(struct("feature", "count")).alias("counts")
    )
    collected = per_language.limit(MAX_LANGUAGES + 1).toArrow().sort_by("label")
    _validate_language_count(len(collected))

    count_matrix = np.zeros((_NUM_BUCKETS + _NUM_SCRIPTS, len(collected)))
    for lang_idx, entries in enumerate(collected["counts"]):
        count_matrix[entries.values.field("feature").to_numpy(), lang_idx] = (
            entries.values.field("count").to_numpy()
        )
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(count_matrix, [_NUM_BUCKETS])
    )
    background = (
        ngram_freqs.sum(axis=1, keepdims=True) / max(len(collected), 1)
        + 1 / _NUM_BUCKETS
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING * background / 2
    ).astype(np.float32)
    return LanguageProfiles(
        tuple(collected["label"].to_pylist()),
        log_probabilities,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    switch_cost: float = 15.0,
) -> DataFrame:
    """Add language ``spans`` for the whole text, the dominant language ``lang_pred``, and its ``score``.

    Span offsets are in code points, with an exclusive ``end``. The dominant language has the most letters; ties go to
    the first by name. The score, from 0 to 1, is its fraction of the letters times its probability for those words.
    Null texts, empty texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if
    ``profiles`` is empty. All rows are preserved, including duplicates, and existing columns with these three names
    are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_text_results(
        docs,
        text_column,
        lambda texts: _identify_chunk(texts, broadcast_profiles.value, switch_cost),
        _RESULT_SCHEMA,
    )


def _identify_chunk(
    texts: pa.Array, profiles: LanguageProfiles, switch_cost: float
) -> Columns:
    num_texts = len(texts)
    num_languages = len(profiles.languages)
    if not num_languages:
        return [UNDETERMINED] * num_texts, [0.0] * num_texts, [[]] * num_texts
    words, starts, ends = _find_letter_runs(texts)
    scores = profiles.word_scores(words.distinct).take(words.index, axis=0)
    labels = viterbi(scores, words.bounds, switch_cost)
    text_ids = group_ids_from_bounds(words.bounds)

    text_lang_keys = text_ids * num_languages + labels
    letter_counts = np.bincount(
        text_lang_keys, ends - starts, num_texts * num_languages
    ).reshape(num_texts, num_languages)
    dominant_lang = letter_counts.argmax(axis=1)
    log_likelihoods = group_sums(
        scores * (labels == dominant_lang[text_ids])[:, None], words.bounds
    ).astype(np.float64)
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    confidence = (
        letter_fraction * odds[np.arange(num_texts), dominant_lang] / odds.sum(axis=1)
    )

    lang_names = pa.array([*profiles.languages, UNDETERMINED])
    first_word_idx = np.flatnonzero(np.diff(text_lang_keys, prepend=-1))
    last_word_idx = np.flatnonzero(np.diff(text_lang_keys, append=-1))
    fields = [
        lang_names.take(labels[first_word_idx]),
        pa.array(starts[first_word_idx]),
        pa.array(ends[last_word_idx]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    predicted = lang_names.take(
        np.where(letter_counts.any(axis=1), dominant_lang, num_languages)
    )
    return (
        predicted,
        confidence,
        groups_to_list_array(spans, np.searchsorted(first_word_idx, words.bounds)),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[str, np.ndarray] = {}
    for chunk in iter_text_chunks(batch.sort_by("label") for batch in batches):
        for label in chunk["label"].unique().to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["label"], label))
            totals[label] = totals.get(label, 0) + _feature_counts(texts)
            _validate_language_count(len(totals))
    for label, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.repeat(label, len(feature_ids)), feature_ids, counts[feature_ids]


def _feature_counts(texts: pa.Array) -> np.ndarray:
    """Return the n-gram count per bucket, followed by the word count per script."""
    words, _, _ = _find_letter_runs(texts)
    buckets, bounds, scripts = _extract_features(words.distinct)
    word_counts = words.counts().astype(np.float64)
    weights = np.repeat(word_counts, np.diff(bounds))
    ngram_counts = sum(
        np.bincount(bucket_ids, weights, _NUM_BUCKETS) for bucket_ids in buckets
    )
    return np.concatenate(
        [ngram_counts, np.bincount(scripts, word_counts, _NUM_SCRIPTS)]
    ).astype(np.int64)


def _validate_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different language labels"
        )


def _find_letter_runs(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return runs of same-script letters, with their start and end offsets within each text."""
    characters = Characters(texts)
    scripts = _script_table().take(characters.points)
    run_bounds = np.flatnonzero(characters.changes(scripts))
    letter_runs = np.flatnonzero(scripts[run_bounds[:-1]])
    words = Words.of(
        characters.between(run_bounds).take(letter_runs),
        np.searchsorted(run_bounds[letter_runs], characters.bounds),
    )
    text_starts = np.repeat(characters.bounds[:-1], np.diff(words.bounds))
    return (
        words,
        run_bounds[letter_runs] - text_starts,
        run_bounds[letter_runs + 1] - text_starts,
    )


def _extract_features(
    words: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, the word bounds and each word's script.

    There is one bucket array per n-gram length, with an entry for the n-gram ending at each character. Words are
    lowercased and given a trailing space. An n-gram that would start before its word is truncated at a leading space.
    """
    characters = Characters(pc.binary_join_element_wise(pc.utf8_lower(words), "", " "))
    code_points = characters.points
    word_starts = characters.bounds[:-1]
    buckets = []
    hashes = np.zeros(len(code_points), np.uint32)
    for _ in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
        hashes = np.roll(hashes, 1)
        hashes[word_starts] = 0x20202020
    return buckets, characters.bounds, _script_table().take(code_points[word_starts])


@cache
def _script_table() -> np.ndarray:
    """Build the code point to script id lookup: 0 for non-letters, 1 for unlisted scripts, 2 and up for listed ones."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * (character_classes() == LETTER)
