"""Detect and mask credentials in text.

Three regexes match known secret formats. Every long run of key-like characters is also scored by two character-level
Markov models, one trained on random strings and one on ordinary identifiers. A substring is flagged as a secret if it
is much more likely under the first model, regardless of any name or path surrounding it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    translate,
    unhex,
    upper,
    xxhash64,
)

from boardfoot.llm.columns import unique_column_name, sanitize_text
from boardfoot.llm.tasks import with_text_results

# Span kinds, in tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Maps each regex-detected kind to (pattern, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# The key alphabet, the minimum key length, and the pattern for candidates that the Markov models score.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
MIN_KEY_LENGTH = 16
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_=-]{{{MIN_KEY_LENGTH},}}"

# Patterns that split a candidate into assignment sides, path segments and individual words.
_SIDE = re.compile(r"[^=]+(?:=+$)?")
_STEP = re.compile(r"[^=/]+")
_WORD = re.compile(r"[^=/_-]+")

# Common words in source code, paths and URLs, so the model learns identifiers even when the corpus is prose.
CODE_WORDS = """
abstract access account adapter address application archive array async attribute authentication background backup
base binary block browser buffer build button cache callback category change check child class client column command
common component config connection content context controller count create current customer data database debug
default delete description development dialog directory display document download element email engine error event
example exception execute export factory field file filter format framework function get global group handler header
height helper home http image implementation import index information input instance interface internal item java
json key language layout length library line link list listener load local lookup manager map maximum memory message
method model module name network node number object option output package page parameter path policy product project
property provider public python query queue reader release report request resource response result return schema
search security server service session set settings share size source standard start state status stream string
support system table template test text thread time type update user utils value version view window with worker
""".split()

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_SYMBOLS = np.zeros(128, np.int64)
_SYMBOLS[list(ALPHABET.encode())] = np.arange(len(ALPHABET))

# Weight of the uniform distribution mixed into each model, so a single unseen bigram can't dominate the score.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each character transition, for random strings versus ordinary identifiers."""

    log_ratios: np.ndarray

    def bits(self, value: str) -> np.ndarray:
        """Return the log-likelihood ratio of each character after the first, for a string over ``ALPHABET``."""
        symbols = _SYMBOLS[np.frombuffer(value.encode(), np.uint8)]
        return self.log_ratios[symbols[:-1], symbols[1:]]

    def bits_per_character(self, value: str) -> float:
        """Return the mean log-likelihood ratio of a string over ``ALPHABET``; positive if it looks random."""
        return float(self.bits(value).mean())


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on rows of ``value`` and ``is_secret``.

    Rows with a null are skipped. Characters outside ``ALPHABET`` are also skipped, which bounds the number of counts
    collected to the driver.
    """
    bigrams = regexp_extract_all("value", lit(f"(?=([{re.escape(ALPHABET)}]{{2}}))"))
    transitions = samples.where(col("is_secret").isNotNull()).select(
        "is_secret", explode(bigrams).alias("pair")
    )
    counts = np.full((2, len(ALPHABET), len(ALPHABET)), 0.5)
    for is_secret, bigram, count in (
        transitions.groupBy("is_secret", "pair").count().collect()
    ):
        counts[
            int(is_secret), ALPHABET.index(bigram[0]), ALPHABET.index(bigram[1])
        ] += count
    p_benign, p_random = (1 - _SMOOTHING) * counts / counts.sum(
        axis=2, keepdims=True
    ) + _SMOOTHING / len(ALPHABET)
    return RandomnessModel(np.log2(p_random / p_benign))


def generate_labelled_samples(
    docs: DataFrame, text_column: str = "text", sample_rows: int = 5000
) -> DataFrame:
    """Generate synthetic training data: keys in common encodings and identifiers in common naming styles.

    Each identifier is built from three ``CODE_WORDS``, or from three words of one of at most ``sample_rows`` texts,
    which adapts the model to the languages in the corpus.
    """
    seed = col("seed")
    texts = docs.select(sanitize_text(text_column).alias("text")).withColumn(
        "seed", xxhash64("text")
    )
    sample = texts.where(pmod(seed, lit(max(docs.count(), 1))) < sample_rows)
    corpus_words = regexp_extract_all("text", lit(r"(?<!\S)([A-Z]?[a-z]+)[.,]?(?!\S)"))
    tokenized = sample.select("seed", corpus_words.alias("words")).where(
        size("words") > 0
    )
    from_corpus = tokenized.select(
        "seed", _generate_identifier(col("words"), seed).alias("value")
    )

    seeds = docs.sparkSession.range(sample_rows, numPartitions=1).toDF("seed")
    from_code = seeds.select(
        "seed",
        _generate_identifier(split(lit(" ".join(CODE_WORDS)), " "), seed).alias(
            "value"
        ),
    )
    negatives = (
        from_corpus.orderBy("seed")
        .limit(sample_rows)
        .union(from_code)
        .withColumn("is_secret", lit(False))
    )
    return negatives.union(
        seeds.select("seed", _generate_random_key(seed), lit(True))
    ).drop("seed")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_bits: float = 0.75,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each span, in code points, ordered by start.

    Spans of different kinds may overlap. A substring of at least ``MIN_KEY_LENGTH`` characters, anywhere in a
    candidate, is reported as ``random`` if it scores at least ``min_bits`` per character and is not already covered by
    other spans. Texts are scanned in full; null or empty texts have no spans. All rows are preserved, including
    duplicates, and an existing ``secrets`` column is replaced.
    """
    return with_text_results(
        docs,
        text_column,
        lambda texts: [_scan(texts, model, min_bits)],
        f"secrets {SPANS_SCHEMA}",
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_bits: float = 0.75,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each span reported by ``find_secrets`` with ``mask``, preserving all rows and columns.

    Nulls and texts without secrets are left unchanged.
    """

    def mask_texts(texts: pa.Array) -> list[list[str | None]]:
        pairs = zip(texts, _scan(texts, model, min_bits), strict=True)
        return [
            [
                (
                    mask.join(_iter_text_outside_spans(text.as_py(), spans))
                    if spans
                    else None
                )
                for text, spans in pairs
            ]
        ]

    masked_column = unique_column_name(docs, "_masked")
    scanned = with_text_results(
        docs, text_column, mask_texts, f"{masked_column} string"
    )
    return scanned.withColumn(text_column, coalesce(masked_column, text_column)).drop(
        masked_column
    )


def _scan(
    texts: pa.Array, model: RandomnessModel, min_bits: float
) -> list[list[tuple[str, int, int]]]:
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    covered: dict[int, np.ndarray] = {}
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[group]) >= min_length:
                spans[row].append((kind, *match.span()))
                if row not in covered:
                    covered[row] = np.zeros(len(match.string), bool)
                covered[row][slice(*match.span())] = True
    for row, match in _iter_matches(texts, CANDIDATE_PATTERN):
        for rel_start, rel_end in _find_random_spans(match[0], model, min_bits):
            start = match.start() + rel_start
            end = match.start() + rel_end
            if not (row in covered and covered[row][start:end].all()):
                spans[row].append(("random", start, end))
    return [
        sorted(row_spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        for row_spans in spans
    ]


def _find_random_spans(
    text: str, model: RandomnessModel, min_bits: float
) -> list[tuple[int, int]]:
    """Return the random-looking spans of a candidate: the whole string, delimited parts, or any other substring."""
    cum_scores = np.concatenate(([0], np.cumsum(model.bits(text) - min_bits)))

    def is_random(start: int, end: int) -> bool:
        return (
            end - start >= MIN_KEY_LENGTH
            and cum_scores[end - 1] >= cum_scores[start]
            and _has_character_diversity(text[start:end])
        )

    if is_random(0, len(text)):
        return [(0, len(text))]
    if (
        cum_scores[MIN_KEY_LENGTH - 1 :]
        < np.minimum.accumulate(cum_scores[: 1 - MIN_KEY_LENGTH])
    ).all():
        return []
    flagged = np.zeros(len(text), bool)
    part_spans = (
        part.span()
        for pattern in (_SIDE, _STEP, _WORD)
        for part in pattern.finditer(text)
    )
    max_sum_spans = (
        span
        for side in _SIDE.finditer(text)
        for span in _find_max_sum_segments(cum_scores, *side.span())
    )
    for start, end in chain(part_spans, max_sum_spans):
        if is_random(start, end):
            flagged[start:end] = True
    # Extend flags to whole words, since the ends of a key may look non-random by chance.
    for word in _WORD.finditer(text):
        flagged[slice(*word.span())] = flagged[slice(*word.span())].any()
    edges = np.flatnonzero(np.diff(flagged, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def _find_max_sum_segments(
    cum_scores: np.ndarray, scan_start: int, scan_end: int
) -> Iterator[tuple[int, int]]:
    """Yield a range's maximum-sum segments of at least ``MIN_KEY_LENGTH``, using Kadane's algorithm on prefix sums."""
    while True:
        start = scan_start
        best_span = None
        best_score = 0.0
        for end in range(scan_start + MIN_KEY_LENGTH, scan_end + 1):
            if cum_scores[end - MIN_KEY_LENGTH] < cum_scores[start]:
                start = end - MIN_KEY_LENGTH
            score = cum_scores[end - 1] - cum_scores[start]
            if score >= best_score:
                best_span, best_score = (start, end), score
            elif best_span and score < 0:
                break
        if not best_span:
            return
        yield best_span
        scan_start = best_span[1]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row, match) pairs, prefiltering in Arrow so only matching texts are converted to Python strings."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _has_character_diversity(value: str) -> bool:
    """Reject separator lines and placeholders such as ``xxxx-xxxx``, which are neither identifier-like nor random."""
    return len(set(value)) >= 8


def _iter_text_outside_spans(
    text: str, spans: list[tuple[str, int, int]]
) -> Iterator[str]:
    position = 0
    for _, start, end in spans:
        if start >= position:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]


def _seeded_choice(choices: Column, seed: Column, salt: str) -> Column:
    return get(choices, pmod(F.hash(seed, lit(salt)), size(choices)))


def _generate_identifier(words: Column, seed: Column) -> Column:
    first, second, third = (
        lower(_seeded_choice(words, seed, salt))
        for salt in ("first", "second", "third")
    )
    number = pmod(F.hash(seed), lit(10**8)).cast("string")
    styles = array(
        concat(first, second, third),
        concat(first, initcap(second), initcap(third)),
        concat(initcap(first), initcap(second), initcap(third), right(number, lit(2))),
        concat_ws("_", first, second, third),
        upper(concat_ws("_", first, second, third)),
        concat_ws(
            "-", first, second, right(number, lit(4)), left(number, lit(2)), third
        ),
        concat_ws("/", first, number, second, third),
        concat(first, lit("="), second, lit("_"), number),
    )
    return _seeded_choice(styles, seed, "style")


def _generate_random_key(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 512)
    base64 = F.base64(unhex(left(digest, lit(96))))
    alphanumeric = translate(base64, "+/", "")
    encodings = array(
        left(digest, lit(40)),
        upper(left(digest, lit(40))),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
    )
    return _seeded_choice(encodings, seed, "encoding")
