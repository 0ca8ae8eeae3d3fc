"""Detect the license of every file using only DataFrame functions.

Each line and sentence of a file, and each license file as a whole, is converted to a sparse TF-IDF vector and scored
against the templates by cosine similarity, using a join on terms. Sliding windows of roughly a template's length are
also scored within each sentence, to detect notices embedded in other text. License files are additionally compared
with the full license texts. A file that declares no license inherits it from the nearest ancestor directory that has
a license file.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    lower,
    max_by,
    md5,
    negative,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from boardfoot.llm.checkpoints import checkpoint_to_storage
from boardfoot.llm.columns import sanitize_text
from boardfoot.llm.license_templates import (
    FALLBACK_LICENSES,
    load_full_texts,
    build_standard_templates,
)
from boardfoot.operators.sizes import broadcast_if_small

# A term is a word or a version number.
TERM_PATTERN = r"[a-z0-9]+(?:\.[0-9]+)?"
_NUMBER_PATTERN = r"^v?[0-9]"

SENTENCE_END_PATTERN = r"[.!?]\s+(?![0-9]\.[0-9])|\n[^\p{L}\p{N}\n]*\n"

# Names of files whose license applies to their entire directory.
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"

# Limit the size of the templates because their weights are broadcast.
MAX_TEMPLATE_TERMS = 500_000

# Minimum fraction of a template's terms required for a match. Prevents false positives from a single rare word, such
# as the German "mit".
_MIN_COVERAGE = 0.6

# Maximum length difference, in terms, between a window and the templates it is compared with.
_WINDOW_SLACK = 1

# Upper bound on (1 + ln n) ** 2 / n, the squared TF weight per occurrence of a term that occurs n times.
_MAX_SQUARE_PER_USE = 1.5

# Number of salt buckets for the directory join. Mitigates skew, as one directory may hold most of a corpus.
_DIRECTORY_PARTS = 1024


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.8,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``path``, ``license``, cosine ``score``, ``origin`` and declaring ``license_path``.

    ``origin`` is ``own`` for a license declared anywhere in the file's text, and ``inherited`` for one from a license
    file in its directory or the nearest ancestor. If neither exists, the last four columns are null. ``templates`` are
    (license, text) pairs. Full passages rank above windows, which may only mention a license; ties are broken by
    highest cosine similarity, earliest passage, then license name. ``FALLBACK_LICENSES`` apply only when nothing else
    matches. With the standard templates, a license file's match against a full license text takes precedence.

    Rows with null or empty text declare no license but can inherit one. A null path belongs to no directory. Every row
    is returned, and rows with the same id and path are treated as one file. Other columns are ignored, and empty input
    produces empty output.
    """
    index = _TemplateIndex.of(
        build_standard_templates() if templates is None else templates
    )
    path = col(path_column).cast("string")
    file_key = struct(col(id_column).alias("id"), path.alias("path"))
    docs = files.select(
        file_key.alias("file"), sanitize_text(text_column).alias("text")
    )
    declared = checkpoint_to_storage(
        _find_best_matches(
            _extract_candidate_passages(docs, index, min_cosine), index, min_cosine
        ),
        "licenses",
    )
    if templates is None:
        declared = checkpoint_to_storage(
            _prefer_full_texts(docs, declared, min_cosine), "licenses"
        )

    salt = pmod(xxhash64("file"), lit(_DIRECTORY_PARTS))
    salted_key = struct(
        _parent_directories("file.path").alias("directory"), salt.alias("part")
    )
    salted_files = docs.select("file", salted_key.alias("place"))
    inherited = _find_inherited_licenses(
        salted_files.select("place").distinct(), declared
    )
    joined = salted_files.join(broadcast_if_small(declared), "file", "left").join(
        inherited, "place", "left"
    )
    resolved_match = coalesce("match", "inherited")
    return joined.select(
        col("file.id").alias(id_column),
        col("file.path").alias("path"),
        resolved_match["license"].alias("license"),
        resolved_match["score"].alias("score"),
        when(isnotnull("match"), "own")
        .when(isnotnull("inherited"), "inherited")
        .alias("origin"),
        resolved_match["path"].alias("license_path"),
    )


@dataclass(frozen=True)
class _TemplateIndex:
    """Templates as L2-normalized TF-IDF vectors. ``rarity`` is the IDF, counting each license as one document."""

    vectors: list[tuple[str, dict[str, float]]]
    rarity: dict[str, float]
    unknown_rarity: float
    lengths: list[int]

    @classmethod
    def of(cls, templates: Sequence[tuple[str, str]]) -> _TemplateIndex:
        term_counts = [
            (name, Counter(re.findall(TERM_PATTERN, text.lower())))
            for name, text in templates
        ]
        if sum(len(terms) for _, terms in term_counts) > MAX_TEMPLATE_TERMS:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_TERMS} terms")
        doc_freq = Counter(
            term
            for _, term in {
                (name, term) for name, terms in term_counts for term in terms
            }
        )
        unknown_idf = 1 + math.log(1 + len({name for name, _ in term_counts}))
        idf = {
            term: unknown_idf - math.log(1 + count) for term, count in doc_freq.items()
        }

        def to_unit_vector(terms: Counter[str]) -> dict[str, float]:
            weights = {
                term: (1 + math.log(count)) * idf[term] for term, count in terms.items()
            }
            norm = math.hypot(*weights.values())
            return {term: weight / norm for term, weight in weights.items()}

        vectors = [(name, to_unit_vector(terms)) for name, terms in term_counts]
        return cls(
            vectors, idf, unknown_idf, [terms.total() for _, terms in term_counts]
        )

    @property
    def widths(self) -> list[int]:
        """Sliding window sizes, in terms, in ascending order."""
        offsets = range(-_WINDOW_SLACK, _WINDOW_SLACK + 1)
        return sorted(
            {max(length + offset, 1) for length in self.lengths for offset in offsets}
        ) or [1]

    def anchors(
        self, min_cosine: float, by_idf: bool = False, windowed: bool = False
    ) -> list[str]:
        """Return anchor terms for prefiltering: a passage must contain at least one to match any template.

        Prefers long terms, which are the least likely in ordinary text, or high-IDF terms if ``by_idf`` is set.
        """
        selected: set[str] = set()
        priority = self.rarity.get if by_idf else len
        for _, vector in self.vectors:
            remaining = sorted(
                vector.keys() - selected,
                key=lambda term: (priority(term), len(term), term),
            )
            min_terms = max(len(vector) * _MIN_COVERAGE, 1)
            while (
                len(remaining) >= min_terms
                and math.hypot(*(vector[term] for term in remaining))
                >= min_cosine - 1e-6
            ):
                if (
                    windowed
                    and sum(map(len, remaining)) < sum(map(len, vector)) * _MIN_COVERAGE
                ):
                    break
                selected.add(remaining.pop())
        return sorted(selected)

    def postings(self, spark: SparkSession) -> DataFrame:
        """Build the inverted index: each ``term`` with its IDF (``rarity``) and its weights in the ``templates``."""
        entries = {
            term: {"term": term, "rarity": idf, "templates": []}
            for term, idf in self.rarity.items()
        }
        for template_id, (_, vector) in enumerate(self.vectors):
            template = {
                "template": template_id,
                "size": len(vector),
                "extent": self.lengths[template_id],
                "letters": sum(map(len, vector)),
                "numbers": sum(
                    bool(re.search(_NUMBER_PATTERN, term)) for term in vector
                ),
            }
            for term, weight in vector.items():
                entries[term]["templates"].append({**template, "share": weight})
        posting_schema = "struct<template: int, size: int, extent: int, letters: int, numbers: int, share: double>"
        schema = f"array<struct<term: string, rarity: double, templates: array<{posting_schema}>>>"
        literal = from_json(
            lit(json.dumps([entries[term] for term in sorted(entries)])), schema
        )
        return spark.range(1, numPartitions=1).select(inline(literal))


def _extract_terms(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _contains_anchor(terms: Column, anchors: list[str]) -> Column:
    return exists(terms, lambda term: term.isin(anchors))


def _passes_anchor_filter(
    terms: Column, index: _TemplateIndex, min_cosine: float, windowed: bool
) -> Column:
    long_anchors, rare_anchors = (
        index.anchors(min_cosine, by_idf, windowed) for by_idf in (False, True)
    )
    return _contains_anchor(terms, long_anchors) & _contains_anchor(terms, rare_anchors)


def _has_enough_known_terms(
    terms: Column, index: _TemplateIndex, min_cosine: float
) -> Column:
    """Check whether enough terms are in the template vocabulary for the score to be able to reach ``min_cosine``.

    Out-of-vocabulary terms only increase the vector's norm, and their IDF exceeds that of any known term.
    """
    unknown_terms = F.filter(terms, lambda term: ~term.isin(sorted(index.rarity)))
    max_known_sq_norm = (size(terms) - size(unknown_terms)) * _MAX_SQUARE_PER_USE
    return (
        max_known_sq_norm
        >= (max_known_sq_norm + size(array_distinct(unknown_terms))) * min_cosine**2
    )


def _with_wording_key(passages: DataFrame) -> DataFrame:
    """Add the ``wording`` deduplication key. Passages with the same key have the same matches."""
    return passages.withColumn(
        "wording", unhex(md5(concat_ws(" ", col("windowed").cast("string"), "terms")))
    )


def _extract_candidate_passages(
    docs: DataFrame, index: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return the ``terms`` and ``passage`` number of each candidate passage.

    The anchor and known-term filters prune the other passages before any shuffle. Sentences are also split into
    blocks, flagged ``windowed``, for later window extraction. Blocks overlap so that every window fits within one.
    """

    def tag_passages(texts: Column, is_sentence: bool) -> Column:
        return transform(
            texts,
            lambda text: struct(
                text.alias("words"), lit(is_sentence).alias("is_sentence")
            ),
        )

    def make_candidate(terms: Column, windowed: bool) -> Column:
        return struct(terms.alias("terms"), lit(windowed).alias("windowed"))

    full_text = array(when(col("file.path").rlike(LICENSE_FILE_PATTERN), col("text")))
    sentences = split("text", SENTENCE_END_PATTERN)
    lines = split("text", r"\n")
    passages = concat(
        tag_passages(full_text, False),
        tag_passages(sentences, True),
        tag_passages(lines, False),
    )
    docs_with_anchor = docs.where(
        _contains_anchor(_extract_terms("text"), index.anchors(min_cosine))
    )
    exploded = docs_with_anchor.select(
        "file", posexplode(passages).alias("passage", "part")
    )
    tokenized = exploded.select(
        "file",
        "passage",
        "part.is_sentence",
        _extract_terms("part.words").alias("terms"),
    )

    terms, stride = col("terms"), index.widths[-1]
    has_anchors, has_window_anchors = (
        _passes_anchor_filter(terms, index, min_cosine, windowed)
        for windowed in (False, True)
    )
    starts = sequence(lit(1), greatest(size(terms), lit(1)), lit(stride))
    blocks = transform(
        starts,
        lambda start: make_candidate(F.slice(terms, start, 2 * stride - 1), True),
    )
    variants = concat(
        array(make_candidate(terms, False)),
        when(col("is_sentence"), blocks).otherwise(array()),
    )
    candidates = tokenized.select(
        "file", "passage", inline(when(has_anchors, variants))
    )
    return candidates.where(
        when(col("windowed"), has_window_anchors).otherwise(
            _has_enough_known_terms(terms, index, min_cosine)
        )
    )


def _extract_candidate_windows(
    blocks: DataFrame, index: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return the ``terms`` of each sliding window that starts in a block's first half and passes both prefilters."""
    terms = col("terms")
    start = col("start")
    max_width = index.widths[-1]
    has_anchors = _passes_anchor_filter(terms, index, min_cosine, windowed=True)
    with_starts = blocks.withColumn(
        "start", explode(sequence(lit(1), least(size(terms), lit(max_width))))
    )
    widest_windows = with_starts.select(
        "source", "windowed", F.slice(terms, start, max_width).alias("terms")
    ).where(has_anchors)
    widths = F.filter(lit(index.widths), lambda width: width <= size(terms))
    windows = widest_windows.withColumn(
        "terms", explode(transform(widths, lambda width: F.slice(terms, 1, width)))
    )
    return windows.where(
        has_anchors & _has_enough_known_terms(terms, index, min_cosine)
    )


def _find_best_matches(
    passages: DataFrame, index: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return the best ``match`` for each ``file`` that declares a license. Passages are deduplicated before scoring."""
    keyed_passages = checkpoint_to_storage(
        _with_wording_key(passages), "license-passages"
    )
    unique_passages = keyed_passages.select(
        col("wording").alias("source"), "windowed", "terms"
    ).dropDuplicates(["source"])
    # Repartition explicitly: the blocks are so small that Spark would otherwise generate all windows in one task.
    num_partitions = passages.sparkSession.sparkContext.defaultParallelism
    blocks = checkpoint_to_storage(
        unique_passages.where("windowed").repartition(num_partitions, "source"),
        "license-blocks",
    )
    spans = unique_passages.where("NOT windowed").unionByName(
        _extract_candidate_windows(blocks, index, min_cosine)
    )
    candidates = checkpoint_to_storage(_with_wording_key(spans), "license-candidates")
    scored = checkpoint_to_storage(
        _find_best_templates(candidates, index, min_cosine, FALLBACK_LICENSES),
        "license-wordings",
    )

    matched = candidates.join(broadcast_if_small(scored), "wording").select(
        col("source").alias("wording"), "best"
    )
    best_matches = checkpoint_to_storage(
        matched.groupBy("wording").agg(F.min("best").alias("best")), "license-sources"
    )
    return _best_match_per_file(keyed_passages, best_matches)


def _prefer_full_texts(
    docs: DataFrame, declared: DataFrame, min_cosine: float
) -> DataFrame:
    """Override ``declared`` matches where a license file matches a full license text, since licenses share sentences.

    Licenses with no full text available are not overridden; otherwise the AGPL would be misclassified as the nearly
    identical GPL.
    """
    full_texts = load_full_texts()
    index = _TemplateIndex.of(full_texts)
    license_files = docs.where(col("file.path").rlike(LICENSE_FILE_PATTERN))
    passage = struct(
        lit(0).alias("passage"),
        _extract_terms("text").alias("terms"),
        lit(False).alias("windowed"),
    )
    # Use inline to block predicate pushdown, which would re-tokenize the text for every reference to its terms.
    tokenized = license_files.select("file", inline(array(passage)))
    keyed_passages = checkpoint_to_storage(
        _with_wording_key(
            tokenized.where(_has_enough_known_terms(col("terms"), index, min_cosine))
        ),
        "license-files",
    )
    best_matches = checkpoint_to_storage(
        _find_best_templates(keyed_passages, index, min_cosine, fallbacks=[]),
        "license-texts",
    )

    joined = declared.join(
        _best_match_per_file(keyed_passages, best_matches).withColumnRenamed(
            "match", "whole"
        ),
        "file",
        "full",
    )
    can_override = col("match.windowed") | col("match.license").isin(
        *dict(full_texts), *FALLBACK_LICENSES
    )
    return joined.select(
        "file",
        coalesce(when(~can_override, col("match")), "whole", "match").alias("match"),
    )


def _best_match_per_file(
    keyed_passages: DataFrame, best_matches: DataFrame
) -> DataFrame:
    rank_columns = "best.weakness", "best.windowed", "best.loss", "passage"
    match = struct(*rank_columns, "best.license", "best.score", "file.path")
    return (
        keyed_passages.join(broadcast_if_small(best_matches), "wording")
        .groupBy("file")
        .agg(F.min(match).alias("match"))
    )


def _find_best_templates(
    candidates: DataFrame,
    index: _TemplateIndex,
    min_cosine: float,
    fallbacks: list[str],
) -> DataFrame:
    """Return the ``best`` template match for each ``wording`` that has one."""
    width = when(col("windowed"), size("terms")).alias("width")
    unique_candidates = candidates.select("wording", width, "terms").dropDuplicates(
        ["wording"]
    )
    occurrences = unique_candidates.select(
        "wording", "width", explode("terms").alias("term")
    )
    term_counts = occurrences.groupBy("wording", "width", "term").count()
    tf_idf = (1 + log("count")) * coalesce("rarity", lit(index.unknown_rarity))
    postings = broadcast(index.postings(candidates.sparkSession))
    vectors = term_counts.join(postings, "term", "left").withColumn("weight", tf_idf)

    norms = vectors.groupBy("wording").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    shared_terms = vectors.select(
        "wording", "width", "term", "weight", inline("templates")
    )
    is_full_passage = isnull("width")
    width_matches = F.abs(col("width") - col("extent")) <= _WINDOW_SLACK
    # Windows lack surrounding context. Require character coverage so that short words alone don't match, as in "under
    # the MIT dome", and require the template's version number, since a different one may follow the window.
    has_char_coverage = F.sum(F.length("term")) >= col("letters") * _MIN_COVERAGE
    is_distinctive = has_char_coverage & (
        count_if(col("term").rlike(_NUMBER_PATTERN)) == col("numbers")
    )
    dot_product = F.sum(col("weight") * col("share"))
    dot_products = (
        shared_terms.where(is_full_passage | width_matches)
        .groupBy("wording", "width", "template", "size", "letters", "numbers")
        .agg(
            dot_product.alias("product"),
            F.count("*").alias("shared"),
            is_distinctive.alias("telling"),
        )
        .where(
            (col("shared") >= col("size") * _MIN_COVERAGE)
            & (is_full_passage | col("telling"))
        )
    )
    # Round so that floating-point summation order can't affect ties.
    scored = dot_products.join(norms, "wording").withColumn(
        "score", F.round(col("product") / col("length"), 9)
    )

    license_names = from_json(
        lit(json.dumps([name for name, _ in index.vectors])), "array<string>"
    )
    matches = scored.where(col("score") >= min_cosine).withColumn(
        "license", get(license_names, "template")
    )
    fallback_rank = array_position(
        lit(fallbacks).cast("array<string>"), col("license")
    ).alias("weakness")
    ranking = struct(
        fallback_rank,
        (~is_full_passage).alias("windowed"),
        negative("score").alias("loss"),
        "license",
        "score",
    )
    return matches.groupBy("wording").agg(F.min(ranking).alias("best"))


def _find_inherited_licenses(
    directory_keys: DataFrame, declared: DataFrame
) -> DataFrame:
    """Return the ``inherited`` match for each ``place`` key, from the nearest license file at or above its directory."""
    license_files = declared.where(col("file.path").rlike(LICENSE_FILE_PATTERN))
    directory_licenses = license_files.groupBy(
        _parent_directories("file.path").alias("ancestor")
    ).agg(F.min("match").alias("match"))
    directory = col("place.directory")
    ancestors = transform(
        sequence(lit(0), array_size(directory)),
        lambda depth: F.slice(directory, 1, depth),
    )
    ancestor_matches = directory_keys.select(
        "place", explode(ancestors).alias("ancestor")
    ).join(directory_licenses, "ancestor")
    return ancestor_matches.groupBy("place").agg(
        max_by("match", size("ancestor")).alias("inherited")
    )


def _parent_directories(path_column: str) -> Column:
    """Return the directory components of a file path as an array."""
    segments = split(path_column, "/")
    return F.filter(
        F.slice(segments, 1, array_size(segments) - 1),
        lambda segment: ~segment.isin("", "."),
    )
