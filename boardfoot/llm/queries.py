"""One job per operator, each run on the full ``documents`` or ``embeddings`` table in a source directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
)

from boardfoot.llm import bpe
from boardfoot.llm.columns import sanitize_text
from boardfoot.llm.exact_search import build_pivot_index, search_exact
from boardfoot.llm.hamming_search import build_hamming_index, search_nearest
from boardfoot.llm.jaccard_join import jaccard_join
from boardfoot.llm.language_id import identify_languages, train_language_profiles
from boardfoot.llm.language_model import score_texts, train_ngram_model
from boardfoot.llm.license_scan import scan_licenses
from boardfoot.llm.mixing import mix_sources
from boardfoot.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from boardfoot.llm.token_counts import count_tokens
from boardfoot.operators.sizes import broadcast_if_small

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: counts by kind, all ``spans``, and a digest of the regex-matched spans."""
    docs = read_documents(spark, source)
    scanned = find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_spans("random")).cast("long").alias("n_random"),
    )


def source_mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources by ``cycling_weights`` and report each document's sampled word count (``taken``) and ``shards``."""
    mix = mix_sources(read_documents(spark, source), cycling_weights)
    shards = mix.placements.groupBy("key").agg(
        sort_array(collect_list("shard")).alias("shards")
    )
    targets = broadcast_if_small(mix.sources.withColumnRenamed("source", "planned"))
    joined = mix.documents.join(targets, col("source").eqNullSafe(col("planned"))).join(
        shards, "key", "left"
    )
    exploded = joined.withColumn("copy", explode(sequence(lit(1), "rows")))
    with_shards = exploded.withColumn("shards", coalesce("shards", array()))
    n_sampled_words = (col("size") * size("shards")).alias("taken")
    return with_shards.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "shards"
    )


def token_round_trip(
    spark: SparkSession, source: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    ranks = bpe.read_ranks(ranks_file or tokenizer_path(RANKS_FILE))
    uint32_bytes = [
        rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)
    ]
    ids = col("token_ids")
    return bpe.encode(read_documents(spark, source), ranks).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(bpe.concat_token_bytes(ids, uint32_bytes), 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def top_inner_products(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k integer inner products for vectors whose id is a multiple of ``query_every``."""
    vectors = _read_embeddings(spark, source)
    return search_exact(
        build_pivot_index(vectors), vectors.where(col("vec_id") % query_every == 0), k
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licence: its own, or one inherited through ``path`` if that column exists."""
    docs = read_documents(spark, source)
    return scan_licenses(
        docs if "path" in docs.columns else docs.withColumn("path", lit(None))
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with an n-gram model trained on six of seven folds; the last fold is ``held_out``."""
    docs = read_documents(spark, source)
    held_out = _in_fold(2, of=7)
    model = train_ngram_model(docs.where(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_neighbours(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find approximate cosine nearest neighbours for vectors whose id is a multiple of ``query_every``."""
    vectors = _read_embeddings(spark, source)
    return search_nearest(
        build_hamming_index(vectors), vectors.where(col("vec_id") % query_every == 0), k
    )


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with profiles trained on four of five folds; the rest is ``held_out``."""
    docs = read_documents(spark, source)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, train_language_profiles(docs.where(~held_out))
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def token_count_report(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    with_counts = count_tokens(
        read_documents(spark, source), tokenizer_file or tokenizer_path(TOKENIZER_FILE)
    )
    n_bytes = octet_length(sanitize_text("text")).cast("long").alias("n_bytes")
    return with_counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and the number of documents linked to it."""
    return jaccard_join(read_documents(spark, source)).classes()


def cycling_weights(source: Column) -> Column:
    """Assign the repeating weights 1, 2, 3 to sources ordered by name, nulls last."""
    return (row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % 3 + 1


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table from a source directory."""
    return spark.read.parquet(f"{source}/documents.parquet")


def tokenizer_path(name: str) -> Path:
    """Resolve a vocabulary file's path from the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass the file's path"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


def _read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/embeddings.parquet")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
