"""Pipeline stages from raw documents to training tokens. Each stage consumes the output of the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from boardfoot.llm import bpe
from boardfoot.llm.columns import sanitize_text
from boardfoot.llm.jaccard_join import jaccard_join
from boardfoot.llm.language_id import identify_languages, train_language_profiles
from boardfoot.llm.mixing import mix_sources
from boardfoot.llm.queries import RANKS_FILE, cycling_weights, tokenizer_path
from boardfoot.llm.secret_scan import (
    generate_labelled_samples,
    mask_secrets,
    train_randomness_model,
)

# Low enough to keep a bilingual text, whatever the split between its two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill in missing ``lang`` values.

    Language profiles are trained on documents that have a ``lang``. If none do, every document with a letter is kept.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    identified = identify_languages(_wrap_documents(docs, "text"), profiles).where(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled = col("document").withField("lang", coalesce("document.lang", "lang_pred"))
    return identified.withColumn("document", labelled).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, by lowest id. Texts without words form one cluster."""
    return jaccard_join(docs).without_duplicates()


def redact_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Mask all secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    masked = mask_secrets(
        _wrap_documents(docs, "text"),
        train_randomness_model(generate_labelled_samples(docs)),
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        changed = col("text") != col("document.text")
        document = document.withField(
            "n_chars", when(changed, length("text")).otherwise(col("document.n_chars"))
        )
    return masked.withColumn("document", document).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Downsample or upsample each source to match ``cycling_weights``, and shuffle the documents within each shard."""
    mix = mix_sources(
        _wrap_documents(docs, "doc_id", "source", "text"), cycling_weights
    )
    return mix.shuffled_rows().select("document.*")


def encode_to_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Encode each text as ``token_ids``, treating null as empty; ``round_trip`` checks that they decode back to it."""
    ranks = bpe.read_ranks(tokenizer_path(RANKS_FILE))
    ids = col("token_ids")
    round_trip = bpe.decode(ids, ranks) == sanitize_text("text").cast("binary")
    return bpe.encode(docs, ranks).select(
        "doc_id",
        "lang",
        "source",
        size(ids).cast("long").alias("n_tokens"),
        ids,
        round_trip.alias("round_trip"),
    )


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in a ``document`` struct to avoid collisions with operator output."""
    return docs.select(*columns, struct("*").alias("document"))
