"""Tests for BPE encoding and token counting against the tiktoken and tokenizers libraries."""

from __future__ import annotations

import hashlib
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from boardfoot.llm import bpe
from boardfoot.llm.queries import (
    RANKS_FILE,
    TOKENIZER_FILE,
    token_count_report,
    token_round_trip,
    tokenizer_path,
)
from boardfoot.llm.text import PRETOKEN_PATTERN
from boardfoot.llm.token_counts import count_tokens
from boardfoot.sources.literals import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, physical_plan

LONG_WORDS = [
    "a" * 255,
    "a" * 256,
    "=" * 41,
    " " * 700 + "x",
    generate_text(1, 4000).replace(" ", ""),
    "語" * 300,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *LONG_WORDS,
    generate_text(2, 300, "de"),
    generate_text(3, 300, "ru"),
    (generate_text(4, 50) + "\n") * 8000,
]
ROWS = [*enumerate(TEXTS), (3, "one"), (None, "no id")]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("max_shared_words", [0, 100])
def test_encoding_matches_tiktoken_and_round_trips_on_edge_cases(
    spark, ranks, library_ids, max_shared_words
):
    docs_df = with_clashing_columns(documents(spark, ROWS)).withColumn(
        "token_ids", lit("stale")
    )
    encoded_df = bpe.encode(docs_df, ranks, max_shared_words=max_shared_words)
    result_rows = (
        encoded_df.withColumn("decoded", bpe.decode(col("token_ids"), ranks))
        .toArrow()
        .to_pylist()
    )

    assert encoded_df.columns == docs_df.columns
    assert [(row["doc_id"], row["text"], row["_draft"]) for row in result_rows] == [
        (*row, "mine") for row in ROWS
    ]
    for row in result_rows:
        assert row["token_ids"] == library_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_encode_merges_tied_ranks_left_to_right_and_handles_empty_input(spark):
    minimal_ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
    }
    encoded_df = bpe.encode(documents(spark, [(1, "aaaaab")]), minimal_ranks)
    assert encoded_df.first().token_ids == [256, 256, 257]
    assert "Exchange" not in physical_plan(encoded_df)
    assert bpe.encode(documents(spark, []), minimal_ranks).collect() == []


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark):
    ids_df = create_dataframe(
        spark, [([0, 1],), ([0, 7, None],), ([],), (None,)], "ids array<int>"
    )
    decoded = (
        ids_df.select(bpe.decode(col("ids"), {b"a": 0, b"\xe6\x97": 1}))
        .toArrow()[0]
        .to_pylist()
    )
    assert decoded == [b"a\xe6\x97", "a��".encode(), b"", None]


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_round_trip_report_hashes_token_ids_and_bytes(spark, library_ids):
    def build_expected_row(doc_id, text):
        token_ids = library_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        return doc_id, len(token_ids), *digests

    expected = [
        build_expected_row(row["doc_id"], row["text"])
        for row in read_test_rows("documents", "sf0.001")
    ]
    assert_same_rows(token_round_trip(spark, data_folder("sf0.001")), expected)


@pytest.mark.parametrize(
    "limits",
    [{}, {"table_words": 0, "cache_words": 5}, {"table_words": 20, "sample_rows": 5}],
)
def test_token_counts_match_library_regardless_of_table_and_cache_limits(
    spark, library_count, limits
):
    docs_df = with_clashing_columns(documents(spark, ROWS)).withColumn(
        "n_tokens", lit("stale")
    )
    counts_df = count_tokens(docs_df, tokenizer_path(TOKENIZER_FILE), **limits)
    assert counts_df.columns == docs_df.columns
    assert "Exchange" not in physical_plan(counts_df)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, library_count(text)) for doc_id, text in ROWS],
    )


def test_count_tokens_handles_empty_input_and_invalid_utf8(spark, library_count):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZER_FILE)).collect()
        == []
    )
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    counts_df = count_tokens(invalid_df, tokenizer_path(TOKENIZER_FILE)).select(
        "n_tokens"
    )
    assert_same_rows(counts_df, [(library_count("a�b"),)])


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_token_count_report_flags_long_documents(spark, library_count):
    counts = [
        (row["doc_id"], len(row["text"].encode()), library_count(row["text"]))
        for row in read_test_rows("documents")
    ]
    assert_same_rows(
        token_count_report(spark, data_folder("sf0.01")),
        [(*row, row[2] > 512) for row in counts],
    )
