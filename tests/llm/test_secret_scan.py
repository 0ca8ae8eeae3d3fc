"""Tests for secret detection and masking. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import string

import pytest

from boardfoot.llm.queries import secret_report
from boardfoot.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    mask_secrets,
    train_randomness_model,
)
from boardfoot.sources.literals import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "Z7" * 6
RANDOM = "q8Zx3LmV0tRk9YwB2nHc7JdF"

EXPECTED = {
    f'😀 Token = "{HEX}"': [("assign", 2, 43), ("hex", 11, 43)],
    "API_KEY':'12345678 password=1234567": [("assign", 0, 18)],
    f"{ACCESS} {ACCESS[:-1]} {HEX[:-1].replace('1', ' ')}": [("access", 0, 16)],
    "secret: token=abcdefgh": [("assign", 0, 22)],
    "secret: token = abcdefgh": [],
    "toKen = abcdefgh ſecret = abcdefgh": [],
    f"use {RANDOM}.": [("random", 4, 28)],
    "AbstractSingletonProxyFactoryBean /usr/local/share/documentation "
    + "-" * 40
    + " "
    + "x" * 40: [],
    f"{'word ' * 600_000}{HEX}": [("hex", 3_000_000, 3_000_032)],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_labelled_samples(
            documents(spark, [(n, generate_text(n, 30)) for n in range(300)])
        )
    )


def test_spans_are_code_point_offsets_into_full_text(spark, model):
    rows = [*enumerate(EXPECTED), *[(None, f"use {RANDOM}.")] * 2]
    result_rows = find_secrets(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert [list(map(tuple, row.secrets)) for row in result_rows] == [
        EXPECTED[text] for _, text in rows
    ]


def test_model_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=24)) for alphabet in alphabets * 500]
    identifiers = [
        separator.join(generate_text(1000 + n, 5).split())
        for n in range(300)
        for separator in ("", "_", "/")
    ]
    assert sum(model.bits_per_character(key) >= 0.75 for key in keys) >= 0.97 * len(
        keys
    )
    assert not any(
        model.bits_per_character(identifier) >= 0.75 for identifier in identifiers
    )


@pytest.mark.parametrize(
    ("setting", "length"),
    [
        ("{}", 16),
        ("STRIPE_SECRET_KEY={}", 24),
        ("AWS_SECRET_ACCESS_KEY={}", 24),
        ("azure_storage_account_key={}", 32),
        ("https://example.com/services/hooks/{}/messages", 32),
        ("defaultconnectionstring{}backgroundworker", 24),
    ],
)
def test_detects_keys_regardless_of_surrounding_text(spark, model, setting, length):
    # Generate fake keys for the test.
    rng, start = random.Random(2), setting.index("{")
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for _ in range(200)
    ]
    result_rows = find_secrets(
        documents(spark, enumerate(map(setting.format, keys))), model
    ).collect()
    fully_detected = [
        any(span.start <= start and start + length <= span.end for span in row.secrets)
        for row in result_rows
    ]
    assert sum(fully_detected) >= 0.97 * len(keys)


def test_masks_every_key_in_contiguous_text_and_preserves_identifiers(spark, model):
    template = (
        "background_connection_string={0}=default_configuration_directory_manager={0}"
    )
    masked_df = mask_secrets(documents(spark, [(1, template.format(RANDOM))]), model)
    assert masked_df.first().text == template.format("[SECRET]")


def test_training_labels_determine_randomness_scores(spark):
    rows = [
        ("abababab", True),
        ("cdcdcdcd", False),
        ("é", True),
        (None, True),
        ("cdcd" * 99, None),
    ] * 50
    model = train_randomness_model(
        create_dataframe(spark, rows, "value string, is_secret boolean")
    )
    assert model.bits_per_character("baba") > 3 > -3 > model.bits_per_character("dcdc")


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [f'é token = "{HEX}" and {RANDOM}', "clean", None, ""]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    masked_df = mask_secrets(docs_df, model)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.collect()] == [
        'é [SECRET]" and [SECRET]',
        "clean",
        None,
        "",
    ]


def test_model_trains_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    model = train_randomness_model(generate_labelled_samples(empty_df))
    assert model.bits_per_character(RANDOM) > 1
    assert find_secrets(empty_df, model).collect() == []


def test_report_hashes_only_pattern_matched_spans(spark, tmp_path):
    documents(spark, [(1, f"{RANDOM} token={HEX}"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:25:63,hex:31:63"
    assert_same_rows(
        secret_report(spark, str(tmp_path)),
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                f"random:0:24,{pattern_spans}",
                1,
            ),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
        ],
    )


def test_report_flags_only_documents_containing_a_token(spark):
    flagged_ids = {
        row.doc_id
        for row in secret_report(spark, data_folder("sf0.01")).collect()
        if row.spans
    }
    assert flagged_ids == {
        row["doc_id"]
        for row in read_test_rows("documents")
        if "token" in row["text"].lower()
    }
