"""End-to-end tests for the document-to-token pipeline. Each stage runs on the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from boardfoot.llm.stages import keep_identified_languages
from boardfoot.session import pin
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.test_lost_tasks import with_task_failures

# Fake credential for testing.
SECRET = "password = hunter2hunter2"

CLEAN_ROWS = [
    (n, generate_text(n, 100, lang), lang, source)
    for n, (lang, source) in enumerate([("en", "a"), ("de", "b")] * 20)
]
EDGE_CASE_ROWS = [
    (100, None, "en", "a"),
    (101, "", None, None),
    (102, "1234 5678", "de", "b"),
    (103, CLEAN_ROWS[0][1], "en", "b"),
    (104, CLEAN_ROWS[1][1] + " schung", "de", "b"),
    CLEAN_ROWS[2],
    (105, f"{generate_text(105, 100)} {SECRET}", "en", "b"),
    (106, generate_text(106, 100, "de"), None, None),
    (None, generate_text(107, 2000), "en", "a"),
]


@pytest.fixture(scope="module")
def outputs(spark):
    docs_df = with_clashing_columns(documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS))
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = pin(stage(spark, docs_df, "unused"), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def count_ids(rows):
    return Counter(row[0] for row in rows)


def test_language_id_drops_unidentified_texts_and_fills_missing_labels(outputs):
    assert count_ids(outputs["language_id"]) == count_ids(
        CLEAN_ROWS + EDGE_CASE_ROWS[3:]
    )
    assert [row.lang for row in outputs["language_id"] if row.doc_id == 106] == ["de"]


def test_deduplication_keeps_one_document_per_group(outputs):
    assert count_ids(outputs["near_duplicates"]) == count_ids(
        CLEAN_ROWS + EDGE_CASE_ROWS[6:]
    )


def test_masking_changes_only_secrets(outputs):
    (masked_row,) = set(outputs["secrets"]) - set(outputs["near_duplicates"])
    assert count_ids(outputs["secrets"]) == count_ids(outputs["near_duplicates"])
    assert (masked_row.text, masked_row.n_chars) == (
        f"{generate_text(105, 100)} [SECRET]",
        len(masked_row.text),
    )


def test_source_mix_downsamples_one_source_and_upsamples_others(outputs):
    word_counts = Counter()
    for row in outputs["source_mix"]:
        word_counts[row.source] += len(row.text.split())
    assert set(outputs["source_mix"]) < set(outputs["secrets"])
    assert word_counts == {
        "a": pytest.approx(1967, abs=100),
        "b": pytest.approx(3934, abs=51),
        None: 300,
    }


def test_bpe_encodes_every_mixed_row(outputs):
    assert count_ids(outputs["byte_bpe"]) == count_ids(outputs["source_mix"])
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in outputs["byte_bpe"]
    )


def test_output_is_unchanged_after_mid_task_failures(spark, outputs):
    docs_df = with_clashing_columns(documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS)).drop(
        "a.b"
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = pin(stage(spark, with_task_failures(docs_df), "unused"), name)
    assert sorted(map(repr, docs_df.collect())) == sorted(
        map(repr, outputs["byte_bpe"])
    )


def test_unlabeled_corpus_is_not_filtered_by_language(spark):
    filtered_df = keep_identified_languages(
        spark, documents(spark, [(1, "words"), (2, "123"), (3, None)]), "unused"
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
