"""Pipeline that turns raw documents into shuffled training tokens, checkpointing the output of each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardfoot.llm import stages
from boardfoot.llm.checkpoints import checkpoint_to_storage
from boardfoot.llm.queries import read_documents

PIPELINE_STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secrets", stages.redact_secrets),
    ("source_mix", stages.mix_to_weights),
    ("byte_bpe", stages.encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to shared storage as Parquet."""
    docs_df = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, sf_dir), name)
    return docs_df
