"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boardfoot.sources.literals import create_dataframe
from tests.support import data_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th ing wh ly sh ea ou ght ck w".split(),
    "de": "sch ung ei ü ö keit pf z ä cht".split(),
    "ru": "про ст ов ени ж ый ка ть щ я".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "it's we'll they'RE 'd ''s x's's 1'll",
    "a  b \n\n c d  e\x1cf\x85g\r\n",
    "naïve café 日本語のテキスト 😀👍🏽 \U00010d4a ٣٤ ½ \x00",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
]

# Names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = "key row score size shard word count label digest node id vector spans _result _key _row _draft".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with up to three partitions from ``(doc_id, text[, lang[, source]])`` rows."""
    padded = ((*row, None, None)[:4] for row in rows)
    return create_dataframe(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded],
        DOCUMENT_SCHEMA,
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in (*CLASHING_COLUMNS, "a.b")})


def read_test_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_folder(scale), f"{table}.parquet")).to_pylist()
