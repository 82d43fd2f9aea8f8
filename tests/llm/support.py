"""Helpers for building and checking small test corpora. All text is synthetic."""

import hashlib
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "spans",
    "text_hash",
    "n_words",
    "kept",
    "first",
    "tilt",
    "ids",
    "_piece",
]


def create_documents_df(spark, rows) -> DataFrame:
    return create_df(spark, rows, DOCUMENT_COLUMNS)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences from random syllables. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_corpus_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the leading columns of ``df`` match the column names and rows of the DuckDB query."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result = connection.execute(sql)
    expected_columns = [name for name, *_ in result.description]
    assert df.columns[: len(expected_columns)] == expected_columns
    assert_same_rows(df.select(expected_columns), result.fetchall())
