"""Small synthetic corpora, and pure-Python reference implementations of the operators' two tokenizers."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import create_arrow_table, create_df

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "lang": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Null, empty and whitespace-only texts, a null id, a duplicate row, a duplicate id, and unusual characters.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (9003, "the same row twice"),
    (9003, "the same row twice"),
    (9004, "one id"),
    (9004, "with two different texts"),
    (9005, "É é İ K \U0001f600 no\u00a0break next\u0085line zero\x00byte \u2028"),
    (9006, "x" * 100_000),
]

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "words windows key overlap plan cut row count node digest score size weight kept rows".split()


def create_documents_df(spark, rows) -> DataFrame:
    return create_df(spark, rows, TABLES["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_corpus(folder: Path, **tables) -> str:
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), columns),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=[*TABLES[table_name]]
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def spaced_words(text: str | None, lower: bool = True) -> list[str]:
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udf_or_shuffle(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(df))
