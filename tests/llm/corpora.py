"""Helpers for generating and loading small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "block",
    "id",
    "fingerprint",
    "fields",
    "tokens",
    "kind",
    "place",
    "_salt",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "123 !?",
    "nbsp and em \x1c sep\x85",
    "İß 😀 日本語\x00",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 2000
) -> list[str]:
    """Generate random synthetic words mixed with a few English stop words."""
    stop_words = ["the", "a", "is"]
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else f"w{rng.randrange(vocab_size)}"
        )
        for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**6)}"
    return edited_words


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    extra_columns = [lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).fetchall()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
