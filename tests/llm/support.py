"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
    "labelled": pa.schema({"url": pa.string(), "blocked": pa.bool_()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float32())}
    ),
}

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row_key",
    "host",
    "path",
    "kept",
    "n_words",
    "size",
    "shard",
    "slot",
    "point",
    "rank",
    "score",
    "labels",
    "fingerprint",
    "origin",
    "draw",
    "copies",
    "found",
    "blob",
    "place",
    "tokens",
    "features",
    "pair",
    "side",
    "part",
    "law",
    "id",
    "vector",
    "term",
    "query",
    "block",
    "hit",
    "n_tokens",
    "_salt",
    "a.b",
    "two words",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "a a a a",
    "ÉCOLE école İ ß K 𝔘𝔫𝔦 😀 no\u00a0break thin\u2009space next\u0085line \x1c \x00",
    "same line\nsame line\n\n \nsame line\r\n#*$%&|<> ${HOME} it's \\",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, null IDs and sources, a reused ID and an exact duplicate."""
    rows = [
        (9000 + i, text, [None, "odd"][i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (9100, generate_text(91, 70), "odd")
    null_id_rows = [(None, generate_text(seed, 60), None) for seed in (92, 93)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (9100, "short", "odd"),
        *null_id_rows,
        (-(2**63), generate_text(94, 120_000, 150), "long"),
    ]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as three Parquet files, adding columns with conflicting names, and return the dataset path."""
    for table_name, rows in tables.items():
        table = make_arrow_table(table_name, rows)
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array(["extra"] * table.num_rows, pa.string())
            )
        (folder / f"{table_name}.parquet").mkdir(parents=True)
        for partition_id in range(3):
            partition = table.take(
                pa.array(range(partition_id, table.num_rows, 3), pa.int64())
            )
            pq.write_table(
                partition, folder / f"{table_name}.parquet" / f"{partition_id}.parquet"
            )
    return str(folder)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset's corpus tables and return the result."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"\S+", text or "", re.ASCII)


def bare_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
