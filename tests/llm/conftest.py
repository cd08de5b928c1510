from __future__ import annotations

import pytest

from tests.llm.support import make_edge_case_documents, write_tables
from tests.support import read_rows


@pytest.fixture(scope="session")
def documents(sample_dir) -> list[tuple]:
    """Return (doc_id, text, source) tuples for the sample and edge-case documents."""
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ] + make_edge_case_documents()


@pytest.fixture(scope="session")
def benchmark_items(sample_dir) -> list[tuple]:
    edge_cases = [
        (900, None),
        (901, " ?! "),
        (902, "Two, words."),
        (1000, "two words"),
        (902, "ÉCOLE école"),
        (None, "a a"),
    ]
    return [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ] + edge_cases


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, documents, benchmark_items) -> str:
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        benchmark=benchmark_items,
    )


@pytest.fixture
def nothing_is_small(monkeypatch) -> None:
    """Force the code paths for tables that are too large to broadcast."""
    monkeypatch.setattr("roadsense.llm.rows.BROADCAST_ROWS", -1)
