"""Test the stratified index against brute-force BM25 scoring of every document for every benchmark item."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from roadsense.llm import queries, queries_sql
from roadsense.llm.lexical_search import (
    Bm25,
    LexicalIndex,
    StratifiedShard,
    build_index,
    search,
    compute_term_weights,
)
from roadsense.llm.search import TopKHits
from tests.llm.support import bare_words, run_corpus_sql, make_dataframe, generate_text
from tests.support import assert_same_rows, assert_same_table


def reference_bm25_ranking(
    documents: list[tuple], items: list[tuple], top_k: int, k: int = 20, b: int = 50
) -> list[tuple]:
    doc_stats = [
        (doc_id, Counter(terms), len(terms))
        for doc_id, text, *_ in documents
        if (terms := bare_words(text))
    ]
    n_docs = len(doc_stats)
    n_terms = sum(length for *_, length in doc_stats)
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
        for term, count in doc_freqs.items()
    }
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(bare_words(text))
    ranked = []
    for item_id, terms in terms_by_item.items():
        scored = []
        for doc_id, term_freqs, length in doc_stats:
            length_norm = 100 - b + b * length * n_docs // n_terms
            score = sum(
                idf[t]
                * (10**9 * term_freqs[t] // (1000 * term_freqs[t] + k * length_norm))
                for t in terms
                if t in term_freqs
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        ranked += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:top_k], 1)
        ]
    return ranked


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.TOP_BM25_DOCUMENTS)
    assert_same_table(queries.top_bm25_documents(spark, sample_dir).toArrow(), expected)


def test_edge_case_ranking_matches_reference(
    spark, corpus_dir, documents, benchmark_items
):
    assert_same_rows(
        queries.top_bm25_documents(spark, corpus_dir),
        reference_bm25_ranking(documents, benchmark_items, 50),
    )


@pytest.mark.parametrize(("k", "b"), [(12, 100), (0, 0)])
def test_small_shards_and_blocks_preserve_tie_order(
    as_if_large, nothing_is_small, k, b
):
    duplicates = [(1000 - i, "all w1x w2x w2x") for i in range(100)]
    docs = [
        *duplicates,
        *((i, f"all {generate_text(i, 1 + i % 70, 40)}") for i in range(200)),
    ]
    items = [(i, generate_text(i, 1 + i, 45)) for i in range(8)] + [
        (8, "ALL"),
        (9, "w2x"),
        (10, "none"),
    ]
    index = build_index(make_dataframe(as_if_large, docs), Bm25(k, b), shard_bytes=2000)
    result_df = search(
        index, make_dataframe(as_if_large, items, "benchmark"), top=7, block_entries=40
    )
    assert_same_rows(result_df, reference_bm25_ranking(docs, items, 7, k, b))


def test_save_persists_bm25_parameters_and_rejects_overwrite(spark, tmp_path):
    docs = [(i, generate_text(i, 1 + i, 40)) for i in range(60)]
    items = [(1, generate_text(1, 9, 40))]
    index_dir = str(tmp_path / "index [1]")
    index = build_index(make_dataframe(spark, docs), Bm25(12, 75), shard_bytes=2000)
    index.save(index_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(index_dir)
    new_session = spark.newSession()
    result_df = search(
        LexicalIndex.open(new_session, index_dir),
        make_dataframe(new_session, items, "benchmark"),
        top=5,
    )
    assert_same_rows(result_df, reference_bm25_ranking(docs, items, 5, 12, 75))


def test_sorts_postings_by_stratum_and_tf_and_prunes_low_scoring_strata(spark):
    docs = [
        (i, "common " * (1 + i % 3) + generate_text(i, i % 100 * 5, 50))
        for i in range(600)
    ]
    docs += [(600, "common rare"), (601, "other")]
    index = build_index(make_dataframe(spark, docs).coalesce(1))
    postings = index.postings.toArrow()
    [common_postings] = [row for row in postings.to_pylist() if row["term"] == "common"]
    runs = [*zip(common_postings["run_strata"], common_postings["run_tfs"])]
    assert runs == sorted(set(runs)) and sum(
        common_postings["run_sizes"]
    ) == common_postings["df"] == 601 > len(runs)

    terms = (
        compute_term_weights(
            index, make_dataframe(spark, [(1, "rare common")], "benchmark")
        )
        .toArrow()["terms"]
        .combine_chunks()
    )
    top_hits = TopKHits(np.ones(1), top=1)
    assert StratifiedShard(postings, index.scoring).search(terms, top_hits) < 60
    assert top_hits.hits(np.zeros(1), np.zeros(1))["hit"].to_pylist() == [600]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_search_returns_no_rows_without_terms(spark, docs, items):
    result_df = search(
        build_index(make_dataframe(spark, docs)),
        make_dataframe(spark, items, "benchmark"),
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )
