"""Test the corpus pipeline end to end and check invariants shared by all queries."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from roadsense.llm import preferences, queries
from roadsense.sources.scratch import materialize
from tests.llm.support import make_edge_case_documents, generate_text, write_tables
from tests.support import assert_same_rows, get_query_plan, to_sorted_tuples


def preference_pairs(spark, data_dir):
    turns_df = queries.read_table(spark, data_dir, "conversations")
    return preferences.format_preferences(turns_df, turns_df)


def url_verdicts(spark, data_dir):
    return queries.url_verdicts(
        *(queries.read_table(spark, data_dir, name) for name in ("pages", "labelled"))
    )


NATIVE_QUERIES = [
    queries.quality_verdicts,
    queries.shard_assignments,
    queries.license_labels,
]
OTHER_QUERIES = [
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.benchmark_leaks,
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # Add clean documents to the edge-case sources too; otherwise those sources would be blocked.
    sources = ["source0", "source0", "source0", "source1", "odd", None]
    clean_rows = [(i, generate_text(i, 600), sources[i % 6]) for i in range(80)]
    question = generate_text(500, 20)
    bad_rows = [
        (100, "buy now " * 100, "source0"),
        (101, generate_text(101, 80).replace(" ", " | "), "source1"),
        (102, clean_rows[2][1].upper(), "source0"),
        (103, f"{clean_rows[3][1]} thanks", "source1"),
        (104, f"{generate_text(104, 90)}\n{question.title()}?", "source0"),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=clean_rows + bad_rows + make_edge_case_documents(),
        benchmark=[(1, question)],
    )

    input_df = docs_df = queries.read_table(spark, data_dir, "documents")
    id_counts = [Counter(row.doc_id for row in docs_df.select("doc_id").collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - filtered == Counter([100, 101, *range(9000, 9008), 9100])
    assert filtered - deduplicated == Counter([102, 103, 9100])
    assert deduplicated - decontaminated == Counter([104])
    assert (
        mixed.keys() < decontaminated.keys()
        and 1 < max(mixed[doc_id] for doc_id in range(80)) <= 3
    )
    assert (
        sharded == mixed
        and len(set(to_sorted_tuples(docs_df, "shard", "slot"))) == mixed.total()
    )

    scratch_dir = Path(urlparse(docs_df.inputFiles()[0]).path).parents[1]
    files_before = {*scratch_dir.rglob("*.parquet")}
    result_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(result_df, docs_df)
    assert {*scratch_dir.rglob("*.parquet")} - files_before == {
        Path(urlparse(file).path) for file in result_df.inputFiles()
    }


def test_quality_stage_does_not_shuffle_text(as_if_large, corpus_dir):
    docs_df = queries.read_table(as_if_large, corpus_dir, "documents")
    assert ") Exchange" not in get_query_plan(
        corpus_pipeline.apply_quality_rules(as_if_large, docs_df, corpus_dir)
    )


def test_downstream_stages_handle_null_and_empty_text(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, None, "a"),
        (3, generate_text(3, 60), "a"),
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, "unrelated")])
    docs_df = queries.read_table(spark, data_dir, "documents")
    all_ids = [(None,), (1,), (2,), (3,)]
    ids_by_stage = [
        to_sorted_tuples(stage(spark, docs_df, data_dir), "doc_id")
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert ids_by_stage == [[(1,), (3,)], all_ids, all_ids, all_ids]


@pytest.mark.parametrize(
    "query", [*NATIVE_QUERIES, *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path, documents=[], benchmark=[]))
    assert result_df.columns[0] == "doc_id" and result_df.isEmpty()


@pytest.mark.parametrize("query", [*NATIVE_QUERIES, preference_pairs, url_verdicts])
def test_native_query_plans_avoid_python_udfs_and_cross_joins(
    spark, tmp_path, monkeypatch, query
):
    plans = []
    original_write = type(spark.range(0)).write

    def capture_write_plan(df):
        plans.append(get_query_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_write_plan))
    monkeypatch.setattr(preferences, "TURNS_PER_PART", 1)
    tables = {
        "documents": [(1, "text", "a")],
        "conversations": [
            (1, 0, "user", "a"),
            (1, 1, "assistant", "b"),
            (2, 0, "user", "c"),
        ],
        "pages": [(1, "http://a.org/")],
        "labelled": [("http://a.org/", True)],
    }
    plans.append(get_query_plan(query(spark, write_tables(tmp_path, **tables))))
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD|CartesianProduct|NestedLoop",
        "".join(plans),
    )
