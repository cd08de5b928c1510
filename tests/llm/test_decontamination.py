"""Test the contamination matching automaton against a brute-force lookup of every n-gram in every document."""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadsense.llm import decontamination, queries
from roadsense.llm.decontamination import (
    Benchmark,
    ContaminationMatcher,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    bare_words,
    make_dataframe,
    generate_text,
    word_ngrams,
    write_tables,
)
from tests.support import assert_same_rows, get_query_plan, to_sorted_tuples


def reference_contamination_matches(
    texts: list[str | None], items: list[tuple], window_words: int = 10
) -> list[tuple[list, list, list]]:
    """Return the words, matched word positions and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := bare_words(text):
            for ngram in word_ngrams(words, min(window_words, len(words))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(bare_words, texts):
        positions, item_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append((words, sorted(positions), sorted(item_ids)))
    return results


def test_contamination_matches_brute_force_lookup(
    spark, corpus_dir, documents, benchmark_items
):
    expected, matches_by_doc = [], {}
    reference = reference_contamination_matches(
        [text for _, text, _ in documents], benchmark_items
    )
    for (doc_id, text, _), (words, positions, item_ids) in zip(documents, reference):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, len(words), len(positions), len(item_ids), digest, bool(positions))
        )
        if positions:
            matches_by_doc[doc_id] = text, [words[position] for position in positions]

    result = queries.benchmark_leaks(spark, corpus_dir).toArrow()
    assert len(matches_by_doc) > 10
    assert_same_rows(result.drop_columns("spans"), expected)
    for doc_id, spans in to_sorted_tuples(
        result.filter(result["contaminated"]), "doc_id", "spans"
    ):
        text, words = matches_by_doc[doc_id]
        assert (
            bare_words(
                " ".join(
                    text[slice(*map(int, span.split(":")))] for span in spans.split(",")
                )
            )
            == words
        )


def test_spans_index_original_text_and_do_not_cross_fields(spark):
    items_df = spark.createDataFrame(
        [("q1", "What is the über capital?", "Old Town")], ["item_id", "q", "a"]
    )
    texts = [
        "😀 é: WHAT  is\n(the) über...capital!? Not old-TOWN.",
        "über capital old",
        "bold town, old towns",
    ]
    result_df = find_contamination(
        make_dataframe(spark, enumerate(texts)),
        Benchmark(items_df, ["q", "a"], window_words=3),
    )
    contaminated_row, *clean_rows = result_df.sort("doc_id").collect()
    assert [texts[0][span.start : span.end] for span in contaminated_row.spans] == [
        "WHAT  is\n(the) über...capital",
        "old-TOWN",
    ]
    assert (contaminated_row.n_hit, contaminated_row.item_ids) == (7, ["q1"])
    assert [row.n_hit for row in clean_rows] == [0, 0]


def test_large_benchmark_uses_one_automaton_and_one_scan(spark, tmp_path, monkeypatch):
    items = [(seed, generate_text(seed, 200, 10**5)) for seed in range(3400)]
    assert sum(len(text) for _, text in items) > 5 * 1024**2
    texts = [
        f"{generate_text(-seed, 30)} {items[seed][1][:200]} {items[-seed][1][-90:]}"
        for seed in range(1, 3400, 40)
    ]
    data_dir = write_tables(
        tmp_path, documents=[*enumerate([*texts, None])], benchmark=items
    )
    matchers = []
    original_broadcast = decontamination.broadcast_with_code
    monkeypatch.setattr(
        decontamination,
        "broadcast_with_code",
        lambda *args: matchers.append(args[1]) or original_broadcast(*args),
    )
    monkeypatch.setattr(decontamination, "SCANNED_BYTES", 5000)

    docs_df, benchmark_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    result_df = find_contamination(docs_df, Benchmark(benchmark_df))
    expected = [
        (i, len(words), len(positions), ids)
        for i, (words, positions, ids) in enumerate(
            reference_contamination_matches([*texts, None], items)
        )
    ]
    assert to_sorted_tuples(result_df.drop("spans")) == expected
    assert (
        get_query_plan(result_df).count(") Scan parquet")
        == get_query_plan(result_df).count(") ArrowEvalPython")
        == len(matchers)
        == 1
    )
    assert len(pickle.dumps(matchers[0])) < 25 * 5 * 1024**2


PASSAGES = st.lists(st.sampled_from(["a", "B,", "é", "-"]), max_size=12).map(" ".join)


@given(
    st.lists(PASSAGES, min_size=1, max_size=20),
    st.lists(st.tuples(st.sampled_from("123"), PASSAGES), min_size=1, max_size=4),
    st.integers(1, 5),
)
@settings(deadline=None, database=None, max_examples=300)
def test_finds_all_overlapping_and_nested_ngrams(texts, items, window_words):
    matcher = ContaminationMatcher.build(*map(pa.array, zip(*items)), window_words)
    for result, (words, positions, item_ids) in zip(
        matcher.scan(pa.array(texts)),
        reference_contamination_matches(texts, items, window_words),
    ):
        span_positions = [
            span["first_word"] + offset
            for span in result["spans"]
            for offset in range(span["n_words"])
        ]
        assert (result["n_words"], span_positions, result["item_ids"]) == (
            len(words),
            positions,
            item_ids,
        )


def test_drop_contaminated_handles_null_and_duplicate_ids(spark):
    items_df = make_dataframe(
        spark, [(seed, generate_text(seed, 12)) for seed in (1, 2)], "benchmark"
    )
    clean_rows = [
        (1, generate_text(3, 30), "a"),
        (None, None, None),
        (None, None, None),
    ]
    docs_df = make_dataframe(
        spark,
        [
            *clean_rows,
            (1, generate_text(1, 30), "a"),
            *[(None, generate_text(2, 30), "b")] * 3,
        ],
    )
    assert_same_rows(drop_contaminated(docs_df, Benchmark(items_df)), clean_rows)
    with pytest.raises(ValueError, match="raise max_bytes"):
        drop_contaminated(docs_df, Benchmark(items_df, max_bytes=100))


def test_drop_contaminated_scans_once_without_shuffle(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    clean_df = drop_contaminated(
        docs_df, Benchmark(make_dataframe(spark, [], "benchmark"))
    )
    assert clean_df.count() == docs_df.count()
    assert (
        "Exchange" not in get_query_plan(clean_df)
        and get_query_plan(clean_df).count(") ArrowEvalPython") == 1
    )
