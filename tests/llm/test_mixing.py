"""Test source targets against an exact water-filling reference, and sampled sizes against those targets."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from roadsense.llm import queries
from roadsense.llm.mixing import (
    Mix,
    count_repetitions,
    cyclic_weights,
    mix_documents,
    named_weights,
)
from tests.llm.support import make_dataframe, generate_text, split_on_whitespace
from tests.support import assert_same_rows, to_sorted_tuples


def water_fill(sizes: dict, weights: dict, max_epochs: int) -> dict:
    targets, budget, uncapped = {}, Fraction(sum(sizes.values())), set(sizes)
    while True:
        allocations = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        over_cap = [
            source
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            uncapped.remove(source)


def assert_near_targets(result) -> None:
    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.size * row.copies for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_targets_match_water_filling_and_are_met(spark, corpus_dir, documents):
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = water_fill(
        sizes, {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted_sources)}, 3
    )
    expected = [
        (doc_id, len(split_on_whitespace(text)), sizes[s], float(targets[s]))
        for doc_id, text, s in documents
    ]

    result = queries.source_mix(spark, corpus_dir).collect()
    assert_same_rows([row[:4] for row in result], expected)
    assert all(row.taken == row.size * row.copies for row in result)
    assert_near_targets(result)


def test_epoch_caps_cascade_across_sources(spark):
    sizes = {"tiny": 1, "small": 9, "large": 90, "blank": 0, "unwanted": 10}
    docs_df = make_dataframe(
        spark,
        [(i, "word " * size, source) for i, (source, size) in enumerate(sizes.items())],
    )
    weights = named_weights({"unwanted": 0}, others=1)
    # The 110-word budget starts at 27.5 per weighted source. Capping the two smallest pushes a third over its cap.
    targets = dict(
        to_sorted_tuples(
            count_repetitions(docs_df, Mix(weights, max_epochs=4)), "source", "target"
        )
    )
    assert targets == {"tiny": 4, "small": 36, "large": 70, "blank": 0, "unwanted": 0}
    all_capped_df = count_repetitions(docs_df, Mix(weights, volume=10, max_epochs=2))
    copies = dict(to_sorted_tuples(all_capped_df, "source", "copies"))
    assert copies == {"tiny": 2, "small": 2, "large": 2, "blank": 0, "unwanted": 0}


def test_cyclic_weights_follow_code_point_order(spark):
    sources = ["", "Z", "a", "é", "\uffff", "😀", None]
    weights_df = cyclic_weights([5, 2, 1])(
        make_dataframe(spark, [(0, "", source) for source in reversed(sources)]).select(
            "source"
        )
    )
    assert dict(to_sorted_tuples(weights_df)) == dict(
        zip(sources, [5, 2, 1, 5, 2, 1, 5])
    )


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    return [
        (
            i,
            generate_text(i, 1 + i % 7),
            "hot" if i % 3 else f"s{i % 90}" if i % 2 else None,
        )
        for i in range(15_000)
    ]


def test_mix_matches_repetition_counts_regardless_of_query_plan(
    spark, as_if_large, skewed_rows, request
):
    repetitions = count_repetitions(
        make_dataframe(spark, skewed_rows), queries.MIX
    ).collect()
    assert_near_targets(repetitions)
    request.getfixturevalue("nothing_is_small")
    mixed_df = mix_documents(
        make_dataframe(as_if_large, reversed(skewed_rows)).repartition(5), queries.MIX
    )
    assert_same_rows(
        mixed_df,
        [skewed_rows[row.doc_id] for row in repetitions for _ in range(row.copies)],
    )


def test_different_seeds_sample_different_documents(spark, skewed_rows):
    docs_df = make_dataframe(spark, skewed_rows[:500])
    first, second = (
        to_sorted_tuples(
            mix_documents(docs_df, Mix(named_weights({"hot": 1}), 0.3, seed=seed))
        )
        for seed in (1, 2)
    )
    assert first != second and {source for *_, source in first} == {"hot"}
