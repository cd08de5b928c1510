"""Test multi-index hard negative mining against brute-force scoring of every row for every anchor."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from roadsense.llm import queries, queries_sql
from roadsense.llm.hard_negatives import MiningConfig, mine_hard_negatives
from roadsense.llm.multi_index import (
    IndexConfig,
    QueryBlock,
    Shard,
    fit_codebook,
    multi_sequence,
)
from tests.llm.support import run_corpus_sql, make_dataframe, write_tables
from tests.support import assert_same_rows, assert_same_table


def reference_hard_negatives(
    rows: list[tuple], anchor_modulus: int, mining: MiningConfig
) -> list[tuple]:
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[2])
    )
    quantized = {
        (id_, label, tuple(math.floor(mining.scale * x) for x in vector))
        for id_, label, vector in valid_rows
    }
    min_percent, max_percent = mining.window_percent
    triples = []
    for anchor_id, anchor_label, vector in (
        row for row in quantized if row[0] % anchor_modulus == 0
    ):
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), id_, label)
            for id_, label, other in quantized
        )
        positives = [
            (-score, id_)
            for score, id_, label in scored
            if label == anchor_label and id_ != anchor_id
        ]
        negatives = [
            (-score, id_) for score, id_, label in scored if label != anchor_label
        ]
        for positive_score, positive_id in positives[: mining.positives]:
            candidates = [
                (score, id_)
                for score, id_ in negatives
                if min_percent * positive_score
                <= 100 * score
                <= max_percent * positive_score
            ]
            for rank, (score, negative_id) in enumerate(
                candidates[: mining.negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triples


def make_edge_case_embeddings() -> list[tuple]:
    """Return coarsely quantized vectors with many score ties (a third are identical), plus invalid and edge-case rows."""
    rng = random.Random(3)
    rows = [
        (id_, rng.randrange(4), [rng.randint(-4, 4) / 4 for _ in range(5)])
        for id_ in range(-100, 200)
    ]
    duplicates = [(id_, id_ % 4, [0.5] * 5) for id_ in range(200, 350)]
    invalid = [
        (None, 1, [1.0]),
        (400, None, [1.0]),
        (410, 1, None),
        (420, 1, [1.0, None]),
        (430, 1, [math.nan]),
    ]
    edge_cases = [
        (450, 1, []),
        (460, 2, [1.0]),
        (470, 3, [0.25] * 301),
        (480, 9, [1.0]),
        (10, 0, [1.0, -1.0]),
    ]
    score_edge_cases = [
        (490, 8, [1.0, 1.0]),
        (491, 8, [-1.0, -0.5]),
        (500, 1, [math.inf]),
    ]
    return [*rows, *rows[:30], *duplicates, *invalid, *edge_cases, *score_edge_cases]


def test_query_matches_reference_sql(spark, sample_dir):
    triples = queries.training_triples(
        queries.read_table(spark, sample_dir, "embeddings")
    ).toArrow()
    assert triples.num_rows > 100
    assert_same_table(triples, run_corpus_sql(sample_dir, queries_sql.TRAINING_TRIPLES))


@pytest.mark.parametrize(
    ("mining", "shape", "block_entries"),
    [
        (MiningConfig(), IndexConfig(), 10**6),
        (MiningConfig(2, 3, (95, 110), 7), IndexConfig(3, 1000, 20_000), 10_000),
    ],
)
def test_edge_cases_and_ties_match_reference(
    spark, tmp_path, mining, shape, block_entries
):
    embeddings_df = queries.read_table(
        spark,
        write_tables(tmp_path, embeddings=make_edge_case_embeddings()),
        "embeddings",
    )
    expected = reference_hard_negatives(make_edge_case_embeddings(), 10, mining)
    assert len(expected) > 100
    assert_same_rows(
        mine_hard_negatives(embeddings_df, "id % 10 = 0", mining, shape, block_entries),
        expected,
    )


def test_multi_sequence_yields_all_cells_by_descending_bound():
    first = [(9.0, 30), (4.0, 0), (4.0, 20), (-1.0, 10)]
    second = [(7.0, 2), (6.5, 0), (0.0, 1)]
    cells = [*multi_sequence(first, second)]
    assert sorted(cells) == sorted((a + b, i + j) for a, i in first for b, j in second)
    assert [bound for bound, _ in cells] == sorted(
        (bound for bound, _ in cells), reverse=True
    )


def test_exact_top_k_visits_few_cells_for_clustered_vectors():
    rng = np.random.default_rng(4)
    subvectors = [
        rng.integers(-100, 100, (16, 8))[np.r_[0:16, rng.integers(16, size=4984)]]
        for _ in range(2)
    ]
    vectors = np.hstack(subvectors) + rng.integers(-3, 4, (5000, 16))
    table = pa.table(
        {
            "id": np.arange(5000),
            "label": np.arange(5000) % 2,
            "vector": vectors.tolist(),
        }
    )
    codebooks = [
        fit_codebook(subspace, 16)
        for subspace in np.array_split(vectors.astype(float), 2, axis=1)
    ]
    query_table = (
        table[:20]
        .append_column("lows", pa.array([[0]] * 20))
        .append_column("highs", pa.array([[10**9]] * 20))
    )
    query_block = QueryBlock.of(query_table, 16, same_label=False)
    top_hits = query_block.leaders(top=3)

    assert (
        Shard.of(table, codebooks).search(codebooks, query_block, top_hits)
        < 20 * 256 // 20
    )
    expected_scores = [
        np.sort(vectors[1 - anchor % 2 :: 2] @ vectors[anchor])[:-4:-1]
        for anchor in range(20)
    ]
    assert (
        top_hits.hits(np.arange(20), np.zeros(20))["score"].to_pylist()
        == np.concatenate(expected_scores).tolist()
    )


@pytest.mark.parametrize("same_label", [True, False])
def test_search_visits_only_cells_matching_label_filter(same_label):
    """Each query's label filter matches four rows: those with its rare label, or those without its dominant label."""
    ids = np.arange(4000)
    vectors = np.random.default_rng(5).integers(-60, 60, (4000, 32))
    labels = ids // 4 if same_label else ids // 3996
    table = pa.table({"id": ids, "label": labels, "vector": vectors.tolist()})
    codebooks = [
        fit_codebook(subspace, 16)
        for subspace in np.array_split(vectors.astype(float), 2, axis=1)
    ]
    min_scores, max_scores = (pa.array([[bound]] * 20) for bound in (-(10**9), 10**9))
    query_block = QueryBlock.of(
        table[:20].append_column("lows", min_scores).append_column("highs", max_scores),
        32,
        same_label,
    )
    top_hits = query_block.leaders(top=5)

    assert Shard.of(table, codebooks).search(codebooks, query_block, top_hits) <= 20 * 4
    eligible_ids = [
        ids[((labels == labels[anchor]) == same_label) & (ids != anchor)]
        for anchor in range(20)
    ]
    expected_ids = [
        candidates[np.lexsort((candidates, -vectors[candidates] @ vectors[anchor]))]
        for anchor, candidates in enumerate(eligible_ids)
    ]
    assert (
        top_hits.hits(np.arange(20), np.zeros(20))["hit"].to_pylist()
        == np.concatenate(expected_ids).tolist()
    )
    assert (
        Shard.of(table[100:200], codebooks).search(codebooks, query_block, top_hits)
        == 0
    )


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0])], [(0, 1, [1.0]), (1, 1, [1.0])]])
def test_no_triples_without_positives_or_negatives(spark, rows):
    assert mine_hard_negatives(make_dataframe(spark, rows, "embeddings")).isEmpty()


def test_rejects_vectors_too_large_for_exact_scores(spark):
    with pytest.raises(ValueError, match="scale the vectors down"):
        mine_hard_negatives(make_dataframe(spark, [(0, 1, [1e30])], "embeddings"))
