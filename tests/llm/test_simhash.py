"""Test SimHash fingerprints and connected components against a brute-force all-pairs reference."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from roadsense.llm import queries
from roadsense.llm.simhash import (
    SimHash,
    bucket_masks,
    drop_near_duplicates,
    compute_fingerprints,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    ascii_lower,
    make_dataframe,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)
from tests.support import assert_same_rows, to_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = word_ngrams(words, min(4, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(
    fingerprints: set[int], max_distance: int
) -> set[frozenset[int]]:
    components, unvisited = set(), set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if (node ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components.add(frozenset(component))
    return components


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids_by_fingerprint = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_fingerprint[reference_simhash(text)].append(doc_id)
    expected = []
    for component in find_connected_components(set(ids_by_fingerprint), 4):
        members = [
            (doc_id, f"{fingerprint:016x}")
            for fingerprint in component
            for doc_id in ids_by_fingerprint[fingerprint]
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id, len(members)) for member in members]
    return expected


def test_groups_match_all_pairs_reference(spark, corpus_dir, documents):
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus_dir), expected_groups(documents)
    )


def test_single_shingle_fingerprint_equals_hash_after_ascii_only_normalization(spark):
    shingles = {
        "\tOne\x0bTWO\x0c\r\nthree ": "one two three",
        "É\u00a0A\x1cB\x85C\x00": "É\u00a0a\x1cb\x85c\x00",
    }
    raw_docs, normalized_docs = (
        make_dataframe(
            spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
        )
        for texts in (shingles.keys(), shingles.values())
    )
    expected = normalized_docs.selectExpr("doc_id", "xxhash64(text)")
    assert_same_rows(
        compute_fingerprints(raw_docs, 4).select("doc_id", "fingerprint"), expected
    )


def test_groups_large_clusters_of_exact_and_near_duplicates(
    as_if_large, nothing_is_small
):
    near_duplicates = [
        (i, f"{generate_text(1, 150)} {generate_text(i, i % 9)}") for i in range(150)
    ]
    rows = near_duplicates + [
        (i, generate_text(2, 30) if i % 2 else generate_text(i, 30))
        for i in range(150, 450)
    ]
    grouped = group_near_duplicates(
        make_dataframe(as_if_large, rows), SimHash(tile_size=8)
    )
    assert_same_rows(
        grouped.drop("fingerprint"),
        [(doc_id, *group) for doc_id, _, *group in expected_groups(rows)],
    )


@pytest.mark.parametrize(("max_distance", "tile_size"), [(4, 1024), (4, 5), (1, 3)])
def test_finds_all_links_in_chains_and_skewed_buckets(
    as_if_large, max_distance, tile_size
):
    rng = random.Random(5)

    def flip_bits(value: int, n_flips: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_flips))

    chain = itertools.accumulate(
        [max_distance + (step % 40 == 0) for step in range(200)],
        flip_bits,
        initial=2**63,
    )
    fingerprints = {
        *chain,
        *(flip_bits(2**64 - 1, rng.randrange(7), bit_width=26) for _ in range(400)),
    }
    df = as_if_large.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    components = defaultdict(set)
    for fingerprint, component_id in to_sorted_tuples(
        link_fingerprints(df, SimHash(4, max_distance, tile_size))
    ):
        components[component_id].add(fingerprint % 2**64)
    assert {*map(frozenset, components.values())} == {
        group
        for group in find_connected_components(fingerprints, max_distance)
        if len(group) > 1
    }


@pytest.mark.parametrize("count", [0, 10**6, 10**10, 10**12])
def test_similar_fingerprints_share_a_bucket_with_few_false_positives(count):
    masks = bucket_masks(count, 4)
    rng = random.Random(6)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)
    )
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 300


def test_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(7, 800)
    other_text = generate_text(8, 50)
    rows = [
        (5, long_text, "a"),
        (3, f"{long_text} more", "b"),
        (3, f"{long_text} more", "b"),
        (None, long_text, "c"),
        (5, other_text, "d"),
    ]
    rows += [(None, None, "e"), (None, None, "e")]
    assert to_sorted_tuples(
        drop_near_duplicates(make_dataframe(spark, rows)), "doc_id", "source"
    ) == [(None, "e"), (3, "b"), (5, "d")]
