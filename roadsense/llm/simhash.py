"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance d differ in at most d blocks. Each distinct fingerprint is therefore bucketed
once per combination of all but d blocks, and only fingerprints that share a bucket are compared. Tasks emit a
spanning forest of the verified edges instead of every matching pair, which preserves the connected components.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from roadsense.llm.expressions import TEXT
from roadsense.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    skew_join_groups,
    deduplicate_by_row_key,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.graph import connected_components
from roadsense.sources.scratch import materialize

BITS = 64
# Matches the seed of Spark's ``xxhash64``, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42
# Shuffling a row costs about as much as this many comparisons.
COMPARISONS_PER_ROW = 64

_COMPONENT_OR_SELF = "coalesce(component, fingerprint) AS component"


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts are near duplicates if their fingerprints differ in at most ``max_distance`` bits.

    Buckets with more than ``tile_size`` fingerprints are split across tasks, which does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_size) < 1
            or not 0 <= self.max_distance < BITS // 2
        ):
            raise ValueError(
                f"{self} needs positive sizes and a distance from 0 to {BITS // 2 - 1}"
            )


def group_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``fingerprint`` with the minimum id and row count of its connected component.

    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated. A bit set in
    exactly half of the shingle hashes resolves to 0. Duplicate rows are preserved, and ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, settings.shingle_words))
    fingerprint_stats = _summarize_fingerprints(fingerprints, settings)
    agg_exprs = (
        "min(first.row_key.doc_id) AS component_id",
        "sum(copies) AS component_size",
        "count(*) AS members",
    )
    components = materialize(aggregate(fingerprint_stats, ["component"], *agg_exprs))
    with_components = materialize(
        skew_join_groups(fingerprint_stats, components, "component", "members")
    )
    groups = with_components.select(
        "fingerprint", "copies", "component_id", "component_size"
    )
    joined = skew_join_groups(
        fingerprints.select("doc_id", "fingerprint"), groups, "fingerprint", "copies"
    )
    return joined.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per component, choosing the lowest id (nulls last) and preserving all columns."""
    fingerprint_stats = _summarize_fingerprints(
        compute_fingerprints(docs, settings.shingle_words), settings
    )
    return deduplicate_by_row_key(
        docs,
        aggregate(fingerprint_stats, ["component"], "min(first).row_key AS row_key"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and ``fingerprint`` without shuffling the texts."""
    texts = docs.selectExpr("doc_id", ROW_KEY, f"binary({TEXT}) AS text")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [
                    text_fingerprint(text.as_py(), shingle_words)
                    for text in batch["text"]
                ],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    return texts.mapInArrow(
        fingerprint_batches, texts.drop("text").schema.add("fingerprint", "long")
    )


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of a UTF-8 text: the bits set in more than half of its XXH64 shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Repeated shingles count once per occurrence, and a text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    tokens = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(tokens[offset:] for offset in range(min(shingle_words, len(tokens))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match on at least one.

    More blocks produce more masks, each covering more bits. The block count grows with ``n_fingerprints`` to keep
    random bucket collisions per fingerprint low.
    """

    def estimate_cost(block_count: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            BITS * (block_count - max_distance) / block_count
        )
        return math.comb(block_count, max_distance) * (
            COMPARISONS_PER_ROW + expected_collisions
        )

    n_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    block_masks = [
        2 ** (BITS * (block + 1) // n_blocks) - 2 ** (BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = map(sum, itertools.combinations(block_masks, n_blocks - max_distance))
    return [mask - 2**BITS if mask >> (BITS - 1) else mask for mask in masks]


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return the ``component`` of each ``fingerprint`` with a near match. Input must be distinct and materialized."""
    masks = bucket_masks(fingerprints.count(), settings.max_distance)
    bucket_exprs = ", ".join(
        f"xxhash64({mask_id}, fingerprint & {mask}L)"
        for mask_id, mask in enumerate(masks)
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    tile_counts = aggregate(
        bucketed, ["bucket"], f"ceil(count(*) / {settings.tile_size}) AS tiles"
    )
    skewed_buckets = broadcast_if_small(materialize(tile_counts.filter("tiles > 1")))

    tiled = bucketed.join(skewed_buckets, "bucket", "left").selectExpr(
        "*", f"{_tile_id('coalesce(tiles, 1L)')} AS tile"
    )
    tiles = aggregate(tiled, ["bucket", "tile"], "collect_list(fingerprint) AS members")
    components = connected_components(_verified_links(tiles, settings.max_distance))
    if not skewed_buckets.isEmpty():
        partial_components = components.toDF("fingerprint", "component")
        members = bucketed.join(skewed_buckets, "bucket", "left_semi").join(
            partial_components, "fingerprint", "left"
        )
        skewed_rows = materialize(
            members.selectExpr("bucket", "fingerprint", _COMPONENT_OR_SELF)
        )
        cross_tile_edges = _verified_links(
            _candidate_tile_pairs(skewed_rows, settings.tile_size),
            settings.max_distance,
        )
        components = connected_components(
            components.toDF("src", "dst").union(cross_tile_edges)
        )
    return components.toDF("fingerprint", "component")


def _summarize_fingerprints(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return the row count (``copies``), ``first`` row and ``component`` for each distinct fingerprint."""
    first_row_expr = "min(struct(doc_id IS NULL AS unnamed, row_key)) AS first"
    stats = materialize(
        aggregate(fingerprints, ["fingerprint"], "count(*) AS copies", first_row_expr)
    )
    with_components = stats.join(
        link_fingerprints(stats.select("fingerprint"), settings), "fingerprint", "left"
    )
    return with_components.selectExpr(*stats.columns, _COMPONENT_OR_SELF)


def _candidate_tile_pairs(skewed_rows: DataFrame, tile_size: int) -> DataFrame:
    """Return the combined ``members`` of each pair of tiles in a skewed bucket that could still merge components.

    Within-tile edges have already merged most of a skewed bucket into one component. Its members need not be
    compared with each other, so only tiles outside that component are paired with every other tile.
    """
    component_sizes = aggregate(
        skewed_rows, ["bucket", "component"], "count(*) AS size"
    )
    layouts = aggregate(
        component_sizes,
        ["bucket"],
        "max(struct(size, component)).component AS largest",
        f"ceil(max(size) / {tile_size}) AS joined_tiles",
        f"ceil((sum(size) - max(size)) / {tile_size}) AS open_tiles",
    )
    tile_expr = f"IF(component = largest, open_tiles + {_tile_id('joined_tiles')}, {_tile_id('open_tiles')}) AS tile"
    unresolved_buckets = broadcast_if_small(
        materialize(layouts.filter("open_tiles > 0"))
    )
    tiled = skewed_rows.join(unresolved_buckets, "bucket").selectExpr("*", tile_expr)
    tiles = materialize(
        aggregate(
            tiled,
            ["bucket", "open_tiles", "tile"],
            "collect_list(fingerprint) AS members",
        )
    )
    target_tile_expr = "explode(sequence(0L, least(tile, open_tiles - 1))) AS tile"
    replicated_tiles = tiles.selectExpr(
        "bucket", "members AS visitors", target_tile_expr
    )
    tile_pairs = replicated_tiles.join(tiles.hint("merge"), ["bucket", "tile"])
    return tile_pairs.selectExpr("array_union(members, visitors) AS members")


def _tile_id(n_tiles: str) -> str:
    return f"pmod(xxhash64(bucket, fingerprint), {n_tiles})"


def _verified_links(tiles: DataFrame, max_distance: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spanning_forest(batch["members"], max_distance)

    return (
        tiles.filter("size(members) > 1")
        .select("members")
        .mapInArrow(verify_candidates, "src BIGINT, dst BIGINT")
        .distinct()
    )


def _spanning_forest(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of the within-tile matches using union-find.

    Members are compared at offset 1, then offset 2 and so on, vectorized across all tiles.
    """
    members = tiles.flatten().to_numpy()
    lengths = tiles.value_lengths().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    root = np.arange(len(nodes))
    left_idx = np.arange(len(members))
    remaining_in_tile = np.repeat(np.cumsum(lengths), lengths) - left_idx - 1
    for offset in range(1, lengths.max(initial=0)):
        left_idx = left_idx[remaining_in_tile[left_idx] >= offset]
        match_idx = left_idx[
            np.bitwise_count(
                (members[left_idx] ^ members[left_idx + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        edge_roots = root[node_ids[np.stack([match_idx, match_idx + offset])]]
        while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(root, compressed := root[root]):
                root = compressed
            edge_roots = root[edge_roots]
    is_non_root = nodes != nodes[root]
    return pa.record_batch({"src": nodes[is_non_root], "dst": nodes[root][is_non_root]})
