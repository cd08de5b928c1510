"""Exact inner-product search in an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each assigned to the nearest centroid in its subspace's codebook. The two
codes identify the vector's cell. A subvector's score is at most the query's inner product with the centroid, plus the
query's norm times the centroid's radius. A cell's upper bound is the sum of two such bounds, and a heap yields cells
in descending bound order without enumerating them all. A query requests the top-k rows in one or more score windows.
It terminates as soon as the next bound proves that no unvisited row can qualify for any window, or it has visited
every row that passes its label filter. Cells with no such row are not scored, so the cost of finding positives for a
rare label scales with that label's row count.

Rows are hash-partitioned into evenly sized shards, so a skewed cell is spread across all shards. Radii are computed
from each shard's own rows, which keeps the bounds valid regardless of the data the codebooks were fitted on.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from roadsense.llm import arrays
from roadsense.llm.rows import materialize_in_batches, limit_parquet_batch_rows
from roadsense.llm.search import (
    BATCH_BYTES,
    INT64_MAX,
    HIT_SCHEMA,
    TopKHits,
    search_in_blocks,
)
from roadsense.sources.scratch import materialize

# Scores below this are exactly representable as doubles, so fast matrix multiplication can be used.
SCORE_LIMIT = 2**53
# Size of each broadcast query block, measured in vector components plus hits.
BLOCK_ENTRIES = 2_000_000
QUERY_BATCH_SIZE = 1024
# Approximate batch size for computing scores and buffering candidates.
SCORE_BATCH_SIZE = 2**17
KMEANS_ITERATIONS = 12

_SHARD_SCHEMA = (
    "ids BINARY, labels BINARY, vectors BINARY, cell_offsets BINARY, radii BINARY"
)


@dataclass(frozen=True)
class IndexConfig:
    """Tuning parameters that affect search speed but never the results.

    Attributes:
        centres: the number of centroids per codebook. Its square is the number of cells.
        sample_values: the size of the codebook training sample, in total vector components.
        shard_values: the target shard size, in total vector components.
    """

    centres: int = 16
    sample_values: int = 2**18
    shard_values: int = 2**20


class MultiIndex(NamedTuple):
    """A materialized table with one serialized row per shard, and the two codebooks."""

    shards: DataFrame
    codebooks: Sequence[np.ndarray]


class QueryBlock(NamedTuple):
    """An in-memory block of queries. ``offsets`` delimits each query's score windows in ``lows`` and ``highs``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool

    @classmethod
    def of(cls, block: pa.Table, dim: int, same_label: bool) -> QueryBlock:
        (lows, offsets), (highs, _) = (
            arrays.flatten_lists(block[name]) for name in ("lows", "highs")
        )
        vectors = as_matrix(block["vector"], dim)
        return cls(
            block["id"].to_numpy(),
            block["label"].to_numpy(),
            vectors,
            offsets,
            lows,
            highs,
            same_label,
        )

    def leaders(self, top: int) -> TopKHits:
        """Create one top-k list per window. An empty window gets an unreachable threshold, so it needs no search."""
        return TopKHits(np.where(self.lows <= self.highs, self.lows, INT64_MAX), top)


def build_index(df: DataFrame, config: IndexConfig = IndexConfig()) -> MultiIndex:
    """Index a materialized table of distinct rows with non-null ``id``, ``label`` and integer ``vector``."""
    sq_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    n_rows, dim, max_sq_norm = df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 2)", f"max({sq_norm})"
    ).first()
    if (max_sq_norm or 0) >= SCORE_LIMIT:
        raise ValueError(
            f"inner products may exceed {SCORE_LIMIT}; scale the vectors down"
        )
    hashed = df.selectExpr(
        "id", "label", "vector", "xxhash64(id, label, vector) AS draw"
    )
    sample_size = max(config.sample_values // dim, 1)
    sample = (
        hashed.filter(f"pmod(draw, {n_rows + 1}) < {2 * sample_size}")
        .sort("draw")
        .limit(sample_size)
    )
    subspaces = np.array_split(as_matrix(sample.toArrow()["vector"], dim), 2, axis=1)
    codebooks = [fit_codebook(subvectors, config.centres) for subvectors in subspaces]

    def pack_shard(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                name: [values.tobytes()]
                for name, values in Shard.of(rows, codebooks)._asdict().items()
            }
        )

    n_shards = max(math.ceil(n_rows * dim / config.shard_values), 1)
    by_shard = hashed.selectExpr(
        "id", "label", "vector", f"pmod(draw, {n_shards}) AS shard"
    ).groupBy("shard")
    return MultiIndex(
        materialize_in_batches(
            by_shard.applyInArrow(pack_shard, _SHARD_SCHEMA), BATCH_BYTES
        ),
        codebooks,
    )


def search_windows(
    index: MultiIndex,
    queries: DataFrame,
    top: int,
    *,
    same_label: bool,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Add the ``rank``, ``hit`` and ``score`` of the ``top`` rows in each query window, identified by ``list``.

    Args:
        queries: rows with the indexed columns, plus the inclusive ``lows`` and ``highs`` of at least one window.
        same_label: if true, search rows with the query's label, excluding its own id. Otherwise search other labels.
    """
    codebooks = index.codebooks
    dim = sum(codebook.shape[1] for codebook in codebooks)

    def scan_index(_: DataFrame, broadcast_queries: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = QueryBlock.of(broadcast_queries.value, dim, same_label)
            top_hits = block.leaders(top)
            for batch in batches:
                for packed in batch.to_pylist():
                    Shard.unpack(packed, dim).search(codebooks, block, top_hits)
            windows, query_idx = arrays.expand_segments(
                block.offsets, np.arange(len(block.ids))
            )
            yield top_hits.hits(
                broadcast_queries.value["query"].to_numpy()[query_idx],
                windows - block.offsets[query_idx],
            )

        return index.shards.mapInArrow(search_partition, HIT_SCHEMA)

    queries = materialize(queries)
    with limit_parquet_batch_rows(queries.sparkSession):
        return search_in_blocks(
            queries, f"{dim} + {top} * size(lows)", block_entries, top, scan_index
        )


class Shard(NamedTuple):
    """Rows sorted by cell, with the centroid ``radii`` of each subspace. A centroid with no rows has radius -1."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cell_offsets: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, codebooks: Sequence[np.ndarray]) -> Shard:
        n_centroids = len(codebooks[0])
        ids = rows["id"].to_numpy()
        vectors = as_matrix(
            rows["vector"], sum(codebook.shape[1] for codebook in codebooks)
        )
        cells = np.zeros(len(ids), np.int64)
        radii = np.full((2, n_centroids), -1.0)
        for subvectors, codebook, subspace_radii in zip(
            np.array_split(vectors, 2, axis=1), codebooks, radii
        ):
            codes = nearest_centres(subvectors, codebook)
            np.maximum.at(
                subspace_radii,
                codes,
                np.linalg.norm(subvectors - codebook[codes], axis=1),
            )
            cells = cells * n_centroids + codes
        order = np.lexsort((ids, cells))
        offsets = arrays.lengths_to_offsets(
            np.bincount(cells, minlength=n_centroids**2)
        )
        return cls(
            ids[order],
            rows["label"].to_numpy()[order],
            vectors[order].astype(np.int32),
            offsets,
            radii,
        )

    @classmethod
    def unpack(cls, packed: dict[str, bytes], dim: int) -> Shard:
        ids, labels, offsets = (
            np.frombuffer(packed[name], np.int64)
            for name in ("ids", "labels", "cell_offsets")
        )
        vectors = (
            np.frombuffer(packed["vectors"], np.int32).reshape(-1, dim).astype(float)
        )
        return cls(
            ids, labels, vectors, offsets, np.frombuffer(packed["radii"]).reshape(2, -1)
        )

    def search(
        self, codebooks: Sequence[np.ndarray], queries: QueryBlock, top_hits: TopKHits
    ) -> int:
        """Update ``top_hits`` with this shard's matching rows and return the number of cells visited.

        Queries traverse their cells in steps of increasing size. Queries that probe the same cell in a step share
        one matrix multiplication.
        """
        n_visited = 0
        eligible_cells = self._admitted_cells(queries)
        active_queries = [query for query, cells in enumerate(eligible_cells) if cells]
        for batch in map(list, batched(active_queries, QUERY_BATCH_SIZE)):
            subspaces = np.array_split(queries.vectors[batch], 2, axis=1)
            bounds = map(
                _subspace_bounds,
                subspaces,
                codebooks,
                self.radii,
                (len(codebooks[0]), 1),
            )
            traversals = {
                query: _filter_traversal(traversal, eligible_cells[query])
                for query, traversal in zip(batch, map(multi_sequence, *bounds))
            }
            step_size = 1
            while traversals:
                thresholds = np.minimum.reduceat(top_hits.floor, queries.offsets[:-1])
                queries_by_cell = _advance_traversals(traversals, step_size, thresholds)
                self._score(queries_by_cell, queries, thresholds, top_hits)
                n_visited = n_visited + sum(map(len, queries_by_cell.values()))
                step_size = 3 * step_size
        return n_visited

    def _admitted_cells(self, queries: QueryBlock) -> list[set[int]]:
        """Return, for each query, the cells with at least one row that passes its label filter."""
        sizes = np.diff(self.cell_offsets)
        has_query_label = np.isin(self.labels, queries.labels)
        cells = np.repeat(np.arange(len(sizes)), sizes)[has_query_label]
        cells_by_label = defaultdict(set)
        pure_cells_by_label = defaultdict(set)
        for (label, cell), count in Counter(
            zip(self.labels[has_query_label].tolist(), cells.tolist())
        ).items():
            cells_by_label[label].add(cell)
            if count == sizes[cell]:
                pure_cells_by_label[label].add(cell)
        if queries.same_label:
            return [cells_by_label[label] for label in queries.labels.tolist()]
        nonempty_cells = set(np.flatnonzero(sizes).tolist())
        other_label_cells = {
            label: nonempty_cells - pure_cells
            for label, pure_cells in pure_cells_by_label.items()
        }
        return [
            other_label_cells.get(label, nonempty_cells)
            for label in queries.labels.tolist()
        ]

    def _score(
        self,
        queries_by_cell: dict[int, list[int]],
        queries: QueryBlock,
        thresholds: np.ndarray,
        top_hits: TopKHits,
    ) -> None:
        candidates, n_candidates = [], 0
        for cell, query_idx in queries_by_cell.items():
            query_idx, stride = (
                np.array(query_idx),
                SCORE_BATCH_SIZE // len(query_idx) + 1,
            )
            end = self.cell_offsets[cell + 1]
            for start in range(self.cell_offsets[cell], end, stride):
                rows = slice(start, min(start + stride, end))
                scores = queries.vectors[query_idx] @ self.vectors[rows].T
                is_candidate = scores >= thresholds[query_idx, None]
                if queries.same_label:
                    is_candidate &= queries.labels[query_idx, None] == self.labels[rows]
                i, j = np.nonzero(is_candidate)
                candidates.append(
                    np.stack([query_idx[i], start + j, scores[i, j].astype(np.int64)])
                )
                if (n_candidates := n_candidates + len(j)) >= SCORE_BATCH_SIZE:
                    self._offer(np.hstack(candidates), queries, top_hits)
                    candidates, n_candidates = [], 0
        if candidates:
            self._offer(np.hstack(candidates), queries, top_hits)

    def _offer(
        self, candidates: np.ndarray, queries: QueryBlock, top_hits: TopKHits
    ) -> None:
        query_idx, rows, _ = candidates
        labels_match = self.labels[rows] == queries.labels[query_idx]
        is_eligible = (
            labels_match & (self.ids[rows] != queries.ids[query_idx])
            if queries.same_label
            else ~labels_match
        )
        query_idx, rows, scores = candidates[:, is_eligible]
        windows, candidate_idx = arrays.expand_segments(queries.offsets, query_idx)
        in_window = scores[candidate_idx] <= queries.highs[windows]
        top_hits.offer(
            windows[in_window],
            scores[candidate_idx[in_window]],
            self.ids[rows[candidate_idx[in_window]]],
        )


def multi_sequence(
    first: Sequence[tuple], second: Sequence[tuple]
) -> Iterator[tuple[float, int]]:
    """Yield the pairwise sums of two descending lists of (bound, code) tuples, highest bound first."""
    heap = [(-first[0][0] - second[0][0], 0, 0)]
    while heap:
        neg_bound, i, j = heappop(heap)
        yield -neg_bound, first[i][1] + second[j][1]
        if j + 1 < len(second):
            heappush(heap, (-first[i][0] - second[j + 1][0], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1][0] - second[0][0], i + 1, 0))


def fit_codebook(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first rows of a shuffled sample. Empty clusters keep their centroid."""
    centroids = np.zeros((n_centroids, sample.shape[1]))
    centroids[: len(sample)] = sample[:n_centroids]
    for _ in range(KMEANS_ITERATIONS):
        codes = nearest_centres(sample, centroids)
        for code in np.unique(codes):
            centroids[code] = sample[codes == code].mean(axis=0)
    return centroids


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def as_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles, one per row, zero-padded to ``dim``."""
    values, offsets = arrays.flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _subspace_bounds(
    subvectors: np.ndarray, codebook: np.ndarray, radii: np.ndarray, stride: int
) -> Iterator[list[tuple]]:
    """For each query, yield the (upper bound, partial cell id) of every centroid in use, highest bound first."""
    codes = np.flatnonzero(radii >= 0)
    # Pad the radii by more than any floating-point error, so that a bound is never too low.
    padded_radii = radii[codes] + 1e-9 * (
        radii[codes] + np.linalg.norm(codebook[codes], axis=1)
    )
    bounds = (
        subvectors @ codebook[codes].T
        + np.linalg.norm(subvectors, axis=1, keepdims=True) * padded_radii
    )
    partial_cell_ids = (codes * stride).tolist()
    return (sorted(zip(row, partial_cell_ids), reverse=True) for row in bounds.tolist())


def _filter_traversal(
    traversal: Iterator[tuple[float, int]], cells: set[int]
) -> Iterator[tuple[float, int]]:
    """Restrict a traversal to ``cells``, stopping as soon as all of them have been yielded."""
    return islice((entry for entry in traversal if entry[1] in cells), len(cells))


def _advance_traversals(
    traversals: dict[int, Iterator], step_size: int, thresholds: np.ndarray
) -> dict[int, list[int]]:
    """Advance each traversal by up to ``step_size`` cells and group queries by cell. Removes finished traversals."""
    queries_by_cell = defaultdict(list)
    for query, traversal in list(traversals.items()):
        threshold, n_visited = int(thresholds[query]), 0
        for bound, cell in islice(traversal, step_size):
            if bound < threshold:
                break
            queries_by_cell[cell].append(query)
            n_visited += 1
        if n_visited < step_size:
            del traversals[query]
    return queries_by_cell
