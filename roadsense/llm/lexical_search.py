"""Exact BM25 ranking on a length-stratified inverted index.

BM25 depends on a document only through the term frequency ``tf`` and the length normaliser ``m``, an integer here.
Each index shard therefore groups its documents into strata of equal ``m``, and a term's postings within a stratum
into runs of equal ``tf``. The impact is computed once per run, and the last run gives an upper bound on the term's
contribution in that stratum. A query scans the strata in descending order of these summed bounds, and prunes those
whose bound is below its current top-k threshold.

A shard is a few megabytes of consecutive texts, so building the index needs no shuffle, and frequent terms, common
lengths and duplicate documents cause no skew. A search shuffles only the postings of its query terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadsense.llm import arrays
from roadsense.llm.expressions import WORD_PATTERN, TEXT, ascii_lower, words
from roadsense.llm.rows import (
    broadcast_if_small,
    materialize_in_batches,
    limit_arrow_batch_bytes,
)
from roadsense.llm.search import HIT_SCHEMA, TopKHits, search_in_blocks
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.sources.filesystem import escape_globs
from roadsense.sources.scratch import materialize

SHARD_BYTES = 6 * 1024**2
# Size of each broadcast block of queries, measured in terms plus hits.
BLOCK_ENTRIES = 1_000_000
# A task scores queries in batches that cover about this many postings in a shard.
POSTINGS_BATCH_SIZE = 1_000_000
# Number of strata scanned in a query's first round. Each later round doubles the total.
INITIAL_STRATA = 8

_INTEGERS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_POSTINGS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "df": pa.int64(),
        "run_strata": _INTEGERS,
        "run_tfs": _INTEGERS,
        "run_sizes": _INTEGERS,
        "docs": _INTEGERS,
        "normalisers": _LONGS,
        "doc_ids": _LONGS,
    }
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    Attributes:
        saturation_tenths: the BM25 parameter k1, multiplied by 10.
        length_percent: the BM25 parameter b, multiplied by 100.
    """

    saturation_tenths: int = 20
    length_percent: int = 50

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(f"{self} is out of range")

    def weight(self, doc_freq: str, n_docs: int) -> str:
        return f"floor(1000 * ln({2 * n_docs + 2}D / (2 * {doc_freq} + 1)))"

    def normalisers(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return length normalisers, where 100 is the mean length. Uses Python integers to avoid overflow."""
        scaled = (
            lengths.astype(object) * (self.length_percent * n_docs) // max(n_terms, 1)
        )
        return 100 - self.length_percent + scaled.astype(np.int64)

    def impacts(self, tfs: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        tfs = tfs.astype(np.int64)
        return (
            1_000_000_000 * tfs // (1000 * tfs + self.saturation_tenths * normalisers)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A materialized, reusable inverted index over ``n_docs`` documents with ``n_terms`` terms in total.

    Attributes:
        postings: one row per ``shard`` and ``term``, with its runs by stratum and term frequency, and their
            shard-local document indices in ``docs``. The empty term marks a metadata row, which stores the shard's
            ``doc_ids`` and per-stratum ``normalisers``.
    """

    postings: DataFrame
    scoring: Bm25
    n_docs: int
    n_terms: int

    def save(self, path: str) -> None:
        """Save the index for use by other applications. ``path`` must not already contain an index.

        The statistics are written last, so a partially written index cannot be opened.
        """
        self.postings.write.parquet(f"{path}/postings")
        stats = {"n_docs": self.n_docs, "n_terms": self.n_terms, **asdict(self.scoring)}
        columns = ", ".join(f"{value:d}L AS {name}" for name, value in stats.items())
        self.postings.sparkSession.sql(f"SELECT {columns}").write.parquet(
            f"{path}/statistics"
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load a saved index and the BM25 parameters it was built with."""
        stats = spark.read.parquet(escape_globs(f"{path}/statistics")).first()
        postings = spark.read.schema(from_arrow_schema(_POSTINGS_SCHEMA)).parquet(
            escape_globs(f"{path}/postings")
        )
        return cls(
            postings,
            Bm25(stats.saturation_tenths, stats.length_percent),
            stats.n_docs,
            stats.n_terms,
        )


def build_index(
    docs: DataFrame, scoring: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
) -> LexicalIndex:
    """Build an inverted index. Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Null and empty texts have no terms and do not count as documents. Long texts are never truncated. Duplicate rows
    are indexed as separate documents. A row with a null id counts in the statistics but is never returned as a hit.
    Extra columns are ignored, and empty input produces an empty index.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")

    def count_docs_and_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, shard_bytes):
            lengths = np.diff(arrays.tokenize_words(chunk["text"]).firsts)
            yield pa.record_batch(
                {"n_docs": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}
            )

    with limit_arrow_batch_bytes(docs.sparkSession, shard_bytes):
        totals = (
            texts.select("text")
            .mapInArrow(count_docs_and_terms, "n_docs BIGINT, n_terms BIGINT")
            .groupBy()
            .sum()
            .first()
        )
    n_docs, n_terms = (total or 0 for total in totals)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, chunk in enumerate(
            arrays.iter_chunks(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            tokenized = arrays.tokenize_words(chunk["text"])
            normalisers = scoring.normalisers(
                np.diff(tokenized.firsts), n_docs, n_terms
            )
            yield from _build_shard_postings(
                shard_id, chunk["doc_id"], tokenized, normalisers
            )

    postings = materialize_in_batches(
        texts.mapInArrow(build_postings, from_arrow_schema(_POSTINGS_SCHEMA)),
        shard_bytes,
    )
    return LexicalIndex(postings, scoring, n_docs, n_terms)


def search(
    index: LexicalIndex,
    items: DataFrame,
    top: int = 10,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the ``top`` documents scoring above 0 for each ``item_id``.

    Each distinct term in an item's full ``text`` counts once. Rows that share an id, including null, are merged into
    one item. Ties are broken by ascending ``doc_id``. An item with no indexed terms, such as a null or empty text,
    produces no rows, and empty input produces an empty result. Extra columns are ignored.
    """
    scoring = index.scoring

    def search_block(query_block: DataFrame, queries_bc: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids = queries_bc.value["query"].to_numpy()
            top_hits = TopKHits(np.ones_like(query_ids), top)
            for group in arrays.iter_groups(batches, "shard"):
                StratifiedShard(pa.Table.from_batches(group), scoring).search(
                    queries_bc.value["terms"].chunk(0), top_hits
                )
            yield top_hits.hits(query_ids, np.zeros_like(query_ids))

        query_terms = query_block.selectExpr(
            "explode(array_append(terms.term, '')) AS term"
        ).distinct()
        postings = index.postings.drop("df").join(
            F.broadcast(query_terms), "term", "left_semi"
        )
        return (
            postings.repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(search_partition, HIT_SCHEMA)
        )

    hits = search_in_blocks(
        compute_term_weights(index, items),
        f"size(terms) + {top}",
        block_entries,
        top,
        search_block,
    )
    return hits.selectExpr("item_id", "rank", "hit AS doc_id", "score")


def compute_term_weights(index: LexicalIndex, items: DataFrame) -> DataFrame:
    """Return each ``item_id`` with its indexed ``terms`` and their corpus-wide IDF weights."""
    term_expr = (
        f"explode(array_distinct({words(ascii_lower(TEXT), WORD_PATTERN)})) AS term"
    )
    item_terms = materialize(items.selectExpr("item_id", term_expr).distinct())
    doc_freqs = index.postings.select("term", "df").join(
        broadcast_if_small(item_terms.select("term")), "term", "left_semi"
    )
    weights = aggregate(
        doc_freqs,
        ["term"],
        f"{index.scoring.weight('sum(df)', index.n_docs)} AS weight",
    )
    return aggregate(
        skew_safe_join(item_terms, weights, ["term"]),
        ["item_id"],
        "collect_list(struct(term, weight)) AS terms",
    )


class StratifiedShard:
    """In-memory postings for a subset of a shard's terms. A *list* is one term's postings within one stratum."""

    def __init__(self, rows: pa.Table, scoring: Bm25) -> None:
        metadata = rows.filter(pc.equal(rows["term"], ""))
        normalisers, _ = arrays.flatten_lists(metadata["normalisers"])
        doc_ids = pc.list_flatten(metadata["doc_ids"])
        self._ids = doc_ids.fill_null(0).to_numpy()
        self._has_id = doc_ids.is_valid().to_numpy()
        self._terms = rows["term"].combine_chunks()
        self._n_strata = len(normalisers)

        strata, term_run_offsets = arrays.flatten_lists(rows["run_strata"])
        tfs, sizes, self._docs = (
            arrays.flatten_lists(rows[name])[0]
            for name in ("run_tfs", "run_sizes", "docs")
        )
        run_impacts = scoring.impacts(tfs, normalisers[strata])
        self._impacts = np.repeat(run_impacts, sizes)
        list_run_offsets = arrays.find_run_offsets(
            np.repeat(np.arange(rows.num_rows), np.diff(term_run_offsets)), strata
        )
        self._term_lists = np.searchsorted(list_run_offsets, term_run_offsets)
        self._list_postings = arrays.lengths_to_offsets(sizes)[list_run_offsets]
        self._list_strata = strata[list_run_offsets[:-1]]
        self._list_bounds = run_impacts[list_run_offsets[1:] - 1]

    def search(self, queries: pa.ListArray, top_hits: TopKHits) -> int:
        """Update ``top_hits`` with each query's matching documents and return the number of postings read."""
        rows = pc.index_in(queries.flatten().field("term"), self._terms)
        in_shard = rows.is_valid().to_numpy(zero_copy_only=False)
        rows = rows.drop_null().to_numpy()
        query_idx = queries.value_parent_indices().to_numpy()[in_shard]
        weights = queries.flatten().field("weight").to_numpy()[in_shard]
        posting_counts = np.diff(self._list_postings[self._term_lists])[rows]
        query_costs = np.bincount(query_idx, posting_counts, len(queries)).astype(
            np.int64
        ) + len(self._ids)
        n_read = 0
        for start, stop in arrays.split_by_weight(query_costs, POSTINGS_BATCH_SIZE):
            batch = slice(*np.searchsorted(query_idx, [start, stop]))
            n_read += self._visit(
                np.arange(start, stop),
                query_idx[batch] - start,
                rows[batch],
                weights[batch],
                top_hits,
            )
        return n_read

    def _visit(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        top_hits: TopKHits,
    ) -> int:
        """Scan strata for a batch of ``queries`` in lockstep. Each term has a query index, a row and a weight."""
        lists, term_idx = arrays.expand_segments(self._term_lists, rows)
        query_idx = query_idx[term_idx]
        weights = weights[term_idx]
        bound_idx = query_idx * self._n_strata + self._list_strata[lists]
        upper_bounds = np.zeros(len(queries) * self._n_strata, np.int64)
        np.add.at(upper_bounds, bound_idx, weights * self._list_bounds[lists])
        stratum_ranks = (
            (-upper_bounds)
            .reshape(len(queries), -1)
            .argsort()
            .argsort()
            .ravel()[bound_idx]
        )

        pending = np.arange(len(lists))
        rank_limit = INITIAL_STRATA
        n_read = 0
        while (
            pending := pending[
                upper_bounds[bound_idx[pending]]
                >= top_hits.floor[queries][query_idx[pending]]
            ]
        ).size:
            is_active = stratum_ranks[pending] < rank_limit
            active = pending[is_active]
            pending = pending[~is_active]
            rank_limit = 2 * rank_limit
            postings, list_idx = arrays.expand_segments(
                self._list_postings, lists[active]
            )
            scores = np.zeros((len(queries), len(self._ids)), np.int64)
            score_idx = (
                query_idx[active][list_idx] * len(self._ids) + self._docs[postings]
            )
            np.add.at(
                scores.ravel(),
                score_idx,
                weights[active][list_idx] * self._impacts[postings],
            )
            hit_queries, hit_docs = np.nonzero(
                (scores >= top_hits.floor[queries, None]) & self._has_id
            )
            top_hits.offer(
                queries[hit_queries], scores[hit_queries, hit_docs], self._ids[hit_docs]
            )
            n_read += len(postings)
        return n_read


def _build_shard_postings(
    shard_id: int,
    doc_ids: pa.Array,
    tokenized: arrays.TokenizedTexts,
    normalisers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Build a shard's postings. Documents are numbered in stratum order, so sorting by document also groups strata."""
    order = np.argsort(normalisers, kind="stable")
    unique_normalisers, doc_strata = np.unique(normalisers[order], return_inverse=True)
    encoded = tokenized.spelled.dictionary_encode()
    doc_idx = np.repeat(np.argsort(order), np.diff(tokenized.firsts))
    term_doc_pairs, tfs = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | doc_idx, return_counts=True
    )
    terms = (term_doc_pairs >> 32).astype(np.int32)
    docs = term_doc_pairs.astype(np.int32)
    strata = doc_strata.astype(np.int32)[docs]

    list_sizes = np.diff(arrays.find_run_offsets(terms, strata))
    tf_order = np.argsort(
        np.repeat(np.arange(len(list_sizes)) << 32, list_sizes) | tfs, kind="stable"
    )
    docs = docs[tf_order]
    tfs = tfs[tf_order].astype(np.int32)
    run_offsets = arrays.find_run_offsets(terms, strata, tfs)
    term_offsets = arrays.find_run_offsets(terms)
    term_run_offsets = np.searchsorted(run_offsets, term_offsets)

    metadata = {
        "term": [""],
        "normalisers": [unique_normalisers],
        "doc_ids": [doc_ids.take(order).to_pylist()],
    }
    postings = {
        "term": encoded.dictionary.cast(pa.string(), safe=False),
        "df": np.diff(term_offsets),
        "run_strata": arrays.unflatten_lists(
            strata[run_offsets[:-1]], term_run_offsets
        ),
        "run_tfs": arrays.unflatten_lists(tfs[run_offsets[:-1]], term_run_offsets),
        "run_sizes": arrays.unflatten_lists(
            np.diff(run_offsets).astype(np.int32), term_run_offsets
        ),
        "docs": arrays.unflatten_lists(docs, term_offsets),
    }
    for columns in (metadata, postings):
        n_rows = len(columns["term"])
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in _POSTINGS_SCHEMA
        }
        yield pa.record_batch(
            {**null_columns, **columns, "shard": np.full(n_rows, shard_id)},
            _POSTINGS_SCHEMA,
        )
