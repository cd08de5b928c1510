"""Score texts with a smoothed n-gram model whose counts are stored in log-frequency Bloom filters.

The filter for frequent n-grams is broadcast and probed map-side. Rare n-grams need a sixth of a byte per corpus byte,
too much for one worker's memory, so their keys are shuffled to the filter blocks and their count levels are shuffled
back. Every corpus uses both paths. Frequent n-grams are never sent to the blocks, which avoids skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadsense.llm.arrays import (
    find_run_offsets,
    iter_chunks,
    iter_groups,
    lengths_to_offsets,
)
from roadsense.llm.expressions import TEXT
from roadsense.llm.ngrams import (
    Block,
    NgramCounts,
    NgramLayout,
    is_unigram,
    pack_binary,
    compute_num_tasks,
    unpack,
)
from roadsense.llm.rows import (
    broadcast_with_code,
    materialize_in_batches,
    limit_parquet_batch_rows,
)

# Bytes of text per chunk. Each distinct n-gram is looked up only once per chunk.
SCORED_BYTES = 4 * 1024**2
# The model is replicated until there is one block replica per this many chunks of input text.
CHUNKS_PER_BLOCK = 8

# Sentinel block id for the broadcast filter.
_BROADCAST_BLOCK_ID = -1
_LOOKUP_RESULT_SCHEMA = "chunk BIGINT, block INT, levels BINARY, exact BINARY"
_SCORE_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), which requires only n-gram counts.

    Attributes:
        prior_tokens: pseudo-count of the lower-order model, which limits the influence of rare contexts.
        weight: interpolation weight of the higher-order estimate. The remainder goes to the lower-order model, to
            cover tokens that are unseen even in frequent contexts.
    """

    prior_tokens: float = 50.0
    weight: float = 0.6

    def extend(
        self, lower_order_prob: np.ndarray, count: np.ndarray, context_count: np.ndarray
    ) -> np.ndarray:
        higher_order_prob = (count + self.prior_tokens * lower_order_prob) / (
            context_count + self.prior_tokens
        )
        return self.weight * higher_order_prob + (1 - self.weight) * lower_order_prob


def score_documents(
    docs: DataFrame, counts: NgramCounts, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Return each document's ``n_tokens``, in-vocabulary token count ``n_known``, and two log10 probabilities.

    ``score`` comes from the n-gram model. ``base_score`` is a baseline from exact unigram counts with add-one
    smoothing. A null or empty text is scored as just the end token, and long texts are never truncated. Duplicate
    rows and null ids are preserved, and identical texts get identical scores. Extra columns are ignored. Empty input
    produces an empty result, and an empty model scores every text 0.
    """
    scorer = _Scorer(counts.layout, counts.n_tokens + counts.n_words + 1, smoothing)
    frequent_bc = broadcast_with_code(docs.sparkSession, counts.frequent)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    # Materialize the chunks so that lookups and scoring see the same ones even if a task is retried.
    chunks = materialize_in_batches(
        texts.mapInArrow(_compress_chunks, "chunk BIGINT, texts BINARY"), SCORED_BYTES
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, compressed in zip(batch["chunk"], batch["texts"]):
                yield from scorer.ask(
                    chunk_id, _decompress_chunk(compressed), frequent_bc.value
                )

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_groups(batches, "copy"):
            yield from scorer.answer(group)

    def score_chunk(chunk: pa.Table, results: pa.Table) -> pa.Table:
        return pa.table(
            scorer.score(
                _decompress_chunk(chunk["texts"][0]),
                frequent_bc.value,
                results.sort_by("block"),
            )
        )

    replicas = chunks.count() // (CHUNKS_PER_BLOCK * counts.layout.n_blocks) + 1
    salted_key = f"IF(block = {_BROADCAST_BLOCK_ID}, -1 - chunk, block * {replicas}L + pmod(hash(chunk), {replicas})) AS copy"
    requests = chunks.mapInArrow(
        build_requests, f"{_LOOKUP_RESULT_SCHEMA}, lows BINARY, highs BINARY"
    ).selectExpr("*", salted_key)
    blocks = counts.blocks.selectExpr(
        "*",
        f"explode(sequence(block * {replicas}L, (block + 1) * {replicas}L - 1)) AS copy",
    )
    combined = requests.unionByName(blocks, allowMissingColumns=True)
    partitioned = combined.repartition(
        compute_num_tasks(docs, replicas * counts.layout.n_blocks), "copy"
    )
    results = partitioned.sortWithinPartitions("copy", "chunk").mapInArrow(
        probe_blocks, _LOOKUP_RESULT_SCHEMA
    )
    scored = (
        chunks.groupBy("chunk")
        .cogroup(results.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )
    with limit_parquet_batch_rows(docs.sparkSession):
        materialized = materialize_in_batches(scored, SCORED_BYTES)
    frequent_bc.destroy()
    return materialized


@dataclass(frozen=True)
class _Scorer:
    layout: NgramLayout
    denominator: int
    smoothing: Smoothing

    def ask(
        self, chunk_id: pa.Scalar, chunk: pa.RecordBatch, frequent_block: Block
    ) -> Iterator[pa.RecordBatch]:
        """Yield the broadcast filter's levels for a chunk's distinct keys, then per-block requests for the misses."""
        keys = np.sort(self.layout.keys(chunk)[0], axis=None)
        keys = keys[find_run_offsets(keys)[:-1]]
        levels = self.layout.coding.read_levels(frequent_block.filter, keys)
        is_rare = levels < self.layout.frequent_level
        is_rare[is_unigram(keys)] = frequent_block.exact_counts(keys) == 0
        levels[is_rare] = 0

        rare_keys = keys[is_rare]
        block_ids, offsets = self.layout.by_block(rare_keys)
        high_bits = pack_binary(
            (rare_keys[is_unigram(rare_keys)] >> 32).astype(np.uint32),
            lengths_to_offsets(is_unigram(rare_keys))[offsets],
        )
        requests = {
            "block": block_ids,
            "lows": pack_binary(rare_keys.astype(np.uint32), offsets),
            "highs": high_bits,
        }
        for columns in (
            {
                "block": pa.array([_BROADCAST_BLOCK_ID], pa.int32()),
                "levels": pack_binary(levels),
            },
            requests,
        ):
            n_rows = len(columns["block"])
            null_columns = dict.fromkeys(
                ("block", "levels", "exact", "lows", "highs"),
                pa.nulls(n_rows, pa.binary()),
            )
            yield pa.record_batch(
                {"chunk": pa.repeat(chunk_id, n_rows), **null_columns, **columns}
            )

    def answer(self, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Load the group's block (absent if no n-gram maps to it) and probe it once per batch of lookup requests."""
        block = Block.of(
            self.layout.coding, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        )
        for batch in group:
            if batch["block"][0].as_py() == _BROADCAST_BLOCK_ID:
                yield batch.select(["chunk", "block", "levels", "exact"])
                continue
            if batch["filter"][0].is_valid:
                block = Block.from_row(batch[:1])
                batch = batch[1:]
            keys = unpack(batch["lows"], np.uint32).astype(np.uint64)
            keys[is_unigram(keys)] |= (
                unpack(batch["highs"], np.uint32).astype(np.uint64) << 32
            )
            offsets = lengths_to_offsets(
                pc.binary_length(batch["lows"]).to_numpy() // 4
            )
            levels = pack_binary(
                self.layout.coding.read_levels(block.filter, keys), offsets
            )
            exact_counts = pack_binary(
                block.exact_counts(keys).astype(self._rare_count),
                lengths_to_offsets(is_unigram(keys))[offsets],
            )
            yield pa.record_batch(
                {
                    "chunk": batch["chunk"],
                    "block": batch["block"],
                    "levels": levels,
                    "exact": exact_counts,
                }
            )

    @property
    def _rare_count(self) -> np.dtype:
        return np.min_scalar_type(self.layout.least_frequent)

    def score(
        self, chunk: pa.RecordBatch, frequent_block: Block, lookup_results: pa.Table
    ) -> pa.RecordBatch:
        """Score a chunk. ``lookup_results`` must be sorted by block id, with the broadcast filter's result first."""
        keys, doc_starts = self.layout.keys(chunk)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        inverse = inverse.reshape(keys.shape)
        levels = unpack(
            lookup_results["levels"][:1], self.layout.coding.level_type
        ).copy()
        levels[levels == 0] = unpack(lookup_results["levels"][1:], levels.dtype)
        exact_counts = np.zeros(len(unique_keys), np.int64)
        unigram_mask = is_unigram(unique_keys)
        exact_counts[unigram_mask] = frequent_block.exact_counts(unique_keys)
        exact_counts[unigram_mask & (exact_counts == 0)] = unpack(
            lookup_results["exact"][1:], self._rare_count
        )
        counts = self.layout.coding.level_counts()[levels[inverse]]
        exact_counts = exact_counts[inverse[0]]

        probability = np.minimum((counts[0] + 1) / self.denominator, 1)
        for context_len in range(1, self.layout.order):
            context_counts = np.where(
                keys[context_len] != 0, np.roll(counts[context_len - 1], 1), 0
            )
            # An n-gram's count cannot exceed that of its sub-n-grams, so capping it removes many false positives.
            counts[context_len] = np.minimum(
                counts[context_len], np.minimum(context_counts, counts[context_len - 1])
            )
            probability = self.smoothing.extend(
                probability, counts[context_len], context_counts
            )

        per_token = {
            "n_tokens": np.ones_like(exact_counts),
            "n_known": np.sign(exact_counts),
            "base_score": np.log10((exact_counts + 1) / self.denominator),
            "score": np.log10(probability),
        }
        totals = {
            name: np.add.reduceat(values, doc_starts)
            for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": chunk["doc_id"], **totals})


def _compress_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for chunk_id, chunk in enumerate(
        iter_chunks(batches, SCORED_BYTES), TaskContext.get().partitionId() << 32
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {"chunk": [chunk_id], "texts": [sink.getvalue().to_pybytes()]}
        )


def _decompress_chunk(compressed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(compressed.as_py()).read_next_batch()
