"""Corpus-wide n-gram counts, stored in log-frequency Bloom filters.

Each n-gram is hashed to a 64-bit key, odd for unigrams and even for higher orders. The high bits determine its block,
so sorted keys are already grouped by block. The number of blocks grows with the corpus while their size stays fixed.
Frequent n-grams, whose number has a fixed upper bound, are stored in one separate block for broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from roadsense.llm.arrays import (
    split_bytes,
    find_run_offsets,
    iter_chunks,
    iter_groups,
    lengths_to_offsets,
)
from roadsense.llm.bloom import LogFrequencyCoding, mix64
from roadsense.llm.expressions import TEXT
from roadsense.llm.rows import materialize_in_batches
from roadsense.session import overridden

END_OF_TEXT = np.uint64(1)

# Text bytes times the n-gram order, per block. This gives about two million input n-grams and 1 MB stored per block.
BLOCK_LOAD = 16 * 1024**2
# Each task pre-aggregates n-gram counts over this much text before the shuffle.
COUNT_CHUNK_BYTES = 6 * 1024**2
# A block's partial counts are merged whenever this many have been buffered.
PARTIAL_COUNTS = 2_000_000
MAX_FREQUENT = 2**23
# Each block is probed with this many absent keys to measure its false positive rate.
FALSE_POSITIVE_PROBES = 10_000

_BLOCK_SCHEMA = """
    block INT, filter BINARY, words BINARY, counts BINARY, frequent_keys BINARY, frequent_counts BINARY,
    n_bytes BIGINT, n_words BIGINT, n_tokens BIGINT, false_positive_rate DOUBLE"""
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Block(NamedTuple):
    """A Bloom filter over a set of n-grams, plus the sorted unigram keys among them and their exact ``counts``."""

    filter: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, coding: LogFrequencyCoding, sorted_keys: np.ndarray, counts: np.ndarray
    ) -> Block:
        unigram_mask = is_unigram(sorted_keys)
        return cls(
            coding.encode(sorted_keys, counts),
            sorted_keys[unigram_mask],
            counts[unigram_mask],
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> Block:
        return cls(
            unpack(row["filter"], np.uint8),
            unpack(row["words"], np.uint64),
            unpack(row["counts"], np.int64),
        )

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each unigram in ``keys``, or 0 if it is not in the block."""
        unigrams = keys[is_unigram(keys)]
        if not self.words.size:
            return np.zeros(len(unigrams), np.int64)
        positions = np.searchsorted(self.words, unigrams).clip(max=self.words.size - 1)
        return np.where(self.words[positions] == unigrams, self.counts[positions], 0)


@dataclass(frozen=True)
class NgramLayout:
    """Parameters a task needs to read or write blocks. N-grams at or above ``frequent_level`` are frequent."""

    order: int
    n_blocks: int
    coding: LogFrequencyCoding
    frequent_level: int

    def keys(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the n-grams ending at each token, one row per order, and each text's start offset.

        Every text is terminated by an end token, which also serves as the context of its first word. An n-gram that
        would extend further back has key 0.
        """
        hashes, lengths = hash_words(chunk["text"])
        tokens = np.insert(hashes | np.uint64(1), np.cumsum(lengths), END_OF_TEXT)
        text_starts = np.cumsum(lengths + 1) - lengths - 1
        positions = np.arange(len(tokens)) - np.repeat(text_starts, lengths + 1)
        keys = [tokens]
        for context_length in range(1, self.order):
            ngram_keys = mix64(mix64(np.roll(keys[-1], 1)) + tokens) << 1
            keys.append(np.where(positions + 1 >= context_length, ngram_keys, 0))
        return np.stack(keys), text_starts

    @property
    def least_frequent(self) -> int:
        return int(self.coding.thresholds()[self.frequent_level - 1])

    def by_block(self, sorted_keys: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Group sorted keys by block, returning the block ids and the offsets of their keys."""
        block_ids = (((sorted_keys >> 32) * np.uint64(self.n_blocks)) >> 32).astype(
            np.int32
        )
        offsets = find_run_offsets(block_ids)
        return pa.array(block_ids[offsets[:-1]]), offsets


@dataclass(frozen=True)
class NgramCounts:
    """A materialized table of ``blocks``, the block of ``frequent`` n-grams, and summary statistics.

    Attributes:
        n_bytes: the total size of all filters.
        false_positive_rate: the measured fraction of probes for absent keys that return a nonzero level.
    """

    blocks: DataFrame
    frequent: Block
    layout: NgramLayout
    n_tokens: int
    n_words: int
    n_bytes: int
    false_positive_rate: float


def count_ngrams(
    docs: DataFrame,
    order: int = 2,
    coding: LogFrequencyCoding = LogFrequencyCoding(),
    block_load: int = BLOCK_LOAD,
    max_frequent: int = MAX_FREQUENT,
) -> NgramCounts:
    """Count all n-grams of up to ``order`` tokens, without deduplicating rows or pruning rare n-grams.

    Texts are ASCII-lowercased and split on whitespace, and every text, including a null one, gets an end token.
    Words are identified by 63 bits of their hash. The count threshold for frequent n-grams is at least 2, and high
    enough that at most ``max_frequent`` n-grams can reach it.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    text_bytes, n_texts = docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0)", "count(*)"
    ).first()
    max_ngrams = order * (text_bytes + 3 * n_texts) // 2
    frequent_level = (
        int(np.searchsorted(coding.thresholds(), max(max_ngrams / max_frequent, 2))) + 1
    )
    layout = NgramLayout(
        order, text_bytes * order // block_load + 1, coding, frequent_level
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, COUNT_CHUNK_BYTES):
            for keys in layout.keys(chunk)[0]:
                distinct, counts = np.unique(keys[keys != 0], return_counts=True)
                block_ids, offsets = layout.by_block(distinct)
                packed = {
                    "keys": pack_binary(distinct, offsets),
                    "counts": pack_binary(counts.astype(np.uint32), offsets),
                }
                yield pa.record_batch({"block": block_ids, **packed})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_block_row(layout, partials)
            for partials in iter_groups(batches, "block")
        )

    partials = docs.selectExpr(f"{TEXT} AS text").mapInArrow(
        compute_partial_counts, "block INT, keys BINARY, counts BINARY"
    )
    partitioned = partials.repartition(
        compute_num_tasks(docs, layout.n_blocks), "block"
    ).sortWithinPartitions("block")
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        blocks = materialize_in_batches(
            partitioned.mapInArrow(build_blocks, _BLOCK_SCHEMA), COUNT_CHUNK_BYTES
        )

    frequent_rows = (
        blocks.select("block", "frequent_keys", "frequent_counts")
        .filter("length(frequent_keys) > 0")
        .toArrow()
    )
    frequent_rows = frequent_rows.sort_by("block")
    frequent = Block.of(
        coding,
        unpack(frequent_rows["frequent_keys"], np.uint64),
        unpack(frequent_rows["frequent_counts"], np.int64),
    )
    agg_exprs = (
        "sum(n_tokens)",
        "sum(n_words)",
        f"sum(n_bytes) + {frequent.filter.size}",
        "avg(false_positive_rate)",
    )
    stats = (value or 0 for value in blocks.selectExpr(*agg_exprs).first())
    return NgramCounts(blocks.select("block", *Block._fields), frequent, layout, *stats)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and each text's word count. Each distinct word is hashed once."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    # Empty texts and leading or trailing whitespace produce empty tokens.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_idx = token_lists.value_parent_indices().to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_idx, minlength=len(texts)
    )


def is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(1)).astype(bool)


def block_local_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate higher-order keys to their low 32 bits. In-block collisions are far rarer than filter false positives."""
    return np.where(is_unigram(keys), keys, keys.astype(np.uint32))


def compute_num_tasks(df: DataFrame, n_blocks: int) -> int:
    """Return a task count that gives each task a few blocks, regardless of the session's shuffle partition count."""
    return min(
        n_blocks,
        max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_blocks // 4
        ),
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialize ``values`` to one binary element per ``offsets`` segment, or to a single element by default."""
    offsets = lengths_to_offsets([len(values)]) if offsets is None else offsets
    return split_bytes(values.tobytes(), offsets * values.itemsize).cast(pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize all rows of a packed binary column into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def _build_block_row(
    layout: NgramLayout, partials: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Build one block's row. Counts are merged incrementally because a common n-gram arrives once per corpus chunk."""
    buffer, n_buffered = [], 0
    for batch in partials:
        buffer.append(
            (unpack(batch["keys"], np.uint64), unpack(batch["counts"], np.uint32))
        )
        if (n_buffered := n_buffered + len(buffer[-1][0])) > PARTIAL_COUNTS:
            buffer = [_merge_partial_counts(buffer)]
            n_buffered = 0
    keys, counts = _merge_partial_counts(buffer)

    is_frequent = counts >= layout.least_frequent
    rare_block = Block.of(
        layout.coding, block_local_keys(keys[~is_frequent]), counts[~is_frequent]
    )
    arrays = {
        **rare_block._asdict(),
        "frequent_keys": keys[is_frequent],
        "frequent_counts": counts[is_frequent],
    }
    absent_keys = mix64(np.arange(1, FALSE_POSITIVE_PROBES + 1, dtype=np.uint64))
    stats = {
        "n_bytes": [rare_block.filter.size],
        "n_words": [is_unigram(keys).sum()],
        "n_tokens": [counts[is_unigram(keys)].sum()],
        "false_positive_rate": [
            (layout.coding.read_levels(rare_block.filter, absent_keys) > 0).mean()
        ],
    }
    packed = {name: pack_binary(values) for name, values in arrays.items()}
    return pa.record_batch({"block": batch["block"][:1], **packed, **stats})


def _merge_partial_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)
