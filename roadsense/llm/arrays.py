"""Shared helpers for operators that run in Python workers: Arrow batch slicing and vectorized tokenization."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadsense.llm.expressions import WORD_PATTERN

_LOWERCASE_TABLE = bytes(range(256)).lower()
# Every byte of a non-ASCII character counts as a word byte.
_IS_WORD_BYTE = bytes(
    bool(re.fullmatch(WORD_PATTERN, chr(byte))) for byte in _LOWERCASE_TABLE
)
_SEPARATORS = bytes(byte for byte in range(256) if not _IS_WORD_BYTE[byte])


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened into one array.

    Attributes:
        spelled: the bytes of each word.
        firsts: the index of each text's first word, followed by the total word count.
        starts: the byte offset of each word within its text.
    """

    spelled: pa.Array
    firsts: np.ndarray
    starts: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of digits, ASCII letters and non-ASCII characters, lowercasing A to Z."""
    data, offsets = concat_with_spaces(texts)
    starts, ends = find_true_runs(np.frombuffer(data.translate(_IS_WORD_BYTE), bool))
    first_word_idx = np.searchsorted(starts, offsets)
    words = split_bytes(
        data.translate(_LOWERCASE_TABLE, _SEPARATORS), lengths_to_offsets(ends - starts)
    )
    return TokenizedTexts(
        words,
        first_word_idx,
        starts - np.repeat(offsets[:-1] + 1, np.diff(first_word_idx)),
    )


def concat_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space before each. Return the bytes and the offsets of those spaces and of the end."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    prefixed = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), space
    )
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return prefixed.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given 64-bit offsets into a zero-copy binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def expand_segments(
    offsets: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every element index in the selected segments, and the position of its segment in ``segments``."""
    lengths = offsets[segments + 1] - offsets[segments]
    parent_idx = np.repeat(np.arange(len(segments)), lengths)
    return (
        np.arange(len(parent_idx))
        + (offsets[segments] - lengths_to_offsets(lengths)[:-1])[parent_idx],
        parent_idx,
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into its values and list offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges whose total weight exceeds ``limit`` by at most one item."""
    return itertools.pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose text size exceeds ``target_bytes`` by at most one text. Texts are never split."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, target_bytes
        ):
            yield batch[start:stop]


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group rows by an integer ``key``, streaming each group as batch slices. The input must be sorted by ``key``."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in itertools.pairwise(_group_boundaries(batch[key]))
    )
    return (
        group
        for _, group in itertools.groupby(slices, lambda rows: rows[key][0].as_py())
    )


def _group_boundaries(keys: pa.Array) -> list[int]:
    return find_run_offsets(keys.to_numpy()).tolist()
