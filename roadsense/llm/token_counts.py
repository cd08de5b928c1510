"""Count byte-pair encoding (BPE) tokens without materializing them.

Symbols are stored in a linked list, and a heap holds the adjacent pairs that the vocabulary can merge. The
lowest-ranked pair is merged until none remain, so the token count is the initial symbol count minus the merge count.

Texts are first split at boundaries that no merge can cross. Segments, which are mostly words, are deduplicated
within each batch, and each worker keeps a bounded cache of their counts. No shuffle is required.
"""

from __future__ import annotations

import base64
import json
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from roadsense.llm.arrays import (
    split_bytes,
    iter_chunks,
    lengths_to_offsets,
    concat_with_spaces,
)
from roadsense.llm.expressions import TEXT
from roadsense.llm.rows import broadcast_with_code, materialize_in_batches

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The character that SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Word-final symbols are shifted into a Unicode private-use plane to distinguish them from word-internal ones.
WORD_END_SHIFT = 0xF0000

# The vocabulary is broadcast and takes about ten times its file size in memory on each worker.
MAX_VOCABULARY_BYTES = 16 * 1024**2
COUNT_CHUNK_BYTES = 4 * 1024**2
# Limits for the per-worker token count cache: number of entries and segment length.
MAX_CACHED_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_BYTES = 32
# Segments at least this long store their linked list in arrays, which are slower than lists but a tenth of the size.
PACKED_SYMBOLS = 4096


def count_merges(
    symbols: str | bytes, ranks: Mapping, left_lengths: Mapping | None = None
) -> int:
    """Count the BPE merges in ``symbols``, merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Args:
        left_lengths: the length of each token's left part, if only one pair can produce each token.
    """
    size, get_rank = len(symbols), ranks.get
    # A symbol is identified by its start position and ends where the next one begins, at ``next_pos``.
    make_links = list if size < PACKED_SYMBOLS else partial(array, "i")
    next_pos = make_links(range(1, size + 1))
    prev_pos = make_links(range(-1, size))
    # Rank of the pair starting at each symbol, or 0 if it cannot merge. Heap entries with another rank are stale.
    pair_ranks = [get_rank(symbols[left : left + 2], 0) for left in range(size - 1)] + [
        0
    ]
    heap = [rank * size + left for left, rank in enumerate(pair_ranks) if rank]
    heapify(heap)
    merge_count = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_ranks[left] != rank:
            continue
        end = next_pos[right := next_pos[left]]
        if left_lengths and left_lengths[symbols[left:end]] != right - left:
            continue
        next_pos[left], prev_pos[end], pair_ranks[right] = end, left, 0
        merge_count += 1
        pair_ranks[left] = rank = (
            get_rank(symbols[left : next_pos[end]], 0) if end < size else 0
        )
        if rank:
            heappush(heap, rank * size + left)
        if left:
            start = prev_pos[left]
            pair_ranks[start] = rank = get_rank(symbols[start:end], 0)
            if rank:
                heappush(heap, rank * size + start)
    return merge_count


class Vocabulary(ABC):
    """Base class for segmenting text and counting tokens. ``ranks`` maps each merge result to its 1-based rank."""

    def __init__(self, ranks: Mapping) -> None:
        self.ranks = ranks
        self._remembered: dict[bytes, int] = {}

    @abstractmethod
    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the UTF-8 segments of all texts, and each text's offset into it."""

    @abstractmethod
    def count_segment(self, segment: bytes) -> int:
        """Return the token count of one segment."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, offsets = self.segments(texts)
        encoded = segments.dictionary_encode()
        unique_segments = encoded.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._remembered.get
        counts = np.array(
            [
                get_cached(segment) or self._learn(segment)
                for segment in unique_segments
            ],
            np.int64,
        )
        return np.diff(lengths_to_offsets(counts[encoded.indices.to_numpy()])[offsets])

    def _learn(self, segment: bytes) -> int:
        count = self.count_segment(segment)
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            if len(self._remembered) >= MAX_CACHED_SEGMENTS:
                self._remembered.clear()
            self._remembered[segment] = count
        return count


class PieceVocabulary(Vocabulary):
    """A SentencePiece BPE model. Symbols are characters, with byte fallback for out-of-vocabulary characters."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        super().__init__(ranks)
        # A text can be split between two bytes if no piece contains the pair and the second starts a character.
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in ranks for pair in pairwise(piece.encode())
        }:
            self._parts[first, second] = False

    @classmethod
    def parse(cls, model: bytes) -> PieceVocabulary:
        """Parse a serialized model, rejecting it if it is not BPE, normalizes its input or lacks byte fallback."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        normal_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        ranks = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): 1
            - processor.get_score(i)
            for i in normal_ids
        }
        probe = "  A\tＡé "
        if (
            processor.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}"
            or sum(map(processor.is_byte, piece_ids)) != 256
            or any(map(processor.is_unused, piece_ids))
            or not all(rank >= 1 and rank.is_integer() for rank in ranks.values())
            # User-defined pieces are matched directly rather than merged, and all share the highest score.
            or sum(rank == 1 for rank in ranks.values()) > 1
            or not ranks.keys() >= set("".join(ranks))
        ):
            raise ValueError(
                "only BPE models with byte fallback and without normalization are read"
            )
        return cls({piece: int(rank) for piece, rank in ranks.items()})

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each text with a space and split it at every character boundary that no piece can span."""
        data, offsets = concat_with_spaces(pc.replace_substring(texts, SPACE_MARK, " "))
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def count_segment(self, segment: bytes) -> int:
        symbols = segment.decode(errors="replace")
        unknown_symbols = (
            ()
            if symbols.isascii()
            else (symbol for symbol in symbols if symbol not in self.ranks)
        )
        initial_count = len(symbols) + sum(
            len(symbol.encode()) - 1 for symbol in unknown_symbols
        )
        return initial_count - count_merges(symbols, self.ranks)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. The prefix space is not counted for empty texts."""
        return super().count(texts) * (pc.binary_length(texts).to_numpy() > 0)


class ByteVocabulary(Vocabulary):
    """A byte-level vocabulary that segments text into the matches of ``split_pattern``."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = BYTE_LEVEL_SPLIT
    ) -> None:
        super().__init__(ranks)
        self._split = regex.compile(split_pattern)

    @classmethod
    def parse(
        cls, rank_file: bytes, split_pattern: str = BYTE_LEVEL_SPLIT
    ) -> ByteVocabulary:
        """Parse a tiktoken rank file, where each line holds a base64-encoded token, a space and its rank."""
        lines = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) + 1 for token, _, rank in lines},
            split_pattern,
        )

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = pa.array(
            map(self._split.findall, texts.to_pylist()),
            pa.large_list(pa.large_binary()),
        )
        return matches.values, matches.offsets.to_numpy()

    def count_segment(self, segment: bytes) -> int:
        return (
            1
            if segment in self.ranks
            else len(segment) - count_merges(segment, self.ranks)
        )


class MergeListVocabulary(Vocabulary):
    """A byte-level BPE model in the ``tokenizers`` library's format, which lists merges as pairs.

    The library is only used to normalize and pre-tokenize. Added tokens are matched first and count as one token each.
    """

    def __init__(self, config: Mapping) -> None:
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix")
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        pairs = [(left, self._symbols(right)) for left, right in merges]
        super().__init__(
            {left + right: rank for rank, (left, right) in enumerate(pairs, 1)}
        )
        if len(self.ranks) < len(pairs):
            raise ValueError("only models in which one merge makes each token are read")
        self._seams = {left + right: len(left) for left, right in pairs}
        self._whole_words = set(model["vocab"]) if model.get("ignore_merges") else set()
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = regex.compile("|".join(map(regex.escape, added_tokens)) or "(?!)")
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._cutter = tokenizers.Tokenizer.from_str(
            json.dumps({**config, **empty_model_config})
        )

    @classmethod
    def parse(cls, tokenizer_file: bytes) -> MergeListVocabulary:
        """Parse tokenizer JSON, accepting only byte-level BPE without dropout or context-dependent added tokens."""
        config = json.loads(tokenizer_file)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        suffixes = {"", model.get("end_of_word_suffix") or ""}
        symbols = {
            symbol + suffix
            for symbol in tokenizers.pre_tokenizers.ByteLevel.alphabet()
            for suffix in suffixes
        }
        context_options = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model.get("type") != "BPE"
            or not any(
                step.get("type") == "ByteLevel"
                for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
            )
            or not symbols <= model["vocab"].keys()
            or model.get("dropout")
            or model.get("continuing_subword_prefix")
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in context_options
            )
        ):
            raise ValueError(
                "only byte-level BPE models without dropout and with plain added tokens are read"
            )
        return cls(config)

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = [
            pa.array(self._words(text), pa.large_binary()) for text in texts.to_pylist()
        ]
        return pa.concat_arrays(words), lengths_to_offsets(np.array([*map(len, words)]))

    def count_segment(self, segment: bytes) -> int:
        if (word := segment.decode()) in self._whole_words:
            return 1
        return len(word) - count_merges(
            self._symbols(word + (self._suffix or "")), self.ranks, self._seams
        )

    def _words(self, text: str) -> Iterator[str]:
        """Normalize and pre-tokenize a text, yielding a single-symbol placeholder for each added token."""
        normalizer = self._cutter.normalizer
        pre_tokenizer = self._cutter.pre_tokenizer
        for index, part in enumerate(self._added.split(text)):
            if index:
                yield " "
            if part := normalizer.normalize_str(part) if normalizer else part:
                yield from (word for word, _ in pre_tokenizer.pre_tokenize_str(part))

    def _symbols(self, token: str) -> str:
        """Encode a token as one character per initial symbol."""
        if not self._suffix or not token.endswith(self._suffix):
            return token
        word = token.removesuffix(self._suffix)
        return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.model``, ``.tiktoken`` or ``.json`` vocabulary from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / filename
    formats = {
        ".model": PieceVocabulary,
        ".tiktoken": ByteVocabulary,
        ".json": MergeListVocabulary,
    }
    if path.suffix not in formats:
        raise ValueError(f"{filename} must end in one of {', '.join(formats)}")
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return formats[path.suffix].parse(path.read_bytes())


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 text size (``n_bytes``) and token count (``n_tokens``).

    No BOS or EOS token is added. A special token's string counts as one token with a ``.json`` vocabulary and as plain
    text otherwise. Null and empty texts have zero tokens. Long texts are not truncated; an unsplittable segment
    takes O(n log n) time and about 60 bytes per symbol. Among pairs of equal rank, the leftmost merges first.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, COUNT_CHUNK_BYTES):
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(broadcast_vocab.value.count(chunk["text"]))
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"bigint(octet_length({TEXT})) AS n_bytes",
        f"{TEXT} AS text",
    )
    token_counts = texts.mapInArrow(
        count_partition, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )
    materialized = materialize_in_batches(token_counts, COUNT_CHUNK_BYTES)
    broadcast_vocab.destroy()
    return materialized
