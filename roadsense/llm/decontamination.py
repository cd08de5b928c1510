"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Documents and benchmark items are tokenized the same way: A to Z are lowercased, and non-alphanumeric ASCII characters
separate words. The automaton holds every benchmark n-gram, so each text is scanned once regardless of the number of
n-grams, and no shuffle is needed. Matches are then mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from roadsense.llm import arrays
from roadsense.llm.automaton import Automaton
from roadsense.llm.rows import broadcast_with_code

SCANNED_BYTES = 3 * 1024**2

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
_CONTAMINATION_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class Benchmark:
    """Evaluation items to exclude from a corpus.

    Attributes:
        items: contains ``item_id`` and the ``fields``. Rows sharing an id form one item. A null id is treated as empty.
        fields: the text columns to match, such as questions and answers. An n-gram never spans two fields.
        window_words: the n-gram size, in words. A shorter field with at least one word is matched as a single n-gram.
        max_bytes: the maximum benchmark text size. Larger benchmarks are rejected because the automaton is broadcast
            and uses about 25 times as much memory as the text in each Python worker.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = 10
    max_bytes: int = 64 * 1024**2


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return each document's ``n_words``, matched word count ``n_hit``, matching ``item_ids`` and matched ``spans``.

    Item ids are sorted strings and include every item that contains a matched n-gram. A span is a maximal run of
    matched words, with its ``first_word``, ``n_words``, and ``start`` and exclusive ``end`` code point offsets in the
    original text. Null and empty texts have no words, and long texts are never truncated. Duplicate rows and null ids
    are preserved, and other columns are ignored. Empty input yields no rows, and an empty benchmark yields no matches.
    """
    return docs.select(
        "doc_id", _contamination_column(F.col("text"), benchmark).alias("found")
    ).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no match, with all columns unchanged."""
    return docs.where(_contamination_column(F.col("text"), benchmark)["n_hit"] == 0)


class ContaminationMatcher(NamedTuple):
    """The benchmark vocabulary (``words``), its n-gram automaton, and an index from n-grams to items (``owners``)."""

    words: pa.Array
    automaton: Automaton
    owner_offsets: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    @classmethod
    def build(
        cls, item_ids: pa.Array, texts: pa.Array, window_words: int
    ) -> ContaminationMatcher:
        tokens = arrays.tokenize_words(texts)
        items = item_ids.dictionary_encode()
        encoded_words = tokens.spelled.dictionary_encode()
        n_words = np.diff(tokens.firsts)
        passage_idx = np.repeat(np.arange(len(texts)), n_words)
        lengths = np.minimum(n_words, window_words)[passage_idx]
        starts = np.flatnonzero(
            np.arange(len(passage_idx)) + lengths <= tokens.firsts[passage_idx + 1]
        )
        automaton, ngram_ids = Automaton.build(
            encoded_words.indices.to_numpy() + 1, starts, lengths[starts]
        )
        ngram_item_pairs = np.unique(
            ngram_ids << 32 | items.indices.to_numpy()[passage_idx[starts]]
        )
        offsets = np.searchsorted(
            ngram_item_pairs >> 32, np.arange(len(automaton.lengths) + 1)
        )
        return cls(
            encoded_words.dictionary,
            automaton,
            offsets,
            ngram_item_pairs.astype(np.int32),
            items.dictionary,
        )

    def scan(self, texts: pa.Array) -> Iterator[dict]:
        """Yield the contamination result for each UTF-8 text."""
        tokens = arrays.tokenize_words(texts)
        symbols = pc.index_in(tokens.spelled, self.words).fill_null(-1).to_numpy() + 1
        # Insert the out-of-vocabulary symbol after each text so that matches cannot cross text boundaries.
        longest_matches = self.automaton.scan(np.insert(symbols, tokens.firsts[1:], 0))
        for i, (first, stop) in enumerate(pairwise(tokens.firsts.tolist())):
            result = {"n_words": stop - first, "n_hit": 0, "item_ids": [], "spans": []}
            if (ngram_ids := longest_matches[first + i : stop + i]).any():
                starts = tokens.starts[first:stop]
                ends = starts + pc.binary_length(tokens.spelled[first:stop]).to_numpy()
                result |= self._describe(ngram_ids, texts[i].as_buffer(), starts, ends)
            yield result

    def _describe(
        self,
        ngram_ids: np.ndarray,
        text: pa.Buffer,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> dict:
        """Summarize a text's matches, given the longest n-gram that ends at each word and the words' byte offsets."""
        positions = np.arange(len(ngram_ids))
        match_starts = positions + 1 - self.automaton.lengths[ngram_ids]
        is_matched = np.minimum.accumulate(match_starts[::-1])[::-1] <= positions
        first, stop = arrays.find_true_runs(is_matched)
        character_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        spans = np.stack(
            [
                first,
                stop - first,
                *np.searchsorted(character_starts, [starts[first], ends[stop - 1]]),
            ]
        )
        owner_idx, _ = arrays.expand_segments(
            self.owner_offsets, self.automaton.with_suffixes(ngram_ids)
        )
        return {
            "n_hit": int(is_matched.sum()),
            "item_ids": sorted(
                self.item_ids.take(np.unique(self.owners[owner_idx])).to_pylist()
            ),
            "spans": [dict(zip(_SPAN_TYPE.names, span)) for span in spans.T.tolist()],
        }


def _contamination_column(text: Column, benchmark: Benchmark) -> Column:
    matcher = broadcast_with_code(
        benchmark.items.sparkSession, _build_matcher(benchmark)
    )

    def scan(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunks([pa.record_batch({"text": texts})], SCANNED_BYTES)
        return pa.array(
            [
                result
                for chunk in chunks
                for result in matcher.value.scan(chunk["text"])
            ],
            _CONTAMINATION_TYPE,
        )

    return F.arrow_udf(scan, from_arrow_type(_CONTAMINATION_TYPE))(text.cast("binary"))


def _build_matcher(benchmark: Benchmark) -> ContaminationMatcher:
    texts = F.explode(
        F.array(
            *(F.col(name).cast("string").cast("binary") for name in benchmark.fields)
        )
    )
    passages = benchmark.items.select(
        F.expr("coalesce(string(item_id), '') AS id"), texts.alias("text")
    ).dropna()
    total_bytes = (
        passages.selectExpr("sum(octet_length(id) + octet_length(text) + 1)").first()[0]
        or 0
    )
    if total_bytes > benchmark.max_bytes:
        raise ValueError(
            f"the benchmark has {total_bytes} bytes; raise max_bytes if the workers have the memory"
        )
    ids, texts = (column.combine_chunks() for column in passages.toArrow().columns)
    return ContaminationMatcher.build(ids, texts, benchmark.window_words)
