"""Test the Bloom filter's error bounds and compare scores with a reference model built from exact counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from roadsense.llm import queries
from roadsense.llm.bloom import LogFrequencyCoding
from roadsense.llm.language_model import Smoothing, score_documents
from roadsense.llm.ngrams import count_ngrams, hash_words
from tests.llm.support import (
    ascii_lower,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, to_sorted_tuples

END_TOKEN = " "


def tokenize(text: str | None) -> list[str]:
    return [*split_on_whitespace(ascii_lower(text)), END_TOKEN]


def ngrams_ending_at_each_token(text: str | None, order: int) -> list[list[tuple]]:
    padded = [END_TOKEN, *tokenize(text)]
    end_offsets = range(2, len(padded) + 1)
    return [
        [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in end_offsets
    ]


@given(
    st.lists(
        st.text("aAzZÉé😀 \t\n\x0b\x0c\r\x00\x1c\x85\xa0\u2003", max_size=12),
        min_size=2,
        max_size=6,
    )
)
@settings(deadline=None, database=None)
def test_hash_words_splits_on_ascii_whitespace_only(texts):
    expected = [split_on_whitespace(ascii_lower(text)) for text in texts[1:]]
    hashes, lengths = hash_words(pa.array(texts)[1:])
    assert lengths.tolist() == [len(words) for words in expected]
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(word.encode()) for words in expected for word in words
    ]


def test_count_levels_are_never_underestimated_and_rarely_overestimated():
    coding = LogFrequencyCoding()
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 200_000, np.uint64)
    counts = np.concatenate([rng.zipf(1.8, 100_000), np.zeros(100_000, int)])
    bits = coding.encode(keys[:100_000], counts[:100_000])
    levels = coding.read_levels(bits, keys).astype(int)
    expected = np.searchsorted(coding.thresholds(), counts, side="right")
    assert (
        (levels >= expected).all()
        and (levels > expected).mean() < 0.012
        and (levels > expected + 1).mean() < 0.0003
    )
    assert np.allclose(coding.level_counts()[expected], counts, rtol=0.23)


def test_baseline_matches_exact_unigram_counts(spark, corpus_dir, documents):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        token
        for doc_id, text, _ in documents
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text, _ in documents:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )

    result = queries.language_model_scores(spark, corpus_dir).toArrow()
    assert_same_rows(result.drop_columns(["score", "false_positive_rate"]), expected)
    assert 0.005 < result["false_positive_rate"][0].as_py() < 0.015
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())
    held_out = result.filter(result["held_out"])
    assert sum(held_out["score"].to_pylist()) > sum(held_out["base_score"].to_pylist())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_bloom_filter_matches_quantized_reference_scores(spark, order):
    coding = LogFrequencyCoding(bits_per_entry=64, hashes=16)
    smoothing = Smoothing()
    rows = [(i, generate_text(i, i % 40, vocabulary=12)) for i in range(120)] + [
        (200, None),
        (201, "new"),
    ]
    training_ngrams = (
        ngrams
        for _, text in rows[:100]
        for ngrams in ngrams_ending_at_each_token(text, order)
    )
    counts = Counter(ngram for ngrams in training_ngrams for ngram in ngrams)
    quantized = Counter(
        {
            ngram: coding.level_counts()[(coding.thresholds() <= n).sum()]
            for ngram, n in counts.items()
        }
    )
    denominator = sum(n + 1 for ngram, n in counts.items() if len(ngram) == 1) + 1

    def log_probability(ngrams: list[tuple]) -> float:
        p = (quantized[ngrams[0]] + 1) / denominator
        for ngram in ngrams[1:]:
            dirichlet = (quantized[ngram] + smoothing.prior_tokens * p) / (
                quantized[ngram[:-1]] + smoothing.prior_tokens
            )
            p += smoothing.weight * (dirichlet - p)
        return math.log10(p)

    expected = [
        (doc_id, sum(map(log_probability, ngrams_ending_at_each_token(text, order))))
        for doc_id, text in rows
    ]
    model = count_ngrams(
        make_dataframe(spark, rows[:100]), order, coding, block_load=2000
    )
    assert_same_rows(
        score_documents(make_dataframe(spark, rows), model).select("doc_id", "score"),
        expected,
    )


def test_held_out_text_scores_higher_than_reordered_text(spark):
    rng = random.Random(4)

    def sample_markov_chain() -> list[str]:
        states = [rng.randrange(200)]
        for _ in range(100):
            states.append((7 * states[-1] + rng.randrange(3)) % 200)
        return [f"s{state}" for state in states]

    model = count_ngrams(
        make_dataframe(
            spark, [(i, " ".join(sample_markov_chain())) for i in range(300)]
        )
    )
    held_out = sample_markov_chain()
    scored_df = score_documents(
        make_dataframe(
            spark, enumerate([" ".join(held_out), " ".join(sorted(held_out))])
        ),
        model,
    )
    (_, score, baseline), (_, reordered_score, reordered_baseline) = to_sorted_tuples(
        scored_df, "doc_id", "score", "base_score"
    )
    assert (
        baseline == pytest.approx(reordered_baseline)
        and score > baseline / 2
        and reordered_score < baseline
    )


@pytest.mark.parametrize(
    ("training_rows", "block_load"), [(3, 9), (100, 10_000), (100, 10**6)]
)
def test_scores_are_independent_of_block_and_broadcast_sizes(
    as_if_large, monkeypatch, training_rows, block_load
):
    low_error_coding = LogFrequencyCoding(bits_per_entry=128, hashes=16)
    rows = [(i, generate_text(i, 2 * i, 300), "a") for i in range(100)]
    training_df = make_dataframe(as_if_large, rows[:training_rows])
    docs_df = make_dataframe(
        as_if_large, rows + make_edge_case_documents()
    ).repartition(3)
    expected_df = score_documents(
        docs_df, count_ngrams(training_df, 3, low_error_coding)
    )

    monkeypatch.setattr("roadsense.llm.language_model.SCORED_BYTES", 2000)
    monkeypatch.setattr("roadsense.llm.ngrams.PARTIAL_COUNTS", 500)
    model = count_ngrams(
        training_df, 3, low_error_coding, block_load, max_frequent=3000
    )
    assert_same_rows(score_documents(docs_df, model), expected_df)


def test_model_grows_with_corpus_but_broadcast_size_does_not(spark):
    corpora = (
        [(seed, f"of the {generate_text(seed, 20)} of the") for seed in range(size)]
        for size in (300, 3000)
    )
    small, large = (
        count_ngrams(make_dataframe(spark, rows), block_load=20_000, max_frequent=1000)
        for rows in corpora
    )
    assert (
        large.n_bytes > 5 * small.n_bytes
        and large.layout.n_blocks > 5 * small.layout.n_blocks
    )
    assert len(large.frequent.words) == len(small.frequent.words) == 3
    assert large.false_positive_rate == pytest.approx(
        small.false_positive_rate, abs=0.004
    )


def test_empty_model_scores_zero(spark):
    scored_df = score_documents(
        make_dataframe(spark, [(1, "two words")]),
        count_ngrams(make_dataframe(spark, [])),
    )
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0)])
