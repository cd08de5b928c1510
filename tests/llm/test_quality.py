"""Test quality rules against a reference implementation, and host verdicts on synthetic hosts."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest

from roadsense.llm import quality, queries
from tests.llm.support import (
    make_dataframe,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)
from tests.support import assert_same_rows, read_rows, to_sorted_tuples


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 3))
    repeated = {
        start + i
        for start, ngram in enumerate(word_ngrams(words, 3))
        if ngram_counts[ngram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference(spark, corpus_dir, documents):
    result = queries.quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_rows(
        result.select(range(7)),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in documents],
    )
    assert (True, True) not in to_sorted_tuples(result, "base_failed", "kept")


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, 32-bit hash collisions are almost certain.
    text = " ".join(f"w{i}" for i in range(300_000))
    assert to_sorted_tuples(
        quality.evaluate_documents(make_dataframe(spark, [(1, text, "a")])),
        "n_repeat_words",
    ) == [(0,)]


def test_base_rule_threshold_boundaries(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 50), generate_text(2, 49)),
    ]
    result = quality.evaluate_documents(
        make_dataframe(
            spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
        )
    )
    assert to_sorted_tuples(result, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_filter_decisions_agree_with_quality_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    confusion_matrix = Counter(
        (label["quality"], verdicts[label["doc_id"]].kept)
        for label in read_rows(sample_dir, "labels")
        if not verdicts[label["doc_id"]].base_failed
    )
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_host_verdicts_use_smoothed_failure_rates(as_if_large, nothing_is_small):
    # host -> (total documents, symbol-heavy documents)
    hosts = {"spam": (60, 54), "unlucky": (2, 1), "fine": (300, 1), None: (40, 6)}
    hosts |= {f"usual{i}": (20, 1 + i % 4) for i in range(20)}
    rows = [
        (i, generate_text(i, 60) + " $$$" * 5 * (i < n_failures), host)
        for host, (n_docs, n_failures) in hosts.items()
        for i in range(n_docs)
    ]
    result = quality.evaluate_documents(make_dataframe(as_if_large, rows)).toArrow()
    verdicts, rates = (
        dict(to_sorted_tuples(result, "host", column))
        for column in ("host_verdict", "host_rate")
    )
    expected = {
        "spam": "blocked",
        "unlucky": "screened",
        "fine": "trusted",
        None: "screened",
    }
    assert {host: verdicts[host] for host in expected} == expected
    assert 0.15 < rates["unlucky"] < 0.35 and 0.8 < rates["spam"] < 0.9
    kept_counts = Counter(
        host for host, is_kept in to_sorted_tuples(result, "host", "kept") if is_kept
    )
    assert [kept_counts[host] for host in ("spam", "unlucky", "fine", None)] == [
        0,
        1,
        300,
        34,
    ]


def test_host_rates_and_filter_decisions_match_reference(spark):
    rng = random.Random(5)
    templates = {
        "clean": "{}",
        "short": "too short",
        "symbols": "{} " + "$$$ " * 5,
        "lines": "{}" + "\nagain" * 5,
    }
    failure_probs = {
        None: 0.2,
        "spam": 0.9,
        "fine": 0.004,
        **{f"usual{i}": 0.15 for i in range(8)},
    }
    hosts = {
        host: rng.choices(
            [*templates],
            [3 - 3 * prob, prob, prob, prob],
            k=400 if host == "fine" else 30,
        )
        + ["lines"]
        for host, prob in failure_probs.items()
    }
    failures = {
        host: len(kinds) - kinds.count("clean") for host, kinds in hosts.items()
    }
    raw_rates = [failures[host] / len(kinds) for host, kinds in hosts.items()]
    mean = statistics.mean(raw_rates)
    noise = statistics.mean(1 / len(kinds) for kinds in hosts.values())
    prior_strength = max(
        (1 - noise) / (statistics.variance(raw_rates) / (mean * (1 - mean)) - noise)
        - 1,
        2,
    )

    rows, expected = [], []
    for host, kinds in hosts.items():
        rate = (failures[host] + mean * prior_strength) / (len(kinds) + prior_strength)
        blocked = rate > max(
            0.5,
            mean + 2 * (rate * (1 - rate) / (len(kinds) + prior_strength + 1)) ** 0.5,
        )
        for kind in kinds:
            expected.append(
                (
                    len(rows),
                    rate,
                    not blocked
                    and (kind == "clean" or kind != "short" and rate < 0.02),
                )
            )
            rows.append(
                (len(rows), templates[kind].format(generate_text(len(rows), 60)), host)
            )
    result = quality.evaluate_documents(make_dataframe(spark, rows)).toArrow()
    assert_same_rows(result.select(["doc_id", "host_rate", "kept"]), expected)
    assert set(result["host_verdict"].to_pylist()) == {"blocked", "screened", "trusted"}


def test_fit_prior_recovers_true_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.choice([1, 3, 10, 100]) for _ in range(5000)] + [10**6]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    prior = quality.fit_prior(
        spark.createDataFrame(hosts, "host_docs LONG, host_failures LONG")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.2)


def test_keeps_valid_documents_when_most_are_too_short(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60 if doc_id % 5 == 0 else 9),
            f"host{doc_id % 3}",
        )
        for doc_id in range(90)
    ]
    assert (
        to_sorted_tuples(quality.drop_low_quality(make_dataframe(spark, rows)))
        == rows[::5]
    )
