"""Document quality filtering with per-host strictness.

Rules are evaluated per document and failures are aggregated per host. Failure rates are noisy for hosts with few
documents, so each rate is shrunk towards a beta prior fitted across all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadsense.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    TEXT,
    indices,
    let,
    quoted,
    words,
)
from roadsense.llm.rows import skew_join_groups
from roadsense.primitives.frames import aggregate
from roadsense.sources.scratch import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Each rule is a SQL predicate over the quality metrics that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
SOFT_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityPolicy:
    """Rules and host-level thresholds for quality filtering.

    Documents that fail a base rule are always dropped. The rest are filtered by their host's verdict:

    - ``blocked``: drop all. The smoothed failure rate exceeds ``block_above`` and is more than two posterior
      standard deviations above the prior mean. The latter stops a corpus of short texts from blocking every host.
    - ``trusted``: keep all. The smoothed rate is below ``trust_below``, so occasional tables or formulas are allowed.
    - ``screened``: drop documents that fail a soft rule.
    """

    base_rules: Mapping[str, str] = field(default_factory=BASE_RULES.copy)
    soft_rules: Mapping[str, str] = field(default_factory=SOFT_RULES.copy)
    block_above: float = 0.5
    trust_below: float = 0.02


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy(), host_expr: str = "source"
) -> DataFrame:
    """Return each document's metrics, ``failed_rules``, ``base_failed``, host rate and verdict, and ``kept`` flag.

    ``host_expr`` is a column name or SQL expression. Documents with a null host are grouped as one host. Null and
    empty texts have all-zero metrics and fail as too short; long texts are not truncated. A metric or rate equal to
    its threshold does not trigger it. Duplicate rows and rows with null ids are preserved and count towards their
    host. Other columns are ignored, and empty input returns an empty result.
    """
    return _evaluate_quality(docs, "doc_id", policy, host_expr).selectExpr(
        "doc AS doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "failed_rules",
        "host.name AS host",
        "host_docs",
        "host_failures",
        "host_rate",
        "host_verdict",
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy(), host_expr: str = "source"
) -> DataFrame:
    """Filter ``docs`` to the rows that ``evaluate_documents`` marks as ``kept``, preserving all columns."""
    return (
        _evaluate_quality(docs, "struct(*)", policy, host_expr)
        .filter("kept")
        .select("doc.*")
    )


def _evaluate_quality(
    docs: DataFrame, payload_expr: str, policy: QualityPolicy, host_expr: str
) -> DataFrame:
    """Apply the policy, materializing ``payload_expr`` as ``doc`` with the metrics so only host verdicts need a join."""
    metrics = docs.selectExpr(
        f"{payload_expr} AS doc",
        f"struct({host_expr} AS name) AS host",
        f"{text_metrics(TEXT)} AS m",
    )
    rule_results = materialize(
        metrics.select("doc", "host", "m.*").selectExpr(
            "*",
            f"size({_failed_rule_names(policy.base_rules)}) > 0 AS base_failed",
            f"{_failed_rule_names({**policy.base_rules, **policy.soft_rules})} AS failed_rules",
        )
    )
    allowed_expr = "host_verdict = 'trusted' OR host_verdict = 'screened' AND size(failed_rules) = 0"
    joined = skew_join_groups(
        rule_results, evaluate_hosts(rule_results, policy), "host", "host_docs"
    )
    return joined.selectExpr("*", f"NOT base_failed AND ({allowed_expr}) AS kept")


def evaluate_hosts(
    rule_results: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Aggregate per-document ``failed_rules`` by ``host`` into counts, a smoothed failure rate and a verdict."""
    count_exprs = (
        "count(*) AS host_docs",
        "count_if(size(failed_rules) > 0) AS host_failures",
    )
    host_counts = materialize(aggregate(rule_results, ["host"], *count_exprs))
    mean, strength = fit_prior(host_counts)
    posterior_stddev = (
        f"sqrt(host_rate * (1 - host_rate) / (host_docs + {strength}D + 1))"
    )
    return host_counts.selectExpr(
        "*",
        f"(host_failures + {mean * strength}D) / (host_docs + {strength}D) AS host_rate",
        f"""CASE WHEN host_rate > greatest({policy.block_above}D, {mean}D + 2 * {posterior_stddev}) THEN 'blocked'
                 WHEN host_rate < {policy.trust_below}D THEN 'trusted'
                 ELSE 'screened' END AS host_verdict""",
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial by the method of moments (Kleinman, 1973), weighting hosts equally so none dominates."""
    rate = "host_failures / host_docs"
    mean, variance, sampling_noise = host_counts.selectExpr(
        f"avg({rate})", f"var_samp({rate})", "avg(1 / host_docs)"
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    # Intraclass correlation: the between-host share of the variance, corrected for small-sample noise.
    icc = (variance / (mean * (1 - mean)) - sampling_noise) / (1 - sampling_noise)
    return BetaPrior(
        mean,
        min(max(1 / icc - 1, min_strength), max_strength) if icc > 0 else max_strength,
    )


def text_metrics(text: str) -> str:
    """Build a SQL expression that computes the ``QUALITY_METRICS`` as a struct.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and ``n_dup_lines`` counts lines that
    duplicate an earlier one. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    return let(
        f"""struct(
            bigint(size(tokens)) AS n_words,
            bigint(length(concat_ws('', tokens))) AS word_chars,
            bigint(regexp_count({text}, {quoted(SYMBOL)})) AS n_symbols,
            bigint(size(text_lines) - size(array_distinct(text_lines))) AS n_dup_lines,
            {_count_repeated_words("tokens")} AS n_repeat_words,
            bigint(size(text_lines)) AS n_lines)""",
        tokens=words(text),
        text_lines=rf"filter(split({text}, '\n'), line -> line RLIKE {quoted(NON_WHITESPACE_PATTERN)})",
    )


def _count_repeated_words(tokens: str) -> str:
    """Build a SQL expression that counts the words covered by repeated windows.

    Each window is packed into a BIGINT for sorting, with its hash in the high bits and its start offset in the low
    bits. Only windows with equal hashes are compared as text.
    """
    window_hash = f"hash({', '.join(f'{tokens}[i + {offset}]' for offset in range(WINDOW_WORDS))})"
    window_starts = indices(f"size({tokens}) - {WINDOW_WORDS - 1}")
    packed = (
        f"transform({window_starts}, i -> shiftleft(bigint({window_hash}), 32) + i)"
    )
    start = f"int(x & {2**32 - 1})"
    phrase_struct = f"struct(concat_ws(' ', slice({tokens}, {start} + 1, {WINDOW_WORDS})) AS phrase, {start} AS start)"
    newly_covered = (
        f"transform(starts, (x, k) -> least({WINDOW_WORDS}, x - get(starts, k - 1)))"
    )
    return let(
        f"aggregate({newly_covered}, 0L, (total, x) -> total + x)",
        hashed=f"sort_array({packed})",
        suspects=f"sort_array(transform({_elements_with_duplicate_key('hashed', 'shiftright({}, 32)')}, x -> {phrase_struct}))",
        starts=f"sort_array({_elements_with_duplicate_key('suspects', '{}.phrase')}.start)",
    )


def _elements_with_duplicate_key(items: str, key_template: str) -> str:
    """Filter a sorted array to elements with duplicate keys. ``key_template`` is a format string for the key."""
    current_key, prev_key, next_key = map(
        key_template.format, ("x", f"get({items}, k - 1)", f"get({items}, k + 1)")
    )
    return f"filter({items}, (x, k) -> {current_key} = {prev_key} OR {current_key} = {next_key})"


def _failed_rule_names(rules: Mapping[str, str]) -> str:
    names = ", ".join(
        f"IF({condition}, {quoted(name)}, NULL)" for name, condition in rules.items()
    )
    return f"array_compact(CAST(array({names}) AS ARRAY<STRING>))"
