"""URL filtering: a logistic regression on hashed character n-grams of host and path, with rule-based overrides."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.expressions import ascii_lower, nested_literal, indices, let
from roadsense.llm.logistic import LogisticModel, fit_logistic
from roadsense.sources.scratch import materialize

_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
_HOST_AND_PATH = (
    f"{ascii_lower(_URL_PART.format(1))} AS host",
    f"{_URL_PART.format(2)} AS path",
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on the lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlFeatures:
    """Hashes character n-grams of the given ``lengths`` into ``slots`` buckets, separately for host and path."""

    lengths: Sequence[int] = (3, 4, 5)
    slots: int = 2**15

    def column(self) -> str:
        ngram_exprs = [
            f"transform({indices(f'size({part}) - {length - 1}')}, "
            f"i -> pmod(hash('{part}', slice({part}, i + 1, {length})), {self.slots}))"
            for part in ("host_chars", "path_chars")
            for length in self.lengths
        ]
        padded_chars = {
            f"{part}_chars": f"split(concat('<', {part}, '>'), '')"
            for part in ("host", "path")
        }
        return (
            let(f"array_distinct(concat({', '.join(ngram_exprs)}))", **padded_chars)
            + " AS features"
        )


class UrlClassifier(NamedTuple):
    features: UrlFeatures
    model: LogisticModel


def train_url_classifier(
    labelled_urls: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    max_examples: int = 50_000,
    penalty: float = 1e-4,
    max_passes: int = 30,
) -> UrlClassifier:
    """Train a classifier on a DataFrame with a ``url`` column and a boolean ``blocked`` label.

    Rows with a null in either column are dropped and the rest are deduplicated. At most ``max_examples`` rows are
    sampled, by lowest URL hash. With no examples, the classifier predicts a probability of 0.5 for every URL.
    """
    valid_rows = labelled_urls.select("url", "blocked").dropna().distinct()
    sample = valid_rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_examples)
    examples = sample.selectExpr(*_HOST_AND_PATH, "int(blocked) AS label").selectExpr(
        features.column(), "label"
    )
    return UrlClassifier(
        features,
        fit_logistic(materialize(examples), features.slots, penalty, max_passes),
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows,
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule applies, with
    ties broken by longer host, then in favour of ``block``. If no rule matches, the classifier sets the verdict.
    No shuffle is required.
    """
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = nested_literal(
        [rule._asdict() for rule in ranked_rules],
        "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>",
    )

    def matches_url(rule):
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    parsed = pages.selectExpr("page_id", *_HOST_AND_PATH).selectExpr(
        "*", classifier.features.column()
    )
    scored = parsed.withColumns(
        {
            "fitting": F.get(F.filter(rule_array, matches_url), 0),
            "block_probability": classifier.model.probability(),
        }
    )
    return scored.selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.host || fitting.path AS rule",
        f"coalesce(fitting.verdict, IF(block_probability > {float(block_threshold)}D, 'block', 'allow')) AS verdict",
        "block_probability",
    )
