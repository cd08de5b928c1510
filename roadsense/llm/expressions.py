"""SQL expression helpers for text and arrays, shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches runs of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

TEXT = "coalesce(text, '')"


def quoted(value: str) -> str:
    """Return ``value`` as a SQL string literal. Dollar signs are escaped because Spark would expand ``${name}``."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def ascii_lower(text: str) -> str:
    """Lowercase A to Z only, which is locale-independent and preserves offsets."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def words(text: str, pattern: str = NON_WHITESPACE_PATTERN) -> str:
    return f"regexp_extract_all({text}, {quoted(pattern)}, 0)"


def indices(stop: str, step: int = 1) -> str:
    """Return the SQL equivalent of ``range(0, stop, step)``. Spark's ``sequence`` alone is never empty."""
    return f"IF({stop} > 0, sequence(0, {stop} - 1, {step}), array())"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings, each of which may reference earlier ones.

    Each binding is evaluated once per row. A column alias does not guarantee this: the optimizer may inline its
    expression into a lambda, where it would be re-evaluated for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to one literal column, passing it to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def constant_table(
    spark: SparkSession, rows: Iterable[NamedTuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers on executors."""
    records = nested_literal(
        [row._asdict() for row in rows], f"ARRAY<STRUCT<{schema}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))
