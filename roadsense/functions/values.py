"""SQL expression helpers for missing values, fallbacks and literals."""

from __future__ import annotations

import re
from collections.abc import Mapping


def text_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping special characters and Spark's ``${...}`` substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def zero_as_null(value: str) -> str:
    """Convert zero to null, since snapshots encode an unknown coordinate or length as zero."""
    return f"IF({value} = 0, NULL, {value})"


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return f"(abs({value}) < double('Infinity'))"


def resolve_name(*candidates: str) -> str:
    """Return the first candidate that is not null, empty or ``'0'``, falling back to the last one unchanged."""
    cleaned_candidates = [
        f"IF({name} IN ('', '0'), NULL, {name})" for name in candidates[:-1]
    ]
    return f"coalesce({', '.join([*cleaned_candidates, candidates[-1]])})"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Return the sorted, comma-separated names of the conditions that are true, or null if there are none."""
    name_exprs = ", ".join(
        f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return f"nullif(concat_ws(',', {name_exprs}), '')"
