"""Mix sources to target weights, with a cap on how often a source is repeated.

Sizes are word counts. Each source's target is met with full epochs and one partial epoch. The partial epoch samples
documents in a seeded random order for as long as that brings the source closer to its target, so the error is at
most half a document. This reduces to one cutoff per source, which can be applied without sorting the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    TEXT,
    nested_literal,
    quoted,
)
from roadsense.llm.rows import skew_join_groups
from roadsense.primitives.frames import aggregate
from roadsense.primitives.ordering import with_global_row_number
from roadsense.sources.scratch import materialize

# A document's random draw has 62 bits. The top 12 identify its bucket in the source's sampling order.
DRAW_BITS = 62
BUCKET_SHIFT = 50

_COPIES = "epochs + IF(draw < cutoff, 1, 0)"

# Adds a ``weight`` column to a table that has one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source default to ``others``."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def with_weight(sources: DataFrame) -> DataFrame:
        weight = F.try_element_at(
            nested_literal(dict(weights), "MAP<STRING, DOUBLE>"), F.col("source")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(float(others))))

    return with_weight


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")

    def with_weight(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(
            sources.selectExpr("*", "source IS NULL AS unnamed"), ["unnamed", "source"]
        )
        weight = nested_literal(list(weights), "ARRAY<DOUBLE>")[
            F.expr(f"int((position - 1) % {len(weights)})")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return with_weight


@dataclass(frozen=True)
class Mix:
    """Mixture settings: target ``volume`` times the corpus word count, with at most ``max_epochs`` per source."""

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.volume, self.max_epochs) < 0:
            raise ValueError("the volume and the epochs must not be negative")


def count_repetitions(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row's ``size`` and ``copies``, with its source's ``source_size``, ``weight`` and ``target``.

    Null is treated as a separate source. A source with no words or zero weight gets no copies. If all sources reach
    their cap, the mix stays below its volume. Rows with the same id and text are sampled together, like one larger
    document. Null and empty texts have size 0, long texts are not truncated, and a null id is treated as a regular id.
    Other columns are ignored, and empty input gives an empty result.
    """
    sizes = _compute_document_sizes(docs, mix)
    joined = skew_join_groups(
        sizes, _build_sampling_plan(sizes, mix), "origin", "n_docs"
    )
    return joined.selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "weight",
        "target",
        f"{_COPIES} AS copies",
    )


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given by ``count_repetitions``, preserving all columns."""
    plan = _build_sampling_plan(_compute_document_sizes(docs, mix), mix).select(
        "origin", "n_docs", "epochs", "cutoff"
    )
    joined = skew_join_groups(
        _with_random_draw(docs, mix, "struct(*) AS doc"), plan, "origin", "n_docs"
    )
    return joined.selectExpr("doc", f"explode(array_repeat(0, int({_COPIES})))").select(
        "doc.*"
    )


def allocate_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` by water-filling, given its ``source_size`` and ``weight``.

    The level is the number of words per unit of weight. Each pass clamps the sources that exceed their cap and
    redistributes the remainder among the others, which raises the level. Stops when a pass clamps no new source.
    """
    cap = f"{float(max_epochs)}D * source_size"
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = f"{level}D * weight > {cap}"
        total_size, n_clamped, clamped_size, unclamped_weight = sources.selectExpr(
            "sum(source_size)",
            f"count_if({is_clamped})",
            f"sum(IF({is_clamped}, {cap}, 0))",
            f"sum(IF({is_clamped}, 0, weight))",
        ).first()
        if n_clamped <= prev_n_clamped or not unclamped_weight:
            return sources.selectExpr("*", f"least({level}D * weight, {cap}) AS target")
        level = (volume * total_size - clamped_size) / unclamped_weight
        prev_n_clamped = n_clamped


def _with_random_draw(docs: DataFrame, mix: Mix, *columns: str) -> DataFrame:
    draw_expr = f"shiftrightunsigned(xxhash64({mix.seed}L, bigint(doc_id), text), {64 - DRAW_BITS}) AS draw"
    return docs.selectExpr(*columns, "struct(source) AS origin", draw_expr)


def _compute_document_sizes(docs: DataFrame, mix: Mix) -> DataFrame:
    return materialize(
        _with_random_draw(
            docs,
            mix,
            "doc_id",
            f"bigint(regexp_count({TEXT}, {quoted(NON_WHITESPACE_PATTERN)})) AS size",
        )
    )


def _build_sampling_plan(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Compute each source's target, its full ``epochs``, and the draw ``cutoff`` below which rows get an extra copy."""
    sources = materialize(
        aggregate(sizes, ["origin"], "count(*) AS n_docs", "sum(size) AS source_size")
    )
    allocated = allocate_targets(
        mix.weights(sources.select("*", "origin.source")), mix.volume, mix.max_epochs
    )
    targets = allocated.drop("source").selectExpr(
        "*", "coalesce(floor(try_divide(target, source_size)), 0L) AS epochs"
    )
    cutoffs = _compute_cutoffs(
        sizes, targets.selectExpr("origin", "target - epochs * source_size AS wanted")
    )
    return materialize(targets.join(cutoffs, "origin", "left"))


def _compute_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Compute each source's cutoff, sorting rows only in the bucket where its cumulative size reaches ``wanted``."""
    bucketed = sizes.selectExpr(
        "origin", "draw", "size", f"shiftright(draw, {BUCKET_SHIFT}) AS stretch"
    )
    buckets = aggregate(bucketed, ["origin", "stretch"], "sum(size) AS size").join(
        remainders, "origin"
    )
    remaining_expr = (
        "wanted - (sum(size) OVER (PARTITION BY origin ORDER BY {}) - size) AS missing"
    )
    boundary = buckets.selectExpr("*", remaining_expr.format("stretch")).filter(
        "missing > 0 AND missing <= size"
    )
    boundary_rows = bucketed.join(
        boundary.selectExpr("origin", "stretch", "missing AS wanted"),
        ["origin", "stretch"],
    )
    draws = aggregate(
        boundary_rows, ["origin", "stretch", "wanted", "draw"], "sum(size) AS size"
    )
    cutoff_expr = f"min(IF(missing > size / 2, shiftleft(stretch + 1, {BUCKET_SHIFT}), draw)) AS cutoff"
    return aggregate(
        draws.selectExpr("*", remaining_expr.format("draw")), ["origin"], cutoff_expr
    )
