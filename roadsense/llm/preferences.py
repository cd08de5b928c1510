"""Preference pairs for reward models and direct preference optimization: one prompt, two masked completions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadsense.llm.expressions import TEXT, indices, let, quoted
from roadsense.llm.rows import broadcast_if_small
from roadsense.primitives.frames import aggregate, union_all
from roadsense.primitives.ordering import with_neighbours
from roadsense.sources.scratch import materialize

SIDES = ("chosen", "rejected")
# Longer conversations are split into parts of this many turns, which are sorted, compared and rendered in parallel.
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start``, role, ``after_role``, text, ``end`` and ``after_end``. Defaults to ChatML.

    The loss mask covers the text and ``end`` of turns whose role is in ``trained_roles``.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Pair conversations by ``conv_id`` and split them at the first turn that differs in role or text.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    number (nulls first), then by role and text. Duplicate rows are dropped. A null role becomes the template's unknown
    role, a null text becomes empty, and a null id is treated as a regular id. A conversation missing from one side has
    no turns on that side. Texts and conversations are never truncated, and empty inputs give an empty result.

    Returns:
        One row per pair: the ``prompt``, the ``chosen`` and ``rejected`` completions and the number of turns in each.
        ``chosen_mask`` and ``rejected_mask`` are the spans of each completion to train on, as end-exclusive code point
        offsets. A pair is ``trainable`` if both masks are non-empty. ``has_marker`` flags pairs in which a turn
        contains the template's start or end marker.
    """
    turns = union_all(
        df.selectExpr(
            "struct(conv_id) AS pair",
            f"'{side}' AS side",
            "turn",
            f"coalesce(role, {quoted(template.unknown_role)}) AS role",
            f"{TEXT} AS text",
        )
        for side, df in zip(SIDES, (chosen, rejected))
    )
    turn_counts = aggregate(turns, ["pair", "side"], "count(*) AS size")
    long_pairs = materialize(
        turn_counts.filter(f"size > {TURNS_PER_PART}").select("pair").distinct()
    )
    if long_pairs.isEmpty():
        pairs = _render_conversations(turns, template)
    else:
        long_pairs = broadcast_if_small(long_pairs)
        short_df = turns.join(long_pairs, "pair", "left_anti")
        long_df = turns.join(long_pairs, "pair", "left_semi")
        pairs = _render_conversations(short_df, template).unionByName(
            _merge_parts(_render(_split_into_parts(long_df), template))
        )
    return pairs.selectExpr(
        "*", "size(chosen_mask) > 0 AND size(rejected_mask) > 0 AS trainable"
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    conversations = _collect_turns_by_side(
        turns.selectExpr("*", "0L AS part")
    ).selectExpr("*", "false AS forked_earlier")
    return _render(conversations, template).drop("part")


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Merge each pair's rendered parts into one row, offsetting mask spans by the length of the preceding parts."""

    def collect_ordered(column: str) -> str:
        return f"sort_array(collect_list(struct(part, {column} AS piece))).piece"

    def shift_mask(side: str) -> str:
        return f"transform({side}_mask, s -> struct(s.start + {side}_shift AS start, s.end + {side}_shift AS end))"

    window = "OVER (PARTITION BY conv_id ORDER BY part)"
    return aggregate(
        parts.selectExpr(
            "*",
            *(
                f"sum(length({side})) {window} - length({side}) AS {side}_shift"
                for side in SIDES
            ),
        ),
        ["conv_id"],
        *(
            f"concat_ws('', {collect_ordered(name)}) AS {name}"
            for name in ("prompt", *SIDES)
        ),
        *(
            f"flatten({collect_ordered(shift_mask(side))}) AS {side}_mask"
            for side in SIDES
        ),
        *(f"int(sum(n_{name}_turns)) AS n_{name}_turns" for name in ("prompt", *SIDES)),
        "bool_or(has_marker) AS has_marker",
    )


def _split_into_parts(turns: DataFrame) -> DataFrame:
    numbered = with_neighbours(
        turns.distinct(), ["pair", "side"], ["turn", "role", "text"]
    )
    part_expr = f"(position - 1) DIV {TURNS_PER_PART} AS part"
    parts = materialize(
        _collect_turns_by_side(numbered.selectExpr(*turns.columns, part_expr))
    )
    divergence_points = materialize(
        aggregate(parts, ["pair"], "min(IF(chosen = rejected, NULL, part)) AS fork")
    )
    joined = parts.join(broadcast_if_small(divergence_points), "pair")
    return joined.selectExpr(
        *parts.columns, "coalesce(fork < part, false) AS forked_earlier"
    )


def _collect_turns_by_side(turns: DataFrame) -> DataFrame:
    """Collect each side's roles and texts in turn order. A turn shared by both sides appears in both arrays."""
    sorted_turns = (
        "sort_array(collect_set(IF(side = '{}', struct(turn, role, text), NULL)))"
    )
    to_message = "t -> struct(t.role AS role, t.text AS text)"
    side_exprs = (
        f"transform({sorted_turns.format(side)}, {to_message}) AS {side}"
        for side in SIDES
    )
    return aggregate(turns, ["pair", "part"], *side_exprs)


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    min_turns = "least(size(chosen), size(rejected))"
    first_mismatch = (
        f"get(filter({indices(min_turns)}, i -> chosen[i] != rejected[i]), 0)"
    )
    with_prefix_len = parts.selectExpr(
        "*", f"IF(forked_earlier, 0, coalesce({first_mismatch}, {min_turns})) AS shared"
    )
    split_turns = with_prefix_len.selectExpr(
        "pair.conv_id",
        "part",
        "slice(chosen, 1, shared) AS prompt_turns",
        *(
            f"slice({side}, shared + 1, size({side}) - shared) AS {side}_turns"
            for side in SIDES
        ),
    )
    marker_checks = [
        f"contains(t.role || t.text, {quoted(marker)})"
        for marker in (template.start, template.end)
        if marker
    ]
    contains_marker = " OR ".join(marker_checks) or "false"
    return split_turns.selectExpr(
        "conv_id",
        "part",
        *(
            f"{_render_turns(f'{name}_turns', template)} AS {name}"
            for name in ("prompt", *SIDES)
        ),
        *(f"{_mask(f'{side}_turns', template)} AS {side}_mask" for side in SIDES),
        *(f"size({name}_turns) AS n_{name}_turns" for name in ("prompt", *SIDES)),
        f"exists(concat(prompt_turns, chosen_turns, rejected_turns), t -> {contains_marker}) AS has_marker",
    )


def _render_turns(turns: str, template: ChatTemplate) -> str:
    prefix = f"{quoted(template.start)}, t.role, {quoted(template.after_role)}"
    suffix = quoted(template.end + template.after_end)
    return f"concat_ws('', transform({turns}, t -> concat({prefix}, t.text, {suffix})))"


def _mask(turns: str, template: ChatTemplate) -> str:
    """Build the loss mask expression. Spans derive from turn lengths, so a marker inside a text cannot shift them."""
    is_trained = f"array_contains(CAST(array({', '.join(map(quoted, template.trained_roles))}) AS ARRAY<STRING>), t.role)"
    merge_expr = let(
        f"""struct(
            closed + {len(template.after_end)} AS written,
            IF({is_trained}, concat(done.spans, array(struct(opened AS start, closed AS end))), done.spans) AS spans)""",
        opened=f"done.written + length(t.role) + {len(template.start + template.after_role)}",
        closed=f"opened + length(t.text) + {len(template.end)}",
    )
    initial_state = "struct(0L AS written, CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>) AS spans)"
    return f"aggregate({turns}, {initial_state}, (done, t) -> {merge_expr}, done -> done.spans)"
