"""Detect license notices with an exact set-containment join between text blocks and templates.

Each text is split into blocks that overlap by 50% and are at least twice as long as the template, so a notice always
falls entirely within one block, regardless of line wrapping. A block matches if it contains enough of a template's
distinct words. The join orders words by ascending document frequency and applies prefix, length and positional
filters (Xiao, Wang, Lin and Yu, 2008). None of these filters introduces false negatives.

Word sets alone cannot distinguish a short license name from a coincidental match, or one version of a notice from
another. Each match is therefore verified by checking that the block contains the template's ``wording`` verbatim.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.expressions import (
    WORD_PATTERN,
    TEXT,
    ascii_lower,
    nested_literal,
    constant_table,
    indices,
    let,
    quoted,
    words,
)
from roadsense.llm.license_templates import PHRASES, TEMPLATES, Template
from roadsense.primitives.frames import aggregate
from roadsense.sources.scratch import materialize

# Limits the size of the word counts collected to the driver and of the broadcast index.
MAX_TEMPLATE_WORDS = 100_000


@dataclass(frozen=True)
class LicenseSearchConfig:
    """Configuration for license detection.

    Attributes:
        templates: matched as word sets, then verified against their ``wording``.
        phrases: matched as exact word sequences, at every position.
        threshold: minimum fraction of a template's distinct words that a block must contain.
        block_words: minimum block length in words. Multiplied by a power of four for longer templates.
    """

    templates: Sequence[Template] = TEMPLATES
    phrases: Sequence[Template] = PHRASES
    threshold: float = 0.9
    block_words: int = 48

    def __post_init__(self) -> None:
        lengths = [
            len(split_words(template.text))
            for template in (*self.templates, *self.phrases)
        ]
        if not 0 < self.threshold <= 1 or self.block_words < 2:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a block needs two words"
            )
        if not self.templates or min(lengths) == 0:
            raise ValueError("templates and phrases need at least one word")
        if sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
        if any(
            set(split_words(wording)) - set(split_words(text))
            for _, text, wording in self.templates
        ):
            raise ValueError("a wording may use only the words of its template")

    def block_length(self, template: Template) -> int:
        length = self.block_words
        while length < 2 * len(split_words(template.text)):
            length *= 4
        return length


class _IndexEntry(NamedTuple):
    """Index entry for one ``token`` in a template's prefix. A token is a word's frequency rank."""

    token: int
    template_place: int
    template: int
    label: str
    template_tokens: list[int]
    needed: int
    block_length: int
    wording: str


def split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def find_matching_blocks(
    docs: DataFrame, config: LicenseSearchConfig = LicenseSearchConfig()
) -> DataFrame:
    """Return the (block, template) pairs that meet the threshold, identified by word offset and template index."""
    matches = _join_templates(_tokenize_documents(docs, config), config)
    return matches.select("doc_id", "block_start", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame, config: LicenseSearchConfig = LicenseSearchConfig()
) -> DataFrame:
    """Return each document's ``n_words``, phrase positions (``places``), sorted ``labels`` and ``score``.

    ``score`` is the containment of the best match. Labels come from phrases and from matching blocks, and tied
    templates all contribute theirs. A document with no match, such as a null or empty one, has no labels and scores
    0. Long documents are never truncated. Duplicate rows and null ids are preserved, extra columns are ignored, and
    empty input produces an empty result.
    """
    tokenized = _tokenize_documents(docs, config)
    agg_exprs = ("collect_set(label) AS labels", "max(containment) AS score")
    matches = aggregate(_join_templates(tokenized, config), ["row_id"], *agg_exprs)
    return tokenized.join(matches, "row_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "places",
        "sort_array(array_union(places.label, coalesce(labels, array()))) AS labels",
        "coalesce(score, 0D) AS score",
    )


def _tokenize_documents(docs: DataFrame, config: LicenseSearchConfig) -> DataFrame:
    """Tokenize the texts in one pass. In ``known``, words outside the template vocabulary are replaced with null."""
    vocabulary = sorted(
        {word for template in config.templates for word in split_words(template.text)}
    )
    summary = let(
        f"""struct(
            bigint(size(tokens)) AS n_words,
            {_phrase_positions("tokens", config.phrases)} AS places,
            known AS known,
            array_compact(array_distinct(known)) AS held)""",
        tokens=words(ascii_lower(TEXT), WORD_PATTERN),
        known=f"transform(tokens, word -> IF(word IN ({', '.join(map(quoted, vocabulary))}), word, NULL))",
    )
    summaries = docs.selectExpr("doc_id", f"{summary} AS summary")
    return materialize(
        summaries.selectExpr(
            "monotonically_increasing_id() AS row_id", "doc_id", "summary.*"
        )
    )


def _phrase_positions(tokens: str, phrases: Sequence[Template]) -> str:
    """Build a SQL expression for the word offset and label of every phrase occurrence, sorted by offset."""
    match_exprs = ["CAST(array() AS ARRAY<STRUCT<word: BIGINT, label: STRING>>)"]
    for label, text, _ in phrases:
        phrase_words = [*map(quoted, split_words(text))]
        is_match = " AND ".join(
            f"get({tokens}, i + {offset}) = {word}"
            for offset, word in enumerate(phrase_words)
        )
        starts = f"filter({indices(f'size({tokens})')}, i -> {is_match})"
        positions = f"transform({starts}, i -> struct(bigint(i) AS word, {quoted(label)} AS label))"
        match_exprs.append(
            f"IF(array_contains({tokens}, {phrase_words[0]}), {positions}, array())"
        )
    return f"sort_array(concat({', '.join(match_exprs)}))"


def _join_templates(tokenized: DataFrame, config: LicenseSearchConfig) -> DataFrame:
    """Return each matching (block, template) pair once. The prefix index is broadcast to avoid shuffling blocks."""
    doc_freqs = dict(
        aggregate(
            tokenized.selectExpr("explode(held) AS word"), ["word"], "count(*)"
        ).collect()
    )
    word_sets = [set(split_words(template.text)) for template in config.templates]
    words_by_freq = sorted(
        set().union(*word_sets), key=lambda word: (doc_freqs.get(word, 0), word)
    )
    ranks = {word: rank for rank, word in enumerate(words_by_freq)}
    entries = _build_prefix_index(
        [{ranks[word] for word in word_set} for word_set in word_sets], config
    )
    schema = "token INT, template_place INT, template INT, label STRING, template_tokens ARRAY<INT>, needed INT"
    index = constant_table(
        tokenized.sparkSession, entries, f"{schema}, block_length INT, wording STRING"
    )

    prefix_words = defaultdict(set)
    for entry in entries:
        prefix_words[entry.block_length].add(words_by_freq[entry.token])
    block_exprs = ", ".join(
        _candidate_blocks(word_set, length) for length, word_set in prefix_words.items()
    )
    blocks = tokenized.selectExpr("row_id", "doc_id", f"inline(concat({block_exprs}))")

    # Spark map lookups are linear scans, so put the most frequent words first.
    rank_map = nested_literal(dict(reversed(ranks.items())), "MAP<STRING, INT>")
    distinct_words = F.array_compact(F.array_distinct("block"))
    encoded_blocks = blocks.withColumn(
        "tokens", F.sort_array(F.transform(distinct_words, lambda word: rank_map[word]))
    )
    prefix = f"slice(tokens, 1, greatest(size(tokens) - {min(entry.needed for entry in entries)} + 1, 0))"
    probes = encoded_blocks.selectExpr("*", f"posexplode({prefix}) AS (place, token)")
    length_filter = "size(tokens) >= needed"
    position_filter = "size(tokens) - place >= needed"
    dedup_filter = (
        "NOT arrays_overlap(slice(template_tokens, 1, template_place), tokens)"
    )
    joined = probes.join(F.broadcast(index), ["block_length", "token"])
    candidates = joined.filter(
        f"{length_filter} AND {position_filter} AND {dedup_filter}"
    )
    overlap = "size(array_intersect(tokens, template_tokens))"
    contains_wording = "contains(' ' || array_join(block, ' ', '_') || ' ', wording)"
    return candidates.filter(f"{overlap} >= needed AND {contains_wording}").selectExpr(
        "row_id",
        "doc_id",
        "block_start",
        "template",
        "label",
        f"{overlap} / size(template_tokens) AS containment",
    )


def _candidate_blocks(prefix_words: set[str], length: int) -> str:
    """Build a SQL expression for blocks containing any of ``prefix_words``. Most texts have none and are not split."""
    word_array = f"array({', '.join(map(quoted, sorted(prefix_words)))})"
    block = f"struct({length} AS block_length, i AS block_start, slice(known, i + 1, {length}) AS block)"
    blocks = f"transform({indices('size(known)', length // 2)}, i -> {block})"
    return f"IF(arrays_overlap(held, {word_array}), filter({blocks}, b -> arrays_overlap(b.block, {word_array})), array())"


def _build_prefix_index(
    token_sets: Sequence[set[int]], config: LicenseSearchConfig
) -> list[_IndexEntry]:
    """Index each template's k + 1 rarest tokens, since a block missing at most k tokens must contain one of them."""
    entries = []
    for template_idx, (template, token_set) in enumerate(
        zip(config.templates, token_sets)
    ):
        tokens = sorted(token_set)
        min_overlap = math.ceil(Fraction(str(config.threshold)) * len(tokens))
        length = config.block_length(template)
        wording = " ".join(["", *split_words(template.wording), ""])
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append(
                _IndexEntry(
                    token,
                    position,
                    template_idx,
                    template.label,
                    tokens,
                    min_overlap,
                    length,
                    wording,
                )
            )
    return entries
