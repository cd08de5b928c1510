"""Hard negative mining: build (anchor, positive, negative) triplets for training embedding models.

A row with a different label that outscores the positive is likely mislabelled, and one that scores far lower gives
no training signal. Negatives are therefore taken from a score window just below the positive's score. Both the
positive and the negative search use ``multi_index`` and are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadsense.functions.values import is_finite
from roadsense.llm.multi_index import (
    BLOCK_ENTRIES,
    SCORE_LIMIT,
    IndexConfig,
    build_index,
    search_windows,
)
from roadsense.primitives.frames import aggregate
from roadsense.sources.scratch import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: number of positives per anchor.
        negatives: number of negatives per (anchor, positive) pair.
        window_percent: minimum and maximum score of a negative, as a percentage of the positive's score.
        scale: quantization factor. Components are multiplied by it and floored, so that scores are exact integers.
    """

    positives: int = 5
    negatives: int = 5
    window_percent: tuple[int, int] = (80, 100)
    scale: int = 256


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return distinct ``id``, ``label`` and integer ``vector`` rows, dropping any with null or non-finite values."""
    all_finite = f"forall(embedding, x -> {is_finite('double(x)')})"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {all_finite}"
    )
    # A component that overflows 32 bits is replaced with the maximum INT value, which the index rejects.
    vector = f"transform(embedding, x -> coalesce(try_cast(floor({scale}D * double(x)) AS INT), {2**31 - 1}))"
    return valid_df.selectExpr(
        "bigint(vec_id) AS id", "bigint(label) AS label", f"{vector} AS vector"
    ).distinct()


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_filter: str = "true",
    config: MiningConfig = MiningConfig(),
    index_config: IndexConfig = IndexConfig(),
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from labelled embeddings.

    Rows are scored by their inner product with the anchor. Positives are the top-scoring other rows with the anchor's
    label. Negatives are the top-scoring rows with a different label within the positive's score window. Ties are
    broken by ascending id. A positive with an empty window, for example due to a score below zero, yields no triplet.

    Rows with a null id, label, vector or component, or with a non-finite component, are dropped. Vectors are never
    truncated, and shorter or empty ones are zero-padded. Rows are deduplicated, and distinct rows that share an id
    are never each other's positives. Extra columns are ignored, and empty input produces an empty result. Vectors
    whose scores could exceed 53 bits are rejected.

    Args:
        embeddings: DataFrame with ``vec_id``, an integer ``label`` and ``embedding``.
        anchor_filter: SQL predicate on ``id`` and ``label`` that selects the anchors.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    vectors = materialize(quantize(embeddings, config.scale))
    index = build_index(vectors, index_config)
    full_window = (f"array({-SCORE_LIMIT}L) AS lows", f"array({SCORE_LIMIT}L) AS highs")
    anchors = vectors.filter(anchor_filter).selectExpr("*", *full_window)
    positives = search_windows(
        index, anchors, config.positives, same_label=True, block_entries=block_entries
    )

    lower, upper = (f"p.score * {percent}" for percent in config.window_percent)
    windows = aggregate(
        positives, vectors.columns, "collect_list(struct(hit, score)) AS positives"
    ).selectExpr(
        "*",
        f"transform(positives, p -> ({lower} + pmod(-{lower}, 100)) DIV 100) AS lows",
        f"transform(positives, p -> ({upper} - pmod({upper}, 100)) DIV 100) AS highs",
    )
    return search_windows(
        index, windows, config.negatives, same_label=False, block_entries=block_entries
    ).selectExpr(
        "id AS anchor_id",
        "positives[list].hit AS positive_id",
        "rank",
        "hit AS negative_id",
        "positives[list].score AS positive_score",
        "score AS negative_score",
    )
