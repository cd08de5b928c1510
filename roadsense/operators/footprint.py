"""Batch statistics that identify which stored rows a snapshot, correction or delete batch can affect.

This footprint is collected while the batch is written, so it needs no extra scan, and its size is independent of the
row count. It translates to plain predicates on the stored tables, which avoid a join and let Spark skip files.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadsense.sources.layouts import build_in_predicate
from roadsense.sources.scratch import materialize_observed

# Size of the bitmaps built by Spark's bitmap_construct_agg.
_BITMAP_BITS = 32768


class Footprint(NamedTuple):
    """A batch's row count (``rows``), ``dates``, id range and hex-encoded bitmap of id hashes (``slots``)."""

    rows: int
    dates: list[str]
    lowest_id: int | None
    highest_id: int | None
    slots: str

    def versions_in(self, history: DataFrame) -> DataFrame:
        """Return the stored versions that the batch may duplicate, pruning the partitions of other dates."""
        return history.filter(build_in_predicate("version", self.dates)).filter(
            self.may_have_id("id")
        )

    def may_have_id(self, column: str) -> str:
        """Build a SQL predicate matching every id in the batch, with few false positives if the batch is small."""
        if self.lowest_id is None:
            return "false"
        words = ", ".join(
            f"{word}L"
            for (word,) in struct.iter_unpack("<q", bytes.fromhex(self.slots))
        )
        is_set = f"getbit(array({words})[shiftright({_bit_position_expr(column)}, 6)], {_bit_position_expr(column)} & 63) = 1"
        return f"{column} BETWEEN {self.lowest_id}L AND {self.highest_id}L AND {is_set}"


def materialize_batch(df: DataFrame) -> tuple[DataFrame, Footprint]:
    """Materialize raw or cleaned snapshot rows and return them with their footprint."""
    dates_expr = "collect_set(string(version))"
    materialized, *metrics = materialize_observed(
        df, "count(*)", dates_expr, *_id_stats_exprs("nullif(vdsid, 0)")
    )
    return materialized, Footprint(*metrics)


def materialize_stations(df: DataFrame, id_expr: str) -> tuple[DataFrame, Footprint]:
    """Materialize undated rows and return them with the footprint of those where ``id_expr`` is not null."""
    materialized, count, *id_stats = materialize_observed(
        df, f"count({id_expr})", *_id_stats_exprs(id_expr)
    )
    return materialized, Footprint(count, [], *id_stats)


def _id_stats_exprs(id_expr: str) -> tuple[str, ...]:
    return (
        f"min({id_expr})",
        f"max({id_expr})",
        f"hex(bitmap_construct_agg({_bit_position_expr(id_expr)}))",
    )


def _bit_position_expr(id_expr: str) -> str:
    """Build a SQL expression for an id's bitmap position. Ids are hashed as BIGINT regardless of column type."""
    return f"pmod(hash(bigint({id_expr})), {_BITMAP_BITS})"
