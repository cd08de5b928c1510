"""Skew-safe joins against lookup tables of any size. All functions are lazy and trigger no Spark job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 32

# Spark chooses a broadcast join by compressed size, but the driver builds the broadcast from uncompressed rows, which
# can be 50 times larger. A lookup that grows with the data is small only up to this many rows, or bytes of Parquet.
SMALL_LOOKUP_ROWS = 10_000
SMALL_LOOKUP_BYTES = 256 * 1024


def with_shuffle_hash_hint(lookup: DataFrame, unless: bool = False) -> DataFrame:
    """Hint a shuffle hash join to avoid a driver-side broadcast and a sort. No-op if ``unless`` is true."""
    return lookup if unless else lookup.hint("shuffle_hash")


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join on ``keys`` without sending all rows of a hot key to one task. Spark chooses the join strategy.

    Adaptive query execution splits a skewed partition only if both sides were shuffled for the join and no
    downstream operator relies on that partitioning. Adding a salt to the join keys guarantees both.

    Args:
        df: the left side, with any number of rows per key.
        lookup: the right side, with few rows per key. Must share no columns with ``df`` except the join keys.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        where: an additional join condition on the columns of both sides.
        spread_by: salting expressions that vary among a key's rows. Use for a small lookup whose keys are all hot,
            such as districts. Every key is split into ``SALT_BUCKETS`` buckets up front, and the lookup is
            replicated to each.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched lookup rows of hot keys"
        )
    if spread_by:
        row_salt = f"pmod(hash({', '.join(spread_by)}), {SALT_BUCKETS})"
        lookup_salt = f"explode(sequence(0, {SALT_BUCKETS - 1}))"
    else:
        # Equal numbers of different widths hash differently, so both sides cast the key to its type in df.
        row_salt = lookup_salt = (
            f"hash(try_cast({keys[0]} AS {dict(df.dtypes)[keys[0]]}))"
        )
    df = df.selectExpr("*", f"{row_salt} AS _salt")
    lookup = lookup.selectExpr("*", f"{lookup_salt} AS _salt")
    return join_unskewed(df, lookup, [*keys, "_salt"], how, where=where).drop("_salt")


def join_unskewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: str | None = None,
) -> DataFrame:
    """Join like ``skew_safe_join`` but without salting, for data known to have no hot keys."""
    renamed = lookup.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
    conditions = [f"{key} = _lookup_{key}" for key in keys] + (
        [f"({where})"] if where else []
    )
    return df.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *(f"_lookup_{key}" for key in keys)
    )


def null_safe_filter_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
    *,
    where: str | None = None,
) -> DataFrame:
    """Apply a semi or anti ``skew_safe_join`` with null-safe equality on ``keys``."""
    key_struct = f"struct({', '.join(keys)}) AS _key"
    lookup = other_df.selectExpr(
        key_struct, *(column for column in other_df.columns if column not in df.columns)
    )
    return skew_safe_join(
        df.selectExpr("*", key_struct), lookup, ["_key"], how, where=where
    ).drop("_key")


def upsert(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``df``, replacing all existing rows that match on ``keys``."""
    return null_safe_filter_join(df, updates, keys, "left_anti").unionByName(
        updates.select(df.columns)
    )
