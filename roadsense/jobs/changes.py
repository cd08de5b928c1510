"""Incremental upserts and deletes whose cost scales with the change, plus checkpoints that make batches idempotent.

Each operation returns tables to pass to ``Store.commit``, so a job can combine several in one atomic commit.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.sources.layouts import get_layout, updates_of
from roadsense.sources.scratch import materialize
from roadsense.sources.store import Store

# A file is rewritten when at least this fraction of its rows is deleted.
REWRITE_THRESHOLD = 0.25


class Batch(NamedTuple):
    """A numbered batch in a stream or other ``series``."""

    series: str
    number: int

    @classmethod
    def last(cls, store: Store, series: str) -> Batch:
        """Return the last batch committed to the store. Its number is -1 if none has been committed."""
        progress_table = f"{series}_progress"
        return cls(
            series,
            (
                store.read(progress_table).first().number
                if progress_table in store
                else -1
            ),
        )

    def is_applied(self, store: Store) -> bool:
        return self.number <= Batch.last(store, self.series).number

    def receipt(self, store: Store) -> dict[str, DataFrame]:
        """Return the checkpoint table to replace in the commit that applies this batch."""
        return {
            f"{self.series}_progress": store.spark.sql(
                f"SELECT {self.number:d}L AS number"
            )
        }


class Delivery(NamedTuple):
    """A named input that must be ingested into ``target`` only once."""

    target: str
    name: str

    def is_applied(self, store: Store) -> bool:
        matches_delivery = (F.col("target") == self.target) & (
            F.col("name") == self.name
        )
        return not store.read("deliveries").filter(matches_delivery).isEmpty()

    def receipt(self, store: Store) -> dict[str, DataFrame]:
        """Return the idempotency record to append in the commit that ingests this delivery."""
        return {
            "deliveries": store.spark.sql(
                "SELECT :target AS target, :name AS name", self._asdict()
            )
        }


class Deletion(NamedTuple):
    """The rows that a delete removes from a table, and what its commit must ``append`` and ``drop``."""

    lost: DataFrame
    append: dict[str, DataFrame]
    drop: dict[str, list[str]]


def upsert(
    store: Store, name: str, df: DataFrame, removed: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the appends that replace all stored rows matching a key in ``df`` and delete other keys in ``removed``."""
    if _has_no_files(store, name):
        return {name: df}
    updates = df.selectExpr("*", "false AS removed")
    if removed is not None:
        tombstones = removed.selectExpr(*get_layout(name).key, "true AS removed")
        updates = updates.unionByName(tombstones, allowMissingColumns=True)
    return {updates_of(name): updates}


def upsert_with_deletes(
    store: Store, name: str, df: DataFrame, removed: str
) -> dict[str, DataFrame]:
    """Build an ``upsert`` in one pass over ``df``, treating rows that match the ``removed`` predicate as deletes."""
    if _has_no_files(store, name):
        return {name: df.filter(f"NOT ({removed})")}
    column_exprs = (
        c if c in get_layout(name).key else f"IF({removed}, NULL, {c}) AS {c}"
        for c in df.columns
    )
    return {updates_of(name): df.selectExpr(*column_exprs, f"{removed} AS removed")}


def _has_no_files(store: Store, name: str) -> bool:
    return not store.paths(name) and not store.paths(updates_of(name))


def read_rows_from_files(store: Store, name: str, files: Collection[str]) -> DataFrame:
    """Read a table's current rows from the given files, without opening its other files."""
    return (
        store.read(name, "true", "_file")
        .filter(F.col("_file").isin(*files))
        .drop("_file")
    )


def delete(
    store: Store,
    name: str,
    delete_keys: DataFrame,
    rewrite_share: float = REWRITE_THRESHOLD,
    within: str = "true",
) -> Deletion:
    """Plan the deletion of rows that match a row in ``delete_keys`` on all of its columns.

    Files with no matching rows are untouched. A file is rewritten (copy-on-write) if at least ``rewrite_share`` of its
    rows match. Matches in other files are tombstoned until compaction removes them (merge-on-read), which keeps write
    volume proportional to the delete. Tombstones require the table's key to include every column of ``delete_keys``.

    Args:
        within: a predicate that every row in ``delete_keys`` satisfies. Spark pushes it down for data skipping.
    """
    key_columns = get_layout(name).key
    threshold = rewrite_share if set(delete_keys.columns) <= set(key_columns) else 0
    deleted_rows = materialize(
        skew_safe_join(
            store.read(name, within, "_file"),
            delete_keys,
            delete_keys.columns,
            "left_semi",
        )
    )
    delete_counts = dict(aggregate(deleted_rows, ["_file"], "count(*)").collect())
    row_counts = aggregate(
        store.scan(name).filter(F.col("_file").isin(*delete_counts)),
        ["_file"],
        "count(*)",
    ).collect()
    files_to_rewrite = [
        file
        for file, row_count in row_counts
        if delete_counts[file] >= threshold * row_count
    ]
    append = {}
    if files_to_rewrite:
        append[name] = skew_safe_join(
            read_rows_from_files(store, name, files_to_rewrite),
            delete_keys,
            delete_keys.columns,
            "left_anti",
        )
    if len(files_to_rewrite) < len(delete_counts):
        tombstone_keys = (
            deleted_rows.filter(~F.col("_file").isin(files_to_rewrite))
            .select(*key_columns)
            .distinct()
        )
        append |= upsert(store, name, store.read(name).limit(0), tombstone_keys)
    return Deletion(deleted_rows.drop("_file"), append, {name: files_to_rewrite})
