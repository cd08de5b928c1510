"""Commit registry changes and maintain the change log used to update replicas and summaries.

Once ``start_log`` has been called on a store, every load, correction and delete becomes a numbered batch whose log
entries are committed atomically with the rows they describe.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from roadsense.jobs import setup
from roadsense.jobs.changes import Batch, upsert
from roadsense.jobs.compaction import compact_if_needed
from roadsense.operators.change_log import (
    POINT_KEY,
    delete_entries,
    log_entries,
    net_deletes,
    replay,
    withdrawn_versions,
)
from roadsense.operators.merge import RegistryChanges
from roadsense.registry import REGISTRY_TABLES
from roadsense.sources.layouts import AsyncWrite
from roadsense.sources.store import Store

LOG_TABLE = "registry_log"
_REPLICA_SERIES = "followed_log"


def start_log(store: Store) -> None:
    """Enable the change log for subsequent changes, starting at batch 1. No-op if the store already has a log."""
    if LOG_TABLE not in store:
        store.commit(
            {LOG_TABLE: store.read(LOG_TABLE), **Batch(LOG_TABLE, 0).receipt(store)}
        )


def read_entries_since(store: Store, batch_id: int) -> DataFrame:
    """Read the log entries for batches after ``batch_id``. All other partitions are pruned."""
    return store.read(LOG_TABLE, f"batch > {batch_id:d}")


def commit_with_log(
    store: Store,
    build_entries: Callable[[int], DataFrame],
    replace: Mapping[str, DataFrame],
    append: Mapping[str, DataFrame | AsyncWrite],
    drop: Mapping[str, Collection[str]] | None = None,
) -> None:
    """Call ``Store.commit``, including the next batch's entries from ``build_entries`` if the change log is enabled."""
    if LOG_TABLE in store:
        batch = Batch(LOG_TABLE, Batch.last(store, LOG_TABLE).number + 1)
        replace = {**replace, **batch.receipt(store)}
        append = {**append, LOG_TABLE: build_entries(batch.number)}
    store.commit(replace, append, drop)


def commit_changes(
    store: Store,
    changes: RegistryChanges,
    replace: Mapping[str, DataFrame] | None = None,
    append: Mapping[str, DataFrame | AsyncWrite] | None = None,
) -> None:
    """Write only the changed rows, in a single commit with any additional tables to ``replace`` or ``append`` to."""
    commit_with_log(
        store,
        partial(log_entries, changes),
        replace or {},
        _build_appends(store, changes) | dict(append or {}),
    )
    compact_if_needed(store, *REGISTRY_TABLES, "freeways")


def sync_replica(replica: Store, source: Store) -> int:
    """Sync a replica using only the source's change log, and return the number of batches applied.

    The replica must have been initialized from the registry's state when logging began. It tracks its own checkpoint.
    """
    last_applied = max(Batch.last(replica, _REPLICA_SERIES).number, 0)
    latest_batch = Batch.last(source, LOG_TABLE).number
    if latest_batch < last_applied:
        raise ValueError(
            f"{source.location} has no log that reaches batch {last_applied}"
        )
    if latest_batch == last_applied:
        return 0
    entries = read_entries_since(source, last_applied)
    changes = replay(entries, *replica.read_all("stations", "station_links"))
    deletes = net_deletes(entries)
    deleted_stations = deletes.filter("table_name = 'stations'").selectExpr(
        "row_id AS id"
    )
    deleted_points = deletes.filter("table_name LIKE 'points_%'").selectExpr(*POINT_KEY)
    # A deleted point's id can be reused, so the replica upserts points instead of appending them.
    appends = _build_appends(
        replica, changes._replace(points=changes.points.limit(0)), deleted_stations
    )
    appends |= upsert(replica, "geom_points", changes.points, deleted_points)
    withdrawn = withdrawn_versions(entries)
    appends = (
        upsert(replica, "station_versions", changes.versions.limit(0), withdrawn)
        | appends
    )
    deleted_versions = withdrawn.selectExpr(
        "'station_versions' AS table_name", "id AS row_id", "version"
    )
    deletes_to_log = deletes.unionByName(deleted_versions, allowMissingColumns=True)

    def build_replica_entries(batch_id: int) -> DataFrame:
        return log_entries(changes, batch_id).union(
            delete_entries(deletes_to_log, batch_id)
        )

    commit_with_log(
        replica,
        build_replica_entries,
        Batch(_REPLICA_SERIES, latest_batch).receipt(replica),
        appends,
    )
    compact_if_needed(replica, *REGISTRY_TABLES, "freeways")
    return latest_batch - last_applied


def _build_appends(
    store: Store, changes: RegistryChanges, deleted_stations: DataFrame | None = None
) -> dict[str, DataFrame]:
    return {
        **upsert(store, "stations", changes.stations.drop("before"), deleted_stations),
        **upsert(store, "station_links", changes.links.drop("before")),
        "station_versions": changes.versions,
        "geom_points": changes.points,
        "freeways": (
            changes.freeways
            if "freeways" in store
            else setup.freeways(store).union(changes.freeways)
        ),
    }
