"""Corrections, deletes and schema changes. Each job updates all affected tables atomically."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, ShortType, StructField, StructType

from roadsense.jobs import change_log, changes, setup
from roadsense.operators import geometry, integrity, withdrawal
from roadsense.operators.change_log import delete_entries
from roadsense.operators.footprint import materialize_stations
from roadsense.operators.merge import RegistryChanges
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.schemas import STATION_ID_COLUMNS
from roadsense.sources.layouts import build_in_predicate, updates_of
from roadsense.sources.scratch import materialize, materialize_observed
from roadsense.sources.store import Store

# Tables that a station delete cascades to, mapped to their row count column in the delete report.
CASCADES = {
    "hourly_observations": "hourly_rows_deleted",
    "five_minute_stations": "five_minute_rows_deleted",
}


def correct_coordinates(store: Store, corrections: DataFrame) -> DataFrame:
    """Apply coordinate corrections and create new points for the updated stations that have both coordinates.

    Args:
        corrections: ``id``, ``latitude``, ``longitude`` and ``last_modified``. The latest row per station is used.

    Returns:
        The updated stations, with their old and new coordinates and the ids of their new points.
    """
    registry = store.registry()
    coord_changes, footprint = materialize_stations(
        geometry.find_coordinate_changes(registry.stations, corrections), "id"
    )
    new_coords = coord_changes.filter("rebuilt").selectExpr(
        "id AS vds_id", "longitude AS x", "latitude AS y"
    )
    [max_gid] = geometry.get_max_gid(registry).first() or [None]
    last_gid = geometry.get_last_used_gid(max_gid, setup.last_reserved_gid(store))
    new_points = geometry.assign_point_ids(
        new_coords, ["vds_id"], last_gid, footprint.rows
    )
    registry_changes = RegistryChanges(
        stations=geometry.apply_coordinate_changes(
            registry.stations.filter(footprint.may_have_id("id")), coord_changes
        ),
        links=geometry.link_points(
            registry.links.filter(footprint.may_have_id("vds_id")), new_points
        ),
        versions=registry.versions.limit(0),
        points=geometry.make_points(new_points),
        freeways=store.read("freeways").limit(0),
    )
    change_log.commit_changes(store, registry_changes)
    return coord_changes.join(
        new_points.selectExpr("vds_id AS id", "gid_4269", "gid_4326"), "id", "left"
    )


def delete_stations(
    store: Store,
    station_ids: DataFrame,
    cascades: Mapping[str, str] = CASCADES,
    rewrite_share: float = changes.REWRITE_THRESHOLD,
) -> DataFrame:
    """Delete the stations in ``station_ids`` that have no history, freeway or point, cascading to the fact tables.

    District and type links do not block a delete and are not removed. Files with no deleted station are untouched.
    A ``rewrite_share`` of 0 rewrites every affected file immediately; see ``changes.delete``.

    Returns:
        For each requested id, whether it was ``deleted``, what it was ``blocked_by``, and the cascaded row counts.
    """
    registry = store.registry()
    blockers = integrity.find_station_delete_blockers(
        station_ids, registry.versions, registry.links
    )
    decisions, footprint = materialize_stations(
        blockers, "IF(blocked_by IS NULL, id, NULL)"
    )
    deletable = decisions.filter("blocked_by IS NULL")
    report = decisions.selectExpr("id", "blocked_by IS NULL AS deleted", "blocked_by")
    append = {}
    drop = {}
    for name in ("stations", *cascades):
        id_column = STATION_ID_COLUMNS[name]
        delete_keys = deletable.selectExpr(f"id AS {id_column}")
        deletion = changes.delete(
            store,
            name,
            delete_keys,
            rewrite_share,
            within=footprint.may_have_id(id_column),
        )
        append = append | deletion.append
        drop = drop | deletion.drop
        if count_column := cascades.get(name):
            counts = aggregate(
                deletion.lost, [f"{id_column} AS id"], f"count(*) AS {count_column}"
            )
            report = report.join(counts, "id", "left").fillna({count_column: 0})
    deletes_to_log = deletable.join(registry.stations, "id").selectExpr(
        "'stations' AS table_name", "id AS row_id"
    )
    change_log.commit_with_log(
        store, partial(delete_entries, deletes_to_log), {}, append, drop
    )
    return report


def withdraw_snapshots(
    store: Store, snapshots: DataFrame, rewrite_share: float = changes.REWRITE_THRESHOLD
) -> DataFrame:
    """Remove snapshots, identified by ``district`` and ``version``, from history so they no longer retire stations.

    Only the partitions for those dates are read. Stations keep the names, links and points set by the snapshots.
    The ingestion ledger is also unchanged: a processed file is reloaded only on reparse, a corrected file loads
    normally, and a failed file is retried unless it is removed from the landing folder. Null and unknown snapshots
    are ignored, and duplicates count once.

    Returns:
        The withdrawn versions.
    """
    name = "station_versions"
    snapshot_keys, dates = materialize_observed(
        snapshots.select("district", "version"), "collect_set(string(version))"
    )
    date_filter = build_in_predicate("version", dates)
    delete_keys = materialize(
        withdrawal.get_snapshot_versions(
            snapshot_keys, store.read(name, date_filter), store.read("station_links")
        )
    )
    deletion = changes.delete(store, name, delete_keys, rewrite_share, date_filter)
    if deletion.append:
        deletes_to_log = delete_keys.selectExpr(
            f"'{name}' AS table_name", "id AS row_id", "version"
        )
        change_log.commit_with_log(
            store,
            partial(delete_entries, deletes_to_log),
            {},
            deletion.append,
            deletion.drop,
        )
    return deletion.lost


def delete_geometries(store: Store, gids: DataFrame) -> DataFrame:
    """Delete the points with the given geometry ids in every coordinate system and clear the links to them.

    Args:
        gids: one row per ``gid``. Extra columns, such as a reason, are passed through to the result.

    Returns:
        One row per deleted point and station (``vds_id``) that referenced it; ``vds_id`` is null if none did.
    """
    points, links = store.read_all("geom_points", "station_links")
    join_keys = ["gid", "srid"]
    deleted_points = materialize(skew_safe_join(points.drop("geom"), gids, ["gid"]))
    cleared_links = skew_safe_join(
        geometry.unpivot_point_links(links), deleted_points, join_keys
    )
    deletion = changes.delete(store, "geom_points", deleted_points.select(*join_keys))
    link_updates = changes.upsert(
        store, "station_links", integrity.clear_point_links(links, cleared_links)
    )
    deletes_to_log = deleted_points.selectExpr(
        "explode(array('points_' || srid, 'geom_ids')) AS table_name", "gid AS row_id"
    )
    deletes_to_log = deletes_to_log.union(
        cleared_links.selectExpr("'station_points_' || srid", "vds_id")
    ).distinct()
    change_log.commit_with_log(
        store,
        partial(delete_entries, deletes_to_log),
        {},
        deletion.append | link_updates,
        deletion.drop,
    )
    unreferenced_points = deleted_points.join(
        cleared_links.selectExpr(*join_keys).distinct(), join_keys, "left_anti"
    )
    report = cleared_links.unionByName(unreferenced_points, allowMissingColumns=True)
    return report.selectExpr(
        *join_keys, "vds_id", *(column for column in gids.columns if column != "gid")
    )


def widen_station_ids(
    store: Store, id_columns: Mapping[str, str] = STATION_ID_COLUMNS
) -> list[str]:
    """Widen narrower station id columns to 64 bits and return the names of the affected tables.

    This is a metadata-only schema change, so its runtime does not depend on table size.
    """
    widened_schemas = {
        name: StructType(
            [
                StructField(column, LongType()) if f.name == column else f
                for f in store.schema(name)
            ]
        )
        for table, column in id_columns.items()
        for name in (table, updates_of(table))
        if name in store
        and store.schema(name)[column].dataType in (IntegerType(), ShortType())
    }
    store.redeclare(widened_schemas)
    return [name for name in widened_schemas if name in id_columns]
