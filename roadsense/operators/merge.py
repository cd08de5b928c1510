"""Merge accepted snapshot rows into the registry.

The result is equivalent to applying the rows sequentially in load order: existing state first, then by path and
line number. The snapshot date does not affect this order. Each table has its own merge rule:

==========================  ======================================
name, postmiles and type    the last value wins
latitude, longitude         each keeps its last non-null value
district and freeway        the first value wins
versions                    the first row per date wins
freeways                    inserted when first seen
==========================  ======================================

The rules only need each station's first and last rows, so a single aggregation replaces a row-by-row replay.
Partial aggregation before the shuffle keeps stations with many rows from causing skew.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from roadsense.operators import geometry
from roadsense.operators.dimensions import get_linked_freeways, new_freeways
from roadsense.operators.footprint import Footprint, materialize_batch
from roadsense.operators.validation import (
    DEFAULT_RULES,
    LoadRules,
    get_accepted_rows,
    get_quarantined_rows,
    classify_rows,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import SMALL_LOOKUP_ROWS, upsert
from roadsense.registry import Registry
from roadsense.session import min_shuffle_partitions
from roadsense.sources.scratch import materialize_observed

# A station's rows are spread across many files, so most are shuffled as separate partial aggregates of about 1 KB.
COMPARED_ROWS_PER_TASK = 100_000


class RegistryChanges(NamedTuple):
    """Rows to insert into or update in a registry.

    ``stations`` and ``links`` include the existing row as ``before``, which is null for inserts. The other tables
    are append-only.
    """

    stations: DataFrame
    links: DataFrame
    versions: DataFrame
    points: DataFrame
    freeways: DataFrame


def load_snapshots(
    registry: Registry, rows: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> tuple[Registry, DataFrame]:
    """Merge raw snapshot rows and return the updated registry and quarantined rows, without saving either."""
    classified, footprint = materialize_batch(classify_rows(rows, rules))
    accepted = get_accepted_rows(classified, rules)
    changes = plan_changes(
        registry,
        get_linked_freeways(registry.links),
        accepted,
        rules,
        footprint=footprint,
    )
    updated_registry = Registry(
        upsert(registry.stations, changes.stations, ["id"]),
        registry.versions.unionByName(changes.versions),
        upsert(registry.links, changes.links, ["vds_id"]),
        registry.points.unionByName(changes.points),
    )
    return updated_registry, get_quarantined_rows(classified)


def plan_changes(
    registry: Registry,
    freeways: DataFrame,
    accepted: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    reserved_gid: int = 0,
    footprint: Footprint | None = None,
) -> RegistryChanges:
    """Compute the changes required by the merge rules. The merge is idempotent: replaying rows yields no changes.

    Args:
        reserved_gid: if positive, geometry ids up to this value are treated as already allocated.
        footprint: the footprint of the input rows, used to prune unaffected stations from the comparison and
            to choose the number of shuffle partitions.
    """
    flagged = geometry.mark_pending_points(
        _compare_with_registry(registry, accepted, footprint), rules.follow_moves
    )
    metric_exprs = ("max(top_gid)", "count_if(unsettled)", "count(line_no)")
    with min_shuffle_partitions(
        flagged.sparkSession,
        footprint.rows // COMPARED_ROWS_PER_TASK if footprint else 0,
    ):
        compared, max_gid, unresolved_count, pending_count = materialize_observed(
            flagged, *metric_exprs
        )
    batch = compared.filter("first_row IS NOT NULL")

    pending = batch.filter("line_no IS NOT NULL")
    pending = (
        geometry.resolve_positions(
            pending, accepted, unresolved_count <= SMALL_LOOKUP_ROWS
        )
        if unresolved_count
        else pending
    )
    link_exprs = [
        "id AS vds_id",
        *(f"{expr} AS {name}" for name, expr in MERGED_LINKS.items()),
    ]
    pending = pending.selectExpr(
        *link_exprs, "stored_links AS before", "path", "line_no", "x", "y"
    )
    with_new_points = geometry.assign_point_ids(
        pending,
        ["path", "line_no"],
        geometry.get_last_used_gid(max_gid, reserved_gid),
        pending_count,
    )
    without_new_points = batch.filter("line_no IS NULL").selectExpr(
        *link_exprs, "gid_4269", "gid_4326", "stored_links AS before"
    )

    station_exprs = (f"{expr} AS {name}" for name, expr in MERGED_STATION.items())
    return RegistryChanges(
        stations=filter_changed_rows(
            batch.selectExpr("id", *station_exprs, "stored_station AS before")
        ),
        links=filter_changed_rows(without_new_points).unionByName(
            with_new_points.select(without_new_points.columns)
        ),
        versions=find_new_versions(registry.versions, accepted),
        points=geometry.make_points(with_new_points),
        freeways=new_freeways(freeways, accepted),
    )


def filter_changed_rows(rows: DataFrame) -> DataFrame:
    """Return the rows whose values differ from their ``before`` struct."""
    return rows.filter(
        f"NOT before <=> struct({', '.join(rows.drop('before').columns)})"
    )


def summarize_batch(accepted: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate to one row per station ``id``, with the first and last values in load order needed for the merge.

    Rows with a null ``path`` contribute only to ``extra_aggs``.
    """
    position_expr = "struct(path, line_no, latitude, longitude)"
    return aggregate(
        accepted,
        ["vdsid AS id"],
        "min(struct(path, line_no, district, fwy, dir)) FILTER (WHERE path IS NOT NULL) AS first_row",
        "max(struct(path, line_no, version, name, cal_pm, abs_pm, type)) AS last_row",
        "max(version) AS newest_version",
        f"min({position_expr}) FILTER (WHERE path IS NOT NULL) AS first_position",
        f"min({position_expr}) FILTER (WHERE latitude IS NOT NULL) AS first_with_latitude",
        f"min({position_expr}) FILTER (WHERE longitude IS NOT NULL) AS first_with_longitude",
        f"(max({position_expr}) FILTER (WHERE latitude IS NOT NULL)).latitude AS last_latitude",
        f"(max({position_expr}) FILTER (WHERE longitude IS NOT NULL)).longitude AS last_longitude",
        *extra_aggs,
    )


def _compare_with_registry(
    registry: Registry, accepted: DataFrame, footprint: Footprint | None
) -> DataFrame:
    """Run ``summarize_batch`` and attach each station's existing rows, as structs and columns, in one shuffle.

    An extra row with a null id holds the registry's maximum geometry id in ``top_gid``.
    """
    stations = registry.stations
    links = registry.links
    existing = stations.selectExpr("id AS vdsid", "struct(*) AS station").unionByName(
        links.selectExpr("vds_id AS vdsid", "struct(*) AS links"),
        allowMissingColumns=True,
    )
    combined = accepted
    candidates = existing.filter(
        footprint.may_have_id("vdsid") if footprint else "true"
    )
    for df in (candidates, geometry.get_max_gid(registry)):
        combined = combined.unionByName(df, allowMissingColumns=True)
    extra_aggs = (
        "max(station) AS stored_station",
        "max(links) AS stored_links",
        "max(gid) AS top_gid",
    )
    summary = summarize_batch(combined, *extra_aggs, *geometry.UNPAIRED_COORDINATE_AGGS)
    return summary.filter("first_row IS NOT NULL OR id IS NULL").selectExpr(
        "*",
        *(f"stored_station.{name}" for name in MERGED_STATION),
        *(f"stored_links.{c}" for c in links.columns[1:]),
    )


# Expressions that merge a station's existing row with its ``summarize_batch`` row.
MERGED_STATION = {
    "name": "coalesce(last_row.name, name)",
    "cal_pm": "coalesce(last_row.cal_pm, cal_pm)",
    "abs_pm": "coalesce(last_row.abs_pm, abs_pm)",
    "latitude": "coalesce(last_latitude, latitude)",
    "longitude": "coalesce(last_longitude, longitude)",
}
MERGED_LINKS = {
    "district_id": "coalesce(district_id, first_row.district)",
    "freeway_id": "coalesce(freeway_id, first_row.fwy)",
    "freeway_dir": "IF(freeway_id IS NULL AND first_row IS NOT NULL, first_row.dir, freeway_dir)",
    "type_id": "coalesce(last_row.type, type_id)",
}


def upsert_stations(stations: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new stations and update existing ones. A null coordinate never overwrites a stored value."""
    station_exprs = (f"{expr} AS {name}" for name, expr in MERGED_STATION.items())
    return stations.join(batch, "id", "full").selectExpr("id", *station_exprs)


def assign_links(links: DataFrame, batch: DataFrame) -> DataFrame:
    """Assign each station its first district, its first freeway with that row's direction, and its last type."""
    link_exprs = (f"{expr} AS {name}" for name, expr in MERGED_LINKS.items())
    joined = links.join(batch.withColumnRenamed("id", "vds_id"), "vds_id", "full")
    return joined.selectExpr("vds_id", *link_exprs, "gid_4269", "gid_4326")


def find_new_versions(versions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Build a version from the first row of each station and date not already in ``versions``.

    A version is added even if no values changed, because appearing in a snapshot marks a station as in service.
    """
    incoming = accepted.selectExpr(
        "vdsid AS id", "version", "struct(path, line_no, lanes, segment_length) AS row"
    )
    combined = incoming.union(versions.selectExpr("id", "version", "NULL"))
    first_rows = aggregate(
        combined, ["id", "version"], "min(row) AS top", "bool_or(row IS NULL) AS known"
    )
    return first_rows.filter("NOT known").selectExpr(
        "id", "top.lanes", "top.segment_length", "version"
    )


def append_versions(versions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Append new versions to the version table, leaving existing rows unchanged."""
    return versions.unionByName(find_new_versions(versions, accepted))


def mark_new_versions(versions: DataFrame, previous_versions: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag that is true for rows missing from ``previous_versions``.

    Uses a sort-merge join. History takes only a few bytes per row on disk, so Spark would otherwise broadcast
    millions of versions.
    """
    existing_keys = previous_versions.selectExpr("id", "version", "true AS known")
    joined = versions.join(existing_keys.hint("merge"), ["id", "version"], "left")
    return joined.selectExpr(
        "id", "version", "lanes", "segment_length", "known IS NULL AS is_new"
    )
