"""Station point geometries: find stations that need points, assign point ids and update links.

A station with coordinates has one point per coordinate system. The point table is append-only: when a station gets
new points, its links are updated and the old points remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadsense.functions.geo import make_point, require_srid
from roadsense.functions.values import zero_as_null
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join, with_shuffle_hash_hint
from roadsense.primitives.ordering import with_global_row_number
from roadsense.registry import Registry
from roadsense.schemas import SRIDS, WGS84

# Per-station aggregates that flag conflicting values among rows with only one of the two coordinates.
UNPAIRED_COORDINATE_AGGS = tuple(
    f"min(IF({other} IS NULL, {axis}, NULL)) < max(IF({other} IS NULL, {axis}, NULL)) AS lone_{axis}_varies"
    for axis, other in (("latitude", "longitude"), ("longitude", "latitude"))
)
_AXES = {"x": "longitude", "y": "latitude"}


def mark_pending_points(
    batch_summary: DataFrame, follow_moves: bool = False
) -> DataFrame:
    """Add ``x``, ``y``, and the ``path`` and ``line_no`` of the row that triggers point creation (null if none).

    The candidate is the first row after which a station has both coordinates. It triggers point creation if the
    station is missing a point link, or if it supplies both coordinates to a station that was missing one. Later
    coordinate changes are ignored. With ``follow_moves``, points use the station's final position after the load
    instead, and new ones are created when that position changes.

    A position is flagged ``unsettled`` if one coordinate comes from earlier rows with conflicting values; see
    ``resolve_positions``.

    Args:
        batch_summary: output of ``merge.summarize_batch`` with ``UNPAIRED_COORDINATE_AGGS``, joined to the stored
            coordinates and point links.
    """
    stored = {axis: zero_as_null(axis) for axis in _AXES.values()}
    is_linked = "(gid_4269 IS NOT NULL AND gid_4326 IS NOT NULL)"
    if follow_moves:
        source_row, is_ambiguous = "last_row", "false"
        position = {
            axis: f"coalesce(last_{axis}, {value})" for axis, value in stored.items()
        }
        needs_points = f"NOT ({is_linked} AND {' AND '.join(f'{position[axis]} <=> {stored[axis]}' for axis in stored)})"
    else:
        known_since = (
            f"IF({value} IS NULL, first_with_{axis}, first_position)"
            for axis, value in stored.items()
        )
        source_row = f"greatest({', '.join(known_since)})"
        set_earlier = {
            axis: f"located.{axis} IS NULL AND first_with_{axis} < located"
            for axis in stored
        }
        is_ambiguous = " OR ".join(
            f"{set_earlier[axis]} AND lone_{axis}_varies" for axis in stored
        )
        position = {
            a: f"IF({set_earlier[a]}, first_with_{a}.{a}, coalesce(located.{a}, {stored[a]}))"
            for a in stored
        }
        any_missing = " OR ".join(f"{value} IS NULL" for value in stored.values())
        needs_points = f"NOT {is_linked} OR located.latitude IS NOT NULL AND located.longitude IS NOT NULL AND ({any_missing})"
    is_pending = " AND ".join(
        [*(f"{value} IS NOT NULL" for value in position.values()), f"({needs_points})"]
    )
    return batch_summary.selectExpr(
        "*", f"{source_row} AS located", f"{is_pending} AS due"
    ).selectExpr(
        "* EXCEPT (located, due)",
        *(
            f"IF(due, located.{column}, NULL) AS {column}"
            for column in ("path", "line_no")
        ),
        *(f"double({position[axis]}) AS {name}" for name, axis in _AXES.items()),
        f"(due AND ({is_ambiguous})) IS TRUE AS unsettled",
    )


def resolve_positions(
    pending: DataFrame, accepted: DataFrame, allow_broadcast: bool = False
) -> DataFrame:
    """Resolve each ``unsettled`` station to its last non-null coordinates up to the row that triggers its points.

    These stations are broadcast only if ``allow_broadcast`` is set, which is intended for small inputs.
    """
    cutoffs = pending.filter("unsettled").selectExpr(
        "id AS vdsid", "struct(path, line_no) AS located"
    )
    cutoffs = with_shuffle_hash_hint(cutoffs, unless=allow_broadcast)
    rows = skew_safe_join(
        accepted,
        cutoffs,
        ["vdsid"],
        "left_semi",
        where="struct(path, line_no) <= located",
    )
    aggs = (
        f"double(max_by({axis}, struct(path, line_no)) FILTER (WHERE {axis} IS NOT NULL)) AS settled_{name}"
        for name, axis in _AXES.items()
    )
    resolved = pending.join(
        with_shuffle_hash_hint(
            aggregate(rows, ["vdsid AS id"], *aggs), unless=allow_broadcast
        ),
        "id",
        "left",
    )
    return resolved.selectExpr(
        *(
            f"coalesce(settled_{c}, {c}) AS {c}" if c in _AXES else c
            for c in pending.columns
        )
    )


def get_max_gid(registry: Registry) -> DataFrame:
    """Return the maximum ``gid`` across points and links as a single row, or no rows if there is none."""
    used_gids = registry.points.selectExpr("gid").union(
        registry.links.selectExpr("greatest(gid_4269, gid_4326)")
    )
    return used_gids.dropna().sort("gid", ascending=False).limit(1)


def get_last_used_gid(max_gid: int | None, reserved_gid: int) -> int:
    """Return the id to allocate after: ``max_gid`` (0 if None), or ``reserved_gid`` if positive and greater."""
    return max(max_gid or 0, reserved_gid) if reserved_gid > 0 else max_gid or 0


def assign_point_ids(
    stations: DataFrame,
    order_by: Sequence[str],
    last_gid: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``gid_4269`` and ``gid_4326`` as consecutive id pairs after ``last_gid``, ordered by ``order_by``.

    ``max_rows`` is passed through to ``with_global_row_number``.
    """
    gid_exprs = (
        f"{last_gid:d}L + 2 * position - 1 AS gid_4269",
        f"{last_gid:d}L + 2 * position AS gid_4326",
    )
    return with_global_row_number(stations, order_by, max_rows).selectExpr(
        *stations.columns, *gid_exprs
    )


def make_points(stations: DataFrame, srids: Sequence[int] = SRIDS) -> DataFrame:
    """Build point table rows from stations with ``x``, ``y`` and assigned point ids.

    Both coordinate systems use the same coordinates, which is common practice and accurate to about two metres.
    Use ``datum.shift_to_wgs84`` for a precise transformation.
    """
    points = (
        f"struct(gid_{srid} AS gid, {srid} AS srid, {make_point('x', 'y', srid)} AS geom)"
        for srid in srids
    )
    return stations.selectExpr(f"inline(array({', '.join(points)}))")


def link_points(
    links: DataFrame, stations: DataFrame, srids: Sequence[int] = SRIDS
) -> DataFrame:
    """Return the link rows to upsert for stations with assigned point ids, with the stored row as ``before``."""
    gids = [f"gid_{require_srid(srid)}" for srid in srids]
    joined = stations.select("vds_id", *gids).join(
        links.selectExpr("vds_id", "struct(*) AS before"), "vds_id", "left"
    )
    return joined.select(
        *(c if c in ("vds_id", *gids) else f"before.{c}" for c in links.columns),
        "before",
    )


def unpivot_point_links(links: DataFrame) -> DataFrame:
    """Unpivot non-null point links into rows of ``vds_id``, ``srid`` and ``gid``."""
    pairs = ", ".join(f"{srid}, gid_{srid}" for srid in SRIDS)
    return links.selectExpr("vds_id", f"explode(map({pairs})) AS (srid, gid)").filter(
        "gid IS NOT NULL"
    )


def attach_points(links: DataFrame, points: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``gid``, ``x`` and ``y`` from each link row's SRID 4326 point. Points with null geometry still match."""
    wgs84_points = points.filter(f"srid = {WGS84}").selectExpr(
        "gid AS gid_4326", "gid", "geom.x", "geom.y"
    )
    return skew_safe_join(links, wgs84_points, ["gid_4326"], how)


def find_relinked_points(before: Registry, after: Registry) -> DataFrame:
    """Return the points newly linked between two registry states, each with its ``replaced_gid``."""
    previous = unpivot_point_links(before.links).withColumnRenamed(
        "gid", "replaced_gid"
    )
    changed = (
        unpivot_point_links(after.links)
        .join(previous, ["vds_id", "srid"], "left")
        .filter("NOT gid <=> replaced_gid")
    )
    with_points = changed.join(after.points, ["gid", "srid"])
    return with_points.selectExpr(
        "vds_id", "srid", "gid", "geom.x", "geom.y", "replaced_gid"
    )


def find_coordinate_changes(stations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the old and new coordinates of stations whose latest correction changes their position.

    A null or zero coordinate in a correction keeps the stored value. ``rebuilt`` is true if the station ends up
    with both coordinates and therefore needs new points.
    """
    latest_corrections = aggregate(
        corrections, ["id"], "max(struct(last_modified, latitude, longitude)) AS fix"
    )
    corrected = stations.join(latest_corrections, "id").selectExpr(
        "id",
        "latitude AS old_latitude",
        "longitude AS old_longitude",
        f"coalesce({zero_as_null('fix.latitude')}, latitude) AS latitude",
        f"coalesce({zero_as_null('fix.longitude')}, longitude) AS longitude",
    )
    changed = corrected.filter(
        "NOT (latitude <=> old_latitude AND longitude <=> old_longitude)"
    )
    return changed.selectExpr(
        "*", "(latitude != 0 AND longitude != 0) IS TRUE AS rebuilt"
    )


def apply_coordinate_changes(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``find_coordinate_changes`` output and return the updated stations, with the stored row as ``before``."""
    new_coordinates = changes.selectExpr("id", "latitude AS y", "longitude AS x")
    joined = stations.selectExpr("*", "struct(*) AS before").join(new_coordinates, "id")
    return joined.selectExpr(
        "id", "name", "cal_pm", "abs_pm", "y AS latitude", "x AS longitude", "before"
    )
