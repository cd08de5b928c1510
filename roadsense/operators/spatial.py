"""Spatial operators for stations: stale point detection, nearest-neighbour search and clustering."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from roadsense.functions.geo import (
    EARTH_RADIUS_M,
    cartesian_m,
    great_circle_m,
    is_valid_coordinate,
)
from roadsense.operators.geometry import attach_points
from roadsense.operators.stations import get_current_stations
from roadsense.primitives.frames import aggregate
from roadsense.primitives.graph import connected_components
from roadsense.primitives.joins import skew_safe_join
from roadsense.primitives.nearest import GREAT_CIRCLE, find_nearest_within
from roadsense.registry import Registry
from roadsense.sources.scratch import materialize

_HAS_POSITION = f"latitude != 0 AND longitude != 0 AND {is_valid_coordinate('longitude', 'latitude')}"
# Bits per axis when packing three grid indexes into one 64-bit cell id.
_INDEX_BITS = 21


def find_stale_points(
    stations: DataFrame, links: DataFrame, points: DataFrame, tolerance_m: float = 10
) -> DataFrame:
    """Find stations whose stored point geometry is more than ``tolerance_m`` from their current coordinates."""
    station_points = attach_points(
        links.selectExpr("vds_id AS id", "gid_4326"), points
    ).filter(is_valid_coordinate("x", "y"))
    distance_expr = great_circle_m("double(longitude)", "double(latitude)", "x", "y")
    joined = stations.filter(_HAS_POSITION).join(station_points, "id")
    with_distance = joined.selectExpr(
        "id", "latitude", "longitude", "gid", "x", "y", f"{distance_expr} AS distance_m"
    )
    return with_distance.filter(f"distance_m > {tolerance_m}")


def find_nearest_mainline_station(
    registry: Registry, radius_m: float = 1000
) -> DataFrame:
    """Match each current non-mainline station to the nearest mainline station within ``radius_m``, on any freeway."""
    current = get_current_stations(registry).filter(is_valid_coordinate("x", "y"))
    station_points = materialize(
        current.selectExpr(
            "id",
            "vdstype",
            "struct(freeway_id, freeway_dir) AS facility",
            "struct(x, y) AS place",
        )
    )
    non_mainline = station_points.filter("vdstype != 'ML'")
    mainline = station_points.filter("vdstype = 'ML'")
    probes = non_mainline.selectExpr("id", "place AS probe")
    targets = mainline.selectExpr(
        "struct(id, facility) AS target_id", "place AS target"
    )
    nearest = find_nearest_within(probes, targets, GREAT_CIRCLE, radius_m, per=["id"])
    return non_mainline.join(nearest, "id", "left").selectExpr(
        "id",
        "vdstype",
        "target_id.id AS mainline_id",
        "distance AS distance_m",
        "facility = target_id.facility AS same_facility",
    )


def cluster_colocated_stations(stations: DataFrame, radius_m: float = 100) -> DataFrame:
    """Cluster stations into sites by transitively linking those within ``radius_m`` of each other.

    Stations are bucketed into grid cells small enough that all stations in a cell are within the radius of each
    other. Connected components runs on cells, with at most one edge per pair, so a dense cell is still one node.
    """
    cell_size_m = 0.99 * radius_m / math.sqrt(3)
    if not 2 * EARTH_RADIUS_M / 2**_INDEX_BITS < cell_size_m < 100_000:
        raise ValueError(
            f"a site radius of {radius_m} m is outside the supported 11 m to 170 km"
        )
    grid_indexes = (
        f"floor({axis} / {cell_size_m}D)" for axis in cartesian_m("place.x", "place.y")
    )
    cell_id_expr = " + ".join(
        f"{index} * {2 ** (_INDEX_BITS * i)}L" for i, index in enumerate(grid_indexes)
    )
    point_expr = "struct(double(longitude) AS x, double(latitude) AS y) AS place"
    station_cells = (
        stations.filter(_HAS_POSITION)
        .selectExpr("id", point_expr)
        .selectExpr("*", f"{cell_id_expr} AS patch")
    )

    distinct_points = aggregate(station_cells, ["patch", "place"], "min(id) AS id")
    probes = distinct_points.selectExpr("patch AS src", "place AS probe")
    targets = distinct_points.selectExpr(
        "patch AS dst", "place AS target", "id AS target_id"
    )
    edges = find_nearest_within(
        probes,
        targets,
        GREAT_CIRCLE,
        radius_m,
        per=["src", "dst"],
        where="src < dst",
        any_match=True,
    )
    components = connected_components(edges.selectExpr("src", "dst")).withColumnRenamed(
        "node", "patch"
    )

    with_component = skew_safe_join(
        station_cells.drop("place"), components, ["patch"], "left"
    )
    members = with_component.selectExpr("id", "coalesce(component, patch) AS site")
    sites = aggregate(members, ["site"], "min(id) AS site_id", "count(*) AS site_size")
    return skew_safe_join(members, sites, ["site"]).drop("site")
