"""Vehicle miles by map zone. Each station's traffic is distributed evenly along its road segment.

Degrees are treated as planar coordinates, and zones are the cells of a square grid. Segments are split at grid lines
using per-row arithmetic, which avoids a spatial join between segments and zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.geo import is_valid_coordinate
from roadsense.operators.network import find_station_neighbours
from roadsense.operators.stations import get_latest_stations
from roadsense.primitives.frames import aggregate
from roadsense.registry import Registry

# Shares below this threshold are rounding errors from lines that pass through a cell corner.
MIN_SHARE = 1e-9


def build_road_segments(registry: Registry, reach_degrees: float = 0.1) -> DataFrame:
    """Build each geolocated mainline station's ``line`` (points in travel order), ``length`` and ``wkt`` geometry.

    The line runs through the station, between the midpoints to its upstream and downstream neighbours. A neighbour
    without a point, or further away than ``reach_degrees``, is ignored, so a line may be a single point.
    """
    geolocated = get_latest_stations(registry).filter(is_valid_coordinate("x", "y"))
    points = geolocated.filter("vdstype = 'ML'").selectExpr(
        "id", "struct(x, y) AS point"
    )
    rows = points.join(
        find_station_neighbours(registry).select("id", "upstream_id", "downstream_id"),
        "id",
        "left",
    )
    for side in ("upstream", "downstream"):
        # Fall back to the station's own id when it has no neighbour, to avoid skew from null join keys.
        keyed = rows.selectExpr("*", f"coalesce({side}_id, id) AS other")
        rows = keyed.join(points.toDF("other", side), "other", "left").drop("other")

    def midpoint_expr(side: str) -> str:
        distance = _distance_expr("point", side)
        midpoint = (
            f"struct((point.x + {side}.x) / 2 AS x, (point.y + {side}.y) / 2 AS y)"
        )
        return f"IF({distance} > 0 AND {distance} <= {float(reach_degrees)}D, {midpoint}, NULL)"

    line_expr = f"array_compact(array({midpoint_expr('upstream')}, point, {midpoint_expr('downstream')})) AS line"
    vertices_expr = (
        "array_join(transform(line, p -> string(p.x) || ' ' || string(p.y)), ', ')"
    )
    return rows.selectExpr("id AS vds_id", "point", line_expr).selectExpr(
        "*",
        f"aggregate(line, 0D, (total, p) -> total + {_distance_expr('point', 'p')}) AS length",
        f"IF(size(line) > 1, 'LINESTRING(', 'POINT(') || {vertices_expr} || ')' AS wkt",
    )


def compute_zone_shares(segments: DataFrame, cell_degrees: float) -> DataFrame:
    """Compute each road segment's ``share`` per grid cell. A zero-length segment is assigned to its point's cell."""
    if not cell_degrees > 0:
        raise ValueError("cells need a positive size")
    cell_size = f"{float(cell_degrees)}D"

    def crossings_expr(axis: str) -> str:
        """Build SQL for the grid line crossings, as fractions of the distance from ``point`` to ``tip``."""
        first_cell, last_cell = (
            f"floor({func}(point.{axis}, tip.{axis}) / {cell_size})"
            for func in ("least", "greatest")
        )
        to_fraction = (
            f"k -> (k * {cell_size} - point.{axis}) / (tip.{axis} - point.{axis})"
        )
        return f"IF({first_cell} < {last_cell}, transform(sequence({first_cell} + 1, {last_cell}), {to_fraction}), array())"

    def cell_index_expr(axis: str) -> str:
        return f"int(floor((point.{axis} + (tip.{axis} - point.{axis}) * (start + stop) / 2) / {cell_size})) AS cell_{axis}"

    half_segments = segments.selectExpr(
        "vds_id", "point", "length", "explode(line) AS tip"
    )
    with_cuts = half_segments.selectExpr(
        "*",
        f"sort_array(concat(array(0D, 1D), {crossings_expr('x')}, {crossings_expr('y')})) AS cuts",
    )
    to_interval = "(stop, i) -> struct(cuts[i] AS start, stop AS stop)"
    intervals = with_cuts.selectExpr(
        *half_segments.columns,
        f"inline(transform(slice(cuts, 2, size(cuts)), {to_interval}))",
    )
    share_expr = f"sum((stop - start) * IF(length > 0, {_distance_expr('point', 'tip')} / length, 1)) AS share"
    return aggregate(
        intervals, ["vds_id", cell_index_expr("x"), cell_index_expr("y")], share_expr
    ).filter(f"share >= {MIN_SHARE}")


def compute_zone_vehicle_miles(vmt: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum yearly truck and vehicle miles per cell. Stations without a share go in a null cell to preserve totals."""
    return aggregate(
        vmt.join(shares, "vds_id", "left"),
        ["cell_x", "cell_y", "obs_year"],
        "count(*) AS station_count",
        *(
            f"sum(coalesce(share, 1) * {column}) AS {column}"
            for column in ("truck_vmt", "veh_vmt")
        ),
    )


def _distance_expr(a: str, b: str) -> str:
    return f"sqrt(pow({b}.x - {a}.x, 2) + pow({b}.y - {a}.y, 2))"
