"""Geodetic datum transformation from NAD83 (EPSG:4269) to WGS84 (EPSG:4326)."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadsense.functions.geo import great_circle_m, is_valid_coordinate
from roadsense.schemas import NAD83, WGS84

# The GRS80 ellipsoid used by NAD83 has the same equatorial radius as the WGS84 ellipsoid.
EQUATORIAL_RADIUS_M = 6_378_137.0
GRS80_FLATTENING = 1 / 298.257222101
WGS84_FLATTENING = 1 / 298.257223563


class Helmert(NamedTuple):
    """A seven-parameter transformation between earth-centred (ECEF) frames, in the coordinate-frame convention."""

    translation_m: tuple[float, float, float]
    rotation_arcsec: tuple[float, float, float] = (0.0, 0.0, 0.0)
    scale_ppm: float = 0.0


# Published parameters from NAD83 (CORS96) to ITRF96 at epoch 1997.0, with which WGS84 is aligned.
NAD83_TO_WGS84 = Helmert((-0.9910, 1.9072, 0.5129), (-0.02579, -0.00965, -0.01166))


def shift_to_wgs84(points: DataFrame, helmert: Helmert = NAD83_TO_WGS84) -> DataFrame:
    """Transform each NAD83 point to WGS84, returning its new ``x`` and ``y`` and the displacement ``shift_m``.

    Ellipsoidal height is assumed to be zero, and plate motion since the parameters' epoch is not modelled.
    Points without a valid NAD83 position are retained with null results.
    """
    source_points = points.filter(f"srid = {NAD83}").selectExpr(
        "gid",
        "geom.x AS source_x",
        "geom.y AS source_y",
        f"IF({is_valid_coordinate('geom.x', 'geom.y')} AND geom.srid = srid, radians(geom.y), NULL) AS phi",
        "radians(geom.x) AS lam",
    )
    source_ecef = source_points.selectExpr("*", *_geodetic_to_ecef(GRS80_FLATTENING))
    target_ecef = source_ecef.selectExpr(
        "gid", "source_x", "source_y", *_apply_helmert(helmert)
    )
    target_points = target_ecef.selectExpr(
        "gid",
        "source_x",
        "source_y",
        f"{WGS84} AS srid",
        *_ecef_to_geodetic(WGS84_FLATTENING),
    )
    return target_points.selectExpr(
        "*", f"{great_circle_m('source_x', 'source_y', 'x', 'y')} AS shift_m"
    )


def _geodetic_to_ecef(flattening: float) -> list[str]:
    """Build expressions that convert latitude ``phi`` and longitude ``lam`` to ECEF ``u``, ``v``, ``w``."""
    e2 = flattening * (2 - flattening)
    prime_vertical_radius = (
        f"{EQUATORIAL_RADIUS_M}D / sqrt(1 - {e2}D * pow(sin(phi), 2))"
    )
    return [
        f"{prime_vertical_radius} * cos(phi) * cos(lam) AS u",
        f"{prime_vertical_radius} * cos(phi) * sin(lam) AS v",
        f"{prime_vertical_radius} * {1 - e2}D * sin(phi) AS w",
    ]


def _apply_helmert(helmert: Helmert) -> list[str]:
    tx, ty, tz = (f"{float(metres)}D" for metres in helmert.translation_m)
    rx, ry, rz = (
        f"({math.radians(arcsec / 3600)}D)" for arcsec in helmert.rotation_arcsec
    )
    scale = f"{1 + helmert.scale_ppm / 1e6}D"
    return [
        f"{tx} + {scale} * (u + {rz} * v - {ry} * w) AS u",
        f"{ty} + {scale} * (v - {rz} * u + {rx} * w) AS v",
        f"{tz} + {scale} * (w + {ry} * u - {rx} * v) AS w",
    ]


def _ecef_to_geodetic(flattening: float) -> list[str]:
    """Convert ECEF to geodetic degrees using Bowring's formula (1976), which needs no iteration near the surface."""
    a = EQUATORIAL_RADIUS_M
    b = EQUATORIAL_RADIUS_M * (1 - flattening)
    reduced_latitude = f"atan2(w * {a}D, hypot(u, v) * {b}D)"
    numerator = f"w + {(a * a - b * b) / b}D * pow(sin({reduced_latitude}), 3)"
    denominator = (
        f"hypot(u, v) - {(a * a - b * b) / a}D * pow(cos({reduced_latitude}), 3)"
    )
    return [
        "degrees(atan2(v, u)) AS x",
        f"degrees(atan2({numerator}, {denominator})) AS y",
    ]
