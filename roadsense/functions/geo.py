"""Point and distance expressions. ``x`` is always the longitude and ``y`` the latitude, in degrees."""

from __future__ import annotations

from roadsense.functions.values import is_finite
from roadsense.schemas import SRIDS

EARTH_RADIUS_M = 6_371_000


def require_srid(srid: int) -> int:
    """Return ``srid``, or raise ``ValueError`` if the registry does not support that coordinate system."""
    if srid not in SRIDS:
        raise ValueError(
            f"unsupported coordinate system {srid}; expected one of {SRIDS}"
        )
    return srid


def make_point(x: str, y: str, srid: int) -> str:
    """Build the struct used to store a point geometry."""
    return f"named_struct('x', double({x}), 'y', double({y}), 'srid', {require_srid(srid)})"


def point_wkt(x: str, y: str) -> str:
    """Well-known text such as ``POINT(-118.2 34.01)``, which GIS tools read; null unless both are finite."""
    wkt = f"'POINT(' || string(double({x})) || ' ' || string(double({y})) || ')'"
    return f"IF({is_finite(x)} AND {is_finite(y)}, {wkt}, NULL)"


def is_valid_coordinate(x: str, y: str) -> str:
    """Check that both coordinates are non-null and in range."""
    return f"({x} BETWEEN -180 AND 180 AND {y} BETWEEN -90 AND 90)"


def great_circle_m(x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the great-circle distance in metres between two points using the haversine formula."""
    haversine = (
        f"pow(sin(radians({y2} - {y1}) / 2), 2)"
        f" + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def cartesian_m(x: str, y: str) -> list[str]:
    """Convert a point to geocentric Cartesian coordinates in metres, avoiding pole and antimeridian edge cases."""
    return [
        f"({EARTH_RADIUS_M} * cos(radians({y})) * cos(radians({x})))",
        f"({EARTH_RADIUS_M} * cos(radians({y})) * sin(radians({x})))",
        f"({EARTH_RADIUS_M} * sin(radians({y})))",
    ]
