"""Metrics for a raw reading, computed across its per-lane counts ``n``, occupancies ``o`` and speeds ``s``.

Detectors report errors as sentinel values: a negative count, or a speed of 0 or 255.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from roadsense.schemas import LANES

MAX_PLAUSIBLE_SPEED = 120


def _sum_expr(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def plausible_speed(speed: str) -> str:
    """Return the speed if it is within the plausible range, otherwise null."""
    return f"IF({speed} > 0 AND {speed} <= {MAX_PLAUSIBLE_SPEED}, {speed}, NULL)"


def lane_volume() -> str:
    """Sum the raw lane counts, including error codes."""
    return _sum_expr(f"coalesce(n{lane}, 0L)" for lane in LANES)


def valid_lane_volume() -> str:
    """Sum the lane counts, excluding error codes."""
    return _sum_expr(f"greatest(n{lane}, 0L)" for lane in LANES)


def summed_occupancy() -> str:
    """Sum the lane occupancies with exact decimal arithmetic and cast the result to double."""
    return f"double{_sum_expr(f'coalesce(o{lane}, 0BD)' for lane in LANES)}"


def lanes_reporting() -> str:
    """Return the number of lanes with a non-null count, including zeros and error codes."""
    return _sum_expr(f"int(n{lane} IS NOT NULL)" for lane in LANES)


def highest_lane() -> str:
    """Return the highest lane number with a non-null count."""
    return (
        f"greatest({', '.join(f'IF(n{lane} IS NULL, NULL, {lane})' for lane in LANES)})"
    )


def per_configured_lane(total: str, lane_count: str) -> str:
    """Divide a total by the number of configured (not reporting) lanes; return null if that number is null or zero."""
    return f"try_divide(double({total}), {lane_count})"


def mean_speed(lanes: Sequence[int] = LANES) -> str:
    """Return an aggregate expression for the volume-weighted mean speed in ``lanes``, ignoring implausible speeds."""
    vehicle_count = _sum_expr(
        f"IF(n{i} > 0 AND {plausible_speed(f's{i}')} IS NOT NULL, n{i}, 0L)"
        for i in lanes
    )
    weighted_speed_sum = _sum_expr(
        f"coalesce(greatest(n{i}, 0) * {plausible_speed(f's{i}')}, 0D)" for i in lanes
    )
    return f"try_divide(sum({weighted_speed_sum}), sum({vehicle_count}))"


def reading_fingerprint() -> str:
    """Build a 16-byte fingerprint of a station's reading from its timestamp and a 64-bit hash of its lane values.

    Only readings with the same station and timestamp can collide. ``xxhash64`` skips nulls, so a bitmask of the
    null positions is hashed as well.
    """
    lane_columns = [f"{prefix}{lane}" for prefix in "nos" for lane in LANES]
    null_mask = _sum_expr(
        f"IF({column} IS NULL, {2**bit}, 0)" for bit, column in enumerate(lane_columns)
    )
    return f"struct(ts, xxhash64({null_mask}, {', '.join(lane_columns)}) AS lanes)"
