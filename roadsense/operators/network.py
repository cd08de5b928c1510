"""Station adjacency, coverage and succession along the road. A facility is one direction of one freeway."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.values import is_finite
from roadsense.operators.history import compute_service_spans
from roadsense.operators.stations import get_current_stations, with_travel_order
from roadsense.primitives.frames import aggregate
from roadsense.primitives.graph import resolve_chains
from roadsense.primitives.nearest import POSTMILE, find_nearest_within
from roadsense.primitives.ordering import with_preceding_max, with_neighbours
from roadsense.registry import Registry
from roadsense.sources.scratch import materialize

FACILITY_KEYS = ["freeway_id", "freeway_dir"]


def find_station_neighbours(registry: Registry) -> DataFrame:
    """Return each current mainline station's position on its facility and its upstream and downstream neighbours."""
    mainline = _get_current_mainline(registry).selectExpr(
        "id", *FACILITY_KEYS, "ord_pm"
    )
    return with_neighbours(mainline, FACILITY_KEYS, ["ord_pm", "id"]).selectExpr(
        "id",
        *FACILITY_KEYS,
        "position",
        "before.id AS upstream_id",
        "after.id AS downstream_id",
        "after.ord_pm - ord_pm AS gap_miles",
    )


def compute_segment_coverage(registry: Registry) -> DataFrame:
    """Compute the summed, covered and end-to-end miles of each facility's current mainline segments.

    A segment is centred on its station. Overlaps double-count vehicle miles, and gaps undercount them.
    """
    valid_stations = _get_current_mainline(registry).filter(
        f"segment_length > 0 AND {is_finite('abs_pm')}"
    )
    segments = valid_stations.selectExpr(
        "id",
        *FACILITY_KEYS,
        "segment_length",
        "abs_pm - double(segment_length) / 2 AS from_pm",
        "abs_pm + double(segment_length) / 2 AS to_pm",
    )
    totals = aggregate(
        with_preceding_max(segments, FACILITY_KEYS, ["from_pm", "id"], "to_pm"),
        FACILITY_KEYS,
        "count(*) AS station_count",
        "double(sum(segment_length)) AS summed_miles",
        "sum(greatest(to_pm - greatest(from_pm, earlier_max), 0D)) AS covered",
        "max(to_pm) - min(from_pm) AS span_miles",
    )
    # Clamp the covered length so floating-point error cannot push it above either upper bound.
    covered_expr = "least(covered, summed_miles, span_miles) AS covered_miles"
    return totals.selectExpr(
        *FACILITY_KEYS, "station_count", "summed_miles", covered_expr, "span_miles"
    )


def find_station_successors(registry: Registry, max_miles: float = 0.05) -> DataFrame:
    """Find each retired station's direct successor and the final station in its successor chain.

    A successor is the nearest station within ``max_miles`` that has the same district, facility and type and
    was deployed on the retirement date.
    """
    match_keys = ["district", *FACILITY_KEYS, "vdstype"]
    spans = compute_service_spans(registry.versions, registry.links).join(
        registry.stations, "id"
    )
    service_spans = materialize(
        spans.selectExpr("id", *match_keys, "abs_pm", "deployed", "retired")
    )
    candidates = service_spans.filter(is_finite("abs_pm")).dropna(subset=match_keys)
    retirements = candidates.filter("retired IS NOT NULL").selectExpr(
        "id", *match_keys, "retired AS day", "abs_pm AS probe"
    )
    deployments = candidates.selectExpr(
        "id AS target_id", *match_keys, "deployed AS day", "abs_pm AS target"
    )
    nearest = find_nearest_within(
        retirements,
        deployments,
        POSTMILE,
        max_miles,
        per=["id"],
        same=[*match_keys, "day"],
    )
    # A successor is deployed after its predecessor, so the graph is acyclic.
    chains = resolve_chains(nearest.selectExpr("id", "target_id AS next_id"))
    retired = service_spans.filter("retired IS NOT NULL").join(chains, "id", "left")
    return retired.selectExpr(
        "id",
        "retired",
        "next_id AS successor_id",
        "coalesce(final_id, id) AS final_id",
        "coalesce(hops, 0) AS hops",
    )


def _get_current_mainline(registry: Registry) -> DataFrame:
    return with_travel_order(get_current_stations(registry)).filter(
        "vdstype = 'ML' AND freeway_dir IS NOT NULL"
    )
