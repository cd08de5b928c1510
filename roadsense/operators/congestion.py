"""Congestion analysis: episode duration, bottleneck locations and spatial extent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.lanes import MAX_PLAUSIBLE_SPEED
from roadsense.operators.hourly import deduplicate_station_hours
from roadsense.operators.network import FACILITY_KEYS
from roadsense.primitives.frames import aggregate
from roadsense.primitives.graph import connected_components
from roadsense.sources.scratch import materialize

CONGESTED_BELOW_MPH = 35
FLOWING_FROM_MPH = 50
# Traffic conditions cannot be inferred between stations that are further apart than this.
MAX_GAP_MILES = 3


def congestion_episodes(hourly: DataFrame) -> DataFrame:
    """Group each station's consecutive congested hours into episodes. An hour with no speed ends an episode."""
    episodes = aggregate(
        _congested_hours(hourly),
        ["vds_id", "run"],
        "min(ts) AS first_hour",
        "max(ts) AS last_hour",
        "count(*) AS hour_count",
        "min(speed) AS min_speed",
        "avg(speed) AS mean_speed",
    )
    return episodes.drop("run")


def bottlenecks(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Find stations that are congested in at least one hour while their downstream neighbour is free-flowing.

    Args:
        neighbours: output of ``network.find_station_neighbours``.
    """
    speeds = deduplicate_station_hours(
        hourly.filter(f"s > 0 AND s <= {MAX_PLAUSIBLE_SPEED}")
    )
    pairs = neighbours.filter(f"gap_miles <= {MAX_GAP_MILES}").selectExpr(
        "id", "downstream_id"
    )
    upstream = speeds.withColumnRenamed("vds_id", "id").join(pairs, "id")
    downstream = speeds.selectExpr(
        "vds_id AS downstream_id", "hour_no", "speed AS speed_ahead"
    )
    speed_gain = f"IF(speed < {CONGESTED_BELOW_MPH} AND speed_ahead >= {FLOWING_FROM_MPH}, speed_ahead - speed, NULL)"
    station_stats = aggregate(
        upstream.join(downstream, ["downstream_id", "hour_no"]).selectExpr(
            "*", f"{speed_gain} AS gain"
        ),
        ["id", "downstream_id"],
        "count(*) AS shared_hours",
        "count(gain) AS active_hours",
        "count(DISTINCT IF(gain IS NULL, NULL, date(ts))) AS active_days",
        "avg(gain) AS mean_speed_gain",
    )
    return station_stats.filter("active_hours > 0")


def congestion_regions(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Group congested station-hours into regions that are contiguous in time and along the facility.

    Regions are connected components. The hours of an episode are already connected, so episodes are the graph's
    nodes. An edge joins two episodes at neighbouring stations that share an hour.

    Args:
        neighbours: output of ``network.find_station_neighbours``.
    """
    stations = neighbours.selectExpr(
        "id AS vds_id",
        *FACILITY_KEYS,
        f"IF(gap_miles <= {MAX_GAP_MILES}, downstream_id, NULL) AS downstream_id",
    )
    hours_with_ids = _congested_hours(hourly, stations).selectExpr(
        "*", "monotonically_increasing_id() AS cell"
    )
    cells = materialize(
        hours_with_ids.selectExpr(
            "*", "min(cell) OVER (PARTITION BY vds_id, run) AS node"
        )
    )

    downstream = cells.selectExpr("vds_id AS downstream_id", "hour_no", "node AS dst")
    adjacent_cells = cells.join(downstream, ["downstream_id", "hour_no"])
    edges = aggregate(
        adjacent_cells,
        [*FACILITY_KEYS, "node AS src", "dst"],
        "min(hour_no) AS hour_no",
    )
    components = connected_components(edges, nearby=[*FACILITY_KEYS, "hour_no"])

    per_station = aggregate(
        cells.join(components, "node", "left"),
        ["coalesce(component, node) AS region", *FACILITY_KEYS, "vds_id"],
        "min(ts) AS first_hour",
        "max(ts) AS last_hour",
        "count(*) AS cells",
        "min(speed) AS min_speed",
    )
    regions = aggregate(
        per_station,
        ["region", *FACILITY_KEYS],
        "min(struct(first_hour, vds_id)) AS origin",
        "max(last_hour) AS last_hour",
        "sum(cells) AS cell_count",
        "count(*) AS station_count",
        "min(min_speed) AS min_speed",
    )
    return regions.selectExpr(
        "origin.vds_id AS first_station",
        "origin.first_hour",
        "last_hour",
        *FACILITY_KEYS,
        "cell_count",
        "station_count",
        "min_speed",
    )


def _congested_hours(hourly: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Return congested station-hours, limited to ``stations`` if given. Consecutive hours share a ``run``."""
    # Deduplication keeps each hour's minimum speed, so faster rows can be filtered out at the scan.
    hours = deduplicate_station_hours(
        hourly.filter(f"s > 0 AND s < {CONGESTED_BELOW_MPH}")
    ).drop("volume")
    if stations is not None:
        hours = hours.join(stations, "vds_id")
    return hours.selectExpr(
        "*", "hour_no - row_number() OVER (PARTITION BY vds_id ORDER BY hour_no) AS run"
    )
