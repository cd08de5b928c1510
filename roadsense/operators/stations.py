"""Station reports: active and retired stations, and geospatial views of the flat station list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.postmiles import postmile_numeric, travel_postmile
from roadsense.functions.values import matching_condition_names
from roadsense.operators.geometry import attach_points
from roadsense.operators.history import (
    get_latest_snapshot_dates,
    get_latest_versions,
    compute_service_spans,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.registry import Registry
from roadsense.schemas import SRIDS

_STATION_COLUMNS = ("id", "name", "cal_pm", "abs_pm", "latitude", "longitude")
_POINT_COLUMNS = ("gid", "x", "y")
_NUMERIC_POSTMILE = f"{postmile_numeric('cal_pm')} AS cal_pm_numeric"


def filter_fully_linked(links: DataFrame, points: DataFrame) -> DataFrame:
    """Return the links that have a district, freeway, type and point, joined to that point."""
    complete_links = links.filter(
        "district_id IS NOT NULL AND freeway_id IS NOT NULL AND type_id IS NOT NULL"
    )
    return attach_points(complete_links, points)


def enrich_stations(registry: Registry) -> DataFrame:
    """Join stations to their district, freeway, type and point, dropping stations that are missing any of them."""
    linked = filter_fully_linked(registry.links, registry.points).selectExpr(
        "vds_id AS id",
        "freeway_id",
        "freeway_dir",
        "type_id AS vdstype",
        "district_id AS district",
        *_POINT_COLUMNS,
    )
    return registry.stations.join(linked, "id")


def build_station_overview(registry: Registry) -> DataFrame:
    """Summarize the registry after a load: every station with its links, if any, version count and latest version."""
    version_stats = aggregate(
        registry.versions,
        ["id"],
        "count(*) AS versions",
        "max(version) AS last_version",
    )
    links = registry.links.withColumnRenamed("vds_id", "id")
    joined = registry.stations.join(links, "id", "left").join(
        version_stats, "id", "left"
    )
    return joined.selectExpr(
        *_STATION_COLUMNS,
        "district_id AS district",
        "freeway_id",
        "IF(freeway_id IS NULL, NULL, freeway_dir) AS freeway_dir",
        "type_id AS vdstype",
        "coalesce(versions, 0) AS version_count",
        "last_version",
        "gid_4269",
        "gid_4326",
    )


def get_registry_contents(registry: Registry) -> DataFrame:
    """Return ``build_station_overview`` for every station id in any table, with both linked points' coordinates."""
    ids = (
        registry.stations.select("id")
        .union(registry.versions.select("id"))
        .union(registry.links.select("vds_id"))
    )
    overview = build_station_overview(
        registry._replace(stations=ids.distinct().join(registry.stations, "id", "left"))
    )
    for srid in SRIDS:
        point_cols = [f"{name}_{srid}" for name in _POINT_COLUMNS]
        points = (
            registry.points.filter(f"srid = {srid}")
            .select("gid", "geom.x", "geom.y")
            .toDF(*point_cols)
        )
        overview = skew_safe_join(overview, points, point_cols[:1], "left").select(
            *overview.drop(*point_cols).columns, *point_cols
        )
    return overview


def get_latest_stations(registry: Registry) -> DataFrame:
    """Return the latest version of every geolocated station, including retired stations."""
    versioned = enrich_stations(registry).join(
        get_latest_versions(registry.versions), "id"
    )
    return versioned.selectExpr(
        *_STATION_COLUMNS,
        "lanes",
        "segment_length",
        "version",
        "freeway_id",
        "freeway_dir",
        "vdstype",
        "district",
        *_POINT_COLUMNS,
        _NUMERIC_POSTMILE,
    )


def get_current_stations(registry: Registry) -> DataFrame:
    """Return the geolocated stations that appear in their district's latest snapshot."""
    latest_dates = get_latest_snapshot_dates(registry.versions, registry.links)
    return skew_safe_join(
        get_latest_stations(registry),
        latest_dates,
        ["district", "version"],
        "left_semi",
        spread_by=["id"],
    )


def to_export_schema(current_stations: DataFrame) -> DataFrame:
    """Adapt the output of ``get_current_stations`` for web frameworks that reserve the column name ``version``."""
    return current_stations.withColumnRenamed("version", "version_ts").drop(
        "cal_pm_numeric"
    )


def with_travel_order(current_stations: DataFrame) -> DataFrame:
    """Add ``ord_pm``, which sorts a facility's stations in the direction of travel."""
    return current_stations.selectExpr(
        "*", f"{travel_postmile('freeway_dir', 'abs_pm')} AS ord_pm"
    )


def get_distinct_facilities(current_stations: DataFrame) -> DataFrame:
    """Return the distinct (freeway, direction) pairs of the given stations."""
    return current_stations.selectExpr("freeway_id", "freeway_dir").distinct()


def get_active_stations(registry: Registry, corrected: bool = False) -> DataFrame:
    """Return in-service stations, geolocated or not, with their first and latest configuration, sorted by id.

    Downstream consumers expect two quirks: ``latest_lanes`` repeats the lane count at deployment, and a
    station without a point link has a null freeway and type. Set ``corrected`` to get the actual values.
    """
    active = (
        _build_lifecycle_report(registry, corrected)
        .filter("retired IS NULL")
        .drop("retired")
    )
    renames = {
        "last_listed": "latest_update",
        "last_lanes": "latest_lanes",
        "last_length": "latest_length",
    }
    return active.withColumnsRenamed(renames).sort("id")


def get_retired_stations(registry: Registry, corrected: bool = False) -> DataFrame:
    """Return stations no longer in their district's snapshots, sorted by id. See ``get_active_stations``."""
    retired = (
        _build_lifecycle_report(registry, corrected)
        .filter("retired IS NOT NULL")
        .drop("last_listed")
    )
    renames = {"last_lanes": "retired_lanes", "last_length": "retired_length"}
    return retired.withColumnsRenamed(renames).sort("id", "retired")


def build_station_geoview(
    flat_stations: DataFrame, links: DataFrame, points: DataFrame
) -> DataFrame:
    """Join the flat station list to its map points, dropping rows without one."""
    return skew_safe_join(
        flat_stations,
        attach_points(links, points).selectExpr("vds_id AS id", *_POINT_COLUMNS),
        ["id"],
    )


def build_station_geoview_full(
    flat_stations: DataFrame, links: DataFrame, points: DataFrame
) -> DataFrame:
    """Extend ``build_station_geoview`` with type, freeway and district. Direction still comes from the flat list."""
    linked = filter_fully_linked(links, points).selectExpr(
        "vds_id AS id", "freeway_id", "type_id", "district_id", *_POINT_COLUMNS
    )
    return skew_safe_join(flat_stations, linked, ["id"]).selectExpr(
        "id",
        "name",
        "freeway_id",
        "freeway_dir",
        "lanes",
        "length",
        "cal_pm",
        "abs_pm",
        "latitude",
        "longitude",
        "last_modified",
        *_POINT_COLUMNS,
        "id AS vds_id",
        "type_id",
        "district_id",
    )


def get_stations_with_data(
    flat_stations: DataFrame,
    available_ids: DataFrame,
    links: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Return the geolocated rows of the flat list whose id is in ``available_ids``, which may contain duplicates."""
    links_with_data = links.join(available_ids.distinct(), "vds_id", "left_semi")
    return build_station_geoview_full(
        flat_stations, links_with_data, points
    ).selectExpr(
        "id",
        "name",
        "type_id",
        "district_id",
        "freeway_dir",
        "lanes",
        "cal_pm",
        "abs_pm",
        "length",
        "latitude",
        "longitude",
        "last_modified",
        *_POINT_COLUMNS,
    )


def reconcile_flat_stations(
    flat_stations: DataFrame, stations: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compare the flat list with the registry, returning a status and any differing fields for each id in either."""
    fields = ("name", "cal_pm", "abs_pm", "latitude", "longitude", "lanes", "length")
    # An id's flat rows all match a value iff their min and max do. Wrap values in arrays so nulls are not ignored.
    ranges = aggregate(
        flat_stations.filter("id IS NOT NULL"),
        ["id"],
        "count(*) AS flat_rows",
        *(
            f"{agg_func}(array({field}))[0] AS {agg_func}_{field}"
            for field in fields
            for agg_func in ("min", "max")
        ),
    )
    latest_versions = get_latest_versions(versions).selectExpr(
        "id", "lanes", "segment_length AS length"
    )
    registered = stations.selectExpr("*", "true AS registered").join(
        latest_versions, "id", "left"
    )
    diff_expr = matching_condition_names(
        {
            field: f"NOT (min_{field} <=> {field} AND max_{field} <=> {field})"
            for field in fields
        }
    )
    compared = ranges.join(registered, "id", "full").selectExpr(
        "*", f"IF(registered AND flat_rows > 0, {diff_expr}, NULL) AS differing_fields"
    )
    status_expr = """
        CASE WHEN registered IS NULL THEN 'flat_only'
             WHEN flat_rows IS NULL THEN 'registry_only'
             WHEN differing_fields IS NULL THEN 'same'
             ELSE 'different' END AS status"""
    return compared.selectExpr(
        "id", status_expr, "coalesce(flat_rows, 0) AS flat_rows", "differing_fields"
    )


def _build_lifecycle_report(registry: Registry, corrected: bool) -> DataFrame:
    spans = compute_service_spans(registry.versions, registry.links)
    station_points = attach_points(
        registry.links.selectExpr("vds_id AS id", "gid_4326"), registry.points, "left"
    )
    show_links_expr = "true" if corrected else "gid_4326 IS NOT NULL"
    joined = registry.stations.join(station_points, "id").join(spans, "id")
    return joined.selectExpr(
        *_STATION_COLUMNS,
        *(
            f"IF({show_links_expr}, {column}, NULL) AS {column}"
            for column in ("freeway_id", "freeway_dir", "vdstype")
        ),
        "deployed",
        "last_listed",
        "retired",
        "deployed_lanes",
        "deployed_length",
        "last_lanes" if corrected else "deployed_lanes AS last_lanes",
        "last_length",
        "district",
        *_POINT_COLUMNS,
        _NUMERIC_POSTMILE,
    )
