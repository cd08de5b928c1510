"""Station reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.functions.geo import point_wkt
from roadsense.operators import stations
from roadsense.sources.dataset import Dataset


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per geolocated station in its district's latest snapshot."""
    return stations.get_current_stations(Dataset(spark, data_dir).registry())


def latest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each geolocated station, active or retired, for labelling historical traffic."""
    return stations.get_latest_stations(Dataset(spark, data_dir).registry())


def current_stations_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``current_stations`` in the map application's schema, with ``version_ts`` and no numeric postmile."""
    return stations.to_export_schema(current_stations(spark, data_dir))


def current_stations_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``current_stations`` with ``ord_pm``, a sort key that follows each facility's direction of travel."""
    return stations.with_travel_order(current_stations(spark, data_dir))


def distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct freeway and direction pairs currently monitored, e.g. to populate a dropdown."""
    return stations.get_distinct_facilities(current_stations(spark, data_dir))


def active_stations(
    spark: SparkSession, data_dir: str, corrected: bool = False
) -> DataFrame:
    """Return active stations with their deployment date and their initial and latest lane counts and lengths."""
    return stations.get_active_stations(Dataset(spark, data_dir).registry(), corrected)


def retired_stations(
    spark: SparkSession, data_dir: str, corrected: bool = False
) -> DataFrame:
    """Return stations that are no longer listed, with the date of the first snapshot after their last listing."""
    return stations.get_retired_stations(Dataset(spark, data_dir).registry(), corrected)


def station_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fully linked station, regardless of version history, with its point as WKT for GIS tools."""
    enriched = stations.enrich_stations(Dataset(spark, data_dir).registry())
    return enriched.selectExpr("*", f"{point_wkt('x', 'y')} AS wkt")


def station_geoview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join point geometries to the legacy, unversioned station table for the systems that still read it."""
    return stations.build_station_geoview(
        *Dataset(spark, data_dir).read_all(
            "flat_stations", "station_links", "geom_points"
        )
    )


def station_geoview_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``station_geoview`` with the registry's links, for filtering by type, freeway or district."""
    tables = Dataset(spark, data_dir).read_all(
        "flat_stations", "station_links", "geom_points"
    )
    return stations.build_station_geoview_full(*tables)


def stations_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocated rows of ``flat_stations`` that have five-minute data."""
    tables = Dataset(spark, data_dir).read_all(
        "flat_stations", "five_minute_stations", "station_links", "geom_points"
    )
    return stations.get_stations_with_data(*tables)


def reconcile_flat_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``flat_stations`` with the registry by station ID and report the fields that differ."""
    tables = Dataset(spark, data_dir).read_all(
        "flat_stations", "stations", "station_versions"
    )
    return stations.reconcile_flat_stations(*tables)
