"""Plans for road network and geospatial analysis of station locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.operators import datum, network, spatial
from roadsense.sources.dataset import Dataset


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each mainline station's upstream and downstream neighbours on its facility, and the downstream distance."""
    return network.find_station_neighbours(Dataset(spark, data_dir).registry())


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the segment lengths used for VMT by comparing their sum with the actual road coverage per facility."""
    return network.compute_segment_coverage(Dataset(spark, data_dir).registry())


def station_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retired station's immediate successor and the final station in its replacement chain."""
    return network.find_station_successors(Dataset(spark, data_dir).registry())


def nearest_mainline_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ramp, connector and HOV station to the nearest mainline station within one kilometre."""
    return spatial.find_nearest_mainline_station(Dataset(spark, data_dir).registry())


def colocated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into physical sites: connected components of station pairs at most 100 metres apart."""
    return spatial.cluster_colocated_stations(Dataset(spark, data_dir).read("stations"))


def stale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points that need rebuilding because they are over 10 metres from their station's latest coordinates."""
    return spatial.find_stale_points(
        *Dataset(spark, data_dir).read_all("stations", "station_links", "geom_points")
    )


def shift_point_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a datum shift from EPSG:4269 to EPSG:4326 and report each point's offset from its unshifted coordinates."""
    return datum.shift_to_wgs84(Dataset(spark, data_dir).read("geom_points"))
