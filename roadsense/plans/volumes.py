"""Daily counts: vehicle miles travelled (VMT), growth, rankings and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.operators import daily, zones
from roadsense.operators.network import find_station_successors
from roadsense.sources.dataset import Dataset
from roadsense.sources.store import Store


def annual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum truck and vehicle counts per station and year, including all station types and unregistered stations."""
    return daily.annual_counts(Dataset(spark, data_dir).read("daily_counts"))


def annual_mainline_vmt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VMT per geolocated mainline station as its annual counts times its length in ``flat_stations``."""
    tables = Dataset(spark, data_dir).read_all(
        "daily_counts", "flat_stations", "station_links", "geom_points"
    )
    return daily.annual_mainline_vmt(*tables)


def vmt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual mainline VMT to facility, district and year level for publication."""
    return daily.vmt_rollup(annual_mainline_vmt(spark, data_dir))


def versioned_vmt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VMT from the segment length in effect on each day, to account for mid-year length changes."""
    return daily.versioned_vmt(
        *Dataset(spark, data_dir).read_all(
            "daily_counts", "station_versions", "station_links"
        )
    )


def zone_vehicle_miles(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cell_degrees: float = 1 / 32,
) -> DataFrame:
    """Compute VMT per grid cell for emission and exposure models, persisting the road segments and zone shares."""
    store = Store(spark, location)
    store.commit(
        {
            "road_stretches": zones.build_road_segments(
                Dataset(spark, data_dir).registry()
            )
        }
    )
    store.commit(
        {
            "station_zones": zones.compute_zone_shares(
                store.read("road_stretches"), cell_degrees
            )
        }
    )
    return zones.compute_zone_vehicle_miles(
        versioned_vmt(spark, data_dir), store.read("station_zones")
    )


def annualized_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual average daily traffic (AADT) and full-year VMT from the weeks in which a station has counts."""
    return daily.annualized_traffic(
        *Dataset(spark, data_dir).read_all("daily_counts", "station_versions")
    )


def continued_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one continuous daily volume series per location, spanning station replacements."""
    dataset = Dataset(spark, data_dir)
    return daily.build_continuous_daily_series(
        dataset.read("daily_counts"), find_station_successors(dataset.registry())
    )


def traffic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per freeway on stations present in both years, so new ones do not inflate it."""
    return daily.compute_traffic_growth(
        *Dataset(spark, data_dir).read_all("daily_counts", "station_links")
    )


def busiest_stations(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` mainline stations per district and year, ranked by mean daily volume."""
    return daily.rank_busiest_stations(
        *Dataset(spark, data_dir).read_all("daily_counts", "station_links"), top
    )


def lane_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily volumes over the 28 days before and after each change in a station's lane count."""
    return daily.compute_lane_change_effect(
        *Dataset(spark, data_dir).read_all("station_versions", "daily_counts")
    )


def daily_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily count outliers to review before reporting, using the median and the median absolute deviation."""
    return daily.find_daily_count_outliers(
        Dataset(spark, data_dir).read("daily_counts")
    )
