"""Hourly traffic: profiles, completeness, corridor performance and congestion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadsense.jobs import traffic
from roadsense.operators import congestion, hourly, monitoring
from roadsense.operators.network import find_station_neighbours
from roadsense.sources.dataset import Dataset
from roadsense.sources.store import Store


def yearly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly data by station and year into total volume and mean occupancy and speed."""
    return hourly.yearly_observations(_read_hourly_observations(spark, data_dir))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volumes with gaps of up to six hours linearly interpolated and flagged as ``filled``."""
    return hourly.fill_hourly_gaps(_read_hourly_observations(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's hour-of-day traffic profile, separately for weekdays and weekends."""
    return hourly.compute_hour_of_day_profile(
        _read_hourly_observations(spark, data_dir)
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complete station-day's peak hour and its share of daily volume, used in road capacity planning."""
    return hourly.find_peak_hours(_read_hourly_observations(spark, data_dir))


def data_completeness(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2023, 12, 1),
) -> DataFrame:
    """Compute monthly completeness: the fraction of a district's expected station-hours that have a count."""
    tables = Dataset(spark, data_dir).read_all(
        "hourly_observations", "station_versions", "station_links"
    )
    return hourly.compute_data_completeness(*tables, first_month, last_month)


def reporting_station_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store a daily sketch of reporting stations, and estimate distinct counts per day, month and year."""
    store = Store(spark, location)
    traffic.store_reporting_sketches(store, _read_hourly_observations(spark, data_dir))
    return monitoring.count_reporting_stations(store.read("reporting_sketches"))


def corridor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per facility: distance and time travelled, and delay relative to 60 mph."""
    tables = Dataset(spark, data_dir).read_all(
        "hourly_observations", "station_versions", "station_links"
    )
    return hourly.compute_corridor_performance(*tables)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive hours with speeds below 35 mph."""
    return congestion.congestion_episodes(_read_hourly_observations(spark, data_dir))


def bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congested stations whose downstream neighbour is free-flowing, as candidates for road improvements."""
    dataset = Dataset(spark, data_dir)
    return congestion.bottlenecks(
        dataset.read("hourly_observations"), find_station_neighbours(dataset.registry())
    )


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per connected region of congested station-hours, with its origin and extent."""
    dataset = Dataset(spark, data_dir)
    return congestion.congestion_regions(
        dataset.read("hourly_observations"), find_station_neighbours(dataset.registry())
    )


def _read_hourly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("hourly_observations")
