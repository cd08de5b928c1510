"""Estimation, forecasting and clustering. Models train on data before ``split_date`` and predict from that date on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadsense.operators import estimation, profiles
from roadsense.operators.network import find_station_neighbours
from roadsense.sources.dataset import Dataset

DEFAULT_SPLIT_DATE = date(2023, 1, 1)


def impute_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute volumes for outages of any length from the upstream station, which measures nearly the same traffic."""
    data = Dataset(spark, data_dir)
    return estimation.impute_from_neighbours(
        data.read("hourly_observations"), find_station_neighbours(data.registry())
    )


def estimate_speeds(
    spark: SparkSession, data_dir: str, split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Estimate hourly speeds for single-loop detectors, which measure only volume and occupancy."""
    tables = Dataset(spark, data_dir).read_all(
        "hourly_observations", "station_versions"
    )
    return estimation.estimate_speeds(*tables, split_date)


def estimate_truck_counts(
    spark: SparkSession, data_dir: str, split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Estimate truck counts for each observed day from the location's typical truck share."""
    return estimation.estimate_truck_counts(
        *Dataset(spark, data_dir).read_all("daily_counts", "station_links"), split_date
    )


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Backtest the day-ahead forecast, returning observed and predicted daily volumes."""
    return estimation.forecast_daily_volume(
        Dataset(spark, data_dir).read("daily_counts"), split_date
    )


def cluster_traffic_profiles(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Group stations into ``num_clusters`` clusters by daily traffic profile, such as morning or evening peak."""
    return profiles.cluster_traffic_profiles(
        Dataset(spark, data_dir).read("hourly_observations"), num_clusters
    )
