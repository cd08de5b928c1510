"""Station history and district calendars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadsense.operators import history, withdrawal
from roadsense.sources.dataset import Dataset


def versions_at(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2022, 6, 30, 12)
) -> DataFrame:
    """Return the configuration that was in effect for each station at ``as_of``."""
    return history.get_versions_as_of(
        Dataset(spark, data_dir).read("station_versions"), as_of
    )


def configuration_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive versions with the same configuration into one row per period."""
    return history.compute_configuration_periods(
        Dataset(spark, data_dir).read("station_versions")
    )


def district_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's sequence of snapshot dates, with the station count and the next snapshot date."""
    return history.build_district_calendar(*_read_versions_and_links(spark, data_dir))


def latest_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot date for each district, as a measure of data freshness."""
    return history.get_latest_snapshot_dates(*_read_versions_and_links(spark, data_dir))


def district_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station churn per district snapshot. A partial snapshot shows up as a temporary drop in stations."""
    return history.compute_district_churn(*_read_versions_and_links(spark, data_dir))


def partial_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with under half the district's usual station count, which make the rest appear retired."""
    return withdrawal.find_partial_snapshots(*_read_versions_and_links(spark, data_dir))


def service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first and last version in one row, without the quirks of the active and retired reports."""
    return history.compute_service_spans(*_read_versions_and_links(spark, data_dir))


def service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's continuous service periods, to distinguish service outages from missing data."""
    return history.compute_continuous_service_periods(
        *_read_versions_and_links(spark, data_dir)
    )


def lane_miles_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each freeway's monitored lane miles over time, as context for changes in vehicle miles."""
    return history.compute_lane_miles_history(
        *_read_versions_and_links(spark, data_dir)
    )


def _read_versions_and_links(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Dataset(spark, data_dir).read_all("station_versions", "station_links")
