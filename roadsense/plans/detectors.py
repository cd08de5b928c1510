"""Enrichment, rollups, archiving and data quality checks for raw lane readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.jobs import traffic
from roadsense.operators import monitoring, readings
from roadsense.sources.dataset import Dataset
from roadsense.sources.store import Store


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each reading's lanes using the version then in effect, for comparison across stations and years."""
    return readings.enrich_readings(*_read_readings_and_versions(spark, data_dir))


def five_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings to the standard five-minute resolution, excluding duplicate rows and error codes."""
    return readings.rollup_readings(
        *_read_readings_and_versions(spark, data_dir), seconds=300
    )


def merge_hourly_observations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate readings by hour, upsert the hours with sufficient coverage, and return the hourly table."""
    dataset = Dataset(spark, data_dir)
    store = Store.starting_from(
        dataset, "station_versions", "hourly_observations", location=location
    )
    return traffic.merge_hourly_observations(store, dataset.read("lane_readings"))


def archive_readings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive the readings by year and station, and return the archive's manifest."""
    store = Store(spark, location)
    traffic.archive_readings(store, Dataset(spark, data_dir).read("lane_readings"))
    return traffic.archive_manifest(store)


def lane_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a maintenance report with suspect sample counts and a health status per station, day and lane."""
    return readings.compute_daily_lane_health(
        *_read_readings_and_versions(spark, data_dir)
    )


def lane_configuration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station versions whose lane count is probably wrong, which distorts their occupancy and coverage."""
    return readings.find_lane_configuration_mismatches(
        *_read_readings_and_versions(spark, data_dir)
    )


def readings_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings that fall outside their station's registered service span, by station and reason."""
    dataset = Dataset(spark, data_dir)
    return readings.count_readings_outside_service(
        dataset.read("lane_readings"), dataset.registry()
    )


def lane_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's mean speed and its share of the station's yearly volume."""
    return readings.compute_lane_shares(Dataset(spark, data_dir).read("lane_readings"))


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15th, 50th and 85th percentile speeds per district and hour of day."""
    return monitoring.compute_speed_percentiles(
        *Dataset(spark, data_dir).read_all("lane_readings", "station_links")
    )


def dominant_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with at least 1% of all readings. In a large network, this means several controllers share the id."""
    return monitoring.find_dominant_reporters(
        Dataset(spark, data_dir).read("lane_readings")
    )


def _read_readings_and_versions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Dataset(spark, data_dir).read_all("lane_readings", "station_versions")
