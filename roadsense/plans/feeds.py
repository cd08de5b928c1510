"""Traffic streams replayed over a dataset. Each query returns its stream's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.sources.dataset import Dataset
from roadsense.sources.store import Store
from roadsense.streaming import traffic
from roadsense.streaming.replay import replay


def stream_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``enrich_readings`` as a stream. Even months-late readings join to the version valid at their event time."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark)
    versions = dataset.read("station_versions")
    replay(
        dataset,
        "lane_readings",
        lambda stream: traffic.start_enriched_readings_stream(store, stream, versions),
    )
    return store.read("enriched_readings")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deduplicated counts of readings, stations and vehicles per district and hour."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark)
    links = dataset.read("station_links")
    replay(
        dataset,
        "lane_readings",
        lambda stream: traffic.start_district_hours_stream(store, stream, links),
    )
    return store.read("district_hours")


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's latest status. A station that reports no vehicles for a long time is likely stuck."""
    store = Store(spark)
    replay(
        Dataset(spark, data_dir),
        "lane_readings",
        lambda stream: traffic.start_station_status_stream(store, stream),
    )
    return store.read("station_status")


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings, splitting on gaps over five minutes, to report uptime and outages."""
    store = Store(spark)
    replay(
        Dataset(spark, data_dir),
        "lane_readings",
        lambda stream: traffic.start_reporting_sessions_stream(store, stream),
    )
    return traffic.read_reporting_sessions(store)


def stream_annual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``annual_counts`` as a stream, so late daily counts update their year without a full recompute."""
    store = Store(spark)
    replay(
        Dataset(spark, data_dir),
        "daily_counts",
        lambda stream: traffic.start_annual_counts_stream(store, stream),
    )
    return store.read("annual_counts")
