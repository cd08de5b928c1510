"""Expose tables and reports as named views for SQL clients."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from roadsense.operators import daily, hourly, readings, stations
from roadsense.registry import REGISTRY_TABLES
from roadsense.sources.dataset import TableSource
from roadsense.sources.layouts import updates_of
from roadsense.sources.store import Store

REPORTED_TABLES = (
    *REGISTRY_TABLES,
    "flat_stations",
    "five_minute_stations",
    "lane_readings",
    "hourly_observations",
    "daily_counts",
)


def publish_tables(tables: TableSource, names: Iterable[str]) -> None:
    """Register each table as a temporary view with the same name."""
    for name in names:
        tables.read(name).createOrReplaceTempView(name)


def publish_reports(tables: TableSource) -> list[str]:
    """Create or replace the standard report views and return their names.

    Views are evaluated at query time. A store also persists the view names so that ``connect`` can restore them.
    """
    reports = standard_reports(tables)
    Store.watchers.pop(tables.spark, None)
    if isinstance(tables, Store):
        tables.commit(
            {
                "published_reports": tables.spark.sql(
                    f"SELECT explode(array{tuple(reports)}) AS name"
                )
            }
        )
        _refresh_views_on_commit(tables, list(reports))
    _register_views(reports, reports)
    return list(reports)


def connect(spark: SparkSession, location: str) -> Store:
    """Open a store and register its published views in this session, regardless of which session published them."""
    store = Store(spark, location)
    names = [row.name for row in store.read("published_reports").collect()]
    _refresh_views_on_commit(store, names)
    _register_views(standard_reports(store), names)
    return store


def standard_reports(tables: TableSource) -> dict[str, DataFrame]:
    """Return the thirteen station and traffic reports, keyed by name, without running any queries."""
    registry = tables.registry()
    _, versions, links, points = registry
    flat = tables.read("flat_stations")
    current = stations.get_current_stations(registry)
    return {
        "current_stations": current,
        "latest_stations": stations.get_latest_stations(registry),
        "current_stations_export": stations.to_export_schema(current),
        "current_stations_ordered": stations.with_travel_order(current),
        "distinct_facilities": stations.get_distinct_facilities(current),
        "active_stations": stations.get_active_stations(registry),
        "retired_stations": stations.get_retired_stations(registry),
        "station_geoview": stations.build_station_geoview(flat, links, points),
        "station_geoview_full": stations.build_station_geoview_full(
            flat, links, points
        ),
        "stations_with_data": stations.get_stations_with_data(
            flat, tables.read("five_minute_stations"), links, points
        ),
        "annual_mainline_vmt": daily.annual_mainline_vmt(
            tables.read("daily_counts"), flat, links, points
        ),
        "enrich_readings": readings.enrich_readings(
            tables.read("lane_readings"), versions, measure=False
        ),
        "yearly_observations": hourly.yearly_observations(
            tables.read("hourly_observations")
        ),
    }


def _register_views(reports: dict[str, DataFrame], names: Iterable[str]) -> None:
    for name in names:
        reports[name].createOrReplaceTempView(name)


def _refresh_views_on_commit(store: Store, names: list[str]) -> None:
    """Refresh the session's views when this application commits to the store through any ``Store`` instance.

    Commits from other applications become visible on the next ``connect``.
    """
    spark, location = store.spark, store.location

    def refresh_views(writer: Store, changed: Collection[str]) -> None:
        is_same_store_and_app = (
            writer.location == location
            and writer.spark.sparkContext is spark.sparkContext
        )
        if is_same_store_and_app and any(
            name in changed or updates_of(name) in changed for name in REPORTED_TABLES
        ):
            _register_views(standard_reports(Store(spark, location)), names)

    Store.watchers[spark] = refresh_views
