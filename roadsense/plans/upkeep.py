"""Maintenance plans that persist, publish, audit and repair the registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadsense.jobs import (
    compaction,
    ingest,
    maintenance,
    setup,
    summaries,
    traffic,
    views,
)
from roadsense.operators import integrity, withdrawal
from roadsense.operators.normal_form import NORMALIZED_TABLES
from roadsense.primitives.frames import aggregate, union_all
from roadsense.registry import REGISTRY_TABLES
from roadsense.schemas import STATION_ID_COLUMNS
from roadsense.sources.dataset import Dataset
from roadsense.sources.scratch import materialize
from roadsense.sources.store import Store


def persist_registry(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the registry as normalized tables, publish them to SQL and return the counts read back from each."""
    target = Store(spark, location)
    setup.export_normalized(Dataset(spark, data_dir), target)
    views.publish_tables(target, NORMALIZED_TABLES)

    def build_count_query(name: str) -> str:
        station_count_expr = (
            f"count(DISTINCT {STATION_ID_COLUMNS[name]})"
            if name in STATION_ID_COLUMNS
            else "bigint(NULL)"
        )
        return f"SELECT '{name}' AS table_name, count(*) AS row_count, {station_count_expr} AS station_count FROM {name}"

    return spark.sql(" UNION ALL ".join(map(build_count_query, NORMALIZED_TABLES)))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the standard reports as SQL views and return the row count of each."""
    view_names = views.publish_reports(Dataset(spark, data_dir))
    count_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in view_names
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def live_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Summarize each report view by station before and after a load, without republishing the views."""
    data = Dataset(spark, data_dir)
    store = Store.starting_from(data, *views.REPORTED_TABLES, location=location)
    view_names = views.publish_reports(store)

    def summarize_view(stage: str, name: str) -> DataFrame:
        view = spark.table(name)
        station_id_expr = next(
            (column for column in ("id", "vds_id") if column in view.columns),
            "bigint(NULL)",
        )
        date_columns = (
            column
            for column in ("version", "version_ts", "latest_update", "retired")
            if column in view.columns
        )
        group_keys = [
            f"'{stage}' AS stage",
            f"'{name}' AS view_name",
            f"{station_id_expr} AS station_id",
        ]
        return aggregate(
            view,
            group_keys,
            "count(*) AS row_count",
            f"max({next(date_columns, 'date(NULL)')}) AS newest_date",
        )

    before = materialize(
        union_all(summarize_view("before", name) for name in view_names)
    )
    ingest.load_rows(store, data.read("snapshot_rows"))
    return union_all([before, *(summarize_view("after", name) for name in view_names)])


def restate_traffic_summaries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build traffic summaries, restate them after loading the snapshot rows and return the changes per station-year."""
    data = Dataset(spark, data_dir)
    join_keys = ["vds_id", "yr"]
    store = Store.starting_from(
        data, *REGISTRY_TABLES, "lane_readings", "daily_counts", location=location
    )
    summaries.build_summaries(store)
    old_metric_exprs = ("pctobs AS old_pctobs", "veh_vmt AS old_veh_vmt")
    before = summaries.get_yearly_metrics(store).selectExpr(
        *join_keys, *old_metric_exprs
    )
    ingest.load_rows(store, data.read("snapshot_rows"))

    store = Store(spark, store.location)
    corrections = summaries.restate_summaries(store)
    return (
        before.join(summaries.get_yearly_metrics(store), join_keys, "full")
        .join(corrections, join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(interval_count, 0) AS interval_count",
            "coalesce(restated_intervals, 0) AS restated_intervals",
            "old_pctobs",
            "pctobs",
            "old_veh_vmt",
            "veh_vmt",
            "coalesce(vmt_action, IF(has_vmt, 'kept', NULL)) AS vmt_action",
        )
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would cause join fan-out, and report whether their rows are identical."""
    return integrity.check_keys(_read_audited_tables(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and count the rows that an inner join to the registry would drop for each."""
    return integrity.check_references(_read_audited_tables(spark, data_dir))


def check_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geometries with missing or out-of-range coordinates, or a mismatched SRID."""
    return integrity.check_points(Dataset(spark, data_dir).read("geom_points"))


def correct_coordinates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply newer coordinates from ``flat_stations`` to the registry and return the updated stations."""
    data = Dataset(spark, data_dir)
    store = Store.starting_from(data, *REGISTRY_TABLES, location=location)
    return maintenance.correct_coordinates(store, data.read("flat_stations"))


def delete_stations(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    unlisted_since: date = date(2023, 1, 1),
) -> DataFrame:
    """Delete stations absent from all snapshots since ``unlisted_since`` and return the outcome for each."""
    store = Store.starting_from(
        Dataset(spark, data_dir),
        *REGISTRY_TABLES,
        *maintenance.CASCADES,
        location=location,
    )
    unlisted_stations = integrity.find_unlisted_stations(
        *store.read_all("stations", "station_versions"), unlisted_since
    )
    return maintenance.delete_stations(store, unlisted_stations)


def withdraw_partial_snapshots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Remove partial snapshots and return the stations whose version history or retirement changes as a result."""
    store = Store.starting_from(
        Dataset(spark, data_dir), *REGISTRY_TABLES, location=location
    )
    versions_before, links = store.read_all("station_versions", "station_links")
    withdrawn = maintenance.withdraw_snapshots(
        store, withdrawal.find_partial_snapshots(versions_before, links)
    )
    return withdrawal.compute_withdrawal_effects(
        versions_before, store.read("station_versions"), links, withdrawn
    )


def delete_geometries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Delete invalid and unreferenced geometries, and return the deleted points and cleared links."""
    store = Store.starting_from(
        Dataset(spark, data_dir), "geom_points", "station_links", location=location
    )
    obsolete = integrity.find_obsolete_geometries(
        *store.read_all("geom_points", "station_links")
    )
    return maintenance.delete_geometries(store, obsolete)


def compact_hourly_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge new hourly observations, delete unlisted stations, compact the table and return a raw scan of its files.

    Compaction applies updates and deletes to the data files, so any Parquet reader can read them directly.
    """
    data = Dataset(spark, data_dir)
    table_name = "hourly_observations"
    store = Store.starting_from(data, "station_versions", table_name, location=location)
    traffic.merge_hourly_observations(store, data.read("lane_readings"))
    delete_stations(spark, data_dir, store.location)

    store = Store(spark, store.location)
    compaction.compact(store, table_name)
    return store.scan(table_name).select(store.schema(table_name).names)


def take_over_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Migrate station history and hourly observations to a date-partitioned store and return counts per partition."""
    partition_columns = {"station_versions": "version", "hourly_observations": "month"}
    store = setup.migrate_tables(
        Dataset(spark, data_dir), [*partition_columns], location
    )

    def summarize_partitions(name: str) -> DataFrame:
        group_keys = [
            f"string({partition_columns[name]}) AS folder",
            f"{STATION_ID_COLUMNS[name]} AS station",
        ]
        rows_per_station = aggregate(store.scan(name), group_keys, "count(*) AS n")
        totals = aggregate(
            rows_per_station,
            ["folder"],
            "sum(n) AS row_count",
            "count(station) AS station_count",
        )
        return totals.selectExpr(f"'{name}' AS table_name", "*")

    return union_all(map(summarize_partitions, partition_columns))


def _read_audited_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    data = Dataset(spark, data_dir)
    return {name: data.read(name) for name in integrity.KEYS}
