"""Incremental jobs that maintain the traffic tables. Each writes only new or changed rows.

Ingestion is idempotent because a delivery is recorded in the same commit as its rows. A delivery is identified by
a caller-supplied name, or else by a checksum of its rows, which costs an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.jobs import summaries
from roadsense.jobs.changes import Delivery, upsert
from roadsense.jobs.compaction import compact_if_needed
from roadsense.operators.monitoring import build_daily_reporting_sketches
from roadsense.operators.readings import (
    HAS_READING_KEY,
    compare_hours,
    rollup_readings,
    rollup_well_observed_hours,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.schemas import TABLES
from roadsense.sources.layouts import build_partition_filter
from roadsense.sources.scratch import materialize
from roadsense.sources.store import Store


def merge_hourly_observations(store: Store, readings: DataFrame) -> DataFrame:
    """Upsert the well-observed hours of ``readings`` into the hourly table. Unchanged rows are not rewritten.

    Returns:
        The updated table, with the merge ``action`` for each row. That column is not persisted.
    """
    table = "hourly_observations"
    keys = ["vds_id", "ts"]
    hourly = materialize(
        rollup_well_observed_hours(readings, store.read("station_versions"))
    )
    diff = materialize(
        compare_hours(store.read(table, build_partition_filter(hourly, table)), hourly)
    )
    store.commit(
        append=_split_inserts_and_updates(
            store, table, diff.filter("differs"), "action = 'inserted'"
        )
    )
    compact_if_needed(store, table)
    return skew_safe_join(
        store.read(table), diff.select(*keys, "action"), keys, "left"
    ).fillna({"action": "kept"})


def ingest_readings(
    store: Store, readings: DataFrame, delivery: str | None = None
) -> bool:
    """Ingest a delivery into the archive, ``five_minute_rollup`` and ``five_minute_stations`` in a single commit.

    Affected intervals are re-aggregated together with their archived readings. Returns whether the delivery was new.
    """
    delivery = _resolve_delivery("reading_archive", readings, delivery)
    if delivery.is_applied(store):
        return False
    table = summaries.ROLLUP
    keys = ["vds_id", "interval_start"]
    valid = readings.filter(HAS_READING_KEY)
    stored_readings = summaries.load_interval_readings(
        store, valid.selectExpr("vds_id", summaries.INTERVAL_START)
    )
    versions = summaries.summarized_versions(store)
    intervals = materialize(
        rollup_readings(
            valid.unionByName(stored_readings), versions, summaries.INTERVAL_SECONDS
        )
    )
    existing = store.read(table, build_partition_filter(intervals, table)).join(
        intervals, keys, "left_semi"
    )
    upserts = intervals.join(existing.selectExpr(*keys, "true AS known"), keys, "left")
    tables = _build_archive_appends(readings) | _split_inserts_and_updates(
        store, table, upserts, "known IS NULL"
    )
    tables["five_minute_stations"] = intervals.select("vds_id").subtract(
        store.read("five_minute_stations").distinct()
    )
    _commit_delivery(store, delivery, tables)
    return True


def archive_readings(
    store: Store, readings: DataFrame, delivery: str | None = None
) -> None:
    """Append a delivery to ``reading_archive``. Rows missing a station or timestamp go to ``unidentified_readings``.

    Partitioning by station would create millions of small files. Instead the archive is partitioned by year, and each
    file holds a range of stations sorted by station and time, so Parquet statistics handle the remaining pruning.
    """
    delivery = _resolve_delivery("reading_archive", readings, delivery)
    if not delivery.is_applied(store):
        _commit_delivery(store, delivery, _build_archive_appends(readings))


def archived_station_year(store: Store, vds_id: int, year: int) -> DataFrame:
    """Return the archived readings for one station and year. Partitions for other years are pruned."""
    return store.read("reading_archive", f"yr = {year:d} AND vds_id = {vds_id:d}")


def archive_manifest(store: Store) -> DataFrame:
    """Return the archive's row count, day count and timestamp range for each station and year."""
    daily_stats = aggregate(
        store.read("reading_archive"),
        ["vds_id", "date(ts) AS day"],
        "count(*) AS readings",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    return aggregate(
        daily_stats,
        ["vds_id", "year(day) AS yr"],
        "sum(readings) AS row_count",
        "count(*) AS day_count",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )


def store_reporting_sketches(
    store: Store, hourly: DataFrame, delivery: str | None = None
) -> None:
    """Append a delivery's daily sketches to ``reporting_sketches``. A day split across deliveries gets one for each."""
    delivery = _resolve_delivery("reporting_sketches", hourly, delivery)
    if not delivery.is_applied(store):
        _commit_delivery(
            store,
            delivery,
            {"reporting_sketches": build_daily_reporting_sketches(hourly)},
        )


def _commit_delivery(
    store: Store, delivery: Delivery, appends: dict[str, DataFrame]
) -> None:
    tables = appends | delivery.receipt(store)
    store.commit(append=tables)
    compact_if_needed(store, *(name for name in tables if name in TABLES))


def _split_inserts_and_updates(
    store: Store, table: str, df: DataFrame, is_new: str
) -> dict[str, DataFrame]:
    """Split rows into inserts, which are appended directly to the table, and updates, which await compaction."""
    inserts, updates = (
        df.filter(cond).select(store.schema(table).names)
        for cond in (is_new, f"NOT ({is_new})")
    )
    return upsert(store, table, updates) | {table: inserts}


def _resolve_delivery(table: str, df: DataFrame, name: str | None) -> Delivery:
    if name is None:
        count, checksum = df.selectExpr(
            "count(*)", "sum(CAST(xxhash64(string(struct(*))) AS DECIMAL(28)))"
        ).first()
        name = f"{count} rows, checksum {checksum}"
    return Delivery(table, name)


def _build_archive_appends(readings: DataFrame) -> dict[str, DataFrame]:
    return {
        "reading_archive": readings.filter(HAS_READING_KEY),
        "unidentified_readings": readings.filter(f"NOT ({HAS_READING_KEY})"),
    }
