"""Streaming queries that maintain the traffic tables. Results do not depend on arrival order or batch boundaries.

Each ``start_*`` function takes a streaming DataFrame, from ``runner.read_feed`` or any other source, and a trigger
``interval`` that is passed to ``runner.start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadsense.functions.clock import latest_count, time_bucket_index, time_bucket_start
from roadsense.functions.lanes import valid_lane_volume, reading_fingerprint
from roadsense.jobs.changes import Batch
from roadsense.operators import sessions
from roadsense.operators.daily import annual_counts
from roadsense.operators.readings import (
    HAS_READING_KEY,
    apply_configuration,
    aggregate_lanes,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import null_safe_filter_join
from roadsense.session import min_shuffle_partitions
from roadsense.sources.layouts import build_partition_filter
from roadsense.sources.scratch import materialize
from roadsense.sources.store import Store
from roadsense.streaming import runner

# Each task builds a hash table that cannot spill, with one entry per version for each month it is in effect.
VERSIONS_PER_TASK = 150_000


def start_enriched_readings_stream(
    store: Store, readings: DataFrame, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each reading's totals to ``enriched_readings``, with the station configuration as of its timestamp.

    A query keeps the shuffle partition count of its first run, so it is raised per batch if ``versions`` outgrows it.
    """
    min_partitions = versions.count() // VERSIONS_PER_TASK

    def append_batch(totals_df: DataFrame, batch: Batch) -> None:
        with min_shuffle_partitions(totals_df.sparkSession, min_partitions):
            store.commit(
                batch.receipt(store),
                {"enriched_readings": apply_configuration(totals_df, versions)},
            )

    return runner.start(
        aggregate_lanes(readings, "vds_id", "ts"),
        store,
        "enriched_readings",
        append_batch,
        interval=interval,
    )


def start_district_hours_stream(
    store: Store, readings: DataFrame, links: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain reading, distinct station and vehicle counts per district and hour in ``district_hours``.

    Readings and station-hours are deduplicated across batches, so all three metrics are additive and can be
    applied as increments to the stored totals.
    """
    # Expand each reading into two rows: the reading itself and a station-hour marker with a null fingerprint.
    entries_expr = f"""inline(array(struct({reading_fingerprint()} AS reading, {valid_lane_volume()} AS vehicles),
                               struct(NULL AS reading, 0L AS vehicles)))"""
    entries_df = readings.filter(HAS_READING_KEY).selectExpr(
        "vds_id", f"{time_bucket_index('ts')} AS hour_no", entries_expr
    )
    districts_df = links.selectExpr("vds_id", "district_id AS district")
    table_name = "district_hours"
    key_cols = ["district", "hour_start"]
    sum_exprs = [
        f"sum({metric}) AS {metric}"
        for metric in ("reading_count", "station_count", "vehicles")
    ]

    def merge_batch(new_entries_df: DataFrame, batch: Batch) -> None:
        station_hours_df = aggregate(
            new_entries_df,
            ["vds_id", f"{time_bucket_start('hour_no')} AS hour_start"],
            "count(reading) AS reading_count",
            "count_if(reading IS NULL) AS station_count",
            "sum(vehicles) AS vehicles",
        )
        increments_df = materialize(
            aggregate(
                districts_df.join(station_hours_df, "vds_id", "right"),
                key_cols,
                *sum_exprs,
            )
        )
        existing_df = null_safe_filter_join(
            store.read(table_name, build_partition_filter(increments_df, table_name)),
            increments_df,
            key_cols,
        )
        runner.make_upsert_handler(store, table_name)(
            aggregate(existing_df.unionByName(increments_df), key_cols, *sum_exprs),
            batch,
        )

    return runner.start(
        runner.deduplicate_stream(entries_df),
        store,
        table_name,
        merge_batch,
        mode="update",
        interval=interval,
    )


def start_station_status_stream(
    store: Store, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per station in ``station_status``, with its latest reading and last vehicle detection time."""
    status_df = aggregate(
        readings.filter(HAS_READING_KEY).selectExpr(
            "vds_id", "ts", f"{valid_lane_volume()} AS volume"
        ),
        ["vds_id"],
        "count(*) AS reading_count",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        f"{latest_count('ts', 'volume')} AS last_volume",
        "max(IF(volume > 0, ts, NULL)) AS last_vehicle_ts",
    )
    upsert_batch = runner.make_upsert_handler(store, "station_status")
    return runner.start(
        status_df,
        store,
        "station_status",
        upsert_batch,
        mode="update",
        interval=interval,
    )


def start_reporting_sessions_stream(
    store: Store, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Sessionize readings into periods of continuous reporting. Read the result with ``read_reporting_sessions``.

    Each batch only appends the partial sessions formed by its new timestamps. A late sample can bridge sessions of
    any age, so they are merged on read, which keeps the cost of a batch independent of the history size.
    """

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        store.commit(
            batch.receipt(store),
            {
                "session_pieces": sessions.merge_sessions(
                    sessions.build_partial_sessions(batch_df)
                )
            },
        )

    samples_df = runner.deduplicate_stream(
        readings.filter(HAS_READING_KEY).selectExpr("vds_id", "ts")
    )
    return runner.start(
        samples_df,
        store,
        "session_pieces",
        append_batch,
        mode="update",
        interval=interval,
    )


def read_reporting_sessions(store: Store) -> DataFrame:
    """Return each station's sessions, including any still open, with the outage that precedes each one."""
    return sessions.with_outages(sessions.merge_sessions(store.read("session_pieces")))


def start_annual_counts_stream(
    store: Store, daily_counts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain truck and vehicle totals per station and year in ``annual_counts``."""
    totals_df = annual_counts(
        daily_counts.filter("vds_id IS NOT NULL AND obs_day IS NOT NULL")
    )
    upsert_batch = runner.make_upsert_handler(store, "annual_counts")
    return runner.start(
        totals_df,
        store,
        "annual_counts",
        upsert_batch,
        mode="update",
        interval=interval,
    )
