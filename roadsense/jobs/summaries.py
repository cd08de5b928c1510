"""Sync the five-minute rollup and yearly vehicle miles traveled (VMT) with registry changes, including backdated ones.

The summaries checkpoint the last change log batch they reflect. A restatement reads the entries after that
checkpoint, recomputes the affected rows from the stored facts, and writes only those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.clock import time_bucket_index, time_bucket_start
from roadsense.jobs import change_log
from roadsense.jobs.changes import Batch, upsert
from roadsense.jobs.compaction import compact_if_needed
from roadsense.operators import restatement
from roadsense.operators.change_log import added_versions, withdrawn_versions
from roadsense.operators.daily import versioned_vmt
from roadsense.operators.readings import rollup_readings
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.sources.layouts import build_in_predicate
from roadsense.sources.scratch import materialize, materialize_observed
from roadsense.sources.store import Store

INTERVAL_SECONDS = 300
INTERVAL_START = f"{time_bucket_start(time_bucket_index('ts', INTERVAL_SECONDS), INTERVAL_SECONDS)} AS interval_start"

ROLLUP = "five_minute_rollup"
VMT = "versioned_vmt"
_CHECKPOINT_SERIES = "summaries"


def build_summaries(store: Store) -> None:
    """Compute both summaries from all stored facts and enable the registry change log."""
    change_log.start_log(store)
    daily, versions, links = store.read_all(
        "daily_counts", "station_versions", "station_links"
    )
    readings = store.read("lane_readings").union(store.read("reading_archive"))
    tables = {
        ROLLUP: rollup_readings(readings, versions, INTERVAL_SECONDS),
        VMT: versioned_vmt(daily, versions, links),
    }
    store.commit(tables | _latest_log_checkpoint(store).receipt(store))


def restate_summaries(store: Store) -> DataFrame:
    """Restate both summaries for all changes since the last checkpoint. Writes nothing if there are no changes.

    Returns:
        One row per restated ``vds_id`` and ``yr``, with the ``restated_intervals`` count and any ``vmt_action``.
    """
    checkpoint = Batch.last(store, _CHECKPOINT_SERIES)
    latest = _latest_log_checkpoint(store)
    if checkpoint.number < 0:
        raise ValueError(
            f"{store.location} has no summaries that follow its registry; build them first"
        )
    entries = change_log.read_entries_since(store, checkpoint.number)
    daily, versions, links = store.read_all(
        "daily_counts", "station_versions", "station_links"
    )
    changed = restatement.find_changed_spans(versions, added_versions(entries))
    withdrawn = restatement.find_withdrawn_spans(
        _exclude_logged_versions(versions, entries), withdrawn_versions(entries)
    )
    spans, first_month = materialize_observed(
        changed.union(withdrawn), "min(year(since) * 100 + month(since))"
    )

    candidates = store.read(
        ROLLUP, "false" if first_month is None else f"month >= {first_month}"
    )
    stale = restatement.filter_within_spans(
        candidates, spans.filter("lanes_changed"), "interval_start"
    )
    affected_versions = versions.join(
        spans.selectExpr("vds_id AS id"), "id", "left_semi"
    )
    intervals = materialize(
        rollup_readings(
            load_interval_readings(store, stale), affected_versions, INTERVAL_SECONDS
        )
    )
    type_changes = entries.filter("table_name = 'station_types'").selectExpr(
        "row_id AS vds_id"
    )
    vmt = materialize(
        restatement.compute_vmt_corrections(
            store.read(VMT), daily, versions, links, spans, type_changes
        )
    )

    if latest != checkpoint:
        upserts = vmt.filter("vmt_action != 'deleted'").drop("vmt_action")
        deletes = vmt.filter("vmt_action = 'deleted'")
        store.commit(
            latest.receipt(store),
            upsert(store, ROLLUP, intervals) | upsert(store, VMT, upserts, deletes),
        )
        compact_if_needed(store, ROLLUP, VMT)
    counts = aggregate(
        intervals,
        ["vds_id", "year(interval_start) AS yr"],
        "count(*) AS restated_intervals",
    )
    actions = vmt.selectExpr("vds_id", "obs_year AS yr", "vmt_action")
    return counts.join(actions, ["vds_id", "yr"], "full").fillna(
        {"restated_intervals": 0}
    )


def get_yearly_metrics(store: Store) -> DataFrame:
    """Return ``interval_count``, mean ``pctobs`` and ``veh_vmt`` for each ``vds_id`` and ``yr`` in either summary."""
    metrics = ("count(*) AS interval_count", "avg(pctobs) AS pctobs")
    coverage = aggregate(
        store.read(ROLLUP), ["vds_id", "year(interval_start) AS yr"], *metrics
    )
    vmt = store.read(VMT).selectExpr(
        "vds_id", "obs_year AS yr", "veh_vmt", "true AS has_vmt"
    )
    return coverage.join(vmt, ["vds_id", "yr"], "full")


def summarized_versions(store: Store) -> DataFrame:
    """Return station versions as of the checkpoint. New intervals use these too, so one restatement covers all rows."""
    versions = store.read("station_versions")
    checkpoint = Batch.last(store, _CHECKPOINT_SERIES)
    if checkpoint.number < 0:
        return versions
    return _exclude_logged_versions(
        versions, change_log.read_entries_since(store, checkpoint.number)
    )


def load_interval_readings(store: Store, intervals: DataFrame) -> DataFrame:
    """Load the readings for the given ``vds_id`` and ``interval_start`` pairs, scanning only their time range."""
    join_keys = ["vds_id", "interval_start"]
    bounds = (
        "collect_set(year(interval_start))",
        "string(min(interval_start))",
        "string(max(interval_start))",
    )
    requested, years, first, last = materialize_observed(
        intervals.select(*join_keys).distinct(), *bounds
    )
    readings = store.read("reading_archive", build_in_predicate("yr", years)).union(
        store.read("lane_readings")
    )
    time_filter = f"ts >= TIMESTAMP_NTZ '{first}' AND ts < TIMESTAMP_NTZ '{last}' + INTERVAL {INTERVAL_SECONDS} SECONDS"
    candidates = readings.filter(time_filter if years else "false").selectExpr(
        "*", INTERVAL_START
    )
    return skew_safe_join(candidates, requested, join_keys, "left_semi").drop(
        "interval_start"
    )


def _latest_log_checkpoint(store: Store) -> Batch:
    return Batch(_CHECKPOINT_SERIES, Batch.last(store, change_log.LOG_TABLE).number)


def _exclude_logged_versions(versions: DataFrame, entries: DataFrame) -> DataFrame:
    logged_versions = entries.filter("table_name = 'station_versions'").selectExpr(
        "row_id AS id", "version"
    )
    return versions.join(logged_versions, ["id", "version"], "left_anti")
