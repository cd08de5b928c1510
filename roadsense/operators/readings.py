"""Operators for raw 30-second lane readings, by far the largest table.

The feed contains duplicates and rows that arrive months late. It can also be heavily skewed, because
unconfigured controllers all report under the same station id. Wherever possible, readings are therefore
pre-aggregated by station and time bucket before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.functions import lanes as measures
from roadsense.functions.clock import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    time_bucket_start,
)
from roadsense.operators.history import asof_join_versions, compute_service_spans
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.registry import Registry
from roadsense.schemas import LANES

HAS_READING_KEY = "vds_id IS NOT NULL AND ts IS NOT NULL"
READINGS_PER_HOUR = 120
# Occupancy above this threshold is more likely to indicate a stuck loop detector than queued traffic.
HIGH_OCCUPANCY = 0.7


def aggregate_distinct_readings(
    readings: DataFrame,
    period_expr: str,
    period_col: str,
    *agg_exprs: str,
    slot: str | None = None,
) -> DataFrame:
    """Drop exact duplicate readings, then aggregate by station and ``period_expr``.

    Both steps share one shuffle by station and period, which also spreads a hot key across partitions. For long
    periods, pass a shorter time bucket as ``slot`` to avoid skew: rows are then deduplicated per bucket, and only
    partial aggregates are shuffled again.
    """
    bucketed = readings.filter(HAS_READING_KEY).selectExpr(
        "*", f"{period_expr} AS {period_col}"
    )
    if slot:
        bucketed = bucketed.selectExpr("*", f"{slot} AS _slot")
    return aggregate(
        bucketed.repartition("vds_id", "_slot" if slot else period_col).distinct(),
        ["vds_id", period_col],
        *agg_exprs,
    )


def enrich_readings(
    readings: DataFrame, versions: DataFrame, *, measure: bool = True
) -> DataFrame:
    """Add the effective station configuration, volume ``n``, occupancy ``o`` and coverage to each reading.

    Occupancy is averaged over the configured lanes, not the reporting ones. ``pctobs`` is the fraction of
    configured lanes that reported, and exceeds 1 where the configuration is out of date. For ``measure``, see
    ``asof_join_versions``.
    """
    return apply_configuration(
        aggregate_lanes(readings, *readings.columns), versions, measure=measure
    )


def aggregate_lanes(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and each reading's lane totals that do not depend on station configuration."""
    return readings.selectExpr(
        *passthrough_cols,
        f"{measures.lane_volume()} AS n",
        f"{measures.summed_occupancy()} AS o",
        f"{measures.lanes_reporting()} AS lane_counts",
    )


def apply_configuration(
    lane_totals: DataFrame, versions: DataFrame, *, measure: bool = True
) -> DataFrame:
    """As-of join ``aggregate_lanes`` output to ``versions`` and compute occupancy and coverage per configured lane."""
    source_cols = {"o": "o", "pctobs": "lane_counts"}
    return asof_join_versions(lane_totals, versions, "ts", measure=measure).withColumns(
        {
            name: F.expr(measures.per_configured_lane(source_col, "lanes"))
            for name, source_col in source_cols.items()
        }
    )


def rollup_readings(
    readings: DataFrame, versions: DataFrame, seconds: int = 300
) -> DataFrame:
    """Compute volume, occupancy, count-weighted speed and coverage per station and time bucket.

    Error codes are excluded and missing samples are not imputed.
    """
    if seconds <= 0 or 24 * SECONDS_PER_HOUR % seconds:
        raise ValueError(f"intervals of {seconds} seconds do not divide a day")
    intervals = aggregate_distinct_readings(
        readings,
        time_bucket_index("ts", seconds),
        "slot",
        "count(*) AS reading_count",
        f"sum({measures.valid_lane_volume()}) AS n",
        f"avg({measures.summed_occupancy()}) AS occupancy",
        f"{measures.mean_speed()} AS s",
        f"avg({measures.lanes_reporting()}) AS reporting",
    )
    with_start = intervals.selectExpr(
        "*", f"{time_bucket_start('slot', seconds)} AS interval_start"
    )
    # Versions take effect at midnight, so the configuration cannot change within an interval.
    return asof_join_versions(
        with_start, versions, "interval_start", summarized=True
    ).selectExpr(
        "vds_id",
        "interval_start",
        "reading_count",
        "n",
        f"{measures.per_configured_lane('occupancy', 'lanes')} AS o",
        "s",
        f"{measures.per_configured_lane('reporting', 'lanes')} AS pctobs",
    )


def rollup_well_observed_hours(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Roll up hours with at least half the expected readings, scaling their volume to a full hour."""
    hourly = rollup_readings(readings, versions, SECONDS_PER_HOUR).filter(
        f"2 * reading_count >= {READINGS_PER_HOUR}"
    )
    rounded_half_up = (
        f"(2 * n * {READINGS_PER_HOUR} + reading_count) DIV (2 * reading_count)"
    )
    return hourly.selectExpr(
        "vds_id", "interval_start AS ts", f"{rounded_half_up} AS n", "o", "s"
    )


def compare_hours(hourly: DataFrame, updates: DataFrame) -> DataFrame:
    """Label each row of ``updates`` with its upsert ``action`` and whether it ``differs`` from ``hourly``."""
    join_keys = ["vds_id", "ts"]
    matched = skew_safe_join(hourly, updates.select(*join_keys), join_keys, "left_semi")
    existing = aggregate(
        matched, join_keys, "count(*) AS copies", "min(struct(n, o, s)) AS stored"
    )
    return updates.join(existing, join_keys, "left").selectExpr(
        *updates.columns,
        "IF(copies IS NULL, 'inserted', 'updated') AS action",
        "(copies = 1 AND stored = struct(n, o, s)) IS NOT TRUE AS differs",
    )


def compute_daily_lane_health(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Classify the detector health of each configured lane for each day with readings."""
    lane_stats_exprs = ", ".join(
        f"""struct({lane} AS lane, count(*) AS reading_count, count(n{lane}) AS reported,
                   count_if(n{lane} = 0) AS zero_counts, count_if(n{lane} < 0) AS error_counts,
                   count_if(o{lane} > {HIGH_OCCUPANCY}) AS high_occupancy)"""
        for lane in LANES
    )
    daily = aggregate_distinct_readings(
        readings, "date(ts)", "obs_day", f"array({lane_stats_exprs}) AS tallies"
    )
    with_config = asof_join_versions(daily, versions, "obs_day", summarized=True)
    per_lane = with_config.selectExpr(
        "vds_id", "obs_day", "lanes", "inline(tallies)"
    ).filter("lane <= lanes")
    status_expr = """
        CASE WHEN reported = 0 THEN 'silent'
             WHEN 10 * error_counts > reported THEN 'erratic'
             WHEN 2 * high_occupancy > reported THEN 'stuck_on'
             WHEN zero_counts = reported THEN 'stuck_off'
             ELSE 'good' END AS status"""
    return per_lane.drop("lanes").selectExpr("*", status_expr)


def find_lane_configuration_mismatches(
    readings: DataFrame, versions: DataFrame
) -> DataFrame:
    """Find versions whose lane count differs from the most common reported count or is below the highest reporting lane."""
    daily = aggregate(
        readings.filter(HAS_READING_KEY),
        ["vds_id", "date(ts) AS day", f"{measures.lanes_reporting()} AS lane_counts"],
        "count(*) AS readings",
        f"max({measures.highest_lane()}) AS highest",
    )
    with_config = asof_join_versions(daily, versions, "day", summarized=True).filter(
        "version IS NOT NULL AND lane_counts > 0"
    )
    version_keys = ["vds_id", "version", "lanes"]
    lane_count_histogram = aggregate(
        with_config,
        [*version_keys, "lane_counts"],
        "sum(readings) AS readings",
        "max(highest) AS highest",
    )
    version_stats = aggregate(
        lane_count_histogram,
        version_keys,
        "sum(readings) AS reading_count",
        "max(struct(readings, lane_counts)).lane_counts AS usual_lanes",
        "max(highest) AS highest_lane",
    )
    return version_stats.filter("usual_lanes != lanes OR highest_lane > lanes")


def count_readings_outside_service(
    readings: DataFrame, registry: Registry
) -> DataFrame:
    """Count readings from stations that have no history, were not yet deployed or were already retired."""
    daily = aggregate(
        readings.filter(HAS_READING_KEY),
        ["vds_id AS id", "date(ts) AS day"],
        "count(*) AS readings",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    spans = compute_service_spans(registry.versions, registry.links).join(
        registry.stations, "id", "left_semi"
    )
    deployments = aggregate(registry.versions, ["id"], "min(version) AS deployed")
    service_dates = deployments.join(spans.selectExpr("id", "retired"), "id", "left")
    reason_expr = """
        CASE WHEN deployed IS NULL THEN 'no_history'
             WHEN day < deployed THEN 'before_deployment'
             WHEN day >= retired THEN 'after_retirement' END AS reason"""
    return aggregate(
        daily.join(service_dates, "id", "left")
        .selectExpr("*", reason_expr)
        .filter("reason IS NOT NULL"),
        ["id AS vds_id", "reason"],
        "sum(readings) AS reading_count",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )


def compute_lane_shares(readings: DataFrame) -> DataFrame:
    """Compute each lane's share of station volume and its mean speed per year."""

    def build_lane_stats_expr(lane: int) -> str:
        volume_expr = f"sum(greatest(n{lane}, 0))"
        return f"""struct({lane} AS lane, count_if(n{lane} >= 0) AS sample_count, {volume_expr} AS vehicles,
                          try_divide({volume_expr}, sum({measures.valid_lane_volume()})) AS share,
                          {measures.mean_speed([lane])} AS mean_speed)"""

    lane_stats_expr = (
        f"array({', '.join(map(build_lane_stats_expr, LANES))}) AS tallies"
    )
    yearly = aggregate_distinct_readings(
        readings, "year(ts)", "yr", lane_stats_expr, slot=time_bucket_index("ts", 300)
    )
    return yearly.selectExpr("vds_id", "yr", "inline(tallies)").filter(
        "sample_count > 0"
    )
