"""Deduplication, gap filling and reports for hourly observations.

Most reports start from ``deduplicate_station_hours``. It returns one row per station and clock hour, so a station
that sends excessive rows cannot skew downstream windows and joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from roadsense.functions.clock import is_weekend, time_bucket_index, time_bucket_start
from roadsense.functions.lanes import plausible_speed
from roadsense.operators.history import (
    asof_join_versions,
    build_district_calendar,
    with_district,
)
from roadsense.operators.readings import HAS_READING_KEY
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join


def deduplicate_station_hours(hourly: DataFrame) -> DataFrame:
    """Return one row per station and clock hour, with start time ``ts``, index ``hour_no``, ``volume`` and ``speed``.

    Revised rows are merged by taking the maximum valid count and the minimum plausible speed. Either may be null.
    """
    deduplicated = aggregate(
        hourly.filter(HAS_READING_KEY),
        ["vds_id", f"{time_bucket_index('ts')} AS hour_no"],
        "max(IF(n >= 0, n, NULL)) AS volume",
        f"min({plausible_speed('s')}) AS speed",
    )
    return deduplicated.selectExpr("*", f"{time_bucket_start('hour_no')} AS ts")


def get_hourly_volumes(hourly: DataFrame) -> DataFrame:
    """Return the deduplicated station-hours that have a valid volume, without the ``speed`` column."""
    return deduplicate_station_hours(hourly.filter("n >= 0")).drop("speed")


def yearly_observations(hourly: DataFrame) -> DataFrame:
    """Compute total volume and unweighted mean occupancy and speed per station and year from the raw rows."""
    return aggregate(
        hourly,
        ["vds_id", "year(ts) AS yr"],
        "sum(n) AS n",
        "avg(o) AS o",
        "avg(s) AS s",
    )


def fill_hourly_gaps(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate hourly volumes over gaps of up to ``max_gap_hours``. Longer gaps stay entirely unfilled."""
    station_window = "OVER (PARTITION BY vds_id ORDER BY hour_no)"
    deltas = get_hourly_volumes(hourly).selectExpr(
        "*",
        f"lead(hour_no) {station_window} - hour_no AS stride",
        f"lead(volume) {station_window} - volume AS rise",
    )
    hours = deltas.selectExpr(
        "*",
        f"explode(sequence(0L, IF(stride <= {max_gap_hours + 1}, stride - 1, 0L))) AS ahead",
    )
    return hours.selectExpr(
        "vds_id",
        f"{time_bucket_start('hour_no + ahead')} AS ts",
        "volume + IF(ahead = 0, 0D, double(rise) * ahead / stride) AS volume",
        "ahead > 0 AS filled",
    )


def compute_hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Compute mean volume and volume-weighted speed per station, day type (weekday or weekend) and hour of day."""
    return aggregate(
        deduplicate_station_hours(hourly).filter("volume IS NOT NULL"),
        ["vds_id", f"{is_weekend('ts')} AS weekend", "hour(ts) AS hour_of_day"],
        "count(*) AS hour_count",
        "avg(volume) AS mean_volume",
        "try_divide(sum(volume * speed), sum(IF(speed IS NULL, 0, volume))) AS mean_speed",
    )


def find_peak_hours(hourly: DataFrame) -> DataFrame:
    """Return the peak hour and its volume share for each station-day with all 24 volumes. Ties go to the earliest."""
    days = aggregate(
        get_hourly_volumes(hourly),
        ["vds_id", "date(ts) AS obs_day"],
        "count(*) AS hours",
        "sum(volume) AS day_volume",
        "min(struct(-volume, hour(ts) AS hour)).hour AS peak_hour",
        "max(volume) AS peak_volume",
    )
    return (
        days.filter("hours = 24")
        .drop("hours")
        .selectExpr("*", "try_divide(peak_volume, day_volume) AS peak_share")
    )


def compute_corridor_performance(
    hourly: DataFrame, versions: DataFrame, links: DataFrame, free_flow_mph: int = 60
) -> DataFrame:
    """Compute vehicle miles, vehicle hours, travel time and delay per freeway, direction and hour.

    Only mainline segments with an observed volume and speed are included.
    """
    mainline = links.filter(
        "type_id = 'ML' AND freeway_id IS NOT NULL AND freeway_dir IS NOT NULL"
    )
    observed = (
        deduplicate_station_hours(hourly)
        .filter("volume IS NOT NULL AND speed IS NOT NULL")
        .join(mainline, "vds_id")
    )
    segments = asof_join_versions(observed, versions, "ts", summarized=True).filter(
        "segment_length > 0"
    )
    return aggregate(
        segments.selectExpr("*", "double(segment_length) AS length"),
        ["freeway_id", "freeway_dir", "ts"],
        "count(*) AS station_count",
        "double(sum(segment_length)) AS miles",
        "sum(volume * length) AS vmt",
        "sum(volume * length / speed) AS vehicle_hours",
        "sum(60 * length / speed) AS travel_minutes",
        f"sum(volume * length * greatest(1 / speed - 1D / {free_flow_mph}, 0D)) AS delay_hours",
    )


def compute_data_completeness(
    hourly: DataFrame,
    versions: DataFrame,
    links: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute the share of expected hours received per district and month, for stations listed at month start."""
    first, last = (
        f"DATE '{month.replace(day=1).isoformat()}'"
        for month in (first_month, last_month)
    )
    months_expr = f"""
        filter(sequence({first}, {last}, INTERVAL 1 MONTH),
               month -> version <= month AND (next_version IS NULL OR month < next_version)) AS months"""
    snapshot_months = build_district_calendar(versions, links).selectExpr(
        "district", "version", months_expr
    )
    district_versions = with_district(versions.selectExpr("id", "version"), links)
    station_months = skew_safe_join(
        district_versions, snapshot_months, ["district", "version"], spread_by=["id"]
    )
    expected = station_months.selectExpr(
        "id AS vds_id", "district", "explode(months) AS month_start"
    )

    in_range = f"ts >= CAST({first} AS TIMESTAMP_NTZ) AND ts < CAST(add_months({last}, 1) AS TIMESTAMP_NTZ)"
    volumes = get_hourly_volumes(hourly.filter(in_range))
    observed = aggregate(
        volumes,
        ["vds_id", "trunc(date(ts), 'month') AS month_start"],
        "count(*) AS hours",
    )
    totals = aggregate(
        expected.join(observed, ["vds_id", "month_start"], "left"),
        ["district", "month_start"],
        "count(*) AS expected_stations",
        "count(hours) AS reporting_stations",
        "coalesce(sum(hours), 0) AS observed_hours",
    )
    expected_hours = "expected_stations * day(last_day(month_start)) * 24"
    return totals.selectExpr(
        "*", f"observed_hours / ({expected_hours}) AS completeness"
    )
