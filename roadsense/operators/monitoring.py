"""Network-wide feed metrics, computed from fixed-size summaries that can be merged across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.lanes import MAX_PLAUSIBLE_SPEED
from roadsense.operators.readings import HAS_READING_KEY
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.schemas import LANES

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Sketches with 2 ** 14 registers have a standard error of 0.8% and take 8 KB.
SKETCH_BITS = 14


def compute_speed_percentiles(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of plausible lane speeds per district and hour of day."""
    speeds_expr = f"array({', '.join(f's{lane}' for lane in LANES)}) AS speeds"
    lane_speeds = readings.filter(HAS_READING_KEY).selectExpr(
        "vds_id", "hour(ts) AS hour_of_day", speeds_expr
    )
    districts = links.filter("district_id IS NOT NULL").selectExpr(
        "vds_id", "district_id AS district"
    )
    with_district = skew_safe_join(lane_speeds, districts, ["vds_id"])
    samples = with_district.selectExpr(
        "district", "hour_of_day", "explode(speeds) AS speed"
    )
    percentiles = aggregate(
        samples.filter(f"speed > 0 AND speed <= {MAX_PLAUSIBLE_SPEED}"),
        ["district", "hour_of_day"],
        "count(*) AS sample_count",
        f"percentile_approx(speed, array(0.15, 0.5, 0.85), {PERCENTILE_ACCURACY}) AS found",
    )
    return percentiles.selectExpr(
        "* EXCEPT (found)", "found[0] AS p15", "found[1] AS p50", "found[2] AS p85"
    )


def build_daily_reporting_sketches(hourly: DataFrame) -> DataFrame:
    """Compute each day's observation count and a HyperLogLog sketch of its reporting stations."""
    station_counts = aggregate(
        hourly.filter(HAS_READING_KEY),
        ["date(ts) AS obs_day", "vds_id"],
        "count(*) AS row_count",
    )
    sketch_expr = f"hll_sketch_agg(vds_id, {SKETCH_BITS}) AS stations"
    return aggregate(
        station_counts, ["obs_day"], "sum(row_count) AS row_count", sketch_expr
    )


def count_reporting_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporting stations per day, month and year by merging one or more sketches per day."""
    periods_expr = "map('day', obs_day, 'month', trunc(obs_day, 'month'), 'year', trunc(obs_day, 'year'))"
    return aggregate(
        sketches.selectExpr("*", f"explode({periods_expr}) AS (period, period_start)"),
        ["period", "period_start"],
        "sum(row_count) AS row_count",
        "hll_sketch_estimate(hll_union_agg(stations)) AS station_estimate",
    )


def find_dominant_reporters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the station ids that account for at least ``min_share`` of all readings.

    Counts are exact, since partial aggregation keeps the shuffle small for a single count per station.
    """
    counts = aggregate(
        readings.filter("vds_id IS NOT NULL"), ["vds_id"], "count(*) AS row_estimate"
    )
    with_total = counts.withColumn(
        "total_rows", counts.selectExpr("sum(row_estimate)").scalar()
    )
    return with_total.filter(f"row_estimate >= {min_share} * total_rows")
