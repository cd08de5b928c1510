"""Imputation and forecasting models for detector measurements.

Each model is a set of per-group statistics, fitted by aggregation and applied with a join or a window. Training
therefore scales like any report, and no model has to fit on a single machine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from roadsense.functions.clock import is_weekend
from roadsense.functions.lanes import MAX_PLAUSIBLE_SPEED, plausible_speed
from roadsense.operators.daily import station_days
from roadsense.operators.history import asof_join_versions
from roadsense.operators.hourly import get_hourly_volumes
from roadsense.operators.readings import HAS_READING_KEY
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.sources.scratch import materialize

# Pseudo-count given to the prior when smoothing a group's mean towards that of its parent group.
PRIOR_WEIGHT = 2
# Forecast lookback window, in previous days of the same type (weekday or weekend).
FORECAST_DAYS = 12


def impute_from_neighbours(
    hourly: DataFrame, neighbours: DataFrame, min_training_hours: int = 24
) -> DataFrame:
    """Impute each station's missing hourly volumes by linear regression on its upstream neighbour.

    Args:
        neighbours: output of ``network.find_station_neighbours``.
    """
    volumes = get_hourly_volumes(hourly)
    upstream = volumes.selectExpr(
        "vds_id AS upstream_id", "hour_no", "ts", "volume AS upstream"
    )
    predictors = upstream.join(
        neighbours.selectExpr("id", "upstream_id"), "upstream_id"
    )
    paired = predictors.join(
        volumes.selectExpr("vds_id AS id", "hour_no", "volume"),
        ["id", "hour_no"],
        "left",
    )
    station_window = "OVER (PARTITION BY id)"
    training_predictor = "IF(volume IS NULL, NULL, upstream)"
    fitted = paired.selectExpr(
        "*",
        f"count(volume) {station_window} AS training_hours",
        f"regr_slope(volume, upstream) {station_window} AS slope",
        f"regr_intercept(volume, upstream) {station_window} AS intercept",
        f"min({training_predictor}) {station_window} < max({training_predictor}) {station_window} AS varies",
    )
    return fitted.filter(
        f"volume IS NULL AND varies AND training_hours >= {min_training_hours}"
    ).selectExpr(
        "id",
        "ts",
        "upstream_id",
        "training_hours",
        "slope",
        "intercept",
        "greatest(intercept + slope * upstream, 0D) AS volume_estimate",
    )


def estimate_speeds(
    hourly: DataFrame, versions: DataFrame, train_before: date
) -> DataFrame:
    """Predict a ``speed_estimate`` for each observation from ``train_before`` onwards, training on earlier ones.

    At a single-loop detector, speed is flow per lane divided by occupancy, times a vehicle length. Observations
    are binned by occupancy and by that ratio, and each bin's mean measured speed is the estimate. Sparse bins are
    smoothed towards the formula with a fitted length. Stations with unknown lanes use their occupancy bin's mean.
    """
    valid_readings = hourly.filter(f"{HAS_READING_KEY} AND n > 0 AND o > 0 AND o <= 1")
    cutoff = f"TIMESTAMP_NTZ '{train_before.isoformat()}'"
    bin_keys = ["occupancy_band", "ratio_band"]

    def with_bins(df: DataFrame) -> DataFrame:
        with_lanes = (
            asof_join_versions(df, versions, "ts")
            .drop("segment_length", "version")
            .distinct()
        )
        ratios = with_lanes.selectExpr(
            *hourly.columns, "IF(lanes > 0, least(n / lanes / o, 1e9), NULL) AS ratio"
        )
        # Bin widths are 2 percentage points of occupancy and 5% of the ratio, which bounds the model size.
        return ratios.selectExpr(
            "*",
            "floor(o * 50) AS occupancy_band",
            "coalesce(floor(ln(1 + ratio) * 20), -1) AS ratio_band",
        )

    training = with_bins(
        valid_readings.filter(f"ts < {cutoff} AND {plausible_speed('s')} IS NOT NULL")
    )
    model = materialize(
        aggregate(
            training,
            bin_keys,
            "count(*) AS hours",
            "sum(s) AS speeds",
            "sum(ln(s / ratio)) AS log_lengths",
        )
    )
    global_stats = model.selectExpr(
        """struct(sum(speeds) / sum(hours) AS speed,
                  exp(sum(log_lengths) / sum(IF(log_lengths IS NULL, NULL, hours))) AS length)"""
    )
    joined = skew_safe_join(
        with_bins(valid_readings.filter(f"ts >= {cutoff}")), model, bin_keys, "left"
    )
    smoothed_speed = _smoothed_mean_expr(
        "speeds", "hours", "coalesce(ratio * overall.length, overall.speed)"
    )
    estimate = f"IF(overall.speed IS NULL, NULL, least({smoothed_speed}, {MAX_PLAUSIBLE_SPEED})) AS speed_estimate"
    return joined.withColumn("overall", global_stats.scalar()).selectExpr(
        *hourly.columns, estimate
    )


def estimate_truck_counts(
    daily: DataFrame, links: DataFrame, train_before: date
) -> DataFrame:
    """Predict a ``truck_estimate`` for each station-day from ``train_before`` onwards, training on earlier ones.

    The estimate is the day's volume times the station's mean truck share for that day type (weekday or weekend).
    To handle stations with little or no training data, the share is smoothed towards the mean for the station's
    freeway and district, which is in turn smoothed towards the network mean.
    """
    roads = links.selectExpr("vds_id", "struct(district_id, freeway_id) AS road")
    days = (
        station_days(daily)
        .join(roads, "vds_id", "left")
        .selectExpr("*", f"{is_weekend('obs_day')} AS weekend")
    )
    cutoff = f"DATE '{train_before.isoformat()}'"

    training = days.filter(f"obs_day < {cutoff} AND trucks IS NOT NULL AND volume > 0")
    share_sum = "sum(least(trucks / volume, 1)) AS shares"
    by_station = materialize(
        aggregate(
            training, ["vds_id", "road", "weekend"], share_sum, "count(*) AS days"
        )
    )
    by_road = aggregate(
        by_station,
        ["road", "weekend"],
        "sum(shares) AS road_shares",
        "sum(days) AS road_days",
    )
    network = by_station.selectExpr(
        """struct(sum(shares) / sum(days) AS any_day,
                  sum(shares) FILTER (WHERE weekend) / sum(days) FILTER (WHERE weekend) AS weekends,
                  sum(shares) FILTER (WHERE NOT weekend) / sum(days) FILTER (WHERE NOT weekend) AS weekdays)"""
    )

    target_days = days.filter(f"obs_day >= {cutoff}").join(
        by_station.drop("road"), ["vds_id", "weekend"], "left"
    )
    joined = skew_safe_join(target_days, by_road, ["road", "weekend"], "left")
    network_share = (
        "coalesce(IF(weekend, network.weekends, network.weekdays), network.any_day)"
    )
    share = _smoothed_mean_expr(
        "shares", "days", _smoothed_mean_expr("road_shares", "road_days", network_share)
    )
    estimate = f"IF(network.any_day IS NULL, NULL, volume * least({share}, 1)) AS truck_estimate"
    return joined.withColumn("network", network.scalar()).selectExpr(
        "vds_id", "obs_day", "volume", "trucks", estimate
    )


def forecast_daily_volume(
    daily: DataFrame, start: date, min_history_days: int = 7
) -> DataFrame:
    """Return each station-day from ``start`` onwards with a ``forecast`` based only on earlier days.

    The forecast is a trimmed mean of the station's recent days of the same type (weekday or weekend). Dropping the
    highest and lowest keeps a single spike or outage from distorting later forecasts. If there are no such days,
    it falls back to the previous volume.
    """
    station_window = "OVER (PARTITION BY vds_id ORDER BY obs_day)"
    lookback_window = f"""OVER (PARTITION BY vds_id, weekend ORDER BY obs_day
                      ROWS BETWEEN {FORECAST_DAYS} PRECEDING AND 1 PRECEDING)"""
    days = station_days(daily).selectExpr(
        "vds_id",
        "obs_day",
        "volume",
        f"{is_weekend('obs_day')} AS weekend",
        f"row_number() {station_window} - 1 AS history",
        f"lag(volume) {station_window} AS latest",
    )
    stats = days.selectExpr(
        "*",
        *(
            f"{fn}(volume) {lookback_window} AS _{fn}"
            for fn in ("count", "sum", "min", "max")
        ),
    )
    trimmed_mean = (
        "IF(_count > 2, (_sum - _min - _max) / (_count - 2), _min / 2 + _max / 2)"
    )
    # Clamp to the input range to keep the forecast finite and non-negative despite rounding errors.
    forecast = (
        f"coalesce(least(greatest({trimmed_mean}, _min), _max), latest) AS forecast"
    )
    target_days = stats.filter(
        f"obs_day >= DATE '{start.isoformat()}' AND history >= {min_history_days}"
    )
    return target_days.selectExpr("vds_id", "obs_day", "volume", forecast)


def _smoothed_mean_expr(total: str, count: str, prior: str) -> str:
    """Build a SQL expression for a group mean smoothed towards ``prior``. Empty groups evaluate to the prior."""
    return f"((coalesce({total}, 0D) + {PRIOR_WEIGHT} * {prior}) / (coalesce({count}, 0) + {PRIOR_WEIGHT}))"
