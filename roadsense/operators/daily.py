"""Reports on daily counts: vehicle miles travelled (VMT), growth, rankings and outliers.

The VMT reports aggregate the raw feed. The others build on ``station_days``, which filters out error codes and
deduplicates resent rows to one row per station and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.functions.clock import is_weekend
from roadsense.functions.postmiles import facility_label, vehicle_miles
from roadsense.functions.values import is_finite
from roadsense.operators.history import asof_join_versions
from roadsense.operators.stations import filter_fully_linked
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join

# A yearly average needs at least a week of counts.
MIN_DAYS_PER_YEAR = 7


def annual_counts(daily: DataFrame) -> DataFrame:
    """Sum truck and vehicle counts per station and calendar year. Also supports streaming DataFrames."""
    return aggregate(
        daily,
        ["vds_id", "year(obs_day) AS obs_year"],
        "count(*) AS row_count",
        "sum(truckcnt) AS trucksum",
        "sum(vehcnt) AS vehsum",
    )


def annual_mainline_vmt(
    daily: DataFrame, flat_stations: DataFrame, links: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute annual truck and vehicle miles for geolocated mainline stations, using lengths from ``flat_stations``.

    Only years with positive truck and vehicle totals are included. Duplicates in ``flat_stations`` are preserved.
    """
    annual_totals = annual_counts(daily).filter("trucksum > 0 AND vehsum > 0")
    mainline = filter_fully_linked(links.filter("type_id = 'ML'"), points).drop(
        "freeway_dir"
    )
    return skew_safe_join(
        flat_stations.withColumnRenamed("id", "vds_id"),
        annual_totals.join(mainline, "vds_id"),
        ["vds_id"],
    ).selectExpr(
        "obs_year",
        f"{vehicle_miles('trucksum', 'length')} AS annual_truck_vmt",
        f"{vehicle_miles('vehsum', 'length')} AS annual_veh_vmt",
        "vds_id",
        "name",
        "type_id AS vdstype",
        "district_id AS district",
        f"{facility_label('freeway_id', 'freeway_dir')} AS facility",
        "lanes",
        "cal_pm",
        "abs_pm",
        "length",
        "latitude",
        "longitude",
        "gid",
        "x",
        "y",
    )


def vmt_rollup(annual_vmt: DataFrame) -> DataFrame:
    """Roll up ``annual_mainline_vmt`` by year and facility, with district subtotals and network-wide totals."""
    grouping_sets = [
        ["obs_year", "district", "facility"],
        ["obs_year", "district"],
        ["obs_year"],
    ]
    totals = (
        annual_vmt.filter(
            "obs_year IS NOT NULL AND facility IS NOT NULL AND length IS NOT NULL"
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr("count(DISTINCT vds_id) AS station_count"),
            F.expr("sum(annual_truck_vmt) AS truck_vmt"),
            F.expr("sum(annual_veh_vmt) AS veh_vmt"),
        )
    )
    level = "CASE WHEN district IS NULL THEN 'year' WHEN facility IS NULL THEN 'district' ELSE 'facility' END AS level"
    return totals.selectExpr(
        level, "*", "try_divide(truck_vmt, veh_vmt) AS truck_share"
    )


def versioned_vmt(daily: DataFrame, versions: DataFrame, links: DataFrame) -> DataFrame:
    """Compute annual truck and vehicle miles per mainline station, using the segment length as of each day."""
    daily_totals = aggregate(
        daily.filter("obs_day IS NOT NULL"),
        ["vds_id", "obs_day"],
        "count(*) AS counts",
        "sum(truckcnt) AS trucks",
        "sum(vehcnt) AS vehicles",
    )
    mainline = daily_totals.join(
        links.filter("type_id = 'ML'").selectExpr("vds_id"), "vds_id"
    )
    return aggregate(
        asof_join_versions(mainline, versions, "obs_day", summarized=True),
        ["vds_id", "year(obs_day) AS obs_year"],
        "sum(counts) AS row_count",
        "sum(IF(segment_length IS NULL, counts, 0)) AS rows_without_length",
        f"sum({vehicle_miles('trucks', 'segment_length')}) AS truck_vmt",
        f"sum({vehicle_miles('vehicles', 'segment_length')}) AS veh_vmt",
    )


def station_days(daily: DataFrame) -> DataFrame:
    """Deduplicate to the maximum valid ``volume`` and ``trucks`` per station-day, dropping days with no volume."""
    deduplicated = aggregate(
        daily.filter("vds_id IS NOT NULL AND obs_day IS NOT NULL"),
        ["vds_id", "obs_day"],
        f"max(IF(vehcnt >= 0 AND {is_finite('vehcnt')}, vehcnt, NULL)) AS volume",
        f"max(IF(truckcnt >= 0 AND {is_finite('truckcnt')}, truckcnt, NULL)) AS trucks",
    )
    return deduplicated.filter("volume IS NOT NULL")


def average_daily_traffic(daily: DataFrame) -> DataFrame:
    """Compute mean daily volume per station and calendar year, requiring ``MIN_DAYS_PER_YEAR`` observed days."""
    annual_averages = aggregate(
        station_days(daily),
        ["vds_id", "year(obs_day) AS obs_year"],
        "count(*) AS day_count",
        "avg(volume) AS daily_average",
    )
    return annual_averages.filter(f"day_count >= {MIN_DAYS_PER_YEAR}")


def annualized_traffic(daily: DataFrame, versions: DataFrame) -> DataFrame:
    """Estimate annual average daily traffic (``aadt``) and full-year VMT per station and year.

    Most stations have only a few weeks of counts, so summing the feed would greatly underestimate a year. Averaging
    within each day of the week and then across all seven avoids bias from uneven sampling. Each metric requires
    data for all seven. VMT uses the segment length as of each observed day.
    """
    day_of_week_averages = aggregate(
        asof_join_versions(station_days(daily), versions, "obs_day", summarized=True),
        ["vds_id", "year(obs_day) AS obs_year", "weekday(obs_day)"],
        "count(*) AS days",
        "avg(volume) AS volume",
        "avg(trucks) AS trucks",
        f"avg({vehicle_miles('volume', 'segment_length')}) AS miles",
    )
    annual_estimates = aggregate(
        day_of_week_averages,
        ["vds_id", "obs_year"],
        "sum(days) AS day_count",
        "IF(count(volume) = 7, avg(volume), NULL) AS aadt",
        "IF(count(trucks) = 7, avg(trucks), NULL) AS truck_aadt",
        "IF(count(miles) = 7, avg(miles), NULL) * dayofyear(make_date(obs_year, 12, 31)) AS annual_vmt",
    )
    return annual_estimates.filter("aadt IS NOT NULL")


def build_continuous_daily_series(daily: DataFrame, successors: DataFrame) -> DataFrame:
    """Combine daily volumes along each station replacement chain, using the final station's id as ``series_id``.

    A station represents its chain until it retires, so each day uses the reporting station that retires next, with
    ties broken by lowest id. A retired station is used only if no active station reported that day.

    Args:
        successors: output of ``network.find_station_successors``.
    """
    daily_volumes = station_days(daily).join(
        successors.selectExpr("id AS vds_id", "retired", "final_id"), "vds_id", "left"
    )
    precedence = "(retired <= obs_day) IS TRUE, retired IS NULL, abs(datediff(retired, obs_day)), vds_id"
    series = aggregate(
        daily_volumes,
        ["coalesce(final_id, vds_id) AS series_id", "obs_day"],
        f"min(struct({precedence}, volume)) AS source",
    )
    return series.selectExpr("series_id", "obs_day", "source.vds_id", "source.volume")


def compute_traffic_growth(daily: DataFrame, links: DataFrame) -> DataFrame:
    """Compute year-over-year growth per freeway, comparing only mainline stations with data in both years."""
    window = "OVER (PARTITION BY vds_id ORDER BY obs_year)"
    previous_average = f"IF(lag(obs_year) {window} = obs_year - 1, lag(daily_average) {window}, NULL) AS previous"
    matched = (
        average_daily_traffic(daily)
        .selectExpr("*", previous_average)
        .filter("previous IS NOT NULL")
    )
    freeway_totals = aggregate(
        matched.join(
            links.filter("type_id = 'ML' AND freeway_id IS NOT NULL"), "vds_id"
        ),
        ["freeway_id", "obs_year"],
        "count(*) AS station_count",
        "sum(daily_average) AS volume",
        "sum(previous) AS previous_volume",
    )
    return freeway_totals.selectExpr(
        "*", "try_divide(volume, previous_volume) AS growth_factor"
    )


def rank_busiest_stations(
    daily: DataFrame, links: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` mainline stations by average daily traffic in each district and year.

    Spark applies the limit within each task before the shuffle, which avoids a full sort of large districts.
    """
    mainline = links.filter("type_id = 'ML' AND district_id IS NOT NULL")
    rank_expr = "row_number() OVER (PARTITION BY district_id, obs_year ORDER BY daily_average DESC, vds_id) AS position"
    averages = average_daily_traffic(daily).join(mainline, "vds_id")
    ranked = averages.selectExpr(
        "district_id AS district",
        "obs_year",
        rank_expr,
        "vds_id",
        "day_count",
        "daily_average",
    )
    return ranked.filter(f"position <= {top_n}")


def compute_lane_change_effect(
    versions: DataFrame, daily: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare mean daily volume over the ``window_days`` before, and starting on, each station lane count change."""
    old_lanes = "lag(lanes) OVER (PARTITION BY id ORDER BY version) AS old_lanes"
    changes = versions.selectExpr(
        "id", "version", old_lanes, "lanes AS new_lanes"
    ).filter("old_lanes != new_lanes")
    day_offsets = changes.selectExpr(
        "*", f"explode(sequence({-window_days}, {window_days - 1})) AS offset"
    )
    window_dates = day_offsets.selectExpr(
        "*", "id AS vds_id", "date_add(version, offset) AS obs_day"
    )
    means = aggregate(
        window_dates.join(station_days(daily), ["vds_id", "obs_day"], "left"),
        changes.columns,
        "count(volume) FILTER (WHERE offset < 0) AS days_before",
        "avg(volume) FILTER (WHERE offset < 0) AS mean_before",
        "count(volume) FILTER (WHERE offset >= 0) AS days_after",
        "avg(volume) FILTER (WHERE offset >= 0) AS mean_after",
    )
    return means.selectExpr("*", "try_divide(mean_after, mean_before) AS ratio")


def find_daily_count_outliers(
    daily: DataFrame, mad_threshold: float = 6, min_days: int = 10
) -> DataFrame:
    """Find station-days more than ``mad_threshold`` median absolute deviations (MAD) from their group's median.

    Days are grouped by station, year and weekday versus weekend. Groups have at most 262 rows, so medians can be exact.
    """
    window = f"OVER (PARTITION BY vds_id, year(obs_day), {is_weekend('obs_day')})"
    with_median = station_days(daily).selectExpr(
        "vds_id",
        "obs_day",
        "volume",
        f"median(volume) {window} AS median_volume",
        f"count(*) {window} AS days",
    )
    with_mad = with_median.filter(f"days >= {min_days}").selectExpr(
        "* EXCEPT (days)",
        f"median(abs(volume - median_volume)) {window} AS median_deviation",
    )
    return with_mad.filter(
        f"median_deviation > 0 AND abs(volume - median_volume) > {mad_threshold} * median_deviation"
    )
