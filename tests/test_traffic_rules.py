"""Boundary tests for traffic report thresholds, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from roadsense.operators import congestion, daily, hourly, readings
from tests.support import assert_same_rows, table, to_sorted_tuples

MONDAY = date(2024, 1, 1)


def hour(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=offset)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def make_road_stations(spark, *gaps: float):
    """Build stations 1, 2, ... on one facility, separated by the given gaps in miles."""
    rows = [(id_, 10, "E", id_ + 1, gap) for id_, gap in enumerate(gaps, start=1)]
    schema = "id LONG, freeway_id INT, freeway_dir STRING, downstream_id LONG, gap_miles DOUBLE"
    return spark.createDataFrame([*rows, (len(gaps) + 1, 10, "E", None, None)], schema)


def make_hourly_speeds(spark, *rows: tuple[int, int, float]):
    return table(
        spark,
        "hourly_observations",
        [{"vds_id": id_, "ts": hour(offset), "s": mph} for id_, offset, mph in rows],
    )


def test_fills_six_hour_gap_but_not_seven_hour_gap(spark):
    counts = [(1, hour(0), 0), (1, hour(3), -1), (1, hour(7), 70), (1, hour(15), 5)]
    filled_df = hourly.fill_hourly_gaps(table(spark, "hourly_observations", counts))
    expected = [(1, hour(offset), 10.0 * offset, 0 < offset < 7) for offset in range(8)]
    assert to_sorted_tuples(filled_df) == [*expected, (1, hour(15), 5.0, False)]


def test_congestion_episode_spans_midnight_but_ends_at_35_mph_or_error_code(spark):
    speeds_df = make_hourly_speeds(
        spark,
        (1, 23, 10),
        (1, 24, 20),
        (1, 24, 60),
        (1, 25, 35),
        (1, 26, 34),
        (1, 27, 0),
        (1, 28, 30),
    )
    actual = to_sorted_tuples(
        congestion.congestion_episodes(speeds_df),
        "first_hour",
        "hour_count",
        "mean_speed",
    )
    assert actual == [(hour(23), 2, 15), (hour(26), 1, 34), (hour(28), 1, 30)]


def test_congestion_region_connects_nearby_stations_only_within_same_hour(spark):
    congested_cells = [(1, 8), (1, 10), (2, 8), (2, 9), (2, 10), (3, 9), (4, 10)]
    regions_df = congestion.congestion_regions(
        make_hourly_speeds(spark, *((*cell, 20) for cell in congested_cells)),
        make_road_stations(spark, 3.0, 3.1, 1.0),
    )
    actual = to_sorted_tuples(
        regions_df, "first_station", "first_hour", "cell_count", "station_count"
    )
    assert actual == [(1, hour(8), 5, 2), (3, hour(9), 1, 1), (4, hour(10), 1, 1)]


def test_bottleneck_requires_congestion_with_free_flow_downstream(spark):
    speeds_df = make_hourly_speeds(
        spark,
        (1, 8, 30),
        (2, 8, 50),
        (1, 9, 30),
        (2, 9, 49),
        (1, 10, 35),
        (2, 10, 70),
        (1, 11, 10),
    )
    assert to_sorted_tuples(
        congestion.bottlenecks(speeds_df, make_road_stations(spark, 1.0))
    ) == [(1, 2, 3, 1, 1, 20.0)]


def test_lane_health_uses_first_matching_status(spark):
    samples = [
        {
            "vds_id": 1,
            "ts": hour(i),
            "n1": -1 if i < 1 else 3,
            "n2": -1 if i < 2 else 3,
            "n3": 0,
            "n4": 0,
            "n6": 1,
        }
        | {"o3": 0.8 if i < 6 else 0.1, "o4": 0.8 if i < 5 else 0.7}
        for i in range(10)
    ]
    versions_df = table(spark, "station_versions", [(1, 5, None, MONDAY)])
    health_df = readings.compute_daily_lane_health(
        table(spark, "lane_readings", samples * 2), versions_df
    )
    expected = {1: "good", 2: "erratic", 3: "stuck_on", 4: "stuck_off", 5: "silent"}
    assert dict(to_sorted_tuples(health_df, "lane", "status")) == expected


def test_lane_change_effect_compares_28_day_windows_around_change_date(spark):
    versions_df = table(
        spark,
        "station_versions",
        [(1, 2, None, day(-90)), (1, 3, None, day(0)), (1, 3, None, day(9))],
    )
    counts = [
        (1, day(offset), None, volume)
        for offset, volume in [(-29, 999), (-28, 100), (0, 140), (27, 160), (28, 999)]
    ]
    effect_df = daily.compute_lane_change_effect(
        versions_df, table(spark, "daily_counts", counts)
    )
    assert to_sorted_tuples(effect_df) == [(1, day(0), 2, 3, 1, 100, 2, 150, 1.5)]


def test_extra_sundays_do_not_lower_annual_average(spark):
    counts = [
        (1, day(offset), None, 300 if offset % 7 == 6 else 1000)
        for offset in (*range(7), 13, 20, 27)
    ]
    partial_week_counts = [(2, day(offset), None, 1000) for offset in range(6)]
    versions_df = table(spark, "station_versions", [(1, 3, 0.5, MONDAY)])
    annualized_df = daily.annualized_traffic(
        table(spark, "daily_counts", counts + partial_week_counts), versions_df
    )
    assert_same_rows(annualized_df, [(1, 2024, 10, 900.0, None, 900 * 0.5 * 366)])


def test_daily_series_switches_to_successor_on_retirement_date(spark):
    succession_df = spark.createDataFrame(
        [(1, day(2), 2)], "id LONG, retired DATE, final_id LONG"
    )
    counts = [(1, day(offset), None, 10) for offset in (1, 2, 3)] + [
        (2, day(offset), None, 20) for offset in (0, 1, 2)
    ]
    series_df = daily.build_continuous_daily_series(
        table(spark, "daily_counts", counts), succession_df
    )
    assert to_sorted_tuples(series_df) == [
        (2, day(0), 2, 20),
        (2, day(1), 1, 10),
        (2, day(2), 2, 20),
        (2, day(3), 1, 10),
    ]
