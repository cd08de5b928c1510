"""Tests for traffic and history reports on small synthetic datasets, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from roadsense.plans import (
    detectors,
    flow,
    lifecycle,
    loading,
    models,
    places,
    reports,
    volumes,
)
from tests.support import assert_same_rows, line, write_dataset

EIGHT_AM = datetime(2022, 1, 3, 8)
MONTHS = {month: date(2020, month, 1) for month in range(1, 6)}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


def make_mainline_registry(
    *stations: tuple[int, float, float | None]
) -> dict[str, list[tuple]]:
    """Build a registry of current stations on one facility from (id, postmile, length) tuples."""
    return {
        "stations": [(id_, "", "1.", postmile) for id_, postmile, _ in stations],
        "station_versions": [
            (id_, 3, length, "2020-01-01") for id_, _, length in stations
        ],
        "station_links": [(id_, 7, 10, "E", "ML", None, id_) for id_, *_ in stations],
        "geom_points": [(id_, 4326) for id_, *_ in stations],
    }


def test_lane_shares(run):
    duplicate_reading = {
        "vds_id": 1,
        "ts": EIGHT_AM,
        "n1": 2,
        "n2": 6,
        "n3": -1,
        "s1": 50,
        "s2": 255,
    }
    later_reading = {
        "vds_id": 1,
        "ts": "2022-09-01",
        "n1": 8,
        "n2": 0,
        "s1": 60,
        "s2": 30,
    }
    result = run(
        detectors.lane_shares,
        lane_readings=[
            duplicate_reading,
            duplicate_reading,
            later_reading,
            (1, "2023-01-01", 0),
            (None, EIGHT_AM, 9),
        ],
    )
    expected = [
        (2022, 1, 2, 10, 0.625, 58.0),
        (2022, 2, 2, 6, 0.375, None),
        (2023, 1, 1, 0, None, None),
    ]
    assert_same_rows(result.drop("vds_id"), expected)


def test_corridor_performance(run):
    hourly_rows = [
        (1, EIGHT_AM, 100, None, 45),
        (1, EIGHT_AM, 120, None, 30),
        (2, EIGHT_AM, 60, None, 80),
        (3, EIGHT_AM, 9, None, 9),
    ]
    tables = make_mainline_registry(
        (1, 1.0, 0.5), (2, 2.0, 2), (3, 3.0, None), (4, 4.0, 1)
    )
    result = run(
        flow.corridor_performance,
        **tables,
        hourly_observations=[*hourly_rows, (4, EIGHT_AM, 9, None, 255)],
    )
    assert_same_rows(result, [(10, "E", EIGHT_AM, 2, 2.5, 180.0, 3.5, 2.5, 1.0)])


def test_vmt_rollup(run):
    links = [
        (1, 7, 10, "E", "ML", None, 1),
        (2, 7, 5, "N", "ML", None, 1),
        (3, 8, 5, "N", "ML", None, 1),
    ]
    flat_stations = [
        (1, "", "E", 3, 1),
        (1, "", "E", 3, 1),
        (2, "", "N", 3, 3),
        (3, "", "N", 3, 5),
        (3, "", "N", 3, None),
    ]
    counts = [
        (1, "2022-01-01", 1, 10),
        (2, "2022-01-01", 6, 20),
        (3, "2022-01-01", 2, 4),
    ]
    tables = {
        "station_links": links,
        "geom_points": [(1, 4326)],
        "flat_stations": flat_stations,
        "daily_counts": counts,
    }
    result = run(volumes.vmt_rollup, **tables)
    assert_same_rows(
        result.drop("obs_year"),
        [
            ("facility", 7, "10E", 1, 2.0, 20.0, 0.1),
            ("facility", 7, "5N", 1, 18.0, 60.0, 0.3),
            ("facility", 8, "5N", 1, 10.0, 20.0, 0.5),
            ("district", 7, None, 2, 20.0, 80.0, 0.25),
            ("district", 8, None, 1, 10.0, 20.0, 0.5),
            ("year", None, None, 3, 30.0, 100.0, 0.3),
        ],
    )


def test_versioned_vmt(run):
    versions = [
        (1, 3, 2, "2022-02-01"),
        (1, 3, None, "2022-03-01"),
        (1, 3, 0.5, "2022-04-01"),
        (2, 1, 1, "2020-01-01"),
    ]
    counts = [
        (1, "2021-05-05", 1, 1),
        (1, "2022-02-01", 3, 10),
        (1, "2022-03-31", 5, 50),
        (2, "2022-02-01", 1, 1),
    ]
    counts += [(1, "2022-04-01", None, 8)] * 2
    links = [{"vds_id": 1, "type_id": "ML"}, {"vds_id": 2, "type_id": "OR"}]
    result = run(
        volumes.versioned_vmt,
        station_versions=versions,
        station_links=links,
        daily_counts=counts,
    )
    assert_same_rows(result, [(1, 2021, 1, 1, None, None), (1, 2022, 4, 1, 6.0, 28.0)])


def test_traffic_growth(run):
    count_periods = [
        (1, 2021, 7, 100),
        (1, 2022, 7, 110),
        (2, 2021, 9, 300),
        (2, 2022, 7, 390),
    ]
    count_periods += [(3, 2021, 6, 1), (3, 2022, 7, 9)]
    counts = [
        (id_, date(year, 1, 1 + offset), None, volume)
        for id_, year, days, volume in count_periods
        for offset in range(days)
    ]
    result = run(
        volumes.traffic_growth,
        **make_mainline_registry((1, 1.0, 1), (2, 2.0, 1), (3, 3.0, 1)),
        daily_counts=counts,
    )
    assert_same_rows(result, [(10, 2022, 2, 500.0, 400.0, 1.25)])


def test_daily_count_outliers(run):
    # The median is 100 and the median absolute deviation is 2, so 112 is just within the threshold and 87 is an outlier.
    mondays = [date(2022, 1, 3) + timedelta(weeks=week) for week in range(11)]
    counts = [
        (1, day, None, n)
        for day, n in zip(mondays, (87, 97, 98, 99, 100, 100, 100, 101, 102, 103, 112))
    ]
    counts += [(1, "2022-01-08", None, 5), (1, "2022-01-04", 1, -1)]
    result = run(volumes.daily_count_outliers, daily_counts=counts)
    assert_same_rows(result, [(1, mondays[0], 87.0, 100.0, 2.0)])


def test_impute_from_neighbours(run):
    hours = [EIGHT_AM + timedelta(hours=offset) for offset in range(26)]
    upstream_counts = [*range(10, 34), 50, 2]
    hourly_rows = [(1, ts, n) for ts, n in zip(hours, upstream_counts)]
    hourly_rows += [(2, ts, 2 * n - 10) for ts, n in zip(hours[:24], upstream_counts)]
    result = run(
        models.impute_from_neighbours,
        **make_mainline_registry((1, 1.0, 1), (2, 2.0, 1)),
        hourly_observations=hourly_rows,
    )
    assert_same_rows(
        result,
        [
            (2, hours[24], 1, 24, 2.0, -10.0, 90.0),
            (2, hours[25], 1, 24, 2.0, -10.0, 0.0),
        ],
    )


def test_continuous_service_periods(run):
    months_by_station = {1: (1, 2, 4, 5), 2: (3,), 3: (1,)}
    versions = [
        (id_, 3, None, MONTHS[month])
        for id_, months in months_by_station.items()
        for month in months
    ]
    assert_same_rows(
        run(
            lifecycle.service_spells,
            station_versions=versions,
            station_links=[(1, 7), (2, 7), (3, None)],
        ),
        [
            (1, 1, 7, MONTHS[1], MONTHS[2], 2, MONTHS[3]),
            (1, 2, 7, MONTHS[4], MONTHS[5], 2, None),
            (2, 1, 7, MONTHS[3], MONTHS[3], 1, MONTHS[4]),
        ],
    )


def test_configuration_periods(run):
    versions = [
        (1, 3, length, day)
        for length, day in zip((None, None, 0.5, 0.5, None), MONTHS.values())
    ]
    assert_same_rows(
        run(lifecycle.configuration_periods, station_versions=versions),
        [
            (1, MONTHS[1], MONTHS[3], MONTHS[2], 3, None, 2),
            (1, MONTHS[3], MONTHS[5], MONTHS[4], 3, Decimal("0.5"), 2),
            (1, MONTHS[5], None, MONTHS[5], 3, None, 1),
        ],
    )


def test_segment_coverage(run):
    # The segments run from 0 to 4, from 1 to 2, from 3 to 5 and from 8 to 9.
    tables = make_mainline_registry(
        (1, 2.0, 4), (2, 1.5, 1), (3, 4.0, 2), (4, 8.5, 1), (5, 20.0, None)
    )
    assert_same_rows(
        run(places.segment_coverage, **tables), [(10, "E", 4, 8.0, 6.0, 9.0)]
    )


def test_attribute_history(run):
    snapshot_lines = [
        ("c", 1, line(1)),
        ("a", 2, line(1, dir=None, fwy=5)),
        ("b", 2, line(1, name="Lost")),
    ]
    snapshot_lines.append(("d", 3, line(1, fwy=5)))
    rows = [
        {"path": path, "line_no": 2, "version": MONTHS[month], **fields}
        for path, month, fields in snapshot_lines
    ]
    assert_same_rows(
        run(loading.attribute_history, snapshot_rows=rows),
        [
            (1, MONTHS[2], "dir", MONTHS[1], "E", None),
            (1, MONTHS[2], "fwy", MONTHS[1], "10", "5"),
            (1, MONTHS[3], "dir", MONTHS[2], None, "E"),
        ],
    )


def test_reconcile_flat_stations(run):
    shared_fields = {"name": "Alder", "cal_pm": "1.", "abs_pm": 1.0}
    flat_stations = [
        {"id": 1, **shared_fields, "lanes": 4},
        {"id": 2, **shared_fields, "latitude": 0},
        {"id": 2, **shared_fields, "name": "alder"},
    ]
    result = run(
        reports.reconcile_flat_stations,
        stations=[{"id": id_, **shared_fields} for id_ in (1, 2, 3)],
        station_versions=[(1, 3, 1, "2020-01-01"), (1, 4, None, "2021-01-01")],
        flat_stations=[*flat_stations, {"id": 4}, {"id": None}],
    )
    unmatched = [(3, "registry_only", 0, None), (4, "flat_only", 1, None)]
    assert_same_rows(
        result, [(1, "same", 1, None), (2, "different", 2, "latitude,name"), *unmatched]
    )
