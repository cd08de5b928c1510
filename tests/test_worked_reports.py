"""Tests for reports and audits on small tables, with hand-calculated expected results. Invalid rows are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from roadsense.operators import daily, history, hourly, integrity, readings, stations
from tests.support import assert_same_rows, registry, table, to_sorted_tuples

# Station 1 has all links. 2 lacks a freeway, 3 a type and 4 a district. 5 references a point that only exists under
# the other SRID (4269), 6 is a ramp whose point has no geometry, and 7 has no direction.
LINKS = [
    (1, 7, 10, "E", "ML", 11, 12),
    (2, 7, None, "E", "ML", None, 22),
    (3, 7, 10, "E", None, None, 32),
    (4, None, 10, "E", "ML", None, 42),
    (5, 7, 10, "E", "ML", 51, 51),
    (6, 8, 5, "N", "OR", None, 62),
    (7, 8, 5, None, "ML", None, 72),
]
POINTS = [
    *(
        (gid, 4326, {"x": -float(gid), "y": 34.0, "srid": 4326})
        for gid in (12, 22, 32, 42, 72)
    ),
    *((gid, 4269, {"x": 0.0, "y": 0.0, "srid": 4269}) for gid in (11, 12, 51)),
    (62, 4326, None),
]
FLAT_STATIONS = [
    (1, "Alder", "W", 3, 0.5),
    (1, "Alder revised", "W", 4, None),
    *((id_, f"Site {id_}", "S", 2, 2) for id_ in (2, 3, 4, 5, 6, 6, 7, 9, None)),
]


@pytest.fixture(scope="module")
def mapped(spark):
    tables = {
        "flat_stations": FLAT_STATIONS,
        "station_links": LINKS,
        "geom_points": POINTS,
    }
    return [table(spark, table_name, rows) for table_name, rows in tables.items()]


def test_geoview_keeps_all_flat_rows_with_wgs84_point(mapped):
    assert to_sorted_tuples(
        stations.build_station_geoview(*mapped), "id", "lanes", "gid", "x"
    ) == [
        (1, 3, 12, -12),
        (1, 4, 12, -12),
        (2, 2, 22, -22),
        (3, 2, 32, -32),
        (4, 2, 42, -42),
        (6, 2, 62, None),
        (6, 2, 62, None),
        (7, 2, 72, -72),
    ]


def test_full_geoview_requires_all_links_and_keeps_flat_station_direction(mapped):
    columns = ("vds_id", "freeway_id", "freeway_dir", "type_id", "district_id")
    expected = (
        [(1, 10, "W", "ML", 7)] * 2
        + [(6, 5, "S", "OR", 8)] * 2
        + [(7, 5, "S", "ML", 8)]
    )
    assert (
        to_sorted_tuples(stations.build_station_geoview_full(*mapped), *columns)
        == expected
    )


def test_stations_with_data_ignores_duplicate_available_ids(spark, mapped):
    flat_stations_df, links_df, points_df = mapped
    available_df = table(
        spark, "five_minute_stations", [(1,), (1,), (2,), (7,), (9,), (None,)]
    )
    stations_df = stations.get_stations_with_data(
        flat_stations_df, available_df, links_df, points_df
    )
    assert to_sorted_tuples(stations_df, "id", "name") == [
        (1, "Alder"),
        (1, "Alder revised"),
        (7, "Site 7"),
    ]


def test_annual_vmt_requires_mainline_station_with_positive_truck_and_vehicle_counts(
    spark, mapped
):
    counts = [
        *[(1, "2021-12-31", 10, 100)] * 2,
        (1, "2021-01-01", None, -1),
        (1, "2022-01-01", 0, 100),
        (1, "2023-01-01", None, 100),
        (1, None, 2, 4),
        *((id_, "2021-06-01", 1, 3) for id_ in (2, 6, 7, None)),
    ]
    daily_counts_df = table(spark, "daily_counts", counts)
    assert to_sorted_tuples(
        daily.annual_counts(daily_counts_df).filter("vds_id = 1").drop("vds_id")
    ) == [
        (None, 1, 2, 4),
        (2021, 3, 20, 199),
        (2022, 1, 0, 100),
        (2023, 1, None, 100),
    ]
    vmt_df = daily.annual_mainline_vmt(daily_counts_df, *mapped)
    assert_same_rows(
        vmt_df.select(
            "vds_id",
            "obs_year",
            "lanes",
            "facility",
            "annual_truck_vmt",
            "annual_veh_vmt",
        ),
        [
            (1, None, 3, "10W", 1.0, 2.0),
            (1, None, 4, "10W", None, None),
            (1, 2021, 3, "10W", 10.0, 99.5),
            (1, 2021, 4, "10W", None, None),
            (7, 2021, 2, "5S", 2.0, 6.0),
        ],
    )


def test_yearly_means_are_unweighted_and_include_duplicates_and_error_codes(spark):
    hourly_rows = [
        *[(1, "2021-12-31 23:00", 100, 0.1, 60)] * 2,
        (1, "2021-01-01", -1, 0.4, None),
        (1, "2022-01-01", None, None, 255),
        (None, None, 5, None, None),
    ]
    expected = [
        (None, None, 5, None, None),
        (1, 2021, 199, 0.2, 60.0),
        (1, 2022, None, None, 255.0),
    ]
    assert_same_rows(
        hourly.yearly_observations(table(spark, "hourly_observations", hourly_rows)),
        expected,
    )


def test_version_is_effective_from_midnight_until_superseded(spark):
    version_dates = ("1901-05-05", "1985-01-01", "2021-01-31", "2021-03-01")
    versions_df = table(
        spark,
        "station_versions",
        [(1, lanes, None, day) for lanes, day in enumerate(version_dates, 1)],
    )
    assert to_sorted_tuples(
        history.get_versions_as_of(versions_df, datetime(2021, 3, 1)), "lanes"
    ) == [(4,)]
    assert to_sorted_tuples(
        history.get_versions_as_of(versions_df, datetime(2021, 2, 28, 23, 59)), "lanes"
    ) == [(3,)]

    expected_lanes_by_ts = {
        None: None,
        "1900-01-01": None,
        "1984-12-31": 1,
        "2021-01-30 23:59:59": 2,
        "2021-01-31": 3,
        "2021-02-15": 3,
        "2021-03-01": 4,
        "2021-04-01": 4,
        "9999-01-01": 4,
    }
    readings_df = table(
        spark, "lane_readings", [(1, ts) for ts in expected_lanes_by_ts]
    )
    far_future_df = table(spark, "station_versions", [(2, 9, None, "9999-12-31")])
    for history_df, measure in product(
        (versions_df, versions_df.union(far_future_df)), (True, False)
    ):
        actual = to_sorted_tuples(
            history.asof_join_versions(readings_df, history_df, "ts", measure=measure),
            "ts",
            "lanes",
        )
        assert [lanes for _, lanes in actual] == list(expected_lanes_by_ts.values())


def test_export_schema_renames_version_column(spark):
    tables = registry(
        spark,
        stations=[(id_, "Alder", "R4.5", 4.5) for id_ in (1, 2)],
        station_versions=[
            (1, 2, 0.4, "2020-01-01"),
            (1, 3, 0.5, "2021-01-01"),
            (2, 3, 0.5, "2021-01-01"),
        ],
        station_links=LINKS,
        geom_points=POINTS,
    )
    [row] = stations.to_export_schema(stations.get_current_stations(tables)).collect()
    assert (row.id, row.lanes, row.segment_length, row.version_ts) == (
        1,
        3,
        Decimal("0.5"),
        date(2021, 1, 1),
    )
    assert not {"version", "cal_pm_numeric"} & row.asDict().keys()


def test_five_minute_rollup_deduplicates_readings_and_ignores_error_codes(spark):
    duplicate_reading = {
        "vds_id": 1,
        "ts": "2022-01-03 08:00",
        "n1": 1,
        "n2": 3,
        "o1": 0.1,
        "o2": 0.3,
        "s1": 40,
        "s2": 120,
    }
    samples = [
        duplicate_reading,
        duplicate_reading,
        {"vds_id": 1, "ts": "2022-01-03 08:00", "n1": -1, "s1": 50},
        {
            "vds_id": 1,
            "ts": "2022-01-03 08:04:59",
            "n1": 6,
            "n2": 0,
            "o1": 0.2,
            "s1": 255,
            "s2": 10,
        },
        {"vds_id": 1, "ts": "2022-01-03 08:05"},
        {"vds_id": 2, "ts": "2022-01-03 08:00", "n1": 7},
        {"vds_id": None, "ts": "2022-01-03 08:00", "n1": 7},
        {"vds_id": 1, "n1": 7},
    ]
    versions_df = table(spark, "station_versions", [(1, 2, None, "2022-01-03")])
    window_start = datetime(2022, 1, 3, 8)
    assert_same_rows(
        readings.rollup_readings(table(spark, "lane_readings", samples), versions_df),
        [
            (1, window_start, 3, 10, 0.1, 100.0, 5 / 6),
            (1, window_start.replace(minute=5), 1, 0, 0.0, None, 0.0),
            (2, window_start, 1, 7, None, None, None),
        ],
    )


def test_check_keys_distinguishes_duplicates_from_conflicts(spark, mapped):
    counts = [
        (1, "2021-01-01", 1, 2),
        (1, "2021-01-02", 1, 2),
        (1, "2021-01-02", None, 2),
        (1, None, 1, 2),
    ]
    tables = {
        "flat_stations": mapped[0],
        "geom_points": mapped[2],
        "daily_counts": table(spark, "daily_counts", counts),
    }
    assert to_sorted_tuples(integrity.check_keys(tables)) == [
        ("daily_counts", 1, None, 1, 1),
        ("daily_counts", 1, datetime(2021, 1, 2), 2, 2),
        ("flat_stations", None, None, 1, 1),
        ("flat_stations", 1, None, 2, 2),
        ("flat_stations", 6, None, 2, 1),
        ("geom_points", 12, None, 2, 2),
    ]


def test_check_references_counts_orphan_rows_and_ignores_nulls(spark, mapped):
    tables = dict(zip(("flat_stations", "station_links", "geom_points"), mapped))
    tables["stations"] = table(
        spark, "stations", [(id_,) for id_ in (1, 2, 3, 4, 5, 7)]
    )
    assert to_sorted_tuples(integrity.check_references(tables)) == [
        ("flat_stations", "id", 6, 2),
        ("flat_stations", "id", 9, 1),
        ("station_links", "gid_4326", 51, 1),
        ("station_links", "vds_id", 6, 1),
    ]


def test_check_points_accepts_boundary_coordinates(spark):
    geometries = [
        (180, -90, 4326),
        (180.1, 0, 4326),
        (34, -118, 4269),
        (None, 91, 4326),
        (math.nan, 0, None),
    ]
    points = [
        (gid, 4326, dict(zip(("x", "y", "srid"), geom)))
        for gid, geom in enumerate(geometries)
    ]
    problems_df = integrity.check_points(
        table(spark, "geom_points", [*points, (9, 4326, None)])
    )
    assert to_sorted_tuples(problems_df, "gid", "problem") == [
        (1, "out_of_range"),
        (2, "out_of_range"),
        (2, "wrong_srid"),
        (3, "not_a_point"),
        (3, "out_of_range"),
        (4, "not_a_point"),
        (4, "wrong_srid"),
    ]
