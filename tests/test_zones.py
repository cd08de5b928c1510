"""Tests for road segments and their grid cell shares, using hand-computed expected values."""

from __future__ import annotations

from roadsense.operators import zones
from tests.support import assert_same_rows, registry, table, to_sorted_tuples

# Stations 1 to 3 are close neighbors, 4 is too far from 3 to connect, and 5 has an invalid longitude.
STATION_COORDINATES = {
    1: (-1.0, 0.5),
    2: (3.0, 0.5),
    3: (7.0, 3.5),
    4: (20.25, -0.25),
    5: (200.0, 0.0),
}


def make_road_stretches(spark):
    tables = registry(
        spark,
        stations=[(id_, "", "1.", float(id_)) for id_ in STATION_COORDINATES],
        station_versions=[(id_, 3, 1, "2020-01-01") for id_ in STATION_COORDINATES],
        station_links=[
            (id_, 7, 10, "E", "ML", None, id_) for id_ in STATION_COORDINATES
        ],
        geom_points=[
            (id_, 4326, {"x": x, "y": y, "srid": 4326})
            for id_, (x, y) in STATION_COORDINATES.items()
        ],
    )
    return zones.build_road_segments(tables, reach_degrees=5)


def test_segments_extend_to_midpoints_and_zone_shares_are_length_weighted(spark):
    segments_df = make_road_stretches(spark)
    assert to_sorted_tuples(segments_df, "vds_id", "length", "wkt") == [
        (1, 2.0, "LINESTRING(-1.0 0.5, 1.0 0.5)"),
        (2, 4.5, "LINESTRING(1.0 0.5, 3.0 0.5, 5.0 2.0)"),
        (3, 2.5, "LINESTRING(5.0 2.0, 7.0 3.5)"),
        (4, 0.0, "POINT(20.25 -0.25)"),
    ]
    shares_df = zones.compute_zone_shares(segments_df, cell_degrees=2)
    station_2_shares = [
        (2, 0, 0, 1 / 4.5),
        (2, 1, 0, 2.25 / 4.5),
        (2, 2, 0, 1.25 / 4.5),
    ]
    half_shares = [(1, -1, 0, 0.5), (1, 0, 0, 0.5), (3, 2, 1, 0.5), (3, 3, 1, 0.5)]
    assert_same_rows(shares_df, [*station_2_shares, *half_shares, (4, 10, -1, 1.0)])

    vmt_df = table(
        spark,
        "versioned_vmt",
        [(1, 2022, 1, 0, None, 10), (2, 2022, 1, 0, 18, 90), (5, 2022, 1, 0, 1, 7)],
    )
    expected_cells = [
        (-1, 0, 1, None, 5.0),
        (0, 0, 2, 4.0, 25.0),
        (1, 0, 1, 9.0, 45.0),
        (2, 0, 1, 5.0, 25.0),
    ]
    assert_same_rows(
        zones.compute_zone_vehicle_miles(vmt_df, shares_df).drop("obs_year"),
        [*expected_cells, (None, None, 1, 1.0, 7.0)],
    )
