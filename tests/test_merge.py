"""Tests for the merge rules and station reports, using a snapshot history small enough to verify by hand."""

from __future__ import annotations

import itertools
from datetime import date
from decimal import Decimal

import pytest

from roadsense import Dataset
from roadsense.operators import geometry, stations
from roadsense.operators.merge import load_snapshots
from roadsense.operators.readings import enrich_readings
from roadsense.operators.validation import LoadRules
from roadsense.registry import Registry
from roadsense.sources.scratch import materialize
from tests.serial_loader import SerialLoader
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    line,
    read_rows,
    registry,
    table,
    to_sorted_tuples,
    write_dataset,
)

LONG_ID = 7_000_000_003
MOVED_STATION_FIELDS = {
    "fwy": 110,
    "dir": "N",
    "district": 8,
    "state_pm": "R4.6",
    "abs_pm": 4.6,
}
SNAPSHOTS = {
    ("d07", "2020-01-10"): [
        line(
            701,
            state_pm="R4.500",
            abs_pm=4.5,
            latitude=34.01,
            longitude=-118.2,
            length=0.5,
            name="Alder St",
        ),
        line(
            702,
            dir="W",
            state_pm="10",
            latitude=34.02,
            longitude=-118.1,
            length=0,
            name=None,
            user_id_1="U702",
        ),
        line(0, fwy=99),
        line(LONG_ID, fwy=5, dir="S", lanes=4, length=0.75),
    ],
    ("d07", "2020-06-01"): [
        line(701, **MOVED_STATION_FIELDS, latitude=34.05, length=0.6, lanes=4),
        line(701, **MOVED_STATION_FIELDS, length=0.7, lanes=5),
    ],
    ("d07", "2021-03-15"): [
        line(
            701,
            **MOVED_STATION_FIELDS,
            latitude=0,
            longitude=0,
            length=0.6,
            type="HV",
            lanes=4,
            name="Alder Blvd",
        ),
        line(LONG_ID, fwy=5, dir="S", lanes=5, length=0.75),
    ],
    ("d08", "2020-02-01"): [
        line(
            801,
            fwy=15,
            dir="S",
            district=8,
            abs_pm=30.0,
            latitude=33.9,
            longitude=-117.5,
        )
    ],
}


def snapshot_rows(spark, snapshots):
    rows = [
        {"path": f"{district}_{day}", "line_no": line_no, "version": day, **row}
        for (district, day), lines in snapshots.items()
        for line_no, row in enumerate(lines, start=2)
    ]
    return table(spark, "snapshot_rows", reversed(rows))


def collect_station_points(loaded: Registry) -> list[tuple]:
    return to_sorted_tuples(
        geometry.attach_points(loaded.links, loaded.points),
        "vds_id",
        "gid_4269",
        "gid_4326",
        "x",
        "y",
    )


@pytest.fixture(scope="module")
def loaded(spark) -> Registry:
    merged, rejected = load_snapshots(registry(spark), snapshot_rows(spark, SNAPSHOTS))
    assert to_sorted_tuples(rejected, "fwy", "status") == [(99, "skipped")]
    return Registry(*map(materialize, merged))


def test_merge_applies_per_attribute_rules(loaded):
    overview_by_id = {
        row.id: row for row in stations.build_station_overview(loaded).collect()
    }
    expected_station = (
        701,
        "Alder Blvd",
        "R4.6",
        4.6,
        Decimal("34.05"),
        Decimal("-118.2"),
    )
    assert tuple(overview_by_id[701]) == (
        *expected_station,
        7,
        10,
        "E",
        "HV",
        3,
        date(2021, 3, 15),
        1,
        2,
    )
    assert (overview_by_id[702].name, overview_by_id[702].cal_pm) == ("U702", "10.")


def test_versions_keep_first_row_per_station_and_date(loaded):
    versions = to_sorted_tuples(
        loaded.versions, "id", "version", "lanes", "segment_length"
    )
    assert len(versions) == 7
    assert (701, date(2020, 6, 1), 4, Decimal("0.6")) in versions and (
        702,
        date(2020, 1, 10),
        3,
        None,
    ) in versions


def test_points_keep_initial_station_coordinates(loaded):
    assert collect_station_points(loaded) == [
        (701, 1, 2, -118.2, 34.01),
        (702, 3, 4, -118.1, 34.02),
        (801, 5, 6, -117.5, 33.9),
    ]


def test_follow_moves_creates_new_points_for_moved_stations(spark, loaded):
    df = snapshot_rows(
        spark,
        {
            ("d07", "2022-01-01"): [
                line(701, longitude=-118.3),
                line(702, latitude=34.02),
            ]
        },
    )
    merged, _ = load_snapshots(loaded, df, LoadRules(follow_moves=True))
    assert collect_station_points(merged)[:2] == [
        (701, 7, 8, -118.3, 34.05),
        (702, 3, 4, -118.1, 34.02),
    ]
    assert merged.points.count() == 8


def test_partial_coordinates_create_point_from_first_complete_pair(spark):
    lines = [
        line(1, latitude=31),
        line(1, latitude=32),
        line(1),
        line(1, longitude=-117),
        line(1, latitude=33),
    ]
    merged, _ = load_snapshots(
        registry(spark), snapshot_rows(spark, {("d07", "2022-01-01"): lines})
    )
    assert collect_station_points(merged) == [(1, 1, 2, -117.0, 32.0)]


def test_link_points_rejects_unsupported_srid(loaded):
    with pytest.raises(ValueError, match="3857"):
        geometry.link_points(loaded.links, loaded.links, srids=[3857])


def test_current_stations_require_point_and_latest_district_snapshot(loaded):
    current = stations.get_current_stations(loaded)
    assert to_sorted_tuples(stations.with_travel_order(current), "id", "ord_pm") == [
        (701, 4.6),
        (801, -30.0),
    ]
    assert to_sorted_tuples(stations.get_latest_stations(loaded), "id") == [
        (701,),
        (702,),
        (801,),
    ]
    assert to_sorted_tuples(stations.get_distinct_facilities(current)) == [
        (10, "E"),
        (15, "S"),
    ]


@pytest.mark.parametrize(
    ("corrected", "unlocated"), [(False, (None, None, 4)), (True, (5, "ML", 5))]
)
def test_every_station_is_either_active_or_retired(loaded, corrected, unlocated):
    active = stations.get_active_stations(loaded, corrected).collect()
    assert [row.id for row in active] == [701, 801, LONG_ID]
    assert (
        active[2].freeway_id,
        active[2].vdstype,
        active[2].latest_lanes,
    ) == unlocated
    assert to_sorted_tuples(
        stations.get_retired_stations(loaded, corrected), "id", "retired"
    ) == [(702, date(2020, 6, 1))]


def test_enrich_readings_uses_version_effective_at_reading_time(spark, loaded):
    expected = {
        "2020-01-09 23:59:30": (None, None, None),
        "2020-05-31 23:59:30": (date(2020, 1, 10), 0.1, 2 / 3),
        "2020-06-01 00:00:00": (date(2020, 6, 1), 0.075, 0.5),
        "2021-01-01 00:00:00": (date(2020, 6, 1), 0.075, 0.5),
        "2999-01-01 00:00:00": (date(2021, 3, 15), 0.075, 0.5),
    }
    readings = [
        {"vds_id": 701, "ts": ts, "n1": 4, "n2": 6, "o1": 0.1, "o2": 0.2}
        for ts in expected
    ]
    enriched = enrich_readings(table(spark, "lane_readings", readings), loaded.versions)
    actual = enriched.selectExpr(
        "string(ts)", "n", "lane_counts", "version", "o", "pctobs"
    )
    assert_same_rows(actual, [(ts, 10, 2, *values) for ts, values in expected.items()])


def test_points_match_serial_loader_for_all_short_coordinate_sequences(spark, tmp_path):
    presence_flags = list(itertools.product([False, True], repeat=2))
    sequences = [
        sequence
        for length in range(1, 5)
        for sequence in itertools.product(presence_flags, repeat=length)
    ]
    tables = {"stations": [], "station_links": [], "snapshot_rows": []}
    for id_, (stored_flags, link_flags, sequence) in enumerate(
        itertools.product([None, *presence_flags], presence_flags, sequences), 1
    ):
        if stored_flags:
            tables["stations"].append(
                (
                    id_,
                    "Old",
                    "1.",
                    1.0,
                    34 if stored_flags[0] else None,
                    -118 if stored_flags[1] else None,
                )
            )
        tables["station_links"].append(
            (
                id_,
                7,
                10,
                "E",
                "ML",
                1 if link_flags[0] else None,
                2 if link_flags[1] else None,
            )
        )
        for line_no, (has_latitude, has_longitude) in enumerate(sequence, 1):
            fields = line(
                id_,
                latitude=has_latitude * (34 + line_no),
                longitude=has_longitude * (-118 - line_no),
            )
            tables["snapshot_rows"].append(
                {
                    "path": f"{line_no}",
                    "line_no": id_,
                    "version": "2020-01-01",
                    **fields,
                }
            )

    data_dir = write_dataset(tmp_path, **tables)
    data = Dataset(spark, data_dir)
    merged, _ = load_snapshots(data.registry(), data.read("snapshot_rows"))
    expected = (
        SerialLoader(data_dir).load_rows(read_rows(data_dir, "snapshot_rows")).tables()
    )
    assert_same_rows(
        merged.points, make_arrow_table("geom_points", expected["geom_points"])
    )
    assert_same_rows(
        merged.links, make_arrow_table("station_links", expected["station_links"])
    )
