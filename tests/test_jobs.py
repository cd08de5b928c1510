"""Tests for store contents after the maintenance and traffic jobs run."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadsense import Dataset, Store
from roadsense.jobs import maintenance, setup, traffic, views
from roadsense.operators import integrity
from roadsense.operators.normal_form import NORMALIZED_TABLES, denormalize
from roadsense.registry import REGISTRY_TABLES
from roadsense.schemas import TABLES
from tests.support import make_arrow_table, assert_same_rows, table, to_sorted_tuples


def populate_store(store: Store, **tables) -> None:
    store.commit(
        {name: table(store.spark, name, rows) for name, rows in tables.items()}
    )


def station(id_: int, latitude=None, longitude=None) -> tuple:
    return id_, f"Site {id_}", "1.", 1.0, latitude, longitude


def point(gid: int, srid: int, x: float = -118.0, y: float = 34.0) -> tuple:
    return gid, srid, {"x": x, "y": y, "srid": srid}


def test_coordinate_correction_updates_stations_points_and_links_atomically(
    spark, store
):
    populate_store(
        store,
        stations=[
            station(1, 34, -118),
            station(2),
            station(3, 34),
            station(4, 34, -118),
        ],
        station_links=[(1, 7, 10, "E", "ML", 1, 2)],
        geom_points=[point(1, 4269), point(2, 4326)],
    )
    corrections = [
        {"id": 1, "latitude": 35, "longitude": 0},
        {"id": 2, "latitude": 33},
        {"id": 3, "longitude": -117},
    ]
    maintenance.correct_coordinates(
        store, table(spark, "flat_stations", [*corrections, {"id": 9, "latitude": 30}])
    )

    assert store.revision == 2
    updated_stations = [station(1, 35, -118), station(2, 33), station(3, 34, -117)]
    assert to_sorted_tuples(store.read("stations")) == [
        *updated_stations,
        station(4, 34, -118),
    ]
    assert to_sorted_tuples(store.read("station_links")) == [
        (1, 7, 10, "E", "ML", 3, 4),
        (3, None, None, None, None, 5, 6),
    ]
    new_points = [
        point(3, 4269, y=35),
        point(4, 4326, y=35),
        point(5, 4269, x=-117),
        point(6, 4326, x=-117),
    ]
    assert to_sorted_tuples(store.read("geom_points")) == [
        point(1, 4269),
        point(2, 4326),
        *new_points,
    ]


def test_delete_stations_cascades_to_fact_tables_unless_blocked(spark, store):
    links = [
        {"vds_id": 2, "freeway_id": 10},
        {"vds_id": 3, "gid_4326": 2},
        {"vds_id": 4, "district_id": 7, "type_id": "ML"},
    ]
    fact_rows = [(1,), (4,), (4,), (None,)]
    populate_store(
        store,
        stations=map(station, range(1, 6)),
        station_versions=[(1, 3, None, "2020-01-01")],
        station_links=links,
        hourly_observations=fact_rows,
        five_minute_stations=fact_rows,
    )
    report = maintenance.delete_stations(store, spark.range(1, 5))

    blocked = [
        (1, False, "versions", 0, 0),
        (2, False, "freeway", 0, 0),
        (3, False, "point", 0, 0),
    ]
    assert to_sorted_tuples(report) == [*blocked, (4, True, None, 2, 2)]
    assert to_sorted_tuples(store.read("stations"), "id") == [(1,), (2,), (3,), (5,)]
    assert all(
        to_sorted_tuples(store.read(name), "vds_id") == [(None,), (1,)]
        for name in maintenance.CASCADES
    )
    assert store.read("station_links").count() == 3


def test_delete_geometries_nulls_only_links_to_deleted_points(store):
    populate_store(
        store,
        geom_points=[point(1, 4269), point(2, 4326, y=95), point(3, 4269)],
        station_links=[(1, 7, 10, "E", "ML", 1, 2), (2, 7, 10, "E", "ML", 2, 3)],
    )
    maintenance.delete_geometries(
        store,
        integrity.find_obsolete_geometries(
            *store.read_all("geom_points", "station_links")
        ),
    )
    assert to_sorted_tuples(store.read("geom_points")) == [point(1, 4269)]
    assert to_sorted_tuples(store.read("station_links")) == [
        (1, 7, 10, "E", "ML", 1, None),
        (2, 7, 10, "E", "ML", 2, 3),
    ]


def test_widened_tables_preserve_values_and_accept_bigint_ids(spark, store):
    existing_rows = [(2**31 - 1, 3), (-(2**31), 4), (None, 5)]
    store.commit(
        {"counts": spark.createDataFrame(existing_rows, "vds_id INT, lanes INT")}
    )
    assert maintenance.widen_station_ids(store, {"counts": "vds_id"}) == ["counts"]
    store.commit(
        append={
            "counts": spark.createDataFrame(
                [(6_000_000_001, 6)], "vds_id LONG, lanes INT"
            )
        }
    )

    reopened = Store(spark, store.location)
    assert (
        maintenance.widen_station_ids(reopened, {"counts": "vds_id"}) == []
        and reopened.revision == store.revision
    )
    assert reopened.read("counts").dtypes == [("vds_id", "bigint"), ("lanes", "int")]
    assert_same_rows(reopened.read("counts"), [*existing_rows, (6_000_000_001, 6)])
    assert to_sorted_tuples(
        reopened.read("counts").filter("vds_id >= 2147483647"), "lanes"
    ) == [(3,), (6,)]


def test_normalized_export_round_trips_registry(spark, store, sample_dir):
    source = Store.starting_from(Dataset(spark, sample_dir), *REGISTRY_TABLES)
    for _ in range(2):
        setup.export_normalized(source, store)
    exported = {name: store.read(name) for name in NORMALIZED_TABLES}
    assert all(df.schema == TABLES[name] for name, df in exported.items())

    original = source.registry()
    # A row whose link columns are all null has no normalized counterpart.
    original = original._replace(links=original.links.dropna(thresh=2))
    for restored, expected in zip(denormalize(exported), original):
        assert_same_rows(restored, expected)


def create_database(folder: Path, **tables) -> str:
    folder.mkdir()
    for name in NORMALIZED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({"station_types": [(1, "ML"), (1, "ML")]}, "station_types is repeated"),
        (
            {"station_versions": [(1, None, None, "2020-01-01")]},
            "station_versions lacks a required value",
        ),
    ],
)
def test_import_commits_nothing_on_constraint_violation(
    store, tmp_path, tables, message
):
    with pytest.raises(ValueError, match=message):
        setup.import_normalized(store, create_database(tmp_path / "database", **tables))
    assert store.revision == 0


def test_republishing_reports_replaces_views(spark, sample_dir, empty_dir):
    session = spark.newSession()
    for folder, has_rows in ((sample_dir, True), (empty_dir, False)):
        assert len(views.publish_reports(Dataset(session, folder))) == 13
        assert (
            session.sql("SELECT count(*) > 0 FROM current_stations").first()[0]
            == has_rows
        )


def test_merge_hourly_observations_is_idempotent(spark, store):
    def make_readings(start: datetime, count: int) -> list[dict]:
        return [
            {"vds_id": 1, "ts": start + timedelta(seconds=30 * i), "n1": int(i == 0)}
            for i in range(count)
        ]

    ts_8am, ts_9am, ts_10am = (datetime(2022, 1, 3, hour) for hour in (8, 9, 10))
    populate_store(
        store,
        hourly_observations=[
            (1, ts_8am, 5),
            (1, ts_8am, 6),
            (1, ts_9am, 7),
            (1, ts_9am, 7),
            (None, None, 8),
        ],
    )
    readings = table(
        spark,
        "lane_readings",
        make_readings(ts_8am, 80)
        + make_readings(ts_9am, 59) * 2
        + make_readings(ts_10am, 60),
    )
    unchanged_rows = [(None, 8, "kept"), (ts_9am, 7, "kept"), (ts_9am, 7, "kept")]
    for action in ("inserted", "updated"):
        merged = traffic.merge_hourly_observations(store, readings)
        assert_same_rows(
            merged.select("ts", "n", "action"),
            [*unchanged_rows, (ts_8am, 2, "updated"), (ts_10am, 2, action)],
        )
        assert_same_rows(store.read("hourly_observations"), merged.drop("action"))
