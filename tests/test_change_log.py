"""Tests for the registry change log, with a reference that diffs a serially loaded registry after each batch."""

from __future__ import annotations

from datetime import date

import pytest

from roadsense import Dataset, Store
from roadsense.jobs import change_log, maintenance
from roadsense.registry import REGISTRY_TABLES
from tests.serial_loader import SerialLoader
from tests.support import assert_same_rows, table, to_sorted_tuples, write_dataset


def reference_change_log(data_dir: str, batches: list[list[dict]]) -> list[tuple]:
    loader, entries = SerialLoader(data_dir), []
    for batch_id, rows in enumerate(batches, 1):
        before = loader.normalized_rows()
        for key, row in loader.load_rows(rows).normalized_rows().items():
            if key not in before:
                entries.append((batch_id, *key, "insert", None))
            elif changed_fields := sorted(
                name for name in row if repr(row[name]) != repr(before[key][name])
            ):
                entries.append((batch_id, *key, "update", ",".join(changed_fields)))
    return entries


def assert_same_registry(replica: Store, source: Store) -> None:
    for name in (*REGISTRY_TABLES, "freeways"):
        assert_same_rows(replica.read(name), source.read(name))


def test_deletes_propagate_through_chained_replicas(spark, tmp_path):
    tables = {
        "stations": [(id_, "Site", "1.", 1.0, 34, -118) for id_ in (1, 2, 3)],
        "station_links": [(1, 7, 10, "E", "ML", 1, 2), (2, 7, 10, "E", "ML", 3, 4)],
        "geom_points": [(1, 4269), (2, 4326), (3, 4269), (4, 4326)],
    }
    data = Dataset(spark, write_dataset(tmp_path, **tables))
    primary, replica, downstream_replica = (
        Store.starting_from(data, *REGISTRY_TABLES) for _ in range(3)
    )
    for source in (primary, replica):
        change_log.start_log(source)
    maintenance.delete_stations(primary, spark.range(2, 5))
    maintenance.delete_geometries(primary, spark.range(2, 5).toDF("gid"))
    maintenance.correct_coordinates(
        primary, table(spark, "flat_stations", [{"id": 2, "latitude": 35}])
    )

    assert to_sorted_tuples(primary.read("geom_points"), "gid", "srid") == [
        (1, 4269),
        (2, 4269),
        (3, 4326),
    ]
    assert (
        change_log.sync_replica(replica, primary),
        change_log.sync_replica(downstream_replica, replica),
    ) == (3, 1)
    assert to_sorted_tuples(downstream_replica.read("stations"), "id") == [(1,), (2,)]
    assert_same_registry(downstream_replica, primary)
