"""Tests for snapshot withdrawal and its propagation to reports, replicas and summaries."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from roadsense import Store, cli
from roadsense.jobs import summaries
from roadsense.jobs.compaction import compact
from roadsense.jobs.maintenance import withdraw_snapshots
from roadsense.operators.daily import versioned_vmt
from roadsense.operators.readings import rollup_readings
from roadsense.plans import lifecycle, upkeep
from tests.support import count_rows_written, table, to_sorted_tuples, write_dataset

VERSIONS_TABLE = "station_versions"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2022, month, 1) for month in range(1, 5))


def make_snapshots(spark, *snapshot_keys: tuple):
    return spark.createDataFrame(snapshot_keys, "district INT, version DATE")


def populate_store(
    store: Store, versions: list[tuple], district_by_station: dict[int, int]
) -> None:
    links = [
        (id_, district, 10, "E", "ML") for id_, district in district_by_station.items()
    ]
    tables = {VERSIONS_TABLE: versions, "station_links": links}
    store.commit(
        {
            table_name: table(store.spark, table_name, rows)
            for table_name, rows in tables.items()
        }
    )


def test_detects_partial_snapshots_and_reverts_their_retirements(spark, tmp_path):
    station_ids_by_date = {
        date(2021, 12, 1): [1],
        JANUARY: range(1, 7),
        FEBRUARY: [1, 7],
        MARCH: [1, 2, 3],
        APRIL: [1, 4],
    }
    versions = [
        (id_, 3, 1, day) for day, ids in station_ids_by_date.items() for id_ in ids
    ]
    # District 8 drops from three stations to one, but its snapshots are more than a year apart.
    versions += [
        (8, 3, 1, APRIL),
        *((id_, 3, 1, date(2021, 3, 31)) for id_ in (8, 9, 10)),
    ]
    links = [(id_, 7 if id_ < 8 else 8) for id_ in range(1, 11)]
    data_dir = write_dataset(tmp_path, station_versions=versions, station_links=links)

    assert to_sorted_tuples(lifecycle.partial_snapshots(spark, data_dir)) == [
        (7, FEBRUARY, 2, 6),
        (7, APRIL, 2, 6),
    ]
    assert to_sorted_tuples(upkeep.withdraw_partial_snapshots(spark, data_dir)) == [
        (1, 7, None, MARCH, None, 2, "none"),
        (2, 7, APRIL, MARCH, None, 0, "reinstated"),
        (3, 7, APRIL, MARCH, None, 0, "reinstated"),
        (4, 7, None, JANUARY, MARCH, 1, "retired"),
        (5, 7, FEBRUARY, JANUARY, MARCH, 0, "redated"),
        (6, 7, FEBRUARY, JANUARY, MARCH, 0, "redated"),
        (7, 7, MARCH, None, None, 1, "unlisted"),
    ]


@pytest.mark.parametrize(("district", "left"), [(7, range(5, 100)), (8, range(5))])
def test_withdrawal_reads_one_partition_and_minimizes_rows_written(
    spark, store, capsys, district, left
):
    versions = [(id_, 3, 1, day) for id_ in range(100) for day in (JANUARY, FEBRUARY)]
    populate_store(store, versions, {id_: 7 if id_ < 5 else 8 for id_ in range(100)})
    # Corrupt the January file so the job fails unless that partition is pruned.
    [january_file] = Path(store.location.removeprefix("file:")).glob(
        f"{VERSIONS_TABLE}/*/version={JANUARY}/*.parquet"
    )
    january_file.write_bytes(b"spoiled")

    snapshots_df = make_snapshots(
        spark,
        (district, FEBRUARY),
        (district, FEBRUARY),
        (None, FEBRUARY),
        (7, None),
        (7, APRIL),
    )
    assert count_rows_written(
        store, lambda: withdraw_snapshots(store, snapshots_df)
    ) == {VERSIONS_TABLE: 5}
    assert to_sorted_tuples(
        store.read(VERSIONS_TABLE, f"version = '{FEBRUARY}'"), "id"
    ) == [(id_,) for id_ in left]

    assert cli.main(["withdraw", store.location, str(district), str(FEBRUARY)]) == 0
    assert capsys.readouterr().out == "0 versions withdrawn\n"
    assert Store(spark, store.location).revision == store.revision
