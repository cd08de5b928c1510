"""Tests that load and delete I/O scales with the size of the change, not the size of the store."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from roadsense import Dataset, Store
from roadsense.jobs import maintenance
from roadsense.jobs.compaction import compact
from roadsense.registry import REGISTRY_TABLES
from tests.support import files, count_rows_written, table, to_sorted_tuples

STATION_IDS = range(1, 201)
HOURLY_TABLE = "hourly_observations"


@pytest.mark.parametrize(
    ("ids", "rewrite_share"), [(range(50, 51), 0), (range(41, 101), 0.25)]
)
def test_delete_rewrites_only_files_containing_deleted_stations(
    as_if_large, ids, rewrite_share
):
    store = Store(as_if_large)
    ts_expr = (
        "TIMESTAMP_NTZ '2022-01-01 00:00:00' + INTERVAL 1 HOUR * (id DIV 200) AS ts"
    )
    hourly_df = as_if_large.range(10_000).selectExpr(
        "id % 200 + 1 AS vds_id", ts_expr, "id AS n", "0D AS o", "0D AS s"
    )
    store.commit(
        {
            HOURLY_TABLE: hourly_df,
            "stations": as_if_large.range(1, 201).to(store.schema("stations")),
        }
    )
    files_before = files(store, HOURLY_TABLE)
    matching_file_count = (
        store.scan(HOURLY_TABLE)
        .filter(f"vds_id BETWEEN {ids[0]} AND {ids[-1]}")
        .select("_file")
        .distinct()
        .count()
    )

    requested_df = as_if_large.range(ids.start, ids.stop)
    rows_written = count_rows_written(
        store,
        lambda: maintenance.delete_stations(
            store, requested_df, rewrite_share=rewrite_share
        ),
    )
    assert (
        0
        < len(files_before - files(store, HOURLY_TABLE))
        <= matching_file_count
        <= len(files_before) / 2
    )
    assert rows_written[HOURLY_TABLE] < 10_000 / 4
    assert to_sorted_tuples(store.read(HOURLY_TABLE), "n") == [
        (n,) for n in range(10_000) if n % 200 + 1 not in ids
    ]


def corrupt_files_without_station(
    store: Store, table_name: str, column: str, station_id: int
) -> int:
    """Zero out the data in files whose ID range excludes the station, keeping footers intact. Return the file count."""
    paths = [
        Path(unquote(urlparse(file_uri).path)) for file_uri in files(store, table_name)
    ]
    ids_by_path = {
        path: pq.ParquetFile(path).read([column])[column].to_pylist() for path in paths
    }
    paths_to_corrupt = [
        path
        for path in paths
        if ids_by_path[path]
        and not min(ids_by_path[path]) <= station_id <= max(ids_by_path[path])
    ]
    for path in paths_to_corrupt:
        data = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            data[:4] + bytes(len(data) - 4 - footer_size) + data[-footer_size:]
        )
        # Hadoop skips checksum verification when the .crc file is empty.
        path.with_name(f".{path.name}.crc").write_bytes(b"")
    return len(paths_to_corrupt)


def test_delete_skips_fact_data_outside_id_range(as_if_large):
    store = Store(as_if_large)
    hourly_df = table(
        as_if_large,
        HOURLY_TABLE,
        [(id_, "2022-01-01T00:00", 1, 0.0, 0.0) for id_ in STATION_IDS],
    )
    store.commit(
        {
            HOURLY_TABLE: hourly_df,
            "stations": as_if_large.range(1, 201).to(store.schema("stations")),
        }
    )
    assert corrupt_files_without_station(store, HOURLY_TABLE, "vds_id", 7) >= 4

    report_df = maintenance.delete_stations(store, as_if_large.range(7, 8))
    assert to_sorted_tuples(report_df, "id", "deleted", "hourly_rows_deleted") == [
        (7, True, 1)
    ]
    assert store.read(HOURLY_TABLE, "vds_id = 7").isEmpty()


def test_small_delete_from_large_file_soft_deletes_rows_until_compaction(
    spark, sample_dir
):
    store = Store.starting_from(
        Dataset(spark, sample_dir), *REGISTRY_TABLES, *maintenance.CASCADES
    )
    initial_row_count = store.read(HOURLY_TABLE).count()
    reports = []
    rows_written = count_rows_written(
        store,
        lambda: reports.append(
            maintenance.delete_stations(store, store.read("stations"))
        ),
    )
    stations_deleted, hourly_rows_deleted = (
        reports[0].selectExpr("count_if(deleted)", "sum(hourly_rows_deleted)").first()
    )
    assert (
        rows_written["stations"] == stations_deleted
        and 0 < rows_written[HOURLY_TABLE] <= hourly_rows_deleted
    )

    assert store.read(HOURLY_TABLE).count() == initial_row_count - hourly_rows_deleted
    compact(store, HOURLY_TABLE)
    assert store.scan(HOURLY_TABLE).count() == initial_row_count - hourly_rows_deleted
