"""Tests for rewriting external tables into the store's managed layout."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadsense import Dataset, Store, cli
from roadsense.jobs.changes import upsert
from roadsense.jobs.compaction import rewrite_external_files
from tests.support import (
    make_arrow_table,
    count_rows_written,
    table,
    to_sorted_tuples,
    write_dataset,
)

HOURLY_TABLE = "hourly_observations"


def test_rewritten_history_is_partitioned_by_date_and_independent_of_source(
    spark, store, tmp_path
):
    table_name = "station_versions"
    versions = [(id_, 3, 1, f"2022-0{month}-01") for id_ in (1, 2) for month in (1, 2)]
    source_dir = write_dataset(tmp_path / "data [1]", station_versions=versions)
    assert (
        cli.main(["take-over", store.location, source_dir, table_name, HOURLY_TABLE])
        == 0
    )

    [january_file] = (tmp_path / "store").glob(
        f"{table_name}/*/version=2022-01-01/*.parquet"
    )
    # Corrupt these files so the read fails if it opens any of them.
    for file in (
        january_file,
        Path(source_dir, f"{table_name}.parquet"),
        Path(source_dir, f"{HOURLY_TABLE}.parquet"),
    ):
        file.write_bytes(b"spoiled")
    store = Store(spark, store.location)
    assert (
        to_sorted_tuples(store.read(table_name, "version = '2022-02-01'"), "id")
        == [(1,), (2,)]
        and store.read(HOURLY_TABLE).isEmpty()
    )
    assert rewrite_external_files(store, table_name) == 0


def test_rewrite_resumes_after_failure_and_preserves_earlier_changes(spark, tmp_path):
    source_dir = tmp_path / f"{HOURLY_TABLE}.parquet"
    source_dir.mkdir()
    for part in (1, 2, 3):
        hourly_rows = [
            (part, "2022-01-01", part),
            (part, None, 10 * part),
            (9, "2022-02-01", 0),
        ]
        pq.write_table(
            make_arrow_table(HOURLY_TABLE, hourly_rows),
            source_dir / f"part {part}.parquet",
        )
    store = Store.starting_from(
        Dataset(spark, tmp_path), HOURLY_TABLE, location=str(tmp_path / "store")
    )
    upserts_df, deletes_df = (
        table(spark, HOURLY_TABLE, [row])
        for row in ((9, "2022-02-01", 99), (1, "2022-01-01"))
    )
    store.commit(append=upsert(store, HOURLY_TABLE, upserts_df, deletes_df))

    # Corrupt the last file so the first run fails at its third step.
    original_bytes = (last_file := source_dir / "part 3.parquet").read_bytes()
    last_file.write_bytes(b"spoiled")
    with pytest.raises(Exception, match="3.parquet"):
        rewrite_external_files(store, HOURLY_TABLE, step_bytes=1)
    last_file.write_bytes(original_bytes)

    store, expected = Store(spark, store.location), [
        (2,),
        (3,),
        (10,),
        (20,),
        (30,),
        (99,),
    ]
    assert to_sorted_tuples(store.read(HOURLY_TABLE), "n") == expected
    assert count_rows_written(
        store, lambda: rewrite_external_files(store, HOURLY_TABLE, step_bytes=1)
    ) == {HOURLY_TABLE: 2}
    assert to_sorted_tuples(store.read(HOURLY_TABLE), "n") == expected
    assert (
        all(path.startswith(store.location) for path in store.paths(HOURLY_TABLE))
        and len([*source_dir.iterdir()]) == 3
    )
