"""Tests for the table store and scratch space."""

from __future__ import annotations

import shutil
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from roadsense import Dataset, Store
from roadsense.jobs import compaction
from roadsense.jobs.changes import Batch, Delivery, upsert
from roadsense.jobs.compaction import (
    compact,
    compact_if_needed,
    list_superseded_folders,
)
from roadsense.sources.scratch import (
    materialize,
    materialize_observed,
    scratch_path,
    scratch_scope,
)
from tests.support import files, table, to_sorted_tuples, write_dataset


def test_overwritten_and_appended_tables_are_readable_after_store_relocation(
    spark, store, tmp_path
):
    store.commit({"a": spark.range(5), "b": spark.range(1)})
    for start in range(1, 6):
        store.commit({"a": spark.range(start)}, {"b": spark.range(start, start + 1)})
    compact(store, "b")

    relocated_store = Store(
        spark, shutil.copytree(tmp_path / "store", tmp_path / "moved [1]")
    )
    assert relocated_store.revision == 7
    assert (
        relocated_store.read("a").count(),
        relocated_store.read("b").count(),
        len(relocated_store.read("b").inputFiles()),
    ) == (5, 6, 1)


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.commit({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            {
                "a": spark.range(9),
                "b": spark.range(1).filter("raise_error('disk full') IS NULL"),
            }
        )
    assert (
        Store(spark, store.location).read("a").count() == store.read("a").count() == 1
    )


def test_commit_rejects_concurrent_write_conflict(spark, store):
    stale_store = Store(spark, store.location)
    store.commit({"a": spark.range(1)})
    with pytest.raises(RuntimeError, match="another job"):
        stale_store.commit({"a": spark.range(2)})


def test_append_rejects_schema_mismatch(spark, store):
    store.commit({"a": spark.range(1).selectExpr("int(id) AS id")})
    with pytest.raises(ValueError, match="bigint"):
        store.commit(append={"a": spark.range(1)})


def test_applied_batches_and_deliveries_are_persisted(spark, store):
    delivery = Delivery("a", "it's ${monday}")
    store.commit(Batch("feed", 3).receipt(store), delivery.receipt(store))
    reopened_store = Store(spark, store.location)
    assert Batch("feed", 3).is_applied(reopened_store) and delivery.is_applied(
        reopened_store
    )
    unapplied_changes = (
        Batch("feed", 4),
        Batch("other", 0),
        Delivery("a", "tuesday"),
        delivery._replace(target="b"),
    )
    assert not any(change.is_applied(reopened_store) for change in unapplied_changes)
    assert to_sorted_tuples(reopened_store.read("deliveries")) == [delivery]


def test_store_is_initialized_once_without_modifying_source_dataset(spark, tmp_path):
    dataset = Dataset(
        spark, write_dataset(tmp_path / "data", five_minute_stations=[(1,)])
    )
    table_name = "five_minute_stations"
    location = str(tmp_path / "store")
    Store.starting_from(dataset, table_name, location=location).commit(
        append={table_name: table(spark, table_name, [(2,)])}
    )
    assert to_sorted_tuples(
        Store.starting_from(dataset, table_name, location=location).read(table_name)
    ) == [(1,), (2,)]
    assert to_sorted_tuples(dataset.read(table_name)) == [(1,)]


@pytest.mark.parametrize("fold", [False, True])
def test_read_returns_latest_write_per_key_before_and_after_compaction(
    spark, tmp_path, fold
):
    table_name = "hourly_observations"
    hourly_rows = [
        (1, "2022-01-01", 10),
        (2, "2022-02-01", 20),
        (2, "2022-02-01", 21),
        (3, "2022-03-01", 30),
        (4, None, 40),
    ]
    dataset = Dataset(
        spark, write_dataset(tmp_path / "data [1]", hourly_observations=hourly_rows)
    )
    store = Store.starting_from(
        dataset, table_name, location=str(tmp_path / "a=b 100%")
    )

    def commit_changes(upserts: list[tuple], deletes: list[tuple]) -> None:
        store.commit(
            append=upsert(
                store,
                table_name,
                table(spark, table_name, upserts),
                table(spark, table_name, deletes),
            )
        )

    commit_changes(
        [(2, "2022-02-01", 22), (4, None, 41)], [(3, "2022-03-01"), (1, "2022-01-01")]
    )
    commit_changes([(4, None, 42)], [])
    for row in ((3, "2022-03-01", 31), (5, "2022-03-02", 50)):
        store.commit(append={table_name: table(spark, table_name, [row])})
    commit_changes([(5, "2022-03-02", 51)], [])
    for _ in range(2):
        assert to_sorted_tuples(store.read(table_name), "n") == [
            (22,),
            (31,),
            (42,),
            (51,),
        ]
        assert to_sorted_tuples(
            store.read(table_name, "month IN (202201, 202203)"), "n"
        ) == [(31,), (51,)]
        compact(store, table_name, fold)
    assert len(files(store, f"{table_name}_updates")) == (
        0 if fold else 1
    ) and dataset.read(table_name).count() == len(hourly_rows)
    assert store.scan(table_name).count() == (4 if fold else 6)


def test_compaction_skips_files_without_updates(spark, store):
    table_name = "hourly_observations"
    store.commit(
        {
            table_name: table(
                spark, table_name, [(1, f"2022-0{month}-01", 5) for month in (1, 2, 3)]
            )
        }
    )
    original_files = files(store, table_name)
    store.commit(
        append=upsert(
            store, table_name, table(spark, table_name, [(1, "2022-02-01", 6)])
        )
    )
    compact(store, table_name)
    assert len(original_files & files(store, table_name)) == 2 and to_sorted_tuples(
        store.scan(table_name), "n"
    ) == [(5,), (5,), (6,)]
    revision = store.revision
    compact(store, table_name)
    assert store.revision == revision


def test_auto_compaction_limits_update_folders_and_retains_superseded_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(compaction, "WRITES_PER_COMPACTION", 3)
    table_name = "station_status"
    store.commit(
        {
            table_name: table(
                spark, table_name, [(id_, 0) for id_ in range(16)]
            ).coalesce(1)
        }
    )
    initial_store = Store(spark, store.location)
    for id_ in range(5):
        store.commit(
            append=upsert(store, table_name, table(spark, table_name, [(id_, 1)]))
        )
        compact_if_needed(store, table_name)
        assert len(store.paths(f"{table_name}_updates")) < 3 and (
            store.paths(table_name) == initial_store.paths(table_name)
        ) == (id_ < 4)

    assert (
        store.read(table_name).filter("reading_count = 1").count() == 5
        and initial_store.read(table_name).count() == 16
    )
    superseded_folders = set(list_superseded_folders(store))
    assert set(
        initial_store.paths(table_name)
    ) < superseded_folders and superseded_folders.isdisjoint(store.paths(table_name))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_observed_metrics_fall_back_to_written_files_on_timeout(spark, monkeypatch):
    assert materialize_observed(spark.range(5), "count(*)", "max(id)")[1:] == (5, 4)
    monkeypatch.setattr("roadsense.sources.scratch.OBSERVATION_SECONDS", 0)
    monkeypatch.setattr(
        "pyspark.sql.Observation.get", property(lambda _: time.sleep(1) or {})
    )
    assert materialize_observed(spark.range(5), "count(*)", "max(id)")[1:] == (5, 4)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = [
            Path(urlparse(url).path) for url in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files) and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
