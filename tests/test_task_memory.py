"""Tests for the query plans and partitioning that keep per-task memory low as tables grow."""

from __future__ import annotations

from roadsense import Dataset, Store
from roadsense.jobs.change_log import LOG_TABLE
from roadsense.operators import merge
from roadsense.operators.change_log import delete_entries
from roadsense.operators.footprint import materialize_batch
from roadsense.operators.merge import mark_new_versions
from roadsense.operators.validation import get_accepted_rows, classify_rows
from roadsense.plans import feeds
from roadsense.sources.scratch import materialize, write_parquet
from roadsense.streaming import replay, traffic
from tests.support import (
    files,
    line,
    get_query_plan,
    make_snapshot_rows,
    to_sorted_tuples,
    write_dataset,
)


def write_readings_dataset(base_dir) -> str:
    readings = [
        (station_id, "2022-05-02T12:00", station_id) for station_id in range(1, 301)
    ]
    versions = [
        (station_id, station_id % 8, None, "2022-01-01") for station_id in range(1, 301)
    ]
    return write_dataset(
        base_dir / "data", lane_readings=readings, station_versions=versions
    )


def get_delivery_write_plan(spark, tmp_path, monkeypatch, query) -> str:
    """Return the physical plan for writing a replayed query's deliveries. Spark only exposes it for table inserts."""
    plans = []

    def explain_and_write(df, path: str, partition_by: tuple[str, ...]) -> None:
        table_clauses = (
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{tmp_path}/dealt'"
        )
        spark.sql(
            f"CREATE TABLE dealt ({df.schema.toDDL()}) USING parquet {table_clauses}"
        )
        plans.append(
            spark.sql("EXPLAIN INSERT INTO dealt SELECT * FROM {rows}", rows=df)
            .first()
            .plan
        )
        spark.sql("DROP TABLE dealt")
        write_parquet(df, path, partition_by)

    monkeypatch.setattr(replay, "write_parquet", explain_and_write)
    assert query(spark, write_readings_dataset(tmp_path)).count() == 300
    [plan] = plans
    return plan


def test_enrichment_deliveries_are_written_without_sort(spark, tmp_path, monkeypatch):
    plan = get_delivery_write_plan(
        spark, tmp_path, monkeypatch, feeds.stream_enrich_readings
    )
    assert "WriteFiles" in plan and "Sort" not in plan


def test_stream_parallelism_scales_with_version_count(
    as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(traffic, "VERSIONS_PER_TASK", 25, raising=False)
    dataset = Dataset(as_if_large, write_readings_dataset(tmp_path))
    store = Store(as_if_large)
    versions_df = dataset.read("station_versions")
    replay.replay(
        dataset,
        "lane_readings",
        lambda feed: traffic.start_enriched_readings_stream(store, feed, versions_df),
        1,
    )
    assert len(files(store, "enriched_readings")) == 12
    assert to_sorted_tuples(
        store.read("enriched_readings"), "vds_id", "lanes"
    ) == to_sorted_tuples(versions_df, "id", "lanes")


def test_station_status_deliveries_are_written_without_sort(
    spark, tmp_path, monkeypatch
):
    plan = get_delivery_write_plan(
        spark, tmp_path, monkeypatch, feeds.stream_station_status
    )
    assert "WriteFiles" in plan and "Sort" not in plan


def test_highly_compressible_history_is_not_broadcast(spark):
    daily_version_exprs = (
        "id DIV 100 AS id",
        "3 AS lanes",
        "0.5 AS segment_length",
        "DATE '2021-01-01' + int(id % 100) AS version",
    )
    versions_df = materialize(spark.range(400_000).selectExpr(*daily_version_exprs))
    marked_df = mark_new_versions(versions_df, versions_df.filter("id > 0"))
    assert "Broadcast" not in get_query_plan(marked_df)
    assert to_sorted_tuples(marked_df.groupBy("is_new").count()) == [
        (False, 399_900),
        (True, 100),
    ]


def test_merge_parallelism_scales_with_batch_size(spark, store, monkeypatch):
    monkeypatch.setattr(merge, "COMPARED_ROWS_PER_TASK", 25, raising=False)
    classified_df, footprint = materialize_batch(
        classify_rows(
            make_snapshot_rows(spark, {"2020-01-01": map(line, range(1, 301))})
        )
    )
    original_conf = spark.conf.getAll
    changes = merge.plan_changes(
        store.registry(),
        store.read("freeways"),
        get_accepted_rows(classified_df),
        footprint=footprint,
    )
    assert len(changes.stations.inputFiles()) == 12
    assert to_sorted_tuples(changes.stations, "id", "name") == [
        (station_id, f"Site {station_id}") for station_id in range(1, 301)
    ]
    assert spark.conf.getAll == original_conf


def test_change_log_batch_is_written_by_multiple_tasks(as_if_large):
    store = Store(as_if_large)
    deletes_df = as_if_large.range(0, 4000, numPartitions=1).selectExpr(
        "'stations' AS table_name", "id AS row_id"
    )
    store.commit(append={LOG_TABLE: delete_entries(deletes_df, 1)})
    rows_per_file = [
        row_count
        for _, row_count in store.scan(LOG_TABLE)
        .filter("batch = 1")
        .groupBy("_file")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 4000 and max(rows_per_file) < 1000
