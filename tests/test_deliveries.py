"""Tests that incremental traffic loads accumulate correctly, are idempotent and write only changed data."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from roadsense import Dataset, Store
from roadsense.jobs import maintenance, traffic
from roadsense.operators import monitoring
from roadsense.operators.readings import rollup_readings
from tests.support import (
    assert_same_rows,
    files,
    get_query_plan,
    count_rows_written,
    table,
    to_sorted_tuples,
)


def test_incremental_loads_with_replayed_batch_match_full_load(spark, messy_dir):
    data = Dataset(spark, messy_dir)
    readings = data.read("lane_readings")
    location = Store.starting_from(data, "station_versions").location
    batches = [
        readings.filter(f"(second(ts) < 30) IS {negation} TRUE")
        for negation in ("", "NOT", "")
    ]
    assert [
        traffic.ingest_readings(Store(spark, location), batch) for batch in batches
    ] == [True, True, False]

    store = Store(spark, location)
    assert_same_rows(
        store.read("reading_archive").union(store.read("unidentified_readings")),
        readings,
    )
    assert_same_rows(
        store.read("five_minute_rollup"),
        rollup_readings(readings, data.read("station_versions")),
    )
    assert_same_rows(
        store.read("five_minute_stations"),
        store.read("reading_archive").select("vds_id").distinct(),
    )


def test_late_arriving_batch_writes_only_affected_intervals(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    store = Store.starting_from(data, "station_versions", "five_minute_stations")
    readings = data.read("lane_readings")
    traffic.ingest_readings(store, readings.filter("minute(ts) < 59"), "on time")
    late_readings = readings.filter("ts IS NULL OR minute(ts) = 59")
    versions = data.read("station_versions")
    rows_written = count_rows_written(
        store, lambda: traffic.ingest_readings(store, late_readings, "late")
    )

    assert (
        rows_written["five_minute_rollup"]
        == rollup_readings(late_readings, versions).count()
    )
    assert (
        rows_written["reading_archive"] + rows_written["unidentified_readings"]
        == late_readings.count()
    )
    assert_same_rows(
        store.read("five_minute_rollup"), rollup_readings(readings, versions)
    )


def test_archive_retains_earlier_years_and_pushes_down_station_year_filters(
    spark, store
):
    for year in (2021, 2022, 2021):
        rows = [
            (id_, f"{year}-12-31 23:59:59") for id_ in (1, 1, 2, 14, -7_000_000_000)
        ]
        traffic.archive_readings(store, table(spark, "lane_readings", rows))
    assert store.read("reading_archive").count() == 10
    for vds_id, expected_count in ((1, 2), (-7_000_000_000, 1)):
        df = traffic.archived_station_year(store, vds_id, 2021)
        assert df.count() == expected_count and re.search(
            r"PartitionFilters: .*\(yr#\d+ = 2021\)", get_query_plan(df)
        )
        assert f"EqualTo(vds_id,{vds_id})" in get_query_plan(df)


def test_late_arriving_rows_merge_into_daily_sketch(spark, store):
    monday_rows = [(1, "2022-01-03"), (2, "2022-01-03")]
    late_rows = [(3, "2022-01-03"), (2, "2022-01-04")]
    for rows in (monday_rows, late_rows, late_rows):
        traffic.store_reporting_sketches(
            store, table(spark, "hourly_observations", rows)
        )
    counts = to_sorted_tuples(
        monitoring.count_reporting_stations(store.read("reporting_sketches"))
    )
    assert ("day", date(2022, 1, 3), 3, 3) in counts and (
        "month",
        date(2022, 1, 1),
        4,
        3,
    ) in counts


def test_hourly_upsert_writes_only_changed_rows(spark, store):
    table_name = "hourly_observations"
    start = datetime(2022, 2, 1)
    store.commit(
        {
            table_name: table(
                spark, table_name, [(1, f"2022-0{month}-01", 5) for month in (1, 2, 3)]
            )
        }
    )
    files_before = files(store, table_name)
    readings = table(
        spark,
        "lane_readings",
        [(1, start + timedelta(seconds=30 * i), 1) for i in range(120)],
    )

    assert count_rows_written(
        store, lambda: traffic.merge_hourly_observations(store, readings)
    ) == {table_name: 1}
    assert files(store, table_name) == files_before and to_sorted_tuples(
        store.read(table_name), "n"
    ) == [(5,), (5,), (120,)]
    traffic.merge_hourly_observations(store, readings)
    assert store.revision == 2


def test_delete_rewrites_only_affected_month_partitions(spark, store):
    table_name = "hourly_observations"
    hourly_rows = [
        (1, "2022-01-01"),
        (1, "2022-02-01"),
        (2, "2022-02-01"),
        (2, "2022-03-01"),
    ]
    store.commit(
        {
            table_name: table(spark, table_name, hourly_rows),
            "stations": table(spark, "stations", [(1,), (2,)]),
        }
    )
    files_before = files(store, table_name)

    maintenance.delete_stations(store, spark.range(5, 9))
    assert store.revision == 1
    maintenance.delete_stations(store, spark.range(2, 3))
    assert len(files_before & files(store, table_name)) == 1 and to_sorted_tuples(
        store.read(table_name), "vds_id"
    ) == [(1,), (1,)]
