"""Tests for how the traffic streams handle late data, duplicates and crash recovery."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from roadsense import Store
from roadsense.streaming import traffic
from roadsense.streaming.runner import read_feed
from tests.support import make_arrow_table, table, to_sorted_tuples

NOON = datetime(2022, 5, 2, 12)


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with two state partitions, which give the same coverage as eight and commit faster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends (seconds after noon, volume) readings for station 1 and returns the feed."""
    feed_dir = tmp_path / "feed [1]"
    feed_dir.mkdir()

    def append_readings(*readings: tuple[float, int]):
        if readings:
            file_index = len(list(feed_dir.iterdir()))
            file = feed_dir / f"{file_index}.parquet"
            pq.write_table(
                make_arrow_table(
                    "lane_readings",
                    [(1, seconds_after_noon(seconds), n) for seconds, n in readings],
                ),
                file,
            )
            # Backdate each file's mtime to a year before the previous file's to simulate copying in an archive.
            os.utime(file, (0, NOON.timestamp() - file_index * 365 * 86400))
        return read_feed(spark, str(feed_dir), "lane_readings")

    return append_readings


def test_late_reading_merges_two_sessions(store, deliver):
    traffic.start_reporting_sessions_stream(
        store, deliver((0, 1), (600, 1), (900.5, 1))
    ).awaitTermination()
    session_starts = to_sorted_tuples(
        traffic.read_reporting_sessions(store), "first_ts", "outage_seconds"
    )
    assert session_starts == [
        (seconds_after_noon(0), None),
        (seconds_after_noon(600), 600),
        (seconds_after_noon(900.5), 300),
    ]

    traffic.start_reporting_sessions_stream(
        store, deliver((300, 1), (600, 2))
    ).awaitTermination()
    sessions = to_sorted_tuples(traffic.read_reporting_sessions(store))
    assert sessions == [
        (1, seconds_after_noon(0), seconds_after_noon(600), 3, None),
        (1, seconds_after_noon(900.5), seconds_after_noon(900.5), 1, 300),
    ]


def test_late_reading_does_not_overwrite_newer_reading(store, deliver):
    for readings in ([(60, 0), (60, -1)], [(0, 5)]):
        traffic.start_station_status_stream(
            store, deliver(*readings)
        ).awaitTermination()
    assert to_sorted_tuples(store.read("station_status")) == [
        (1, 3, seconds_after_noon(0), seconds_after_noon(60), 0, seconds_after_noon(0))
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_after_crash_during_commit(
    spark, store, deliver, monkeypatch, committed
):
    links_df = table(spark, "station_links", [(1, 7)])
    traffic.start_district_hours_stream(
        store, deliver((0, 1)), links_df
    ).awaitTermination()

    def simulate_crash(*args, publish=store._publish):
        if committed:
            publish(*args)
        raise OSError("power cut")

    monkeypatch.setattr(store, "_publish", simulate_crash)
    with pytest.raises(Exception, match="power cut"):
        traffic.start_district_hours_stream(
            store, deliver((0, 1), (30, 10)), links_df
        ).awaitTermination()

    reopened_store = Store(spark, store.location)
    traffic.start_district_hours_stream(
        reopened_store, deliver((30, 10), (30, 100)), links_df
    ).awaitTermination()
    assert to_sorted_tuples(reopened_store.read("district_hours")) == [
        (7, NOON, 3, 1, 111)
    ]


def test_concurrent_streams_share_store_and_preserve_session_config(
    spark, store, deliver
):
    original_conf = spark.conf.getAll
    versions_df = table(
        spark,
        "station_versions",
        [(1, 2, None, "2022-05-02"), (1, 4, None, "2022-05-03")],
    )
    streams = [
        traffic.start_enriched_readings_stream(
            store, deliver(), versions_df, interval="100 milliseconds"
        ),
        traffic.start_station_status_stream(
            store, deliver(), interval="100 milliseconds"
        ),
    ]
    deliver((86400, 3), (0, 1))
    for stream in streams:
        stream.processAllAvailable()
        stream.stop()
    assert to_sorted_tuples(store.read("enriched_readings"), "n", "lanes") == [
        (1, 2),
        (3, 4),
    ]
    assert to_sorted_tuples(store.read("station_status"), "last_volume") == [(3,)]
    assert spark.conf.getAll == original_conf


def test_station_status_uses_hash_aggregate_without_sort(store, deliver, capsys):
    stream = traffic.start_station_status_stream(store, deliver((0, 1), (30, 2)))
    stream.awaitTermination()
    stream.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_last_volume_is_exact_for_extreme_timestamps_and_counts(spark, store, tmp_path):
    # The third timestamp is the first instant after a daylight-saving gap in the session time zone.
    timestamps = [
        datetime(1, 1, 2),
        datetime(1970, 1, 1),
        datetime(2022, 3, 13, 3),
        datetime.max,
    ]
    max_int32 = 2**31 - 1
    microsecond = timedelta(microseconds=1)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for file_index, (offset_micros, lane_count) in enumerate([(0, 7), (1, 8), (0, 6)]):
        rows = [
            (station_id, ts - offset_micros * microsecond, *[max_int32] * lane_count)
            for station_id, ts in enumerate(timestamps)
        ]
        pq.write_table(
            make_arrow_table("lane_readings", rows), feed_dir / f"{file_index}.parquet"
        )
        traffic.start_station_status_stream(
            store, read_feed(spark, str(feed_dir), "lane_readings")
        ).awaitTermination()
    assert to_sorted_tuples(store.read("station_status"), "last_ts", "last_volume") == [
        (ts, 7 * max_int32) for ts in timestamps
    ]
