"""Tests that a batch's footprint matches all of its stations with few false positives."""

from __future__ import annotations

import pytest

from roadsense.operators.footprint import materialize_batch
from tests.support import line, get_query_plan, make_snapshot_rows, to_sorted_tuples


def get_covered_station_ids(stations, footprint) -> set[int]:
    return {
        station_id
        for (station_id,) in to_sorted_tuples(
            stations.filter(footprint.may_have_id("id"))
        )
    }


def test_small_batch_footprint_covers_its_stations_with_few_false_positives(spark):
    ids = {-(2**63), -5, *range(1, 100_000, 1000), 2**40, 2**63 - 1}
    _, footprint = materialize_batch(
        make_snapshot_rows(
            spark, {"2020-01-01": map(line, ids), "2020-03-01": [line(None)]}
        )
    )
    assert (footprint.rows, sorted(footprint.dates)) == (
        len(ids) + 1,
        ["2020-01-01", "2020-03-01"],
    )
    covered_ids = get_covered_station_ids(
        spark.range(100_000).union(spark.createDataFrame([*zip(ids)], "id BIGINT")),
        footprint,
    )
    assert ids <= covered_ids and len(covered_ids) < 600


def test_footprint_covers_int32_ids_and_pushes_down_range_filter(spark, tmp_path):
    spark.range(1000).selectExpr("int(id) AS id").write.parquet(
        str(tmp_path / "stations")
    )
    stations = spark.read.parquet(str(tmp_path / "stations"))
    _, footprint = materialize_batch(
        make_snapshot_rows(spark, {"2020-01-01": [line(0), line(500), line(510)]})
    )
    assert get_covered_station_ids(stations, footprint) == {500, 510}
    assert "GreaterThanOrEqual(id,500)" in get_query_plan(
        stations.filter(footprint.may_have_id("id"))
    )


def test_saturated_bitmap_has_no_false_negatives(spark):
    stations = spark.range(1, 200_000)
    _, footprint = materialize_batch(
        stations.selectExpr("id AS vdsid", "DATE '2020-01-01' AS version")
    )
    assert stations.filter(f"NOT ({footprint.may_have_id('id')})").isEmpty()


@pytest.mark.parametrize("lines", [[], [line(None), line(0)]])
def test_footprint_matches_nothing_without_valid_station_ids(spark, lines):
    _, footprint = materialize_batch(make_snapshot_rows(spark, {"2020-01-01": lines}))
    assert get_covered_station_ids(spark.range(-5, 5), footprint) == set()
