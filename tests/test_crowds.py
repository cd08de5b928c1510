"""Tests for spatial queries with hundreds of stations per grid cell, checked against all-pairs SQL."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from roadsense.functions.geo import EARTH_RADIUS_M
from roadsense.operators.spatial import cluster_colocated_stations
from roadsense.plans import places, places_sql
from tests.support import assert_same_table, run_sql, table, write_dataset

DEGREES_PER_METRE = 180 / math.pi / EARTH_RADIUS_M


def test_dense_clusters_merge_only_if_closest_pair_is_within_radius(spark, tmp_path):
    rng = random.Random(0)

    def make_cluster(south_m: float) -> list[tuple[float, float]]:
        """Return station offsets spanning 20 m north from ``south_m``, with one at each end on the central meridian."""
        interior_offsets = [
            (rng.uniform(-9, 9), south_m + rng.uniform(1, 19)) for _ in range(150)
        ]
        return [*interior_offsets, (0, south_m), (0, south_m + 20)]

    # The gaps between the clusters are 99.9 m and 100.1 m. A chain of single stations extends from the last cluster.
    offsets = [
        *make_cluster(0),
        *make_cluster(119.9),
        *make_cluster(240),
        *((0, 260 + 90 * step) for step in range(1, 21)),
    ]
    stations = [
        (id_, "", "", 0.0, 34 + y * DEGREES_PER_METRE, -118 + x * DEGREES_PER_METRE)
        for id_, (x, y) in enumerate(offsets)
    ]
    data_dir = write_dataset(tmp_path, stations=stations)

    sites = places.colocated_sites(spark, data_dir).toArrow()
    assert Counter(sites["site_id"].to_pylist()) == {0: 304, 304: 172}
    assert_same_table(sites, run_sql(data_dir, places_sql.COLOCATED_SITES))


def test_rejects_radius_too_small_for_grid(spark):
    with pytest.raises(ValueError, match="radius"):
        cluster_colocated_stations(table(spark, "stations"), radius_m=5)
