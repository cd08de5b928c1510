"""Tests that the skew-safe primitives return exact results and distribute work across partitions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from roadsense.primitives.graph import connected_components, resolve_chains
from roadsense.primitives.joins import skew_safe_join
from roadsense.primitives.nearest import GREAT_CIRCLE, POSTMILE, find_nearest_within
from roadsense.primitives.ordering import (
    with_global_row_number,
    with_preceding_max,
    with_neighbours,
)
from tests.conftest import LARGE_DATA_SETTINGS, new_session
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    get_query_plan,
    to_sorted_tuples,
)


def make_skewed_rows(session):
    """Build a skewed DataFrame in which a third of the rows are exact duplicates and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return session.range(0, 9000, numPartitions=32).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS value"
    )


@pytest.mark.parametrize("spread_by", [[], ["value"]])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, how, spread_by):
    df = make_skewed_rows(as_if_large)
    lookup = as_if_large.range(600).selectExpr("id DIV 2 AS key", "id AS label")
    joined = skew_safe_join(df, lookup, ["key"], how, spread_by=spread_by)
    assert "_salt" in get_query_plan(joined)
    assert_same_rows(joined, df.join(lookup, "key", how))


def test_hot_keys_match_across_integer_widths(as_if_large):
    df = make_skewed_rows(as_if_large).selectExpr("int(key) AS key", "value")
    lookup = as_if_large.sql("SELECT explode(array(7L, 7000000001L)) AS key")
    assert_same_rows(skew_safe_join(df, lookup, ["key"]), df.filter("key = 7"))


def test_salting_distributes_duplicates_and_null_keys(as_if_large):
    session = new_session(
        as_if_large, {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    )
    df = make_skewed_rows(session)
    lookup = session.range(300).selectExpr("id AS key", "id AS label")
    assert largest_partition_share(df.join(lookup, "key", "left")) > 0.33
    salted = skew_safe_join(
        df, lookup, ["key"], "left", spread_by=["value", "spark_partition_id()"]
    )
    assert largest_partition_share(salted) < 0.25


def test_hot_keys_are_split_when_lookup_is_already_partitioned(as_if_large):
    df = make_skewed_rows(as_if_large).selectExpr(
        "key", "sha2(string(monotonically_increasing_id()), 256) AS payload"
    )
    lookup = as_if_large.range(900).selectExpr("id % 300 AS key").groupBy("key").count()

    def largest_task_share(joined) -> float:
        rows_per_task = Counter(
            partition_id
            for partition_id, *_ in to_sorted_tuples(
                joined.selectExpr("spark_partition_id()", "*")
            )
        )
        return max(rows_per_task.values()) / rows_per_task.total()

    assert largest_task_share(df.join(lookup, "key", "left")) > 0.33
    assert largest_task_share(skew_safe_join(df, lookup, ["key"], "left")) < 0.25


def test_skew_safe_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_safe_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    ("count", "one_range"), [(None, 5000), (1000, 1000), (1000, 999)]
)
def test_global_row_numbers_are_consecutive_across_range_partitions(
    as_if_large, monkeypatch, count, one_range
):
    monkeypatch.setattr("roadsense.primitives.ordering.ONE_RANGE_ROWS", one_range)
    df = as_if_large.range(1000).selectExpr("string(id * 7919 % 1000) AS name")
    assert to_sorted_tuples(with_global_row_number(df, ["name"], count)) == list(
        zip(sorted(map(str, range(1000))), range(1, 1001))
    )


def test_skew_safe_windows_match_native_window_functions(as_if_large):
    skewed_road_expr = "IF(id % 2 = 0, 20, id % 45) AS road"
    df = as_if_large.range(900).selectExpr(
        "id", skewed_road_expr, "id * 37 % 11 AS pm", "hash(id) AS v"
    )
    window_spec = "PARTITION BY road ORDER BY pm, id"
    expected = df.selectExpr(
        "*",
        *(f"{f} OVER ({window_spec})" for f in ("row_number()", "lag(id)", "lead(id)")),
    )
    actual = with_neighbours(df, ["road"], ["pm", "id"])
    assert_same_rows(
        actual.selectExpr(*df.columns, "position", "before.id AS a", "after.id AS z"),
        expected,
    )
    assert largest_partition_share(actual.filter("position > 0")) < 0.4

    expected = df.selectExpr(
        "*",
        f"max(v) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert_same_rows(with_preceding_max(df, ["road"], ["pm", "id"], "v"), expected)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    as_if_large, edges_per_task
):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    subgraphs = [
        [(node, node + 1) for node in range(200)],
        list(zip(shuffled_nodes, shuffled_nodes[1:])),
        [(leaf, -(2**63)) for leaf in range(2000, 2200)],
        *([(node, node + 1), (node + 1, node)] for node in range(3000, 3100, 2)),
    ]
    edges = as_if_large.createDataFrame(
        [edge for subgraph in subgraphs for edge in subgraph], "src LONG, dst LONG"
    )
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_tuples(
        connected_components(edges, edges_per_task=edges_per_task)
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_chains_resolve_to_terminal_nodes(spark):
    edges = [(node, node + 1) for node in range(16)] + [(100, 5), (200, 201)]
    expected = [(node, node + 1, 16, 16 - node) for node in range(16)] + [
        (100, 5, 16, 12),
        (200, 201, 201, 1),
    ]
    assert (
        to_sorted_tuples(
            resolve_chains(spark.createDataFrame(edges, "id LONG, next_id LONG"))
        )
        == expected
    )


def metres(a, b) -> float:
    (x1, y1), (x2, y2) = a, b
    lon_term = (
        math.cos(math.radians(y1))
        * math.cos(math.radians(y2))
        * math.sin(math.radians(x2 - x1) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin(math.radians(y2 - y1) / 2) ** 2 + lon_term))
    )


def assert_nearest_matches_reference(
    session, points, dtype, metric, distance_fn, radius
):
    probes = list(enumerate(points))[::2]
    targets = list(enumerate(points))[1::2]
    nearest = {
        probe_id: min(
            (distance_fn(probe, target), target_id) for target_id, target in targets
        )
        for probe_id, probe in probes
    }
    actual = find_nearest_within(
        session.createDataFrame(probes, f"id LONG, probe {dtype}"),
        session.createDataFrame(targets, f"target_id LONG, target {dtype}"),
        metric,
        radius,
        per=["id"],
        cell_capacity=8,
    )
    assert_same_rows(
        actual,
        [
            (probe_id, target_id, distance)
            for probe_id, (distance, target_id) in nearest.items()
            if distance <= radius
        ],
    )


def test_nearest_neighbour_is_exact_in_dense_clusters_and_near_antimeridian_and_pole(
    spark,
):
    rng = random.Random(0)
    dense_points = [
        (-118 + rng.gauss(0, 0.0005), 34 + rng.gauss(0, 0.0005)) for _ in range(300)
    ]
    sparse_points = [
        (-118 + rng.uniform(-0.06, 0.06), 34 + rng.uniform(-0.06, 0.06))
        for _ in range(100)
    ]
    boundary_points = [
        (179.999, 0.0),
        (-179.999, 0.0),
        (10.0, 89.999),
        (-170.0, 89.999),
    ]
    points = dense_points + dense_points[:1] * 100 + sparse_points + boundary_points
    assert_nearest_matches_reference(
        spark, points, "STRUCT<x: DOUBLE, y: DOUBLE>", GREAT_CIRCLE, metres, 1000
    )


def test_rounded_postmile_ties_resolve_to_smallest_id_in_dense_clusters(spark):
    rng = random.Random(0)
    postmiles = [rng.uniform(-0.02, 0.02) for _ in range(300)] + [
        1.0,
        1.0504,
        2.0,
        2.0506,
    ]
    assert_nearest_matches_reference(
        spark, postmiles, "DOUBLE", POSTMILE, lambda a, b: round(abs(a - b), 3), 0.05
    )
