"""Test consistent-hash sharding: load balance, limited reassignment and clockwise probing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from roadsense.llm import queries
from roadsense.llm.sharding import (
    RING_SIZE,
    HashRing,
    assign_shards,
    plan_runs,
    write_shards,
)
from tests.support import assert_same_rows, largest_partition_share, to_sorted_tuples


def assert_balanced_and_contiguous(sharded, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in to_sorted_tuples(sharded, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(n_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_assigns_all_documents_to_balanced_shards(spark, corpus_dir, documents):
    manifest = queries.shard_assignments(spark, corpus_dir).toArrow()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in documents]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(
        to_sorted_tuples(
            manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
        ),
        expected,
    )
    assert_balanced_and_contiguous(manifest, 40)


@pytest.mark.parametrize("slack", [0, 0.1])
def test_probes_clockwise_and_skips_only_full_shards(slack):
    ring = HashRing(7, virtual_nodes=3, slack=slack, points=64)
    rng = random.Random(1)
    counts = {point: rng.choice([1, 5, 40]) for point in range(64)} | {9: 600}
    runs, loads = plan_runs(counts, ring)
    capacities = ring.capacities(sum(counts.values()))
    assert all(load <= capacity for load, capacity in zip(loads, capacities))

    assigned_counts = Counter()
    for run in sorted(runs):
        origin = run.point * RING_SIZE // ring.points
        probe_order = [
            shard
            for _, shard in sorted(
                ring.nodes(), key=lambda node: (node[0] - origin) % RING_SIZE
            )
        ]
        assert (
            probe_order[run.hops] == run.shard
            and run.start == assigned_counts[run.point]
        )
        assert all(
            loads[shard] == capacities[shard] for shard in probe_order[: run.hops]
        )
        assigned_counts[run.point] = run.stop
    assert assigned_counts == counts and any(run.hops for run in runs)


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignments_match_per_key_probing_reference(spark, slack):
    ring = HashRing(6, virtual_nodes=4, slack=slack, points=2**30)
    keys = range(-100, 200)
    probe_orders = {}
    for key in keys:
        point = (
            xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed=42)
            % ring.points
        )
        probe_orders[key] = sorted(
            ((position - point * RING_SIZE // ring.points) % RING_SIZE, shard)
            for position, shard in ring.nodes()
        )
    remaining_capacity = ring.capacities(len(keys))
    assignments = {}
    for hops in range(len(ring.nodes())):
        for (_, shard), key in sorted(
            (probe_orders[key][hops], key) for key in keys if key not in assignments
        ):
            if remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                assignments[key] = key, shard, hops

    sharded = assign_shards(spark.range(keys.start, keys.stop).toDF("doc_id"), ring)
    assert to_sorted_tuples(sharded, "doc_id", "shard", "hops") == sorted(
        assignments.values()
    )


def test_adding_shard_or_documents_reassigns_few_rows(spark):
    def get_assignments(n_rows: int, ring: HashRing) -> dict[int, int]:
        return dict(
            to_sorted_tuples(
                assign_shards(spark.range(n_rows).toDF("doc_id"), ring),
                "doc_id",
                "shard",
            )
        )

    before = get_assignments(40_000, HashRing(40))
    for after in (
        get_assignments(40_000, HashRing(41)),
        get_assignments(42_000, HashRing(40)),
    ):
        assert sum(
            after[doc_id] != shard for doc_id, shard in before.items()
        ) < 0.06 * len(before)

    unbounded, scaled_out = (
        get_assignments(40_000, HashRing(n_shards, slack=1)) for n_shards in (40, 41)
    )
    assert {
        scaled_out[doc_id]
        for doc_id, shard in unbounded.items()
        if scaled_out[doc_id] != shard
    } == {40}


def test_assignments_are_independent_of_partitioning(spark, as_if_large):
    def build_sharded_df(session, n_partitions: int):
        return assign_shards(
            session.range(0, 3000, 1, n_partitions).selectExpr(
                "id % 900 AS doc_id", "id"
            ),
            HashRing(5),
        )

    assert_same_rows(build_sharded_df(spark, 1), build_sharded_df(as_if_large, 7))


def test_duplicate_rows_do_not_skew_shards_or_partitions(as_if_large):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    docs = as_if_large.range(0, 12_000, numPartitions=8).selectExpr(doc_id_expr)
    sharded = assign_shards(docs, HashRing(10))
    assert_balanced_and_contiguous(sharded, 10)
    assert_same_rows(sharded.select("doc_id"), docs)
    assert largest_partition_share(sharded) < 0.2


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), HashRing(3)),
        str(tmp_path / "shards"),
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))
