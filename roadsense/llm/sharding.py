"""Consistent hashing with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each document id hashes to a point on a ring and is assigned to the first virtual node clockwise whose shard has
spare capacity. Documents at the same point share a probe sequence, so overflow is planned from per-point row counts.
The rows are then shuffled once, by point, to assign row numbers.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.expressions import nested_literal, constant_table
from roadsense.primitives.frames import aggregate
from roadsense.primitives.ordering import with_global_row_number
from roadsense.sources.scratch import materialize

RING_SIZE = 2**64
# A point that exceeds both this row count and this multiple of the mean is skewed and is ranked across several tasks.
SKEW_MIN_ROWS = 1000
SKEW_FACTOR = 8


@dataclass(frozen=True)
class HashRing:
    """Shard layout on a consistent hash ring.

    Attributes:
        virtual_nodes: the number of virtual nodes per shard. Higher values reduce overflow.
        slack: the fraction by which a shard may exceed the mean load. At zero, row counts differ by at most one.
            Higher values reassign fewer rows when documents or shards are added.
        points: the number of ring positions that ids hash to. Bounds the plan size and the useful parallelism.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    points: int = 2**14

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes, self.points) < 1 or self.slack < 0:
            raise ValueError(
                f"{self} needs positive counts and a slack of zero or more"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return each virtual node's (position, shard) in ring order. Positions are independent of other shards."""
        pairs = itertools.product(range(self.shards), range(self.virtual_nodes))
        digests = (
            (hashlib.sha256(f"{shard}/{node}".encode()).digest(), shard)
            for shard, node in pairs
        )
        return sorted((int.from_bytes(digest[:8]), shard) for digest, shard in digests)

    def capacities(self, n_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


class Run(NamedTuple):
    """The rows at a ring point with ranks in ``[start, stop)``, assigned to ``shard`` at offset ``ahead``."""

    point: int
    start: int
    stop: int
    shard: int
    ahead: int
    hops: int


def assign_shards(docs: DataFrame, ring: HashRing) -> DataFrame:
    """Add ``shard``, ``slot`` (a contiguous zero-based index in the shard) and ``hops`` (full nodes skipped).

    Existing columns with those names are replaced. The ring point depends only on ``doc_id``, so duplicate texts
    cannot skew the shards. Rows with duplicate or null ids each get their own slot.
    All other columns pass through unchanged, including null, empty or very long texts. Empty input returns an
    empty result.
    """
    with_points = docs.selectExpr(
        "struct(*) AS doc",
        f"int(pmod(xxhash64(bigint(doc_id)), {ring.points})) AS point",
    )
    point_counts = dict(aggregate(with_points, ["point"], "count(*)").collect())
    runs, loads = plan_runs(point_counts, ring)
    schema = "point INT, start BIGINT, stop BIGINT, shard INT, ahead BIGINT, hops INT"
    plan = F.broadcast(constant_table(docs.sparkSession, runs, schema))
    joined = _rank_at_points(with_points, point_counts, ring).join(plan, "point")

    # Duplicate documents get consecutive ranks. Permute the slots with a coprime stride to spread them out.
    load, stride = (
        nested_literal(values, "ARRAY<BIGINT>")[F.col("shard")]
        for values in (loads, [*map(_coprime_stride, loads)])
    )
    shard_cols = {
        "shard": F.col("shard"),
        "slot": F.expr("ahead + rank - start") * stride % load,
        "hops": F.col("hops"),
    }
    doc = F.col("doc")
    for name, value in shard_cols.items():
        doc = doc.withField(name, value)
    return (
        joined.filter("rank >= start AND rank < stop")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = (
        materialize(sharded)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)


def plan_runs(
    point_counts: Mapping[int, int], ring: HashRing
) -> tuple[list[Run], list[int]]:
    """Assign each point's rows to shards, returning at most ``points + shards`` runs and each shard's load.

    Rows with the fewest hops take priority, with ties broken by clockwise distance to the node.
    """
    nodes = ring.nodes()
    capacities = ring.capacities(sum(point_counts.values()))

    def make_probe(point: int, start: int, hops: int) -> tuple[int, ...]:
        origin = point * RING_SIZE // ring.points
        position, shard = nodes[(bisect_left(nodes, (origin, 0)) + hops) % len(nodes)]
        return hops, (position - origin) % RING_SIZE, point, start, shard

    probe_heap = sorted(make_probe(point, 0, 0) for point in point_counts)
    runs, loads = [], [0] * ring.shards
    while probe_heap:
        hops, _, point, start, shard = heapq.heappop(probe_heap)
        stop = min(point_counts[point], start + capacities[shard] - loads[shard])
        if stop > start:
            runs.append(Run(point, start, stop, shard, loads[shard], hops))
            loads[shard] += stop - start
        if stop < point_counts[point]:
            heapq.heappush(probe_heap, make_probe(point, stop, hops + 1))
    return runs, loads


def _rank_at_points(
    df: DataFrame, point_counts: Mapping[int, int], ring: HashRing
) -> DataFrame:
    """Rank each point's rows from 0, ordering by content hash so that task retries are deterministic."""
    skew_threshold = max(
        SKEW_MIN_ROWS, SKEW_FACTOR * sum(point_counts.values()) / ring.points
    )
    skewed_points = sorted(
        point for point, n_rows in point_counts.items() if n_rows > skew_threshold
    )
    hashed = df.selectExpr("*", "xxhash64(CAST(doc AS STRING)) AS content")
    rank_expr = "row_number() OVER (PARTITION BY point ORDER BY content) - 1L AS rank"
    ranked = hashed.filter(~F.col("point").isin(skewed_points)).selectExpr(
        "doc", "point", rank_expr
    )
    if not skewed_points:
        return ranked
    skewed_rows = materialize(
        hashed.filter(F.col("point").isin(skewed_points)).withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    start_positions = dict(
        zip(
            skewed_points,
            itertools.accumulate(
                (point_counts[point] for point in skewed_points), initial=1
            ),
        )
    )
    rank_expr = (
        F.col("position")
        - nested_literal(start_positions, "MAP<STRING, BIGINT>")[
            F.expr("string(point)")
        ]
    )
    return ranked.union(
        with_global_row_number(skewed_rows, ["point", "content", "copy"]).select(
            "doc", "point", rank_expr
        )
    )


def _coprime_stride(n_slots: int) -> int:
    return next(
        stride
        for stride in itertools.count(math.isqrt(n_slots))
        if math.gcd(stride, n_slots) == 1
    )
