"""Exact nearest-neighbour search within a radius, robust to spatial skew.

Targets are indexed on a grid, and each probe (query point) searches the cells that its radius overlaps. Sparse
cells are searched by brute force. Dense cells are subdivided, and a probe descends only into subcells that could
improve on its current best match. This avoids pairing a probe with every target in a dense cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadsense.functions import geo
from roadsense.primitives.frames import aggregate, union_all
from roadsense.primitives.joins import skew_safe_join
from roadsense.sources.scratch import materialize

# Maximum number of targets that a probe is compared with in one cell.
CELL_CAPACITY = 128
# Number of subdivisions per axis for a dense cell. A power of two keeps cells exactly nested.
_SPLIT_FACTOR = 4
# Below this size, cells are finer than the coordinate precision, so subdividing cannot separate the points.
_MIN_CELL_SIDE = 1e-9


@dataclass(frozen=True)
class DistanceMetric:
    """A distance metric between points. The functions take and return SQL expressions.

    Attributes:
        axes: a point's Cartesian coordinates.
        distance: the distance between two points.
        at_least: a lower bound on ``distance`` for a given Euclidean distance.
        slack: the maximum amount by which the Euclidean distance can exceed ``distance``.
    """

    axes: Callable[[str], list[str]]
    distance: Callable[[str, str], str]
    at_least: Callable[[str], str]
    slack: float


# Points are structs of longitude ``x`` and latitude ``y``; distances are in metres.
GREAT_CIRCLE = DistanceMetric(
    axes=lambda point: geo.cartesian_m(f"{point}.x", f"{point}.y"),
    distance=lambda a, b: geo.great_circle_m(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y"),
    at_least=lambda euclidean_distance: f"{euclidean_distance} - 1e-6",
    slack=1e-6,
)

# Points are absolute postmiles; distances are in miles, rounded to the postmile precision of three decimals.
POSTMILE = DistanceMetric(
    axes=lambda point: [point],
    distance=lambda a, b: f"round(abs({a} - {b}), 3)",
    at_least=lambda euclidean_distance: f"round({euclidean_distance}, 3)",
    slack=0.001,
)


def find_nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    metric: DistanceMetric,
    radius: float,
    *,
    per: Sequence[str],
    same: Sequence[str] = (),
    where: str = "true",
    any_match: bool = False,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the ``target_id`` and ``distance`` of the closest pair within ``radius`` for each ``per`` group.

    Ties are broken by the smallest ``target_id``. Groups with no match within the radius are omitted.

    Args:
        probes: rows with a query point in ``probe``.
        targets: rows with a point in ``target`` and a ``target_id``, which may be a struct with extra fields.
        per: grouping columns from either side. Pass the probe's id to get each probe's nearest target.
        same: equi-join keys present on both sides.
        where: a condition on the ``per`` columns that a pair must satisfy.
        any_match: accept any pair within the radius, which lets the search of dense cells stop much earlier.
    """
    label_cols = [name for name in per if name in targets.columns and name not in same]
    search = _NearestNeighbourSearch(
        metric, float(radius), list(per), list(same), label_cols, where
    )
    targets = aggregate(
        targets, [*same, *label_cols, "target"], "min(target_id) AS target_id"
    )
    cell_side = 2 * (radius + metric.slack)
    probe_cells = search.first_visits(probes, cell_side)
    pairs = []
    while True:
        indexed_targets = targets.selectExpr("*", f"{search.cell(cell_side)} AS cell")
        cell_counts = aggregate(indexed_targets, search.cell_keys, "count(*) AS size")
        dense_cells = cell_counts.filter(f"size > {cell_capacity}").drop("size")
        if cell_side < _MIN_CELL_SIDE or dense_cells.isEmpty():
            pairs.append(search.compare(probe_cells, indexed_targets))
            break

        dense_cells = materialize(dense_cells.selectExpr("*", "true AS crowded"))
        indexed_targets = materialize(
            skew_safe_join(indexed_targets, dense_cells, search.cell_keys, "left")
        )
        pairs.append(
            search.compare(probe_cells, indexed_targets.filter("crowded IS NULL"))
        )
        cell_side /= _SPLIT_FACTOR
        candidates = materialize(
            search.offers(probe_cells, indexed_targets.filter("crowded"), cell_side)
        )
        pairs.append(
            candidates.filter(search.in_reach).selectExpr(*per, "target_id", "distance")
        )
        probe_cells = materialize(
            search.hopeful(candidates, any_match)
            .selectExpr(*probe_cells.columns)
            .distinct()
        )
        targets = indexed_targets.filter("crowded").drop("cell", "crowded")
        if probe_cells.isEmpty():
            break
    return search.closest(union_all(pairs)).selectExpr(
        *per, "best.target_id", "best.distance"
    )


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    """The parameters and steps of one search. Each row of ``probe_cells`` pairs a probe with a cell to search."""

    metric: DistanceMetric
    radius: float
    per: list[str]
    same: list[str]
    target_labels: list[str]
    where: str

    @property
    def cell_keys(self) -> list[str]:
        return [*self.same, "cell"]

    @property
    def in_reach(self) -> str:
        return f"distance <= {self.radius!r}D"

    def cell(self, cell_side: float) -> str:
        return f"array({', '.join(f'floor({axis} / {cell_side!r}D)' for axis in self.metric.axes('target'))})"

    def first_visits(self, probes: DataFrame, cell_side: float) -> DataFrame:
        """Pair each probe with its initial cells: two per axis, since a cell is as wide as the search diameter."""
        exploded, axes = probes, self.metric.axes("probe")
        for i, axis in enumerate(axes):
            low, high = (f"floor({axis} / {cell_side!r}D {sign} 0.5D)" for sign in "-+")
            exploded = exploded.selectExpr(
                "*", f"explode(sequence({low}, {high})) AS _index{i}"
            )
        return exploded.selectExpr(
            *probes.columns,
            f"array({', '.join(f'_index{i}' for i in range(len(axes)))}) AS cell",
        )

    def compare(self, probe_cells: DataFrame, targets: DataFrame) -> DataFrame:
        pairs = skew_safe_join(probe_cells, targets, self.cell_keys, where=self.where)
        distances = pairs.selectExpr(
            *self.per,
            "target_id",
            f"{self.metric.distance('probe', 'target')} AS distance",
        )
        return distances.filter(self.in_reach)

    def closest(self, pairs: DataFrame) -> DataFrame:
        return aggregate(pairs, self.per, "min(struct(distance, target_id)) AS best")

    def offers(
        self, probe_cells: DataFrame, dense_targets: DataFrame, cell_side: float
    ) -> DataFrame:
        """Subdivide dense cells and return a candidate for each subcell within a probe's radius.

        The candidate is the subcell's target with the smallest id. The subcell's bounding box gives ``at_least``,
        a lower bound on the distance to its other targets.
        """
        axes = list(enumerate(self.metric.axes("target")))
        subcells = aggregate(
            dense_targets,
            [*self.cell_keys, *self.target_labels, f"{self.cell(cell_side)} AS part"],
            "min(target_id) AS target_id",
            "min_by(target, target_id) AS target",
            *(f"min({axis}) AS low{i}" for i, axis in axes),
            *(f"max({axis}) AS high{i}" for i, axis in axes),
        )
        squared_offsets = (
            f"pow(greatest(low{i} - {axis}, {axis} - high{i}, 0D), 2)"
            for i, axis in enumerate(self.metric.axes("probe"))
        )
        candidates = skew_safe_join(
            probe_cells, subcells, self.cell_keys, where=self.where
        ).selectExpr(
            *(name for name in probe_cells.columns if name != "cell"),
            *self.target_labels,
            "part AS cell",
            "target_id",
            f"{self.metric.distance('probe', 'target')} AS distance",
            f"{self.metric.at_least('sqrt(' + ' + '.join(squared_offsets) + ')')} AS at_least",
        )
        return candidates.filter(f"at_least <= {self.radius!r}D")

    def hopeful(self, candidates: DataFrame, any_match: bool) -> DataFrame:
        """Prune candidates whose subcell cannot contain a better match than their group's best candidate."""
        if any_match:
            can_improve = f"best.distance > {self.radius!r}D"
        else:
            can_improve = "at_least < best.distance OR at_least = best.distance AND target_id < best.target_id"
        return skew_safe_join(
            candidates,
            self.closest(candidates),
            self.per,
            "left_semi",
            where=can_improve,
        )
