"""Window functions over groups that may be too large for one task.

Rows are range-partitioned evenly by the sort order, and windows are evaluated within each partition. A partition
needs only one summary row from each of the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.primitives.frames import aggregate
from roadsense.sources.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
# Maximum row count for the single-partition fast path.
ONE_RANGE_ROWS = 50_000


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Add ``position``, a 1-based global row number by ``order_cols``, which must have no ties.

    ``max_rows`` is an upper bound on the row count. If it fits in one partition, sampling, materializing and
    counting are skipped.
    """
    if max_rows is not None and max_rows <= ONE_RANGE_ROWS:
        # With a limit, Spark merges the sorted partitions without sampling.
        sorted_df = (
            df.sort(*order_cols)
            .limit(ONE_RANGE_ROWS)
            .coalesce(1)
            .sortWithinPartitions(*order_cols)
        )
        return sorted_df.selectExpr(
            "*", "monotonically_increasing_id() + 1 AS position"
        )
    partitioned = _range_partition(df, order_cols)
    sizes = dict(aggregate(partitioned, ["_range"], "count(*)").collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned.selectExpr(*df.columns, f"{offset_expr} + _place AS position")


def with_neighbours(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position`` within the group, and the lag and lead of ``order_cols`` as ``before`` and ``after``.

    Group columns must not be null, and ``order_cols`` must have no ties.
    """
    partitioned = _range_partition(df, [*group_cols, *order_cols])
    sort_key = f"struct({', '.join(order_cols)})"
    local_window, summary_window = _build_window_specs(group_cols)
    with_carryover = _with_partition_carryover(
        partitioned,
        group_cols,
        ["count(*) AS size", f"min({sort_key}) AS head", f"max({sort_key}) AS tail"],
        [
            f"sum(size) OVER ({summary_window}) - size AS _earlier_rows",
            f"lag(tail) OVER ({summary_window}) AS _before",
            f"lead(head) OVER ({summary_window}) AS _after",
        ],
    )
    return with_carryover.selectExpr(
        *df.columns,
        f"coalesce(_earlier_rows, 0L) + row_number() OVER ({local_window}) AS position",
        f"coalesce(lag({sort_key}) OVER ({local_window}), _before) AS before",
        f"coalesce(lead({sort_key}) OVER ({local_window}), _after) AS after",
    )


def with_preceding_max(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str
) -> DataFrame:
    """Add ``earlier_max``, the maximum ``value`` over the group's preceding rows, or null for its first row.

    Group columns must not be null, and ``order_cols`` must have no ties.
    """
    partitioned = _range_partition(df, [*group_cols, *order_cols])
    local_window, summary_window = _build_window_specs(group_cols)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_carryover = _with_partition_carryover(
        partitioned,
        group_cols,
        [f"max({value}) AS top"],
        [f"max(top) OVER ({summary_window} {frame}) AS _top"],
    )
    return with_carryover.selectExpr(
        *df.columns,
        f"greatest(_top, max({value}) OVER ({local_window} {frame})) AS earlier_max",
    )


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id ``_range`` and the row index ``_place`` within it.

    There is at most one range per shuffle partition. Range bounds are sampled, so the result is materialized to
    give all consumers the same partitioning.
    """
    partitioned = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    row_index_expr = (
        f"monotonically_increasing_id() & {2**_ROW_INDEX_BITS - 1} AS _place"
    )
    return materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _range", row_index_expr)
    )


def _build_window_specs(group_cols: Sequence[str]) -> tuple[str, str]:
    """Return window specs for a group's rows within one partition and for its summaries across partitions."""
    keys = ", ".join(group_cols)
    return (
        f"PARTITION BY {keys}, _range ORDER BY _place",
        f"PARTITION BY {keys} ORDER BY _range",
    )


def _with_partition_carryover(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: list[str],
    carryover_exprs: list[str],
) -> DataFrame:
    """Join values carried over from other partitions onto the rows of groups that span several partitions.

    Only a partition's first and last group can cross its boundaries, so at most two rows per partition are broadcast.
    """
    keys = [*group_cols, "_range"]
    partition_count_expr = (
        f"count(*) OVER (PARTITION BY {', '.join(group_cols)}) AS spanned"
    )
    carryover = aggregate(df, keys, *agg_exprs).selectExpr(
        *keys, *carryover_exprs, partition_count_expr
    )
    return df.join(
        F.broadcast(carryover.filter("spanned > 1").drop("spanned")), keys, "left"
    )
