"""Exact top-k search over a sharded index for any number of queries.

Queries are broadcast in blocks of bounded size, so the index is never shuffled. Each task tracks the top hits per
query across all its shards and uses the results from one shard to prune the next. Only those top hits are
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from roadsense.llm.rows import limit_arrow_batch_bytes
from roadsense.primitives.frames import aggregate
from roadsense.sources.filesystem import Folder, escape_globs
from roadsense.sources.scratch import materialize, scratch_path, write_parquet

HIT_SCHEMA = "query BIGINT, list BIGINT, hit BIGINT, score BIGINT"
BATCH_BYTES = 8 * 1024**2
INT64_MAX = np.iinfo(np.int64).max


class TopKHits:
    """Track the best ``top`` hits for each of many result lists, ranked by descending score and then ascending id.

    Attributes:
        floor: the minimum score a new hit needs to enter each list.
    """

    def __init__(self, min_scores: np.ndarray, top: int) -> None:
        self.floor = min_scores.astype(np.int64)
        self._top = top
        self._last_id = np.full(len(min_scores), INT64_MAX)
        self._held = np.zeros((len(min_scores), top), bool)
        self._scores, self._ids = np.zeros((2, len(min_scores), top), np.int64)

    def offer(
        self, list_ids: np.ndarray, scores: np.ndarray, hit_ids: np.ndarray
    ) -> None:
        thresholds = self.floor[list_ids]
        qualifies = (scores > thresholds) | (scores == thresholds) & (
            hit_ids <= self._last_id[list_ids]
        )
        affected_lists = np.unique(list_ids[qualifies])
        rows, ranks = np.nonzero(self._held[affected_lists])
        list_ids = np.concatenate([affected_lists[rows], list_ids[qualifies]])
        scores = np.concatenate(
            [self._scores[affected_lists[rows], ranks], scores[qualifies]]
        )
        hit_ids = np.concatenate(
            [self._ids[affected_lists[rows], ranks], hit_ids[qualifies]]
        )

        order = np.lexsort((hit_ids, -scores, list_ids))
        ranks = np.arange(len(order)) - np.searchsorted(
            list_ids[order], list_ids[order]
        )
        top_idx = order[ranks < self._top]
        kth_idx = order[ranks == self._top - 1]
        slots = list_ids[top_idx], ranks[ranks < self._top]
        self._held[slots], self._scores[slots], self._ids[slots] = (
            True,
            scores[top_idx],
            hit_ids[top_idx],
        )
        self.floor[list_ids[kth_idx]], self._last_id[list_ids[kth_idx]] = (
            scores[kth_idx],
            hit_ids[kth_idx],
        )

    def hits(self, query_ids: np.ndarray, list_numbers: np.ndarray) -> pa.RecordBatch:
        """Return the current hits in ``HIT_SCHEMA``, given each list's query id and its number within that query."""
        list_ids = np.nonzero(self._held)[0]
        hit_cols = {"hit": self._ids[self._held], "score": self._scores[self._held]}
        return pa.record_batch(
            {"query": query_ids[list_ids], "list": list_numbers[list_ids], **hit_cols}
        )


def search_in_blocks(
    queries: DataFrame,
    weight_expr: str,
    block_weight: int,
    top: int,
    scan: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Return the ``top`` hits per result list: the query's columns plus ``list``, ``rank``, ``hit`` and ``score``.

    Args:
        weight_expr: a SQL expression estimating a query's memory use. Must be positive.
        block_weight: the target total weight per block. A block can exceed it by at most one query.
        scan: returns candidate hits in ``HIT_SCHEMA``. It receives a block of queries with their ``query`` ids, both
            as a DataFrame and as a broadcast Arrow table.
    """
    if top < 1:
        raise ValueError("ask for at least one hit")
    spark = queries.sparkSession
    query_blocks, n_blocks = _assign_query_blocks(queries, weight_expr, block_weight)
    hits_dir = Folder(spark, scratch_path(spark, "hits"))
    hits_dir.create()
    rank_expr = (
        "row_number() OVER (PARTITION BY query, list ORDER BY score DESC, hit) AS rank"
    )
    for block_id in range(n_blocks):
        block = query_blocks.filter(f"block = {block_id}")
        if (arrow_block := block.toArrow()).num_rows:
            broadcast_block = spark.sparkContext.broadcast(arrow_block.combine_chunks())
            with limit_arrow_batch_bytes(spark, BATCH_BYTES):
                top_hits = (
                    scan(block, broadcast_block)
                    .selectExpr("*", rank_expr)
                    .filter(f"rank <= {top}")
                )
                write_parquet(top_hits, f"{hits_dir.url}/{block_id}")
            broadcast_block.destroy()
    hits = spark.read.schema(f"{HIT_SCHEMA}, rank INT").parquet(
        escape_globs(hits_dir.url), recursiveFileLookup=True
    )
    return query_blocks.join(hits.hint("merge"), "query").drop("query", "block")


def _assign_query_blocks(
    queries: DataFrame, weight_expr: str, block_weight: int
) -> tuple[DataFrame, int]:
    """Add a ``query`` id and assign a ``block`` by cumulative weight. Only one sum per partition is collected."""
    id_exprs = (
        "monotonically_increasing_id() AS query",
        "spark_partition_id() AS _part",
    )
    weighted = materialize(
        queries.selectExpr("*", f"bigint({weight_expr}) AS _weight", *id_exprs)
    )
    totals = dict(aggregate(weighted, ["_part"], "sum(_weight)").collect())
    offsets = [
        *accumulate(
            (
                totals.get(partition, 0)
                for partition in range(max(totals, default=0) + 1)
            ),
            initial=0,
        )
    ]
    partition_offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    local_offset = "sum(_weight) OVER (PARTITION BY _part ORDER BY query) - _weight"
    query_blocks = weighted.selectExpr(
        *queries.columns,
        "query",
        f"({partition_offset} + {local_offset}) DIV {block_weight} AS block",
    )
    return materialize(query_blocks), math.ceil(offsets[-1] / block_weight)
