"""Replay historical data through a streaming query to see the output it would have produced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadsense.session import overridden
from roadsense.sources.dataset import TableSource
from roadsense.sources.filesystem import Folder
from roadsense.sources.scratch import scratch_path, write_parquet
from roadsense.streaming.runner import QUERY_START_LOCK, read_feed

ROWS_PER_STATE_PARTITION = 4_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def replay(
    tables: TableSource,
    name: str,
    start: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay every row of a stored table through a stream, unchanged, in ``deliveries`` batches of equal size.

    For each batch, the query is started, resumes from its checkpoint and stops once all available data is processed.
    """
    spark = tables.spark
    replay_dir = Folder(spark, scratch_path(spark, "replay"))
    source_df = tables.read(name)
    batched_df = source_df.selectExpr(
        "*", f"pmod(monotonically_increasing_id(), {deliveries}) AS delivery"
    )
    # Allow more concurrent writers than output partitions; otherwise each task first sorts all its rows in memory.
    with overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
    ):
        write_parquet(batched_df, f"{replay_dir.url}/waiting", ("delivery",))
    feed_dir = Folder(spark, f"{replay_dir.url}/feed")
    feed_dir.create()
    settings = {_SHUFFLE_PARTITIONS_KEY: str(_estimate_state_partitions(source_df))}
    for index in range(deliveries):
        if replay_dir.holds(f"waiting/delivery={index}"):
            replay_dir.rename(f"waiting/delivery={index}", f"feed/{index}")
            with QUERY_START_LOCK, overridden(spark, settings):
                query = start(read_feed(spark, feed_dir.url, name))
            query.awaitTermination()


def _estimate_state_partitions(rows: DataFrame) -> int:
    """Scale the state partition count to the input size, as Spark cannot coalesce them and each commits every batch."""
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_STATE_PARTITION
    )
    return min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
