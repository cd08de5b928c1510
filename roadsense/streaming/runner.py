"""Shared streaming utilities: file sources, exactly-once writes to a store and skew-tolerant deduplication."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadsense.jobs.changes import Batch, upsert
from roadsense.jobs.compaction import compact_if_needed
from roadsense.primitives.frames import aggregate
from roadsense.schemas import TABLES
from roadsense.session import overridden
from roadsense.sources.filesystem import escape_globs
from roadsense.sources.scratch import scratch_scope
from roadsense.sources.store import Store

# A streaming query copies the session settings on start. Hold this lock while overriding settings for a query.
QUERY_START_LOCK = threading.RLock()

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLES[table_name]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(escape_globs(path))


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, Batch], None],
    *,
    mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each unapplied micro-batch. It must commit ``Batch.receipt``.

    The checkpoint is kept inside the store so the two stay in sync. With a trigger ``interval`` such as
    ``"1 minute"``, the query runs indefinitely; otherwise it stops once all available data is processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(name, batch_id)
        if batch.is_applied(store):
            # The batch is being replayed after a crash. Evaluate it anyway so that Spark's state store advances.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(store.spark):
                batch_handler(batch_df, batch)
            compact_if_needed(store, name)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store.location}/streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with QUERY_START_LOCK, overridden(
        stream_df.sparkSession,
        _get_state_store_defaults(keeps_running=bool(interval)),
        unless_set=True,
    ):
        return writer.foreachBatch(process_batch).start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation combines them map-side.
    A row is new if it has appeared in only one batch, so its minimum and maximum batch tags are equal. The tag is
    a random number generated once per batch by a scalar subquery.
    """
    batch_tag_expr = "(SELECT max(drawn) FROM (SELECT xxhash64(reflect('java.util.UUID', 'randomUUID')) AS drawn))"
    tagged_df = stream_df.selectExpr("*", f"{batch_tag_expr} AS _batch")
    distinct_df = aggregate(
        tagged_df, stream_df.columns, "min(_batch) = max(_batch) AS _is_new"
    )
    return distinct_df.filter("_is_new").drop("_is_new")


def make_upsert_handler(
    store: Store, table_name: str
) -> Callable[[DataFrame, Batch], None]:
    """Return a batch handler that upserts each micro-batch into a table by key."""
    return lambda updates_df, batch: store.commit(
        batch.receipt(store), upsert(store, table_name, updates_df)
    )


def _get_state_store_defaults(keeps_running: bool) -> dict[str, str]:
    return {
        # Use RocksDB because the state never expires and would outgrow the JVM heap.
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # State snapshots are created in the background, so short runs would replay every changelog on each start.
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            keeps_running
        ).lower(),
        # Tracking the state row count adds a lookup to every write.
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
