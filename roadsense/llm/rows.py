"""Helpers for joining results computed on narrow tables back to their source rows."""

from __future__ import annotations

import math
import pickle
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.session import overridden
from roadsense.sources.scratch import materialize

# Join key that distinguishes documents even with null or duplicate ids. Struct equality is null-safe per field.
# The cast matches the key's type when read back from storage, so the partitioning from a join on it can be reused.
ROW_KEY = "CAST(struct(doc_id, xxhash64(text)) AS STRUCT<doc_id: BIGINT, text_hash: BIGINT>) AS row_key"

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 * 1024**2
SLICES_PER_PARTITION = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small enough, and a sort-merge join otherwise."""
    return F.broadcast(df) if _is_broadcastable(df) else df.hint("merge")


def skew_join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, size_col: str
) -> DataFrame:
    """Join group-level columns onto each row, handling skewed keys.

    If ``groups`` is too large to broadcast, skewed keys are salted into slices of a quarter of a shuffle partition.
    Only the hashes of those keys are broadcast, and there are at most four per partition.

    Args:
        groups: a materialized DataFrame with one row per ``join_key``, the only column it shares with ``df``.
        join_key: must be non-null. Wrap a nullable column in a struct.
        size_col: the column of ``groups`` that holds each group's row count.
    """
    if _is_broadcastable(groups):
        return df.join(F.broadcast(groups), join_key)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = math.ceil(
        (groups.selectExpr(f"sum({size_col})").first()[0] or 1)
        / n_partitions
        / SLICES_PER_PARTITION
    )
    n_slices = f"ceil({size_col} / {rows_per_slice})"
    skewed_keys = groups.filter(f"{n_slices} > 1").selectExpr(
        f"xxhash64({join_key}) AS _key_hash", f"{n_slices} AS _slices"
    )
    with_slices = df.join(
        F.broadcast(skewed_keys), F.expr(f"xxhash64({join_key}) = _key_hash"), "left"
    )
    row_hash = f"xxhash64(CAST(struct({', '.join(df.columns)}) AS STRING))"
    salted = with_slices.selectExpr(
        *df.columns, f"IF(_slices IS NULL, 0L, pmod({row_hash}, _slices)) AS _salt"
    )
    replicated_groups = groups.selectExpr(
        "*", f"explode(sequence(0L, {n_slices} - 1)) AS _salt"
    )
    return salted.join(replicated_groups.hint("merge"), [join_key, "_salt"]).drop(
        "_salt"
    )


def deduplicate_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each ``row_key`` in ``keys``. The keys must be distinct.

    Each task deduplicates map-side before the only shuffle, so heavily duplicated rows do not cause skew. An inner
    join is used because Spark would push a semi join below the deduplication.
    """
    row_number_expr = "row_number() OVER (PARTITION BY row_key ORDER BY xxhash64(CAST(doc AS STRING))) AS place"
    deduplicated = (
        docs.selectExpr("struct(*) AS doc", ROW_KEY)
        .selectExpr("*", row_number_expr)
        .filter("place = 1")
    )
    return deduplicated.join(keys.select("row_key"), "row_key").select("doc.*")


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class definition, so executors need not install the package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def limit_arrow_batch_bytes(
    spark: SparkSession, batch_bytes: int
) -> AbstractContextManager:
    """Temporarily limit the Arrow batches sent to Python workers to about ``batch_bytes``.

    With long texts, Spark's default batches use hundreds of megabytes of off-heap memory in both the JVM and Python.
    """
    return overridden(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)},
        unless_set=True,
    )


def limit_parquet_batch_rows(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce the Parquet reader batch size, for tables with multi-megabyte rows."""
    return overridden(spark, {"spark.sql.parquet.columnarReaderBatchSize": "8"})


def materialize_in_batches(df: DataFrame, batch_bytes: int) -> DataFrame:
    """Materialize a plan that sends texts to Python workers, under ``limit_arrow_batch_bytes``."""
    with limit_arrow_batch_bytes(df.sparkSession, batch_bytes):
        return materialize(df)


def _is_broadcastable(df: DataFrame) -> bool:
    """Check the broadcast limits against the actual rows, since compressed file size does not bound memory use."""
    if df.count() > BROADCAST_ROWS:
        return False
    return (
        df.selectExpr("sum(octet_length(CAST(struct(*) AS STRING)))").first()[0] or 0
    ) <= BROADCAST_BYTES
