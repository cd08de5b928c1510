"""SparkSession helpers and recommended settings. Every job also runs on a default session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Percentile and distinct-count sketches have a few hundred groups; by default Spark falls back to sorting at 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # One load generates more classes than the default cache size of 100, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so stages over wide rows are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Station history is partitioned by date, and starting a task takes longer than listing one partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the Python call site costs a dozen JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("roadsense")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str], unless_set: bool = False
) -> Iterator[None]:
    """Temporarily override session settings. With ``unless_set``, preserve any that are already explicitly set."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    overridden_keys = [
        key for key in settings if original_values[key] is None or not unless_set
    ]
    for key in overridden_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in overridden_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager:
    """Temporarily set a minimum shuffle partition count, for rows that are much larger in memory than on disk."""
    conf_key = "spark.sql.shuffle.partitions"
    current_partitions = int(spark.conf.get(conf_key))
    if min_partitions <= min(current_partitions, spark.sparkContext.defaultParallelism):
        return nullcontext()
    overrides = {
        conf_key: str(max(min_partitions, current_partitions)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(spark, overrides)
