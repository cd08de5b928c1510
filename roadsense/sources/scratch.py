"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadsense.sources.filesystem import TemporaryFolder, escape_globs

# Observed metrics arrive as listener events, which may be dropped under load. After this timeout, read the files.
OBSERVATION_SECONDS = 30

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote in the block, so long-running jobs do not fill storage."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.url)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def write_parquet(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Write Parquet to a new directory. No ``_SUCCESS`` marker is needed, as readers only get the path afterwards."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


def write_observed(
    rows: DataFrame,
    path: str,
    agg_exprs: Sequence[str],
    partition_by: tuple[str, ...] = (),
) -> list:
    """Write Parquet and return the values of the small aggregates in ``agg_exprs``, observed without an extra job."""
    observation = Observation()
    aliases = [f"aggregate_{index}" for index in range(len(agg_exprs))]
    observed_df = rows.observe(
        observation,
        *(F.expr(expr).alias(alias) for expr, alias in zip(agg_exprs, aliases)),
    )
    write_parquet(observed_df, path, partition_by)
    metrics = {}
    metrics_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_SECONDS)
    if metrics_thread.is_alive() or not metrics:
        written_df = rows.sparkSession.read.schema(rows.schema).parquet(
            escape_globs(path)
        )
        return list(written_df.selectExpr(*agg_exprs).first())
    return [metrics[alias] for alias in aliases]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and return a DataFrame that reads them back.

    Unlike caching, this truncates the lineage. Unlike ``checkpoint``, it executes the plan only once, gives
    Spark size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(escape_globs(path))


def materialize_observed(rows: DataFrame, *agg_exprs: str) -> tuple:
    """Materialize ``rows`` and return the DataFrame, followed by the values of the small aggregates in ``agg_exprs``."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    metrics = write_observed(rows, path, agg_exprs)
    return spark.read.schema(rows.schema).parquet(escape_globs(path)), *metrics


def _get_application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which only a local session may leave unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    if root not in _application_folders:
        folder = TemporaryFolder(spark, root, "roadsense")
        folder.remove_at_exit()
        _application_folders[root] = folder.url
    return _application_folders[root]
