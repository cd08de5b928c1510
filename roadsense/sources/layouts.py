"""Physical table layouts that minimize the I/O of small changes.

Large tables are partitioned to allow partition pruning, and their files are clustered by station.
Parquet files are immutable, so changed rows are appended to a second table, ``<name>_updates``, and merged on read:
the latest write for each key wins. ``jobs.compaction`` periodically merges the updates into the base table.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsense.primitives.frames import aggregate, union_all
from roadsense.primitives.joins import (
    SMALL_LOOKUP_BYTES,
    null_safe_filter_join,
    with_shuffle_hash_hint,
)
from roadsense.sources.dataset import empty_table
from roadsense.sources.filesystem import Folder, escape_globs
from roadsense.sources.scratch import write_observed

# Number of rows a single task can handle if they all fall into one table partition.
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TableLayout:
    """The key, partitioning and sort order of a table.

    Attributes:
        key: upsert key columns. An update replaces all rows with the same key, using null-safe equality.
        folders: partition columns, mapped to their SQL expressions.
        order: columns by which rows are range-partitioned and sorted into files.
        unique: whether each write contains at most one row and one tombstone per key.
        spread: columns that distribute a partition's rows across tasks, for tables written one partition at a time.
    """

    key: Sequence[str] = ()
    folders: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    unique: bool = False
    spread: Sequence[str] = ()


def _monthly_layout(id_col: str, time_col: str) -> TableLayout:
    return TableLayout(
        (id_col, time_col),
        {"month": f"year({time_col}) * 100 + month({time_col})"},
        (id_col, time_col),
    )


LAYOUTS = {
    "ingest_ledger": TableLayout(["digest"], unique=True),
    "quarantine": TableLayout(["path"]),
    "stations": TableLayout(["id"], order=["id"], unique=True),
    "station_links": TableLayout(["vds_id"], order=["vds_id"], unique=True),
    "station_versions": TableLayout(
        ["id", "version"], {"version": "version"}, unique=True
    ),
    "geom_points": TableLayout(["gid", "srid"]),
    "registry_log": TableLayout(folders={"batch": "batch"}, spread=["row_id"]),
    "five_minute_stations": TableLayout(["vds_id"]),
    "reading_archive": TableLayout(folders={"yr": "year(ts)"}, order=["vds_id", "ts"]),
    "five_minute_rollup": _monthly_layout("vds_id", "interval_start"),
    "hourly_observations": _monthly_layout("vds_id", "ts"),
    "district_hours": _monthly_layout("district", "hour_start"),
    "station_status": TableLayout(["vds_id"]),
    "annual_counts": TableLayout(["vds_id", "obs_year"]),
    "versioned_vmt": TableLayout(["vds_id", "obs_year"]),
}


def get_layout(name: str) -> TableLayout:
    return LAYOUTS.get(name, TableLayout())


def updates_of(name: str) -> str:
    return f"{name}_updates"


class AsyncWrite(NamedTuple):
    """A ``write`` running in a background thread, so that a job can write its tables concurrently."""

    schema: StructType
    folders: Future

    @classmethod
    def start(
        cls,
        rows: DataFrame,
        location: str,
        name: str,
        revision: int,
        max_rows: int | None = None,
    ) -> AsyncWrite:
        pool = ThreadPoolExecutor(1)
        write_fn = inheritable_thread_target(rows.sparkSession)(write)
        future = pool.submit(write_fn, rows, location, name, revision, max_rows)
        pool.shutdown(wait=False)
        return cls(rows.schema, future)


def write(
    rows: DataFrame,
    location: str,
    name: str,
    revision: int,
    max_rows: int | None = None,
) -> list[str]:
    """Write rows to a new directory and return its path in a list, or an empty list if there were no rows.

    Rebalancing splits skewed partitions, but coalesces a small write into a single task. If ``max_rows``, an upper
    bound on the row count, shows that the write is small, repartition by the partition columns instead.
    """
    layout = get_layout(name)
    output_path = f"{location}/{name}/write={revision}_{uuid.uuid4().hex}"
    rows = _with_partition_columns(rows, layout)
    sort_cols = [*layout.folders, *layout.order]
    if layout.order:
        rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    elif layout.folders and max_rows is not None and max_rows <= ROWS_PER_TASK:
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *layout.folders
        )
    elif layout.folders:
        rows = rows.hint("rebalance", *layout.folders, *layout.spread)
    [row_count] = write_observed(rows, output_path, ["count(*)"], tuple(layout.folders))
    return [output_path] if row_count else []


def scan(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType,
    paths: Sequence[str],
) -> DataFrame:
    """Read ``paths``, adding each row's partition columns, source ``_file`` and the ``_revision`` that wrote it."""
    layout = get_layout(name.removesuffix(updates_of("")))
    base_path = f"{location}/{name}"
    managed_paths = [
        escape_globs(path) for path in paths if path.startswith(f"{base_path}/")
    ]
    external_paths = [
        escape_globs(path) for path in paths if not path.startswith(f"{base_path}/")
    ]
    file_expr = "_metadata.file_path AS _file"
    dfs = []
    # External files have no ``write`` partition. Keeping the union branches alike lets a join reuse its other side.
    revision_expr = "coalesce(bigint(substring_index(write, '_', 1)), 0) AS _revision"
    base_ddl = f"{schema.toNullable().toDDL()}, write STRING"
    if managed_paths:
        derived_cols = [
            column for column in get_layout(name).folders if column not in schema.names
        ]
        partitioned_ddl = ", ".join(
            [base_ddl, *(f"{column} INT" for column in derived_cols)]
        )
        df = (
            spark.read.schema(partitioned_ddl)
            .option("basePath", base_path)
            .parquet(*managed_paths)
        )
        dfs.append(
            df.selectExpr(*schema.names, file_expr, revision_expr, *derived_cols)
        )
    if external_paths:
        dfs.append(
            spark.read.schema(base_ddl)
            .parquet(*external_paths)
            .selectExpr(*schema.names, file_expr, revision_expr)
        )
    if not paths:
        dfs.append(
            empty_table(spark, schema).selectExpr("*", "'' AS _file", "0L AS _revision")
        )
    return union_all(_with_partition_columns(df, layout) for df in dfs)


def is_small(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether ``paths`` are small enough to broadcast. Opens no files and stops once the limit is exceeded."""
    return all(
        total <= SMALL_LOOKUP_BYTES
        for total in accumulate(Folder(spark, path).size() for path in paths)
    )


def apply_updates(
    rows: DataFrame, updates: DataFrame, name: str, can_broadcast: bool = False
) -> DataFrame:
    """Merge the scans of a base table and its updates, and return the current rows."""
    return drop_superseded_rows(
        rows.unionByName(updates.filter("NOT removed").select(rows.columns)),
        updates,
        name,
        can_broadcast,
    )


def drop_superseded_rows(
    rows: DataFrame, updates: DataFrame, name: str, can_broadcast: bool = False
) -> DataFrame:
    """Drop rows whose key has a later update. Set ``can_broadcast`` for small updates to avoid shuffling ``rows``."""
    layout = LAYOUTS[name]
    if layout.unique:
        update_revisions = updates.selectExpr(*layout.key, "_revision AS _later")
    else:
        update_revisions = aggregate(updates, layout.key, "max(_revision) AS _later")
    return null_safe_filter_join(
        rows,
        with_shuffle_hash_hint(update_revisions, unless=can_broadcast),
        layout.key,
        "left_anti",
        where="_revision < _later",
    )


def build_partition_filter(rows: DataFrame, name: str) -> str:
    """Build a predicate for the partitions that ``rows`` fall into. These are time periods, so few are collected."""
    partition_exprs = LAYOUTS[name].folders
    partition_values = rows.selectExpr(
        *(f"collect_set({expr})" for expr in partition_exprs.values())
    ).first()
    return " AND ".join(
        build_in_predicate(column, values)
        for column, values in zip(partition_exprs, partition_values)
    )


def build_in_predicate(column: str, values: Collection) -> str:
    """Build an ``IN`` predicate over integers or dates that Spark can use for partition pruning."""
    literals = (
        str(value) if isinstance(value, int) else f"DATE '{value}'"
        for value in sorted(values)
    )
    return f"{column} IN ({', '.join(literals)})" if values else "false"


def exclude_files(
    spark: SparkSession, paths: list[str], files: Collection[str]
) -> list[str]:
    """Return ``paths`` without the given ``_file`` values, expanding affected directories to their remaining files."""
    excluded_files = set(map(_normalize_url, files))
    affected_paths = {
        prefix
        for file in excluded_files
        for prefix in accumulate(file.split("/"), "{}/{}".format)
    }
    paths_to_list = [escape_globs(path) for path in paths if path in affected_paths]
    listed_files = (
        spark.read.schema("unused INT")
        .parquet(*paths_to_list, recursiveFileLookup=True)
        .inputFiles()
        if paths_to_list
        else ()
    )
    return [path for path in paths if path not in affected_paths] + sorted(
        set(map(_normalize_url, listed_files)) - excluded_files
    )


def _with_partition_columns(rows: DataFrame, layout: TableLayout) -> DataFrame:
    derived_exprs = [
        f"{expr} AS {column}"
        for column, expr in layout.folders.items()
        if column not in rows.columns
    ]
    return rows.selectExpr("*", *derived_exprs) if derived_exprs else rows


def _normalize_url(url: str) -> str:
    return unquote(url).replace(":///", ":/", 1)
