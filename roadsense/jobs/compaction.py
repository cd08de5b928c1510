"""Compact small writes and rewrite external files into a table's layout. Neither changes the table's contents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.jobs.changes import read_rows_from_files
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import null_safe_filter_join
from roadsense.sources.filesystem import Folder, escape_globs
from roadsense.sources.layouts import get_layout, drop_superseded_rows, updates_of
from roadsense.sources.store import Store

SMALL_FILE_BYTES = 16 * 1024**2
# Recurring jobs compact a table each time it accumulates this many additional writes.
WRITES_PER_COMPACTION = 24
# Updates are merged once they reach this fraction of the table's row count, which bounds the cost per updated row.
MERGE_THRESHOLD = 0.25
# External files are rewritten in commits of approximately this size.
REWRITE_BATCH_BYTES = 256 * 1024**3


def compact(store: Store, name: str, merge_updates: bool = True) -> None:
    """Compact a table's small files.

    With ``merge_updates``, also merge pending updates into the files containing their keys. Other files are untouched.
    """
    layout = get_layout(name)
    updates_table = updates_of(name)
    append = {}
    drop = {name: _find_small_files(store, name), updates_table: set()}
    if store.paths(updates_table):
        updates = store.scan(updates_table)
        if merge_updates:
            drop[name] |= _collect_file_paths(
                null_safe_filter_join(
                    store.scan(name), updates.select(*layout.key), layout.key
                )
            )
            drop[updates_table] = _collect_file_paths(
                _list_files(store, store.paths(updates_table))
            )
        elif small_files := _find_small_files(store, updates_table):
            latest_updates = drop_superseded_rows(
                updates.filter(F.col("_file").isin(small_files)),
                updates,
                name,
                store.is_small(updates_table),
            )
            append[updates_table], drop[updates_table] = (
                latest_updates.select(store.schema(updates_table).names).hint(
                    "rebalance"
                ),
                small_files,
            )
    if files_to_rewrite := drop[name] | (
        drop[updates_table] if merge_updates else set()
    ):
        df = read_rows_from_files(store, name, files_to_rewrite)
        append[name] = df if layout.folders or layout.order else df.hint("rebalance")
    store.commit(append=append, drop=drop)


def compact_if_needed(store: Store, *names: str) -> None:
    """Compact tables that are due. Recurring jobs call this after a commit to keep read performance from degrading."""
    for name in names:
        updates_table = updates_of(name)
        write_counts = (
            len(_list_write_folders(store, table)) for table in (name, updates_table)
        )
        if any(count and count % WRITES_PER_COMPACTION == 0 for count in write_counts):
            merge_updates = (
                updates_table in store
                and store.scan(updates_table).count()
                >= MERGE_THRESHOLD * store.scan(name).count()
            )
            compact(store, name, merge_updates)


def rewrite_external_files(
    store: Store, name: str, step_bytes: int = REWRITE_BATCH_BYTES
) -> int:
    """Rewrite a table's external files using its own partitioning and sort order, and return the number rewritten.

    Until then, loads and deletes can skip these files only by their Parquet statistics. Each batch is committed
    separately, so rerunning after a failure copies only the remaining files. The original files are not modified.
    """
    external_paths = [
        path
        for path in store.paths(name)
        if not path.startswith(f"{store.location}/{name}/")
    ]
    files = (
        sorted(_list_files(store, external_paths).collect()) if external_paths else []
    )
    batches, total_bytes = defaultdict(list), 0
    for file, file_bytes in files:
        batches[total_bytes // step_bytes].append(file)
        total_bytes += file_bytes
    for batch_files in batches.values():
        store.commit(
            append={name: read_rows_from_files(store, name, batch_files)},
            drop={name: batch_files},
        )
    return len(files)


def list_superseded_folders(store: Store) -> list[str]:
    """List write folders that no table references any more. They can be deleted once no reader needs them.

    Call this only while no job is writing: an in-progress write is indistinguishable from a failed one.
    """
    superseded = []
    for name in Folder(store.spark, store.location).subfolders():
        table_dir = Folder(store.spark, f"{store.location}/{name}")
        active_folders = _list_write_folders(store, name)
        for folder in set(table_dir.subfolders()) - active_folders:
            if (revision_match := re.match(r"write=(\d+)_", folder)) and int(
                revision_match[1]
            ) <= store.revision:
                superseded.append(f"{table_dir.url}/{folder}")
    return sorted(superseded)


def _list_write_folders(store: Store, name: str) -> set[str]:
    prefix = f"{store.location}/{name}/"
    return {
        path.removeprefix(prefix).partition("/")[0]
        for path in store.paths(name)
        if path.startswith(prefix)
    }


def _collect_file_paths(df: DataFrame) -> set[str]:
    return {file for (file,) in df.select("_file").distinct().collect()}


def _list_files(store: Store, paths: Sequence[str]) -> DataFrame:
    """List each ``_file`` under ``paths`` and its ``length`` in bytes, without opening any file."""
    reader = store.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([*map(escape_globs, paths)]).selectExpr(
        "_metadata.file_path AS _file", "length"
    )


def _find_small_files(store: Store, name: str) -> set[str]:
    """Return the small files that share a partition with at least one other small file."""
    if not store.paths(name):
        return set()
    small_files = _list_files(store, store.paths(name)).filter(
        f"length < {SMALL_FILE_BYTES}"
    )
    partition_expr = "regexp_replace(_file, '^.*/write=[^/]*|[^/]*$', '')"
    partitions = aggregate(small_files, [partition_expr], "collect_set(_file) AS files")
    return {
        file
        for row in partitions.filter("size(files) > 1").collect()
        for file in row.files
    }
