"""A table store built on plain Parquet files, with atomic commits through a manifest.

A job writes new directories and then publishes a manifest of the current paths. Readers therefore never see a partial
commit, and a failed job leaves the tables unchanged. Only one ``Store`` instance may write to a location at a time;
streams that write to different tables can share it. See ``layouts`` for the physical table layouts.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import wait
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsense.schemas import TABLES
from roadsense.sources import layouts
from roadsense.sources.dataset import Dataset, TableSource
from roadsense.sources.filesystem import Folder
from roadsense.sources.layouts import AsyncWrite
from roadsense.sources.scratch import scratch_path


class Store(TableSource):
    """The tables under ``location``, as of the latest manifest when the store was opened or last written to.

    If no location is given, the store uses scratch space and lasts for the lifetime of the application.
    """

    # Per-session callbacks, invoked with the changed table names whenever any store commits.
    watchers: ClassVar[dict[SparkSession, Callable[[Store, Collection[str]], None]]] = (
        {}
    )

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self._manifests = Folder(
            spark, f"{location or scratch_path(spark, 'store')}/manifests"
        )
        self.location = self._manifests.url.removesuffix("/manifests")
        self.revision = self._manifests.last_number("{}.json")
        self._tables = (
            json.loads(self._manifests.read_text(f"{self.revision}.json"))
            if self.revision
            else {}
        )
        self._publishing = threading.Lock()

    @classmethod
    def starting_from(
        cls, dataset: Dataset, *names: str, location: str | None = None
    ) -> Store:
        """Open a store and register any of the named ``dataset`` tables it is missing, without copying data."""
        store = cls(dataset.spark, location)
        source = Dataset(dataset.spark, Folder(dataset.spark, dataset.folder).url)
        store._publish(
            {
                name: (TABLES[name], [source.path(name)])
                for name in names
                if name not in store
            }
        )
        return store

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return (
            StructType.fromJson(self._tables[name]["schema"])
            if name in self
            else TABLES[name]
        )

    def paths(self, name: str) -> list[str]:
        manifest_paths = self._tables[name]["paths"] if name in self else []
        return [
            path if ":/" in path else f"{self.location}/{path}"
            for path in manifest_paths
        ]

    def is_small(self, name: str) -> bool:
        """Return whether a table, including its updates, is small enough to broadcast."""
        return layouts.is_small(
            self.spark, self.paths(name) + self.paths(layouts.updates_of(name))
        )

    def scan(self, name: str) -> DataFrame:
        """Read a table's raw rows without applying updates, including the columns added by ``layouts.scan``."""
        return layouts.scan(
            self.spark, self.location, name, self.schema(name), self.paths(name)
        )

    def read(self, name: str, predicate: str = "true", *extra_cols: str) -> DataFrame:
        """Read current rows. ``predicate`` may use key and partition columns; ``extra_cols`` adds ``scan`` columns."""
        df = self.scan(name).filter(predicate)
        if self.paths(updates_table := layouts.updates_of(name)):
            df = layouts.apply_updates(
                df,
                self.scan(updates_table).filter(predicate),
                name,
                self.is_small(updates_table),
            )
        return df.selectExpr(*self.schema(name).names, *extra_cols)

    def start_write(
        self, name: str, rows: DataFrame | AsyncWrite, max_rows: int | None = None
    ) -> AsyncWrite:
        """Start a background write. The rows become visible only if the result is passed to the next ``commit``."""
        return (
            rows
            if isinstance(rows, AsyncWrite)
            else AsyncWrite.start(
                rows, self.location, name, self.revision + 1, max_rows
            )
        )

    def commit(
        self,
        overwrite: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame | AsyncWrite] | None = None,
        drop: Mapping[str, Collection[str]] | None = None,
    ) -> None:
        """Overwrite tables, append rows and drop files in a single atomic commit."""
        overwrite, append, drop = overwrite or {}, append or {}, drop or {}
        for name in append.keys() & self._tables.keys():
            if (expected := self.schema(name).simpleString()) != (
                actual := append[name].schema.simpleString()
            ):
                raise ValueError(f"{name} is {expected}, not {actual}")
        tables = {**overwrite, **append}
        changed_tables = {}
        futures = {
            name: self.start_write(name, rows).folders for name, rows in tables.items()
        }
        wait(futures.values())
        truncated_tables = {
            *overwrite,
            *(
                updates_table
                for updates_table in map(layouts.updates_of, overwrite)
                if updates_table in self
            ),
        }
        for name in {*tables, *truncated_tables, *drop}:
            retained_paths = (
                []
                if name in truncated_tables
                else layouts.exclude_files(
                    self.spark, self.paths(name), drop.get(name, ())
                )
            )
            paths = retained_paths + (futures[name].result() if name in futures else [])
            if name in overwrite or paths != self.paths(name):
                changed_tables[name] = (
                    tables[name].schema if name in tables else self.schema(name)
                ), paths
        self._publish(changed_tables)

    def redeclare(self, schemas: Mapping[str, StructType]) -> None:
        """Evolve schemas by widening types or dropping columns. Spark applies both on read, so no file is rewritten."""
        self._publish(
            {name: (schema, self.paths(name)) for name, schema in schemas.items()}
        )

    def _publish(
        self, changed_tables: Mapping[str, tuple[StructType, list[str]]]
    ) -> None:
        if not changed_tables:
            return
        location_prefix = f"{self.location}/"
        with self._publishing:
            manifest = self._tables | {
                name: {
                    "schema": schema.jsonValue(),
                    "paths": [path.removeprefix(location_prefix) for path in paths],
                }
                for name, (schema, paths) in changed_tables.items()
            }
            try:
                self._manifests.publish_text(
                    f"{self.revision + 1}.json", json.dumps(manifest)
                )
            except FileExistsError as error:
                raise RuntimeError(
                    f"another job changed {self.location}; open it again and rerun"
                ) from error
            self.revision, self._tables = self.revision + 1, manifest
        for callback in list(self.watchers.values()):
            callback(self, changed_tables.keys())
