"""Registry initialization, dimension maintenance, and import and export jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from roadsense.jobs.changes import Delivery
from roadsense.jobs.compaction import rewrite_external_files
from roadsense.operators.dimensions import get_linked_freeways, new_freeways, seed_types
from roadsense.operators.normal_form import (
    NORMALIZED_TABLES,
    find_constraint_violations,
    denormalize,
    normalize,
)
from roadsense.operators.validation import MAX_LENGTHS
from roadsense.registry import REGISTRY_TABLES
from roadsense.schemas import STATION_TYPES, TABLES
from roadsense.sources.dataset import Dataset, TableSource
from roadsense.sources.store import Store


def create_registry(store: Store) -> None:
    """Create any missing registry, ledger and quarantine tables, and seed the standard station types."""
    tables = {
        name: store.read(name)
        for name in (*REGISTRY_TABLES, "ingest_ledger", "quarantine")
    }
    tables.update(freeways=freeways(store), type_codes=station_types(store))
    store.commit({name: df for name, df in tables.items() if name not in store})


def migrate_tables(
    dataset: Dataset, names: Sequence[str], location: str | None = None
) -> Store:
    """Copy tables into a store, partitioning history by date and facts by month and station. Resumes on rerun."""
    store = Store.starting_from(dataset, *names, location=location)
    for name in names:
        rewrite_external_files(store, name)
    return store


def freeways(tables: TableSource) -> DataFrame:
    """Return the freeway dimension, deriving it from the station links if the table is missing."""
    return (
        tables.read("freeways")
        if "freeways" in tables
        else get_linked_freeways(tables.read("station_links"))
    )


def find_new_freeways(store: Store, accepted: DataFrame) -> DataFrame:
    """Return the freeway rows a load should append, including linked freeways if the table does not exist yet."""
    freeway_ids = accepted.select("fwy")
    if "freeways" not in store:
        freeway_ids = freeway_ids.union(
            store.read("station_links").select("freeway_id").dropna()
        )
    return new_freeways(store.read("freeways"), freeway_ids)


def station_types(tables: TableSource) -> DataFrame:
    """Return the station type dimension, falling back to the standard types if the table is missing."""
    return (
        tables.read("type_codes")
        if "type_codes" in tables
        else seed_types(tables.spark)
    )


def known_type_codes(store: Store) -> tuple[str, ...]:
    """Collect the valid type codes. Loads never add codes, so the result does not grow with the data."""
    if "type_codes" not in store:
        return tuple(STATION_TYPES)
    return tuple(sorted(row.id for row in store.read("type_codes").collect()))


def add_station_types(
    store: Store, descriptions: Mapping[str, str] = STATION_TYPES
) -> None:
    """Register type codes for subsequent loads. Existing codes keep their description."""
    if invalid_codes := [
        code for code in descriptions if len(code) > MAX_LENGTHS["type"]
    ]:
        raise ValueError(
            f"type codes have at most {MAX_LENGTHS['type']} characters: {invalid_codes}"
        )
    current = station_types(store)
    store.commit(
        {
            "type_codes": current.union(
                seed_types(store.spark, descriptions).join(current, "id", "left_anti")
            )
        }
    )


def export_normalized(source: TableSource, target: Store) -> None:
    """Write the registry to ``target`` as its twelve normalized tables, overwriting any previous export."""
    tables = normalize(source.registry(), freeways(source), station_types(source))
    if "geom_ids" in source:
        tables["geom_ids"] = (
            tables["geom_ids"].union(source.read("geom_ids")).distinct()
        )
    target.commit(tables)


def import_normalized(store: Store, folder: str) -> None:
    """Initialize a registry from the twelve normalized tables stored in ``folder`` as ``<name>.parquet``.

    Data is not cleaned or renumbered, and foreign keys are not enforced. A duplicate key or a missing required value
    fails the whole import. Re-importing the same folder is a no-op, so later loads are never overwritten.
    """
    delivery = Delivery("registry", str(folder))
    if delivery.is_applied(store):
        return
    if any(
        name in store and not store.read(name).isEmpty() for name in REGISTRY_TABLES
    ):
        raise ValueError(f"{store.location} already holds a registry")
    tables = dict(
        zip(
            NORMALIZED_TABLES, Dataset(store.spark, folder).read_all(*NORMALIZED_TABLES)
        )
    )
    if error := find_constraint_violations(tables).first():
        raise ValueError(
            f"cannot import {folder}: the key {error.key} of {error.table_name} {error.problem}"
        )
    registry = {
        name: df.to(TABLES[name])
        for name, df in zip(REGISTRY_TABLES, denormalize(tables))
    }
    reserved_gids = tables["geom_ids"].join(registry["geom_points"], "gid", "left_anti")
    dimensions = {
        "freeways": tables["freeways"],
        "type_codes": tables["type_codes"],
        "geom_ids": reserved_gids,
    }
    store.commit(registry | dimensions, delivery.receipt(store))


def last_reserved_gid(store: Store) -> int:
    """Return the highest geometry id that an imported database allocated without a point, or 0 if there is none."""
    return (
        (store.read("geom_ids").selectExpr("max(gid)").first()[0] or 0)
        if "geom_ids" in store
        else 0
    )
