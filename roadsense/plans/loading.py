"""Plans that validate, merge and audit the pending rows in ``snapshot_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.jobs import changes, ingest, setup
from roadsense.operators import (
    dimensions,
    geometry,
    load_audit,
    merge,
    stations,
    validation,
)
from roadsense.operators.footprint import materialize_batch
from roadsense.registry import REGISTRY_TABLES
from roadsense.sources.dataset import Dataset
from roadsense.sources.scratch import materialize
from roadsense.sources.store import Store


def clean_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's name, postmile, coordinates and length to the registry format."""
    cleaned = validation.clean_rows(Dataset(spark, data_dir).read("snapshot_rows"))
    return cleaned.selectExpr(
        "path",
        "line_no",
        "vdsid",
        "name",
        "cal_pm",
        "latitude",
        "longitude",
        "segment_length",
    )


def check_snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column constraint violations for data providers, with one row per line and field."""
    return validation.check_columns(Dataset(spark, data_dir).read("snapshot_rows"))


def triage_snapshot_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign a validation status to each row and quarantine the rows that are not accepted."""
    classified = validation.classify_rows(
        Dataset(spark, data_dir).read("snapshot_rows")
    )
    store = Store(spark, location)
    batch_paths = classified.select("path").distinct()
    store.commit(
        append=changes.upsert(
            store,
            "quarantine",
            validation.get_quarantined_rows(classified),
            removed=batch_paths,
        )
    )
    return classified.selectExpr("path", "line_no", "vdsid", "status", "faulty_fields")


def snapshot_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted, skipped and abandoned row counts per file, and the error that would stop its load."""
    return load_audit.build_file_report(
        validation.classify_rows(Dataset(spark, data_dir).read("snapshot_rows"))
    )


def load_snapshot_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the batch into all registry tables and return every station with its links and history."""
    data = Dataset(spark, data_dir)
    store = Store.starting_from(data, *REGISTRY_TABLES, location=location)
    ingest.load_rows(store, data.read("snapshot_rows"))
    return stations.build_station_overview(store.registry())


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted station table. Updates are last-write-wins, but nulls never overwrite coordinates."""
    data = Dataset(spark, data_dir)
    return merge.upsert_stations(
        data.read("stations"), merge.summarize_batch(_read_accepted_rows(data))
    )


def assign_station_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's district, freeway and type as they would be after merging the batch."""
    data = Dataset(spark, data_dir)
    links = merge.assign_links(
        data.read("station_links"), merge.summarize_batch(_read_accepted_rows(data))
    )
    return links.drop("gid_4269", "gid_4326")


def append_versions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the batch's new station versions and return the full history with new versions flagged."""
    data = Dataset(spark, data_dir)
    store = Store.starting_from(data, "station_versions", location=location)
    existing = store.read("station_versions")
    accepted, footprint = materialize_batch(_read_accepted_rows(data))
    store.commit(
        append={
            "station_versions": merge.find_new_versions(
                footprint.versions_in(existing), accepted
            )
        }
    )
    return merge.mark_new_versions(store.read("station_versions"), existing)


def upsert_freeways(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the batch's freeways into the dimension table and return it with post-load station counts."""
    data = Dataset(spark, data_dir)
    store = Store.starting_from(data, "station_links", location=location)
    existing = setup.freeways(store)
    accepted = _read_accepted_rows(data)
    store.commit({"freeways": dimensions.upsert_freeways(existing, accepted)})
    links = merge.assign_links(
        store.read("station_links"), merge.summarize_batch(accepted)
    )
    return dimensions.summarize_freeway_usage(store.read("freeways"), existing, links)


def seed_station_types(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Seed the standard station types and return usage counts for every known or referenced type code."""
    store = Store(spark, location)
    setup.add_station_types(store)
    rows, links = Dataset(spark, data_dir).read_all("snapshot_rows", "station_links")
    return dimensions.summarize_type_usage(store.read("type_codes"), rows, links)


def build_geometries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create and link point geometries for the batch's stations with coordinates, and return the new points."""
    data = Dataset(spark, data_dir)
    store = Store.starting_from(
        data, "stations", "station_links", "geom_points", location=location
    )
    before = store.registry()
    reserved_gid = setup.last_reserved_gid(store)
    rows, footprint = materialize_batch(_read_accepted_rows(data))
    merge_plan = merge.plan_changes(
        before,
        setup.freeways(store),
        rows,
        reserved_gid=reserved_gid,
        footprint=footprint,
    )
    changed_links = merge_plan.links.filter("NOT gid_4326 <=> before.gid_4326")
    link_upserts = changes.upsert(
        store,
        "station_links",
        geometry.link_points(before.links, changed_links).drop("before"),
    )
    store.commit(append={"geom_points": merge_plan.points, **link_upserts})
    return geometry.find_relinked_points(before, store.registry())


def preview_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each station's change and its source line before loading, flagging changes from older snapshots."""
    data = Dataset(spark, data_dir)
    return load_audit.preview_station_changes(
        _read_accepted_rows(data), *data.read_all("stations", "station_versions")
    )


def ignored_snapshot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid rows with values ignored under first-write-wins, so real changes can be applied manually."""
    data = Dataset(spark, data_dir)
    return load_audit.find_ignored_values(
        materialize(_read_accepted_rows(data)),
        *data.read_all("station_versions", "station_links"),
    )


def load_lifecycle_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview changes to active and retired stations. A spike in retirements suggests an incomplete batch."""
    data = Dataset(spark, data_dir)
    return load_audit.compute_lifecycle_impact(
        materialize(_read_accepted_rows(data)), data.registry()
    )


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive station renames, moves and reassignments from snapshots, since the registry keeps no history of them."""
    return load_audit.build_attribute_history(
        _read_accepted_rows(Dataset(spark, data_dir))
    )


def _read_accepted_rows(data: Dataset) -> DataFrame:
    return validation.get_accepted_rows(
        validation.classify_rows(data.read("snapshot_rows"))
    )
