"""Primary key checks, referential integrity checks and delete rules.

Parquet does not enforce constraints, so they are implemented as audits that return the violating rows, and deletes
must handle dependent rows explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from roadsense.functions.values import is_finite
from roadsense.operators.geometry import unpivot_point_links
from roadsense.primitives.frames import aggregate, union_all
from roadsense.primitives.joins import join_unskewed
from roadsense.schemas import SRIDS, STATION_ID_COLUMNS

# Primary key of each audited table: an id column and an optional time column.
KEYS = {
    "stations": ("id", None),
    "station_versions": ("id", "version"),
    "station_links": ("vds_id", None),
    "geom_points": ("gid", None),
    "flat_stations": ("id", None),
    "five_minute_stations": ("vds_id", None),
    "lane_readings": ("vds_id", "ts"),
    "hourly_observations": ("vds_id", "ts"),
    "daily_counts": ("vds_id", "obs_day"),
}


def check_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, str | None]] = KEYS
) -> DataFrame:
    """Return keys that are duplicated or contain a null.

    ``distinct_rows`` is 1 for exact duplicates and greater for conflicting rows.
    """

    def count_identical_rows(name: str, df: DataFrame) -> DataFrame:
        id_column, time_column = keys[name]
        counts = df.groupBy(*df.columns).count()
        return counts.selectExpr(
            f"'{name}' AS table_name",
            f"bigint({id_column}) AS key_id",
            f"CAST({time_column or 'NULL'} AS TIMESTAMP_NTZ) AS key_time",
            f"{id_column} IS NULL OR {time_column or id_column} IS NULL AS incomplete",
            "count",
        )

    key_counts = aggregate(
        union_all(count_identical_rows(name, df) for name, df in tables.items()),
        ["table_name", "key_id", "key_time", "incomplete"],
        "sum(count) AS row_count",
        "count(*) AS distinct_rows",
    )
    return key_counts.filter("row_count > 1 OR incomplete").drop("incomplete")


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphaned station ids and point links, with the number of rows that reference each.

    Args:
        tables: ``stations``, ``station_links``, ``geom_points`` and any other tables with a station id.
    """
    station_refs = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
        )
        for name, df in tables.items()
        if name != "stations" and (column := STATION_ID_COLUMNS.get(name))
    )
    point_refs = unpivot_point_links(tables["station_links"]).selectExpr(
        "'station_links' AS table_name",
        "'gid_' || srid AS column_name",
        "gid AS missing_id",
    )
    station_ids = tables["stations"].selectExpr("id AS missing_id")
    point_ids = tables["geom_points"].selectExpr(
        "'gid_' || srid AS column_name", "gid AS missing_id"
    )

    def find_orphans(refs: DataFrame, parent_keys: DataFrame) -> DataFrame:
        counts = aggregate(
            refs.filter("missing_id IS NOT NULL"), refs.columns, "count(*) AS row_count"
        )
        return join_unskewed(counts, parent_keys, parent_keys.columns, "left_anti")

    return find_orphans(station_refs, station_ids).unionByName(
        find_orphans(point_refs, point_ids)
    )


def check_points(points: DataFrame) -> DataFrame:
    """Validate stored geometries and return one row per failed check. Null geometries are allowed."""
    x_finite = is_finite("geom.x")
    y_finite = is_finite("geom.y")
    checks = f"""map(
        'wrong_srid', NOT (geom.srid <=> srid AND srid IN {SRIDS}),
        'not_a_point', ({x_finite} AND {y_finite}) IS NOT TRUE,
        'out_of_range', {x_finite} AND abs(geom.x) > 180 OR {y_finite} AND abs(geom.y) > 90)"""
    results = points.filter("geom IS NOT NULL").selectExpr(
        "gid", "srid", f"explode({checks}) AS (problem, found)"
    )
    return results.filter("found").drop("found")


def find_unlisted_stations(
    stations: DataFrame, versions: DataFrame, since: date
) -> DataFrame:
    """Return the ``id`` of each station absent from all snapshots on or after ``since``."""
    return stations.selectExpr("id").join(
        versions.filter(f"version >= DATE '{since.isoformat()}'"), "id", "left_anti"
    )


def find_station_delete_blockers(
    requested: DataFrame, versions: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each requested ``id`` with any ``blocked_by`` reason: its versions, freeway link or point link."""
    with_history = versions.selectExpr("id", "true AS has_versions").distinct()
    candidates = requested.selectExpr("id").distinct().join(with_history, "id", "left")
    blocker = """
        CASE WHEN has_versions THEN 'versions'
             WHEN freeway_id IS NOT NULL THEN 'freeway'
             WHEN coalesce(gid_4269, gid_4326) IS NOT NULL THEN 'point' END AS blocked_by"""
    return candidates.join(
        links.withColumnRenamed("vds_id", "id"), "id", "left"
    ).selectExpr("id", blocker)


def find_obsolete_geometries(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return the geometry ids to delete, with a ``reason``: one of their points is invalid, or none is linked."""
    linked = points.join(
        unpivot_point_links(links).selectExpr("gid", "srid").distinct(),
        ["gid", "srid"],
        "left_semi",
    )
    flags = union_all(
        [
            points.selectExpr("gid", "false AS invalid", "false AS linked"),
            check_points(points).selectExpr(
                "gid", "true AS invalid", "false AS linked"
            ),
            linked.selectExpr("gid", "false AS invalid", "true AS linked"),
        ]
    )
    reason = "CASE WHEN bool_or(invalid) THEN 'invalid' WHEN NOT bool_or(linked) THEN 'unused' END AS reason"
    return aggregate(flags, ["gid"], reason).filter("reason IS NOT NULL")


def clear_point_links(links: DataFrame, links_to_clear: DataFrame) -> DataFrame:
    """Set the point links in ``links_to_clear`` (by ``vds_id`` and ``srid``) to null and return the affected rows."""
    flags = aggregate(
        links_to_clear,
        ["vds_id"],
        *(f"bool_or(srid = {srid}) AS clear_gid_{srid}" for srid in SRIDS),
    )
    columns = (
        f"IF(clear_{c}, NULL, {c}) AS {c}" if f"clear_{c}" in flags.columns else c
        for c in links.columns
    )
    return links.join(flags, "vds_id").selectExpr(*columns)
