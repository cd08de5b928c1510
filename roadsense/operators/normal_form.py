"""Convert the registry to and from twelve normalized tables for relational clients.

Jobs use the denormalized form, which stores a station's five links in one row and saves four joins in nearly
every report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roadsense.primitives.frames import aggregate, union_all
from roadsense.registry import Registry
from roadsense.schemas import SRIDS, TABLES

# Table name -> (primary key columns, other NOT NULL columns).
CONSTRAINTS = {
    "stations": (["id"], ["name", "cal_pm", "abs_pm"]),
    "station_versions": (["id", "version"], ["lanes"]),
    "station_districts": (["vds_id"], ["district_id"]),
    "station_freeways": (["vds_id"], ["freeway_id"]),
    "station_types": (["vds_id"], ["type_id"]),
    "station_points_4269": (["vds_id"], ["gid"]),
    "station_points_4326": (["vds_id"], ["gid"]),
    "points_4269": (["gid"], []),
    "points_4326": (["gid"], []),
    "geom_ids": (["gid"], []),
    "freeways": (["id"], []),
    "type_codes": (["id"], ["description"]),
}
NORMALIZED_TABLES = tuple(CONSTRAINTS)


def normalize(
    registry: Registry, freeways: DataFrame, type_codes: DataFrame
) -> dict[str, DataFrame]:
    """Split the registry into one table per link type and coordinate system, each cast to its declared schema."""
    stations, versions, links, points = registry
    tables = {
        "stations": stations,
        "station_versions": versions,
        "station_districts": links.filter("district_id IS NOT NULL"),
        "station_freeways": links.filter("freeway_id IS NOT NULL"),
        "station_types": links.filter("type_id IS NOT NULL"),
        "geom_ids": points.selectExpr("gid").distinct(),
        "freeways": freeways,
        "type_codes": type_codes,
    }
    for srid in SRIDS:
        tables[f"station_points_{srid}"] = links.selectExpr(
            "vds_id", f"gid_{srid} AS gid"
        ).filter("gid IS NOT NULL")
        tables[f"points_{srid}"] = points.filter(f"srid = {srid}")
    return {name: tables[name].to(TABLES[name]) for name in NORMALIZED_TABLES}


def denormalize(tables: Mapping[str, DataFrame]) -> Registry:
    """Build a registry from normalized tables, such as an export from a relational database."""
    links = tables["station_districts"]
    for name in ("station_freeways", "station_types"):
        links = links.join(tables[name], "vds_id", "full")
    for srid in SRIDS:
        links = links.join(
            tables[f"station_points_{srid}"].withColumnRenamed("gid", f"gid_{srid}"),
            "vds_id",
            "full",
        )
    points = union_all(
        tables[f"points_{srid}"].selectExpr("gid", f"{srid} AS srid", "geom")
        for srid in SRIDS
    )
    return Registry(tables["stations"], tables["station_versions"], links, points)


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the table name, ``key`` and ``problem`` for each key that violates a uniqueness or NOT NULL constraint."""

    def find_table_violations(name: str) -> DataFrame:
        key_cols, required_cols = CONSTRAINTS[name]
        has_null = " OR ".join(
            f"{column} IS NULL" for column in (*key_cols, *required_cols)
        )
        problem_expr = f"""CASE WHEN bool_or({has_null}) THEN 'lacks a required value'
                           WHEN count(*) > 1 THEN 'is repeated' END"""
        violations = aggregate(
            tables[name], key_cols, f"{problem_expr} AS problem"
        ).filter("problem IS NOT NULL")
        return violations.selectExpr(
            f"'{name}' AS table_name",
            f"string(struct({', '.join(key_cols)})) AS key",
            "problem",
        )

    return union_all(map(find_table_violations, NORMALIZED_TABLES))
