"""The freeway and station type dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadsense.functions.values import text_literal
from roadsense.primitives.frames import aggregate
from roadsense.schemas import STATION_TYPES


def seed_types(
    spark: SparkSession, descriptions: Mapping[str, str] = STATION_TYPES
) -> DataFrame:
    """Build seed rows for the type dimension, defaulting to the seven standard station types."""
    values_sql = ", ".join(
        f"({text_literal(code)}, {text_literal(text)})"
        for code, text in descriptions.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS types(id, description)")


def summarize_type_usage(
    types: DataFrame, snapshot_rows: DataFrame, links: DataFrame
) -> DataFrame:
    """Count snapshot rows and stations for every known or referenced type code.

    Unknown codes have a null ``description``. Aggregating before the join avoids skew, as most stations share one code.
    """
    row_counts = aggregate(
        snapshot_rows.filter("type IS NOT NULL"),
        ["type AS type_id"],
        "count(*) AS in_rows",
    )
    link_counts = aggregate(
        links.filter("type_id IS NOT NULL"), ["type_id"], "count(*) AS in_links"
    )
    joined = (
        types.withColumnRenamed("id", "type_id")
        .join(row_counts, "type_id", "full")
        .join(link_counts, "type_id", "full")
    )
    return joined.selectExpr(
        "type_id",
        "description",
        "coalesce(in_rows, 0) AS snapshot_row_count",
        "coalesce(in_links, 0) AS station_count",
    )


def get_linked_freeways(links: DataFrame) -> DataFrame:
    """Derive the freeway dimension from the distinct freeway ids in the station links."""
    return _with_freeway_name(
        links.filter("freeway_id IS NOT NULL").selectExpr("freeway_id AS id").distinct()
    )


def new_freeways(freeways: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Return referenced freeways missing from the dimension, even if first-wins merging links no station to them."""
    freeway_ids = accepted_rows.selectExpr("fwy AS id", "false AS known").union(
        freeways.selectExpr("id", "true")
    )
    return _with_freeway_name(
        aggregate(freeway_ids, ["id"], "bool_or(known) AS known").filter("NOT known")
    )


def upsert_freeways(freeways: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Return the freeway dimension with any new freeways from ``accepted_rows`` appended."""
    return freeways.unionByName(new_freeways(freeways, accepted_rows))


def summarize_freeway_usage(
    freeways: DataFrame, previous_freeways: DataFrame, links: DataFrame
) -> DataFrame:
    """Count ``linked_stations`` per freeway and flag those missing from ``previous_freeways`` as ``is_new``."""
    counts = aggregate(links, ["freeway_id AS id"], "count(*) AS linked")
    joined = freeways.join(
        previous_freeways.selectExpr("id", "true AS known"), "id", "left"
    ).join(counts, "id", "left")
    return joined.selectExpr(
        "id",
        "name",
        "known IS NULL AS is_new",
        "coalesce(linked, 0) AS linked_stations",
    )


def _with_freeway_name(freeway_ids: DataFrame) -> DataFrame:
    return freeway_ids.selectExpr("id", "string(id) AS name")
