"""Convert registry changes to change log entries and replay them.

Each entry inserts, updates or deletes one row of a normalized table, so relational replicas can apply it too.
Within a batch, deletes are applied first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.values import matching_condition_names
from roadsense.operators.merge import RegistryChanges
from roadsense.primitives.frames import aggregate, union_all
from roadsense.schemas import LOGGED_VALUES, SRIDS, TABLES

# Maps each normalized link table to its columns in the link row. A link exists if its first column is not null.
LINK_TABLES = {
    "station_districts": ["district_id"],
    "station_freeways": ["freeway_id", "freeway_dir"],
    "station_types": ["type_id"],
    **{f"station_points_{srid}": [f"gid_{srid}"] for srid in SRIDS},
}
# Expressions that extract a point's key from a log entry.
POINT_KEY = ("row_id AS gid", "try_cast(split_part(table_name, '_', 2) AS INT) AS srid")
_STATION_VALUE_COLUMNS = TABLES["stations"].names[1:]


def log_entries(changes: RegistryChanges, batch: int) -> DataFrame:
    """Build one log entry per changed row, with its ``action``, ``new`` values and, for updates, ``changed_fields``."""

    def build_entries(
        df: DataFrame,
        table_expr: str,
        id_column: str,
        value_columns: list[str],
        existed_expr: str | None = None,
    ) -> DataFrame:
        new_values = (
            f"{field.name if field.name in value_columns else 'NULL'} AS {field.name}"
            for field in LOGGED_VALUES
        )
        changed_columns = matching_condition_names(
            {column: f"NOT {column} <=> before.{column}" for column in value_columns}
        )
        action = f"IF({existed_expr}, 'update', 'insert')"
        changed_fields = f"IF({existed_expr}, {changed_columns}, NULL)"
        entries = df.selectExpr(
            f"{batch:d} AS batch",
            f"{table_expr} AS table_name",
            f"bigint({id_column}) AS row_id",
            "version" if "version" in df.columns else "date(NULL) AS version",
            f"{action if existed_expr else repr('insert')} AS action",
            f"{changed_fields if existed_expr else 'string(NULL)'} AS changed_fields",
            f"CAST(struct({', '.join(new_values)}) AS {LOGGED_VALUES.simpleString()}) AS new",
        )
        return entries.filter("action = 'insert' OR changed_fields IS NOT NULL")

    entry_dfs = [
        build_entries(
            changes.stations,
            "'stations'",
            "id",
            _STATION_VALUE_COLUMNS,
            "before IS NOT NULL",
        ),
        build_entries(
            changes.versions, "'station_versions'", "id", ["lanes", "segment_length"]
        ),
        build_entries(changes.points, "'points_' || srid", "gid", ["geom"]),
        build_entries(changes.points, "'geom_ids'", "gid", []),
        build_entries(changes.freeways, "'freeways'", "id", ["name"]),
    ]
    for table, columns in LINK_TABLES.items():
        link_exists = f"{columns[0]} IS NOT NULL"
        entry_dfs.append(
            build_entries(
                changes.links.filter(link_exists),
                repr(table),
                "vds_id",
                columns,
                f"before.{link_exists}",
            )
        )
    return union_all(entry_dfs)


def delete_entries(deleted: DataFrame, batch: int) -> DataFrame:
    """Build delete entries for rows keyed by ``table_name``, ``row_id`` and any ``version``. New values are null."""
    null_values = f"CAST(struct({', '.join('NULL' for _ in LOGGED_VALUES)}) AS {LOGGED_VALUES.simpleString()}) AS new"
    return deleted.selectExpr(
        "*", f"{batch:d} AS batch", "'delete' AS action", null_values
    ).to(TABLES["registry_log"])


def net_deletes(entries: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``row_id`` of unversioned rows whose latest entry is a delete."""
    latest = aggregate(
        entries.filter("version IS NULL"),
        ["table_name", "row_id"],
        "max_by(action, batch) AS action",
    )
    return latest.filter("action = 'delete'").drop("action")


def withdrawn_versions(entries: DataFrame) -> DataFrame:
    """Return the ``id`` and ``version`` of every deleted history row, even if it was later reinserted."""
    deletes = entries.filter("table_name = 'station_versions' AND action = 'delete'")
    return deletes.selectExpr("row_id AS id", "version").distinct()


def added_versions(entries: DataFrame) -> DataFrame:
    """Return the history rows whose latest entry is an insert."""
    latest_expr = "max(struct(batch, action = 'insert' AS stays, new.lanes, new.segment_length)) AS last"
    latest = aggregate(
        entries.filter("table_name = 'station_versions'"),
        ["row_id AS id", "version"],
        latest_expr,
    )
    return latest.filter("last.stays").select(
        "id", "last.lanes", "last.segment_length", "version"
    )


def replay(
    entries: DataFrame, stations: DataFrame, links: DataFrame
) -> RegistryChanges:
    """Collapse any number of logged batches into net changes for a registry with these ``stations`` and ``links``.

    Stations and points in ``net_deletes`` are excluded. Remove ``withdrawn_versions`` before applying the result.
    """

    def filter_by_table(table_pattern: str) -> DataFrame:
        return entries.filter(f"table_name LIKE '{table_pattern}'")

    def get_latest_upserts(table_pattern: str) -> DataFrame:
        latest = aggregate(
            filter_by_table(table_pattern),
            ["table_name", "row_id"],
            "max_by(struct(action, new), batch) AS last",
        )
        return latest.filter("last.action != 'delete'").select(
            "table_name", "row_id", "last.new"
        )

    def with_before_image(
        changed: DataFrame, stored: DataFrame, join_key: str
    ) -> DataFrame:
        return changed.join(
            stored.selectExpr(join_key, "struct(*) AS before"), join_key, "left"
        )

    latest_stations = get_latest_upserts("stations").withColumnRenamed("row_id", "id")
    latest_links = aggregate(
        entries.filter(f"table_name IN {tuple(LINK_TABLES)}"),
        ["row_id AS vds_id"],
        *(
            f"max_by(new, batch) FILTER (WHERE table_name = '{table}') AS {table}"
            for table in LINK_TABLES
        ),
    )
    link_values = (
        f"IF({table} IS NULL, before.{column}, {table}.{column}) AS {column}"
        for table, columns in LINK_TABLES.items()
        for column in columns
    )
    return RegistryChanges(
        stations=with_before_image(latest_stations, stations, "id").select(
            "id", *(f"new.{c}" for c in _STATION_VALUE_COLUMNS), "before"
        ),
        links=with_before_image(latest_links, links, "vds_id").selectExpr(
            "vds_id", *link_values, "before"
        ),
        versions=added_versions(entries),
        points=get_latest_upserts("points_%").selectExpr(*POINT_KEY, "new.geom"),
        freeways=filter_by_table("freeways").selectExpr(
            "int(row_id) AS id", "new.name"
        ),
    )
