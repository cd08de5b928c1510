"""DuckDB SQL for ``upkeep``."""

from roadsense.plans import (
    detectors_sql,
    flow_sql,
    lifecycle_sql,
    loading_sql,
    reports_sql,
    volumes_sql,
)

_NORMALIZED = {
    "stations": ("id", "stations"),
    "station_versions": ("id", "station_versions"),
    "station_districts": ("vds_id", "station_links WHERE district_id IS NOT NULL"),
    "station_freeways": ("vds_id", "station_links WHERE freeway_id IS NOT NULL"),
    "station_types": ("vds_id", "station_links WHERE type_id IS NOT NULL"),
    "station_points_4269": ("vds_id", "station_links WHERE gid_4269 IS NOT NULL"),
    "station_points_4326": ("vds_id", "station_links WHERE gid_4326 IS NOT NULL"),
    "points_4269": (None, "geom_points WHERE srid = 4269"),
    "points_4326": (None, "geom_points WHERE srid = 4326"),
    "geom_ids": (None, "(SELECT DISTINCT gid FROM geom_points)"),
    "freeways": (
        None,
        "(SELECT DISTINCT freeway_id FROM station_links WHERE freeway_id IS NOT NULL)",
    ),
    "type_codes": (None, "range(7)"),
}

NORMALIZED_TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               {f"count(DISTINCT {station_col})" if station_col else "NULL::BIGINT"} AS station_count FROM {source}"""
    for name, (station_col, source) in _NORMALIZED.items()
)

_REPORTS = {
    "current_stations": reports_sql.CURRENT_STATIONS,
    "latest_stations": reports_sql.LATEST_STATIONS,
    "current_stations_export": reports_sql.CURRENT_STATIONS_EXPORT,
    "current_stations_ordered": reports_sql.CURRENT_STATIONS_ORDERED,
    "distinct_facilities": reports_sql.DISTINCT_FACILITIES,
    "active_stations": reports_sql.ACTIVE_STATIONS,
    "retired_stations": reports_sql.RETIRED_STATIONS,
    "station_geoview": reports_sql.STATION_GEOVIEW,
    "station_geoview_full": reports_sql.STATION_GEOVIEW_FULL,
    "stations_with_data": reports_sql.STATIONS_WITH_DATA,
    "annual_mainline_vmt": volumes_sql.ANNUAL_MAINLINE_VMT,
    "enrich_readings": detectors_sql.ENRICHED_READINGS,
    "yearly_observations": flow_sql.YEARLY_OBSERVATIONS,
}

# Null placeholders for the possible station id and date columns, since each report has only some of them.
_NULL_COLUMNS = "NULL::BIGINT AS id, NULL::BIGINT AS vds_id, " + ", ".join(
    f"NULL::DATE AS {name}"
    for name in ("version", "version_ts", "latest_update", "retired")
)
REPORT_ROWS_PER_STATION = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, coalesce(id, vds_id) AS station_id, count(*) AS row_count,
               max(coalesce(version, version_ts, latest_update, retired)) AS newest_date
        FROM (SELECT * FROM ({sql}) UNION ALL BY NAME SELECT {_NULL_COLUMNS} WHERE false) GROUP BY ALL"""
    for name, sql in _REPORTS.items()
)

REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})"
    for name, sql in _REPORTS.items()
)

_KEYS = {
    "stations": ["id"],
    "station_versions": ["id", "version"],
    "station_links": ["vds_id"],
    "geom_points": ["gid"],
    "flat_stations": ["id"],
    "five_minute_stations": ["vds_id"],
    "lane_readings": ["vds_id", "ts"],
    "hourly_observations": ["vds_id", "ts"],
    "daily_counts": ["vds_id", "obs_day"],
}

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {key[0]} AS key_id, {[*key, "NULL"][1]}::TIMESTAMP AS key_time,
               count(*) AS row_count, count(DISTINCT t) AS distinct_rows
        FROM {name} t GROUP BY {", ".join(key)} HAVING row_count > 1 OR {key[0]} IS NULL OR {key[-1]} IS NULL"""
    for name, key in _KEYS.items()
)

_REFERENCES = [
    *(
        (name, key[0], "id FROM stations")
        for name, key in _KEYS.items()
        if name not in ("stations", "geom_points")
    ),
    *(
        ("station_links", f"gid_{srid}", f"gid FROM geom_points WHERE srid = {srid}")
        for srid in (4269, 4326)
    ),
]

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
        FROM {name} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {target}) GROUP BY {column}"""
    for name, column, target in _REFERENCES
)

POINT_PROBLEMS = """
SELECT gid, srid, 'wrong_srid' AS problem FROM geom_points
WHERE geom IS NOT NULL AND (geom.srid IS NULL OR geom.srid <> srid OR srid NOT IN (4269, 4326))
UNION ALL SELECT gid, srid, 'not_a_point' FROM geom_points
WHERE geom IS NOT NULL AND (geom.x IS NULL OR geom.y IS NULL OR NOT isfinite(geom.x) OR NOT isfinite(geom.y))
UNION ALL SELECT gid, srid, 'out_of_range' FROM geom_points
WHERE (isfinite(geom.x) AND geom.x NOT BETWEEN -180 AND 180) OR (isfinite(geom.y) AND geom.y NOT BETWEEN -90 AND 90)
"""

CORRECTED_COORDINATES = """
WITH fixes AS (
    SELECT * FROM flat_stations QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_modified DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
), corrected AS (
    SELECT id, s.latitude AS old_latitude, s.longitude AS old_longitude,
           IF(f.latitude <> 0, f.latitude, s.latitude) AS latitude,
           IF(f.longitude <> 0, f.longitude, s.longitude) AS longitude
    FROM stations s JOIN fixes f USING (id)
), moved AS (
    SELECT *, coalesce(latitude <> 0 AND longitude <> 0, false) AS rebuilt,
           coalesce(greatest((SELECT max(gid) FROM geom_points),
                             (SELECT greatest(max(gid_4269), max(gid_4326)) FROM station_links)), 0) AS top
    FROM corrected WHERE latitude IS DISTINCT FROM old_latitude OR longitude IS DISTINCT FROM old_longitude
)
SELECT * EXCLUDE (top), IF(rebuilt, top + 2 * rank() OVER (PARTITION BY rebuilt ORDER BY id) - 1, NULL) AS gid_4269,
       gid_4269 + 1 AS gid_4326
FROM moved
"""

STATION_DELETES = """
WITH asked AS (
    SELECT id, CASE WHEN id IN (SELECT id FROM station_versions) THEN 'versions'
                    WHEN freeway_id IS NOT NULL THEN 'freeway'
                    WHEN gid_4269 IS NOT NULL OR gid_4326 IS NOT NULL THEN 'point' END AS blocked_by
    FROM stations LEFT JOIN station_links ON vds_id = id
    WHERE id NOT IN (SELECT id FROM station_versions WHERE version >= DATE '2023-01-01')
)
SELECT id, blocked_by IS NULL AS deleted, blocked_by,
       (SELECT count(*) FROM hourly_observations WHERE vds_id = id AND blocked_by IS NULL) AS hourly_rows_deleted,
       (SELECT count(*) FROM five_minute_stations WHERE vds_id = id AND blocked_by IS NULL) AS five_minute_rows_deleted
FROM asked
"""

GEOMETRY_DELETES = f"""
WITH uses AS (
    SELECT vds_id, gid_4269 AS gid, 4269 AS srid FROM station_links
    UNION ALL SELECT vds_id, gid_4326, 4326 FROM station_links
), judged AS (
    SELECT gid, srid, vds_id, CASE WHEN gid IN (SELECT gid FROM ({POINT_PROBLEMS})) THEN 'invalid'
                                   WHEN count(vds_id) OVER (PARTITION BY gid) = 0 THEN 'unused' END AS reason
    FROM geom_points LEFT JOIN uses USING (gid, srid)
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def _build_yearly_metrics_sql(versions_table: str, links_table: str) -> str:
    summary_queries = detectors_sql.FIVE_MINUTE_ROLLUP, volumes_sql.VERSIONED_VMT
    rollup_sql, vmt_sql = (
        sql.replace("station_versions", versions_table) for sql in summary_queries
    )
    return f"""
    SELECT * FROM (SELECT vds_id, year(interval_start)::INT AS obs_year, count(*) AS intervals, avg(pctobs) AS pctobs
                   FROM ({rollup_sql}) GROUP BY ALL)
    FULL JOIN ({vmt_sql.replace("station_links", links_table)}) USING (vds_id, obs_year)
    """


def _build_change_counts_sql(column: str, facts_sql: str) -> str:
    return f"""
    SELECT vds_id, year(moment)::INT AS obs_year, count(*) FILTER (a.{column} IS DISTINCT FROM b.{column}) AS changed
    FROM ({facts_sql}) ASOF LEFT JOIN station_versions a ON a.id = vds_id AND moment::DATE >= a.version
    ASOF LEFT JOIN loaded_versions b ON b.id = vds_id AND moment::DATE >= b.version GROUP BY ALL
    """


# Both summaries are fully recomputed against the pre-load and the post-load registry.
RESTATED_SUMMARIES = f"""
WITH loaded_versions AS MATERIALIZED ({loading_sql.MERGED_VERSIONS}),
loaded_links AS MATERIALIZED ({loading_sql.MERGED_LINKS})
SELECT vds_id, obs_year AS yr, coalesce(b.intervals, 0) AS interval_count, coalesce(l.changed, 0) AS restated_intervals,
       a.pctobs AS old_pctobs, b.pctobs, a.veh_vmt AS old_veh_vmt, b.veh_vmt,
       CASE WHEN a.row_count IS NULL AND b.row_count IS NULL THEN NULL
            WHEN a.row_count IS NULL THEN 'inserted' WHEN b.row_count IS NULL THEN 'deleted'
            WHEN s.changed > 0 THEN 'restated' ELSE 'kept' END AS vmt_action
FROM ({_build_yearly_metrics_sql("station_versions", "station_links")}) a
FULL JOIN ({_build_yearly_metrics_sql("loaded_versions", "loaded_links")}) b USING (vds_id, obs_year)
LEFT JOIN ({_build_change_counts_sql("lanes", "SELECT DISTINCT vds_id, time_bucket('5 min', ts) AS moment FROM lane_readings")}) l
    USING (vds_id, obs_year)
LEFT JOIN ({_build_change_counts_sql("segment_length", "SELECT vds_id, obs_day AS moment FROM daily_counts")}) s
    USING (vds_id, obs_year)
"""

COMPACTED_HOURS = f"""
SELECT * EXCLUDE (action) FROM ({detectors_sql.MERGED_HOURLY_OBSERVATIONS})
ANTI JOIN (SELECT id AS vds_id FROM ({STATION_DELETES}) WHERE deleted) USING (vds_id)
"""

HISTORY_PARTITION_STATS = """
SELECT 'station_versions' AS table_name, version::VARCHAR AS folder, count(*) AS row_count,
       count(DISTINCT id) AS station_count
FROM station_versions GROUP BY version
UNION ALL
SELECT 'hourly_observations', (year(ts) * 100 + month(ts))::VARCHAR AS folder, count(*), count(DISTINCT vds_id)
FROM hourly_observations GROUP BY folder
"""

WITHDRAWAL_EFFECTS = f"""
WITH withdrawn AS MATERIALIZED (
    SELECT id, v.version FROM station_versions v JOIN station_links ON vds_id = id
    JOIN ({lifecycle_sql.PARTIAL_SNAPSHOTS}) p ON p.district = district_id AND p.version = v.version
), remaining AS MATERIALIZED (SELECT * FROM station_versions ANTI JOIN withdrawn USING (id, version))
SELECT a.id, a.district, a.retired AS old_retired, b.last_listed, b.retired,
       (SELECT count(*) FROM withdrawn w WHERE w.id = a.id) AS withdrawn_versions,
       CASE WHEN b.id IS NULL THEN 'unlisted'
            WHEN a.retired <> b.retired THEN 'redated'
            WHEN a.retired IS NOT NULL AND b.retired IS NULL THEN 'reinstated'
            WHEN a.retired IS NULL AND b.retired IS NOT NULL THEN 'retired' ELSE 'none' END AS effect
FROM ({lifecycle_sql.SERVICE_SPANS}) a
LEFT JOIN ({lifecycle_sql.SERVICE_SPANS.replace("station_versions", "remaining")}) b ON a.id = b.id
WHERE a.id IN (SELECT id FROM withdrawn) OR a.retired IS DISTINCT FROM b.retired
"""
