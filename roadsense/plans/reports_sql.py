"""DuckDB SQL for ``reports``."""

_NUMERIC_POSTMILE = "try_cast(regexp_replace(cal_pm, '[^0-9.^]', '', 'g') AS DECIMAL(18, 3)) AS cal_pm_numeric"
_POINTS = "(SELECT gid, geom.x AS x, geom.y AS y FROM geom_points WHERE srid = 4326)"
_HAS_ALL_LINKS = (
    "l.district_id IS NOT NULL AND l.freeway_id IS NOT NULL AND l.type_id IS NOT NULL"
)

_RANKED_VERSIONS = """
SELECT v.*, district_id AS district,
       version = max(version) OVER (PARTITION BY id) AS is_last,
       version = max(version) OVER (PARTITION BY district_id) AS is_current,
       min(version) OVER (PARTITION BY district_id ORDER BY version
                          RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING) AS next_date,
       first_value(v) OVER (PARTITION BY id ORDER BY version) AS earliest
FROM station_versions v JOIN station_links ON vds_id = id WHERE district_id IS NOT NULL
"""


def _build_located_stations_sql(condition: str) -> str:
    return f"""
    SELECT s.*, lanes, segment_length, version, freeway_id, freeway_dir, type_id AS vdstype, district, gid, x, y,
           {_NUMERIC_POSTMILE}
    FROM stations s JOIN ({_RANKED_VERSIONS}) v ON v.id = s.id
    JOIN station_links l ON l.vds_id = s.id JOIN {_POINTS} p ON p.gid = l.gid_4326
    WHERE {_HAS_ALL_LINKS} AND {condition}
    """


def _build_lifecycle_sql(condition: str, end_date_expr: str, prefix: str) -> str:
    return f"""
    SELECT s.*, freeway_id, freeway_dir, type_id AS vdstype, earliest.version AS deployed, {end_date_expr},
           earliest.lanes AS deployed_lanes, earliest.segment_length AS deployed_length,
           earliest.lanes AS {prefix}_lanes, segment_length AS {prefix}_length, district, gid, x, y, {_NUMERIC_POSTMILE}
    FROM stations s JOIN ({_RANKED_VERSIONS}) v ON v.id = s.id
    LEFT JOIN station_links l ON l.vds_id = s.id AND l.gid_4326 IS NOT NULL
    LEFT JOIN {_POINTS} p ON p.gid = l.gid_4326
    WHERE is_last AND {condition} ORDER BY s.id
    """


CURRENT_STATIONS = _build_located_stations_sql("is_current")

LATEST_STATIONS = _build_located_stations_sql("is_last")

CURRENT_STATIONS_EXPORT = f"SELECT * EXCLUDE (cal_pm_numeric) RENAME (version AS version_ts) FROM ({CURRENT_STATIONS})"

CURRENT_STATIONS_ORDERED = f"""
SELECT *, CASE WHEN freeway_dir = 'N' OR freeway_dir = 'E' THEN abs_pm ELSE 0 - abs_pm END AS ord_pm
FROM ({CURRENT_STATIONS})
"""

DISTINCT_FACILITIES = (
    f"SELECT freeway_id, freeway_dir FROM ({CURRENT_STATIONS}) GROUP BY ALL"
)

ACTIVE_STATIONS = _build_lifecycle_sql(
    "is_current", "version AS latest_update", "latest"
)

RETIRED_STATIONS = _build_lifecycle_sql(
    "NOT is_current", "next_date AS retired", "retired"
)

STATION_MAP_LAYER = f"""
SELECT s.*, freeway_id, freeway_dir, type_id AS vdstype, district_id AS district, gid, x, y,
       CASE WHEN isfinite(x) AND isfinite(y) THEN 'POINT(' || x || ' ' || y || ')' END AS wkt
FROM stations s, station_links l, {_POINTS} p WHERE l.vds_id = s.id AND p.gid = l.gid_4326 AND {_HAS_ALL_LINKS}
"""

STATION_GEOVIEW = f"""
SELECT f.*, gid, x, y FROM flat_stations f, station_links l, {_POINTS} p WHERE l.vds_id = f.id AND p.gid = l.gid_4326
"""

STATION_GEOVIEW_FULL = f"""
SELECT id, name, freeway_id, g.* EXCLUDE (id, name), vds_id, type_id, district_id
FROM ({STATION_GEOVIEW}) g JOIN station_links l ON l.vds_id = g.id WHERE {_HAS_ALL_LINKS}
"""

STATIONS_WITH_DATA = f"""
SELECT id, name, type_id, district_id, freeway_dir, lanes, cal_pm, abs_pm, length, latitude, longitude, last_modified,
       gid, x, y
FROM ({STATION_GEOVIEW_FULL}) WHERE id IN (SELECT vds_id FROM five_minute_stations)
"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN bool_or(f.{field} IS DISTINCT FROM r.{field}) THEN '{field}' END"
    for field in (
        "abs_pm",
        "cal_pm",
        "lanes",
        "latitude",
        "length",
        "longitude",
        "name",
    )
)

FLAT_LIST_DIFFERENCES = f"""
WITH registered AS (
    SELECT s.*, lanes, segment_length AS length FROM stations s LEFT JOIN station_versions v ON v.id = s.id
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY version DESC) = 1
), compared AS (
    SELECT coalesce(f.id, r.id) AS id, count(f.id) AS flat_rows, count(r.id) AS matches,
           concat_ws(',', {_DIFFERING_FIELDS}) AS fields
    FROM flat_stations f FULL JOIN registered r ON f.id = r.id GROUP BY 1
)
SELECT id, CASE WHEN matches = 0 THEN 'flat_only' WHEN flat_rows = 0 THEN 'registry_only'
                WHEN fields = '' THEN 'same' ELSE 'different' END AS status,
       flat_rows, CASE WHEN status = 'different' THEN fields END AS differing_fields
FROM compared WHERE id IS NOT NULL
"""
