"""DuckDB SQL for ``loading``. Uses window functions to replay rows in load order, whereas Spark uses aggregations."""

_KNOWN_TYPES = """
SELECT * FROM (VALUES ('CD', 'Coll/Dist'), ('CH', 'Conventional Highway'), ('FF', 'Fwy-Fwy'), ('FR', 'Off Ramp'),
                      ('HV', 'HOV'), ('ML', 'Mainline'), ('OR', 'On Ramp')) AS known(type_id, description)
"""

_CLEANED = r"""
SELECT path, line_no, vdsid, abs_pm, lanes, version, district, fwy, dir, type,
       CASE WHEN name NOT IN ('', '0') THEN name
            WHEN user_id_1 NOT IN ('', '0') THEN user_id_1
            WHEN user_id_2 NOT IN ('', '0') THEN user_id_2
            WHEN user_id_3 NOT IN ('', '0') THEN user_id_3
            ELSE user_id_4 END AS name,
       CASE WHEN state_pm = '' THEN ''
            WHEN NOT regexp_matches(state_pm, '[0-9]') THEN left(state_pm, -1) || '0.'
            ELSE regexp_extract(state_pm, '^[^0-9]*') || rtrim(
                round(try_cast(regexp_extract(state_pm, '[0-9]+(\.[0-9]+)?') AS DECIMAL(38, 20)), 3)::VARCHAR, '0')
       END AS cal_pm,
       nullif(latitude, 0) AS latitude, nullif(longitude, 0) AS longitude, nullif(length, 0) AS segment_length
FROM snapshot_rows
"""

CLEANED_ROWS = f"SELECT path, line_no, vdsid, name, cal_pm, latitude, longitude, segment_length FROM ({_CLEANED})"

INVALID_VALUES = f"""
WITH cells AS (
    SELECT * FROM (SELECT path, line_no, name, cal_pm, dir, type,
                          COLUMNS(['abs_pm', 'lanes', 'version', 'district', 'fwy'])::VARCHAR
                   FROM ({_CLEANED}) WHERE vdsid <> 0)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (name, cal_pm, dir, type, abs_pm, lanes, version, district, fwy))
)
SELECT path, line_no, field,
       CASE WHEN cell IS NULL AND field <> 'dir' THEN 'missing'
            WHEN length(cell) > CASE field WHEN 'name' THEN 64 WHEN 'cal_pm' THEN 12
                                           WHEN 'dir' THEN 2 WHEN 'type' THEN 4 END THEN 'too_long'
            WHEN field = 'type' AND known.type_id IS NULL THEN 'unknown' END AS problem
FROM cells LEFT JOIN ({_KNOWN_TYPES}) known ON cell = known.type_id
WHERE problem IS NOT NULL
"""

ROW_STATUSES = f"""
WITH faults AS (
    SELECT path, line_no, string_agg(field, ',' ORDER BY field) AS fields FROM ({INVALID_VALUES}) GROUP BY ALL
), fates AS (
    SELECT path, line_no, vdsid, fields,
           CASE WHEN count(fields) OVER earlier > 0 THEN 'abandoned'
                WHEN fields IS NOT NULL THEN 'rejected'
                WHEN vdsid <> 0 THEN 'accepted' ELSE 'skipped' END AS status
    FROM snapshot_rows LEFT JOIN faults USING (path, line_no)
    WINDOW earlier AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT path, line_no, vdsid, status, CASE WHEN status = 'rejected' THEN fields END AS faulty_fields FROM fates
"""

FILE_REPORT = f"""
SELECT path, count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'abandoned') AS abandoned,
       any_value(line_no) FILTER (status = 'rejected') AS rejected_line, any_value(faulty_fields) AS faulty_fields
FROM ({ROW_STATUSES}) GROUP BY path
"""

# Accepted rows with a sequence number in load order. Existing records use seq = 0.
_ACCEPTED = f"""
SELECT *, row_number() OVER (ORDER BY path, line_no) AS seq
FROM ({_CLEANED}) SEMI JOIN (SELECT * FROM ({ROW_STATUSES}) WHERE status = 'accepted') USING (path, line_no)
"""

MERGED_STATIONS = f"""
SELECT id, arg_max(name, seq) AS name, arg_max(cal_pm, seq) AS cal_pm, arg_max(abs_pm, seq) AS abs_pm,
       arg_max(latitude, seq) AS latitude, arg_max(longitude, seq) AS longitude
FROM (SELECT *, 0 AS seq FROM stations UNION ALL BY NAME SELECT *, vdsid AS id FROM ({_ACCEPTED}))
GROUP BY id
"""

MERGED_LINKS = f"""
SELECT vds_id, arg_min(district_id, seq) AS district_id, arg_min(freeway_id, seq) AS freeway_id,
       first(freeway_dir ORDER BY steps.freeway_id IS NULL, seq) AS freeway_dir, arg_max(type_id, seq) AS type_id
FROM (SELECT vds_id, district_id, freeway_id, freeway_dir, type_id, 0 AS seq FROM station_links
      UNION ALL SELECT vdsid, district, fwy, dir, type, seq FROM ({_ACCEPTED})) steps
GROUP BY vds_id
"""

MERGED_VERSIONS = f"""
SELECT id, version, lanes, segment_length, seq > 0 AS is_new
FROM (SELECT *, 0 AS seq FROM station_versions UNION ALL BY NAME SELECT *, vdsid AS id FROM ({_ACCEPTED}))
QUALIFY row_number() OVER (PARTITION BY id, version ORDER BY seq) = 1
"""

MERGED_FREEWAYS = f"""
WITH seen AS (
    SELECT freeway_id AS id, false AS is_new FROM station_links WHERE freeway_id IS NOT NULL
    UNION SELECT fwy, true FROM ({_ACCEPTED})
), freeways AS (SELECT id, bool_and(is_new) AS is_new FROM seen GROUP BY id)
SELECT id, id::VARCHAR AS name, is_new, count(vds_id) AS linked_stations
FROM freeways LEFT JOIN ({MERGED_LINKS}) ON freeway_id = id GROUP BY ALL
"""

TYPE_USAGE = f"""
WITH known AS ({_KNOWN_TYPES}),
codes AS (SELECT type_id FROM known UNION SELECT type FROM snapshot_rows UNION SELECT type_id FROM station_links)
SELECT type_id, description,
       (SELECT count(*) FROM snapshot_rows r WHERE r.type = codes.type_id) AS snapshot_row_count,
       (SELECT count(*) FROM station_links l WHERE l.type_id = codes.type_id) AS station_count
FROM codes LEFT JOIN known USING (type_id) WHERE type_id IS NOT NULL
"""

NEW_POINTS = f"""
WITH steps AS (
    SELECT id, 0 AS seq, nullif(latitude, 0) AS latitude, nullif(longitude, 0) AS longitude FROM stations
    UNION ALL SELECT vdsid, seq, latitude, longitude FROM ({_ACCEPTED})
), states AS (
    SELECT *, last_value(longitude IGNORE NULLS) OVER so_far AS x, last_value(latitude IGNORE NULLS) OVER so_far AS y
    FROM steps WINDOW so_far AS (PARTITION BY id ORDER BY seq)
), located AS (
    SELECT * FROM (SELECT *, lag(x + y) OVER (PARTITION BY id ORDER BY seq) IS NULL AS lacked_one FROM states)
    WHERE seq > 0 AND x + y IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), due AS (
    SELECT *, 2 * row_number() OVER (ORDER BY seq) + coalesce(greatest(
               (SELECT max(gid) FROM geom_points),
               (SELECT greatest(max(gid_4269), max(gid_4326)) FROM station_links)), 0) AS even_gid
    FROM located LEFT JOIN station_links ON vds_id = id
    WHERE gid_4269 IS NULL OR gid_4326 IS NULL OR (latitude + longitude IS NOT NULL AND lacked_one)
)
SELECT id AS vds_id, 4269 AS srid, even_gid - 1 AS gid, x::DOUBLE AS x, y::DOUBLE AS y, gid_4269 AS replaced_gid
FROM due
UNION ALL SELECT id, 4326, even_gid, x::DOUBLE, y::DOUBLE, gid_4326 FROM due
"""

LOADED_STATIONS = f"""
WITH fresh AS ({NEW_POINTS}),
history AS (SELECT id, count(*) AS versions, max(version) AS last_version FROM ({MERGED_VERSIONS}) GROUP BY id)
SELECT s.*, l.district_id AS district, l.freeway_id,
       CASE WHEN l.freeway_id IS NOT NULL THEN l.freeway_dir END AS freeway_dir, l.type_id AS vdstype,
       coalesce(versions, 0) AS version_count, last_version,
       coalesce(a.gid, stored.gid_4269) AS gid_4269, coalesce(b.gid, stored.gid_4326) AS gid_4326
FROM ({MERGED_STATIONS}) s
LEFT JOIN ({MERGED_LINKS}) l ON l.vds_id = s.id
LEFT JOIN history ON history.id = s.id
LEFT JOIN station_links stored ON stored.vds_id = s.id
LEFT JOIN fresh a ON a.vds_id = s.id AND a.srid = 4269
LEFT JOIN fresh b ON b.vds_id = s.id AND b.srid = 4326
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN s.{field} IS DISTINCT FROM m.{field} THEN '{field}' END"
    for field in ("abs_pm", "cal_pm", "latitude", "longitude", "name")
)

STATION_CHANGES = f"""
WITH versions AS ({MERGED_VERSIONS}),
last_rows AS (SELECT * FROM ({_ACCEPTED}) QUALIFY seq = max(seq) OVER (PARTITION BY vdsid))
SELECT m.id,
       CASE WHEN s.id IS NULL THEN 'insert' WHEN concat({_CHANGED_FIELDS}) = '' THEN 'unchanged'
            ELSE 'update' END AS action,
       CASE WHEN action = 'update' THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields,
       path AS source_path, line_no AS source_line_no,
       EXISTS (SELECT 1 FROM versions v WHERE v.id = m.id AND v.version > r.version) AS from_older_snapshot
FROM last_rows r JOIN ({MERGED_STATIONS}) m ON m.id = r.vdsid LEFT JOIN stations s ON s.id = m.id
"""

IGNORED_VALUES = f"""
SELECT path, line_no, vdsid, district IS DISTINCT FROM district_id AS district_ignored,
       fwy IS DISTINCT FROM freeway_id OR dir IS DISTINCT FROM freeway_dir AS freeway_ignored,
       r.lanes IS DISTINCT FROM v.lanes OR r.segment_length IS DISTINCT FROM v.segment_length AS configuration_ignored
FROM ({_ACCEPTED}) r
JOIN ({MERGED_LINKS}) l ON l.vds_id = r.vdsid
JOIN ({MERGED_VERSIONS}) v ON v.id = r.vdsid AND v.version = r.version
WHERE district_ignored OR freeway_ignored OR configuration_ignored
"""


def _build_station_states_sql(stations: str, versions: str, links: str) -> str:
    return f"""
    WITH listed AS (
        SELECT id, version, district_id AS district
        FROM {versions} JOIN {links} ON vds_id = id WHERE district IS NOT NULL
    ), lasts AS (SELECT id, district, max(version) AS version FROM listed SEMI JOIN {stations} USING (id) GROUP BY ALL)
    SELECT id, lasts.district, min(later.version) AS retired, IF(retired IS NULL, 'active', 'retired') AS state
    FROM lasts LEFT JOIN (SELECT DISTINCT district, version FROM listed) later
      ON later.district = lasts.district AND later.version > lasts.version
    GROUP BY id, lasts.district
    """


LIFECYCLE_IMPACT = f"""
SELECT id, b.district, coalesce(a.state, 'absent') AS state_before,
       coalesce(b.state, 'absent') AS state_after, b.retired
FROM ({_build_station_states_sql("stations", "station_versions", "station_links")}) a
FULL JOIN ({_build_station_states_sql(f"({MERGED_STATIONS})", f"({MERGED_VERSIONS})", f"({MERGED_LINKS})")}) b USING (id)
WHERE state_before <> state_after
"""

ATTRIBUTE_CHANGES = f"""
WITH kept AS (
    SELECT vdsid, version, name, cal_pm, type, dir, district::VARCHAR AS district, fwy::VARCHAR AS fwy
    FROM ({_ACCEPTED}) QUALIFY seq = min(seq) OVER (PARTITION BY vdsid, version)
)
SELECT vdsid, version, field, lag(version) OVER dates AS previous_version, lag(cell) OVER dates AS old_value,
       cell AS new_value
FROM kept UNPIVOT INCLUDE NULLS (cell FOR field IN (name, cal_pm, type, district, fwy, dir))
WINDOW dates AS (PARTITION BY vdsid, field ORDER BY version)
QUALIFY previous_version IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
