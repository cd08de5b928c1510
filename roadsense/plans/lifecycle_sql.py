"""DuckDB SQL for ``lifecycle``."""

_LISTING_CTES = """
listed AS (
    SELECT v.*, district_id AS district FROM station_versions v JOIN station_links ON vds_id = id
    WHERE district_id IS NOT NULL
), dates AS (SELECT DISTINCT district, version FROM listed),
calendar AS (
    SELECT a.district, a.version, max(b.version) FILTER (b.version < a.version) AS previous_version,
           min(b.version) FILTER (b.version > a.version) AS next_version,
           count(*) FILTER (b.version <= a.version)::INT AS snapshot_no
    FROM dates a JOIN dates b USING (district) GROUP BY ALL
)
"""

VERSIONS_AT_MID_2022 = """
SELECT id, version, lanes, segment_length FROM station_versions WHERE version <= TIMESTAMP '2022-06-30 12:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
"""

CONFIGURATION_PERIODS = """
WITH ended AS (
    SELECT *, (SELECT min(b.version) FROM station_versions b
               WHERE b.id = a.id AND b.version > a.version
                 AND (b.lanes <> a.lanes OR b.segment_length IS DISTINCT FROM a.segment_length)) AS valid_to
    FROM station_versions a
)
SELECT id, min(version) AS valid_from, valid_to, max(version) AS last_confirmed, lanes, segment_length,
       count(*) AS version_count
FROM ended GROUP BY ALL
"""

DISTRICT_CALENDAR = f"""
WITH {_LISTING_CTES}
SELECT district, version, count(*) AS listed, snapshot_no, next_version
FROM calendar JOIN listed USING (district, version) GROUP BY ALL
"""

LATEST_PER_DISTRICT = f"WITH {_LISTING_CTES} SELECT district, version FROM calendar WHERE next_version IS NULL"

DISTRICT_CHURN = f"""
WITH {_LISTING_CTES}, lives AS (SELECT district, id, list(version) AS seen FROM listed GROUP BY ALL),
states AS (
    SELECT *, list_contains(seen, version) AS now, coalesce(list_contains(seen, previous_version), false) AS earlier
    FROM calendar JOIN lives USING (district)
)
SELECT district, version, previous_version, count(*) FILTER (now) AS listed,
       count(*) FILTER (list_min(seen) = version) AS added,
       count(*) FILTER (now AND NOT earlier AND list_min(seen) < version) AS returned,
       count(*) FILTER (earlier AND NOT now) AS dropped,
       count(*) FILTER (earlier AND list_max(seen) < version) AS retired
FROM states GROUP BY ALL
"""

SERVICE_SPANS = f"""
WITH {_LISTING_CTES}, ends AS (SELECT id, min(version) AS deployed, max(version) AS last_listed FROM listed GROUP BY id)
SELECT e.id, c.district, freeway_id, freeway_dir, type_id AS vdstype, deployed, last_listed, next_version AS retired,
       a.lanes AS deployed_lanes, a.segment_length AS deployed_length,
       z.lanes AS last_lanes, z.segment_length AS last_length
FROM ends e JOIN station_links ON vds_id = e.id
JOIN listed a ON a.id = e.id AND a.version = deployed
JOIN listed z ON z.id = e.id AND z.version = last_listed
JOIN calendar c ON c.district = z.district AND c.version = last_listed
"""

SERVICE_SPELLS = f"""
WITH {_LISTING_CTES}, grid AS (
    SELECT s.id, c.district, c.version, c.next_version, l.id IS NOT NULL AS present,
           count(*) FILTER (l.id IS NULL) OVER (PARTITION BY s.id ORDER BY c.version) AS absences
    FROM (SELECT DISTINCT id, district FROM listed) s JOIN calendar c USING (district)
    LEFT JOIN listed l ON l.id = s.id AND l.version = c.version
)
SELECT id, (rank() OVER (PARTITION BY id ORDER BY absences))::INT AS spell, district, min(version) AS first_listed,
       max(version) AS last_listed, count(*) AS snapshot_count, last(next_version ORDER BY version) AS ended
FROM grid WHERE present GROUP BY id, district, absences
"""

LANE_MILES_HISTORY = """
SELECT district_id AS district, freeway_id, version, count(*) AS station_count,
       count(*) - count(segment_length) AS without_length, sum(coalesce(segment_length, 0))::DOUBLE AS miles,
       sum(lanes * coalesce(segment_length, 0))::DOUBLE AS lane_miles
FROM station_versions JOIN station_links ON vds_id = id
WHERE type_id = 'ML' AND district_id IS NOT NULL AND freeway_id IS NOT NULL GROUP BY ALL
"""

PARTIAL_SNAPSHOTS = f"""
WITH {_LISTING_CTES}, sizes AS (SELECT district, version, count(*) AS stations FROM listed GROUP BY ALL)
SELECT a.district, a.version, a.stations AS listed, max(b.stations) AS usual
FROM sizes a JOIN sizes b ON a.district = b.district AND a.version - b.version BETWEEN 0 AND 365
GROUP BY a.district, a.version, a.stations HAVING 2 * a.stations < usual
"""
