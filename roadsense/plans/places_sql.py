"""DuckDB SQL for ``places``. Uses all-pairs comparisons and recursive CTEs, so it only suits small tables."""

from roadsense.plans.reports_sql import (
    CURRENT_STATIONS,
    CURRENT_STATIONS_ORDERED,
    RETIRED_STATIONS,
)

_HAVERSINE_DISTANCE_M = """
2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
                                 + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))))
"""
_HAS_VALID_COORDINATES = "abs(x) <= 180 AND abs(y) <= 90"
_POSITIONS = f"""
SELECT id, latitude, longitude, longitude::DOUBLE AS x, latitude::DOUBLE AS y FROM stations
WHERE x <> 0 AND y <> 0 AND {_HAS_VALID_COORDINATES}
"""

STATION_NEIGHBOURS = f"""
SELECT id, freeway_id, freeway_dir, row_number() OVER road AS position, lag(id) OVER road AS upstream_id,
       lead(id) OVER road AS downstream_id, lead(ord_pm) OVER road - ord_pm AS gap_miles
FROM ({CURRENT_STATIONS_ORDERED}) WHERE vdstype = 'ML' AND freeway_dir IS NOT NULL
WINDOW road AS (PARTITION BY freeway_id, freeway_dir ORDER BY ord_pm, id)
"""

SEGMENT_COVERAGE = f"""
WITH ends AS (
    SELECT freeway_id, freeway_dir, segment_length, side, abs_pm - side * segment_length::DOUBLE / 2 AS pm
    FROM ({CURRENT_STATIONS}), (VALUES (1), (-1)) AS sides(side)
    WHERE vdstype = 'ML' AND freeway_dir IS NOT NULL AND isfinite(abs_pm) AND segment_length > 0
), swept AS (
    SELECT *, sum(side) OVER road AS depth, lead(pm) OVER road - pm AS stretch FROM ends
    WINDOW road AS (PARTITION BY freeway_id, freeway_dir ORDER BY pm)
)
SELECT freeway_id, freeway_dir, count(*) // 2 AS station_count, sum(segment_length)::DOUBLE / 2 AS summed_miles,
       sum(IF(depth > 0, stretch, 0)) AS covered_miles, max(pm) - min(pm) AS span_miles
FROM swept GROUP BY ALL
"""

STATION_SUCCESSION = f"""
WITH RECURSIVE placed AS (
    SELECT *, (SELECT min(version) FROM station_versions v WHERE v.id = s.id) AS deployed
    FROM stations s JOIN station_links ON vds_id = id
), steps AS (
    SELECT r.id, r.retired, b.id AS successor_id
    FROM ({RETIRED_STATIONS}) r JOIN placed a ON a.id = r.id
    LEFT JOIN placed b ON b.deployed = r.retired AND round(abs(a.abs_pm - b.abs_pm), 3) <= 0.05
     AND a.district_id = b.district_id AND a.freeway_id = b.freeway_id
     AND a.freeway_dir = b.freeway_dir AND a.type_id = b.type_id
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY round(abs(a.abs_pm - b.abs_pm), 3), b.id) = 1
), walk AS (
    SELECT *, id AS final_id, 0 AS hops FROM steps
    UNION ALL
    SELECT w.id, w.retired, w.successor_id, s.successor_id, hops + 1
    FROM walk w JOIN steps s ON s.id = w.final_id WHERE s.successor_id IS NOT NULL
)
SELECT * FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY id)
"""

NEAREST_MAINLINE = f"""
WITH mapped AS MATERIALIZED (SELECT * FROM ({CURRENT_STATIONS}) WHERE {_HAS_VALID_COORDINATES}),
pairs AS (
    SELECT a.id, b.id AS mainline_id, {_HAVERSINE_DISTANCE_M} AS distance_m,
           a.freeway_id = b.freeway_id AND a.freeway_dir IS NOT DISTINCT FROM b.freeway_dir AS same_facility
    FROM mapped a JOIN mapped b ON abs(a.y - b.y) < 0.01 WHERE b.vdstype = 'ML' AND distance_m <= 1000
)
SELECT id, vdstype, mainline_id, distance_m, same_facility FROM mapped LEFT JOIN pairs USING (id)
WHERE vdstype <> 'ML' QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, mainline_id) = 1
"""

COLOCATED_SITES = f"""
WITH RECURSIVE positions AS MATERIALIZED ({_POSITIONS}),
pairs AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM positions a JOIN positions b ON abs(a.y - b.y) < 0.001
    WHERE {_HAVERSINE_DISTANCE_M} <= 100
), reach AS (
    SELECT id, id AS reached FROM positions
    UNION SELECT reach.id, other FROM reach JOIN pairs ON pairs.id = reached
)
SELECT id, min(reached) AS site_id, count(*) AS site_size FROM reach GROUP BY id
"""

STALE_POINTS = f"""
WITH b AS MATERIALIZED (SELECT gid, geom.x AS x, geom.y AS y FROM geom_points WHERE srid = 4326 AND {_HAS_VALID_COORDINATES})
SELECT id, latitude, longitude, gid, b.x, b.y, {_HAVERSINE_DISTANCE_M} AS distance_m
FROM ({_POSITIONS}) a JOIN station_links ON vds_id = id JOIN b ON gid = gid_4326 WHERE distance_m > 10
"""
