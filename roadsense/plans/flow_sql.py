"""DuckDB SQL for ``flow``."""

from roadsense.plans.places_sql import STATION_NEIGHBOURS

STATION_HOURS = """
SELECT vds_id, date_trunc('hour', ts) AS ts, max(n) FILTER (n >= 0) AS volume,
       min(s) FILTER (s > 0 AND s <= 120) AS speed
FROM hourly_observations WHERE vds_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

YEARLY_OBSERVATIONS = """
SELECT vds_id, year(ts)::INT AS yr, sum(n)::BIGINT AS n, sum(o) / count(o) AS o, sum(s) / count(s) AS s
FROM hourly_observations GROUP BY ALL
"""

FILLED_HOURS = f"""
WITH known AS (SELECT vds_id, ts, volume::DOUBLE AS volume FROM ({STATION_HOURS}) WHERE volume IS NOT NULL),
missing AS (
    SELECT vds_id, ts + to_hours(ahead) AS ts FROM known, range(1, 7) AS hours(ahead)
    EXCEPT SELECT vds_id, ts FROM known
)
SELECT *, false AS filled FROM known
UNION ALL
SELECT m.vds_id, m.ts,
       a.volume + (b.volume - a.volume) * date_diff('hour', a.ts, m.ts) / date_diff('hour', a.ts, b.ts), true
FROM missing m ASOF JOIN known a ON a.vds_id = m.vds_id AND m.ts > a.ts
               ASOF JOIN known b ON b.vds_id = m.vds_id AND m.ts < b.ts
WHERE date_diff('hour', a.ts, b.ts) <= 7
"""

HOUR_OF_DAY_PROFILE = f"""
SELECT vds_id, isodow(ts) > 5 AS weekend, hour(ts)::INT AS hour_of_day, count(*) AS hour_count,
       avg(volume) AS mean_volume,
       sum(volume * speed) / nullif(sum(volume) FILTER (speed IS NOT NULL), 0) AS mean_speed
FROM ({STATION_HOURS}) WHERE volume IS NOT NULL GROUP BY ALL
"""

PEAK_HOURS = f"""
SELECT vds_id, ts::DATE AS obs_day, sum(volume)::BIGINT AS day_volume,
       first(hour(ts) ORDER BY volume DESC, ts)::INT AS peak_hour, max(volume) AS peak_volume,
       peak_volume / nullif(day_volume, 0) AS peak_share
FROM ({STATION_HOURS}) GROUP BY 1, 2 HAVING count(volume) = 24
"""

DATA_COMPLETENESS = f"""
WITH months AS (
    SELECT month::DATE AS month_start FROM range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(month)
), expected AS (
    SELECT district_id AS district, month_start, id
    FROM station_versions JOIN station_links ON vds_id = id JOIN months ON version <= month_start
    WHERE district_id IS NOT NULL QUALIFY version = max(version) OVER (PARTITION BY district_id, month_start)
)
SELECT district, month_start, count(DISTINCT id) AS expected_stations, count(DISTINCT vds_id) AS reporting_stations,
       count(ts) AS observed_hours,
       observed_hours / expected_stations
       / date_diff('hour', month_start, month_start + INTERVAL 1 MONTH) AS completeness
FROM expected LEFT JOIN (SELECT * FROM ({STATION_HOURS}) WHERE volume IS NOT NULL)
  ON vds_id = id AND date_trunc('month', ts) = month_start
GROUP BY district, month_start
"""

CORRIDOR_PERFORMANCE = f"""
SELECT freeway_id, freeway_dir, ts, count(*) AS station_count, sum(segment_length)::DOUBLE AS miles,
       sum(volume * segment_length)::DOUBLE AS vmt, sum(volume * segment_length / speed) AS vehicle_hours,
       sum(60 * segment_length / speed) AS travel_minutes,
       coalesce(sum(volume * segment_length * (1 / speed - 1 / 60)) FILTER (speed < 60), 0) AS delay_hours
FROM ({STATION_HOURS}) h JOIN station_links USING (vds_id)
ASOF JOIN station_versions v ON v.id = h.vds_id AND h.ts >= v.version::TIMESTAMP
WHERE volume IS NOT NULL AND speed IS NOT NULL AND segment_length > 0
  AND type_id = 'ML' AND freeway_id IS NOT NULL AND freeway_dir IS NOT NULL
GROUP BY ALL
"""

CONGESTION_EPISODES = f"""
WITH slow AS (SELECT * FROM ({STATION_HOURS}) WHERE speed < 35),
starts AS (SELECT vds_id, ts FROM slow EXCEPT SELECT vds_id, ts + INTERVAL 1 HOUR FROM slow)
SELECT slow.vds_id, starts.ts AS first_hour, max(slow.ts) AS last_hour, count(*) AS hour_count,
       min(speed) AS min_speed, avg(speed) AS mean_speed
FROM slow ASOF JOIN starts ON starts.vds_id = slow.vds_id AND slow.ts >= starts.ts GROUP BY ALL
"""

BOTTLENECKS = f"""
WITH speeds AS (SELECT * FROM ({STATION_HOURS}) WHERE speed IS NOT NULL),
shared AS (
    SELECT id, downstream_id, a.ts, b.speed - a.speed AS gain, a.speed < 35 AND b.speed >= 50 AS active
    FROM ({STATION_NEIGHBOURS}) JOIN speeds a ON a.vds_id = id JOIN speeds b ON b.vds_id = downstream_id AND b.ts = a.ts
    WHERE gap_miles <= 3
)
SELECT id, downstream_id, count(*) AS shared_hours, count(*) FILTER (active) AS active_hours,
       count(DISTINCT ts::DATE) FILTER (active) AS active_days, avg(gain) FILTER (active) AS mean_speed_gain
FROM shared GROUP BY ALL HAVING active_hours > 0
"""

CONGESTION_REGIONS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ts, id) AS cell
    FROM ({STATION_NEIGHBOURS}) JOIN ({STATION_HOURS}) ON vds_id = id WHERE speed < 35
), onward AS (
    SELECT a.cell, b.cell AS other FROM cells a JOIN cells b ON b.id = a.id AND b.ts = a.ts + INTERVAL 1 HOUR
    UNION ALL
    SELECT a.cell, b.cell FROM cells a JOIN cells b ON b.id = a.downstream_id AND b.ts = a.ts WHERE a.gap_miles <= 3
), touching AS MATERIALIZED (SELECT cell, other FROM onward UNION ALL SELECT other, cell FROM onward),
reach AS (
    SELECT cell, cell AS origin FROM cells
    UNION SELECT other, origin FROM reach JOIN touching USING (cell) WHERE other > origin
)
SELECT arg_min(id, cell) AS first_station, min(ts) AS first_hour, max(ts) AS last_hour, freeway_id, freeway_dir,
       count(*) AS cell_count, count(DISTINCT id) AS station_count, min(speed) AS min_speed
FROM cells JOIN (SELECT cell, min(origin) AS region FROM reach GROUP BY cell) USING (cell)
GROUP BY region, freeway_id, freeway_dir
"""
