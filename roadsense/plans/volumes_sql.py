"""DuckDB SQL for ``volumes``."""

from roadsense.plans.places_sql import STATION_NEIGHBOURS, STATION_SUCCESSION
from roadsense.plans.reports_sql import LATEST_STATIONS, STATION_GEOVIEW_FULL

STATION_DAYS = """
SELECT vds_id, obs_day, max(vehcnt) FILTER (isfinite(vehcnt) AND vehcnt >= 0) AS volume,
       max(truckcnt) FILTER (isfinite(truckcnt) AND truckcnt >= 0) AS trucks
FROM daily_counts WHERE vds_id IS NOT NULL AND obs_day IS NOT NULL GROUP BY ALL HAVING volume IS NOT NULL
"""

_MAINLINE_YEARS = f"""
SELECT vds_id, district_id, freeway_id, year(obs_day)::INT AS obs_year, count(*) AS day_count,
       sum(volume) / count(*) AS daily_average
FROM ({STATION_DAYS}) JOIN station_links USING (vds_id) WHERE type_id = 'ML' GROUP BY ALL HAVING day_count >= 7
"""

ANNUAL_COUNTS = """
SELECT vds_id, year(obs_day)::INT AS obs_year, count(*) AS row_count, sum(truckcnt) AS trucksum, sum(vehcnt) AS vehsum
FROM daily_counts GROUP BY ALL
"""

ANNUAL_MAINLINE_VMT = f"""
SELECT obs_year, trucksum * length AS annual_truck_vmt, vehsum * length AS annual_veh_vmt, vds_id, name,
       type_id AS vdstype, district_id AS district, freeway_id || freeway_dir AS facility,
       lanes, cal_pm, abs_pm, length, latitude, longitude, gid, x, y
FROM ({ANNUAL_COUNTS}) JOIN ({STATION_GEOVIEW_FULL}) USING (vds_id)
WHERE type_id = 'ML' AND trucksum > 0 AND vehsum > 0
"""

VMT_ROLLUP = f"""
SELECT CASE grouping(district, facility) WHEN 0 THEN 'facility' WHEN 1 THEN 'district' ELSE 'year' END AS level,
       obs_year, district, facility, count(DISTINCT vds_id) AS station_count, sum(annual_truck_vmt) AS truck_vmt,
       sum(annual_veh_vmt) AS veh_vmt, truck_vmt / nullif(veh_vmt, 0) AS truck_share
FROM ({ANNUAL_MAINLINE_VMT}) WHERE obs_year IS NOT NULL AND facility IS NOT NULL AND length IS NOT NULL
GROUP BY obs_year, ROLLUP (district, facility)
"""

VERSIONED_VMT = """
SELECT vds_id, year(obs_day)::INT AS obs_year, count(*) AS row_count,
       count(*) - count(segment_length) AS rows_without_length,
       sum(truckcnt * segment_length) AS truck_vmt, sum(vehcnt * segment_length) AS veh_vmt
FROM daily_counts ASOF LEFT JOIN station_versions ON id = vds_id AND obs_day >= version
WHERE obs_day IS NOT NULL AND vds_id IN (SELECT vds_id FROM station_links WHERE type_id = 'ML') GROUP BY ALL
"""

# Each half of a road segment is clipped to every grid cell in its bounding box.
ZONE_VEHICLE_MILES = f"""
WITH points AS (SELECT id, x, y FROM ({LATEST_STATIONS}) WHERE abs(x) <= 180 AND abs(y) <= 90),
halves AS (
    SELECT n.id, a.x, a.y, (b.x - a.x) / 2 AS dx, (b.y - a.y) / 2 AS dy, sqrt(dx * dx + dy * dy) AS length
    FROM (SELECT id, unnest([upstream_id, downstream_id]) AS other FROM ({STATION_NEIGHBOURS})) n
    JOIN points a ON a.id = n.id JOIN points b ON b.id = other WHERE length > 0 AND 2 * length <= 0.1
), clipped AS (
    SELECT id, cell_x, cell_y, weight,
           [(edge / 32 - x) / nullif(dx, 0) FOR edge IN [cell_x, cell_x + 1]] AS across,
           [(edge / 32 - y) / nullif(dy, 0) FOR edge IN [cell_y, cell_y + 1]] AS up,
           least(1, list_max(across), list_max(up)) - greatest(0, list_min(across), list_min(up)) AS inside
    FROM (SELECT *, length / sum(length) OVER (PARTITION BY id) AS weight FROM halves),
         generate_series(floor(32 * least(x, x + dx))::INT, floor(32 * greatest(x, x + dx))::INT) xs(cell_x),
         generate_series(floor(32 * least(y, y + dy))::INT, floor(32 * greatest(y, y + dy))::INT) ys(cell_y)
), shares AS (
    SELECT id, cell_x, cell_y, sum(weight * greatest(inside, 0)) AS share FROM clipped GROUP BY ALL HAVING share >= 1e-9
    UNION ALL SELECT id, floor(32 * x), floor(32 * y), 1 FROM points ANTI JOIN halves USING (id)
)
SELECT cell_x::INT AS cell_x, cell_y::INT AS cell_y, obs_year, count(*) AS station_count,
       sum(coalesce(share, 1) * truck_vmt) AS truck_vmt, sum(coalesce(share, 1) * veh_vmt) AS veh_vmt
FROM ({VERSIONED_VMT}) LEFT JOIN shares ON id = vds_id GROUP BY ALL
"""

ANNUALIZED_TRAFFIC = f"""
WITH weekdays AS (
    SELECT vds_id, year(obs_day)::INT AS obs_year, isodow(obs_day), count(*) AS days,
           avg(volume) / 7 AS vehicles, avg(trucks) / 7 AS heavy, avg(volume * segment_length) / 7 AS miles
    FROM ({STATION_DAYS}) ASOF LEFT JOIN station_versions ON id = vds_id AND obs_day >= version GROUP BY ALL
)
SELECT vds_id, obs_year, sum(days)::BIGINT AS day_count, sum(vehicles) AS aadt,
       CASE WHEN bool_and(heavy IS NOT NULL) THEN sum(heavy) END AS truck_aadt,
       CASE WHEN bool_and(miles IS NOT NULL) THEN sum(miles) END
       * (make_date(obs_year + 1, 1, 1) - make_date(obs_year, 1, 1)) AS annual_vmt
FROM weekdays GROUP BY vds_id, obs_year HAVING count(*) = 7
"""

CONTINUOUS_DAILY_SERIES = f"""
SELECT coalesce(final_id, vds_id) AS series_id, obs_day, vds_id, volume
FROM ({STATION_DAYS}) LEFT JOIN ({STATION_SUCCESSION}) ON id = vds_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY series_id, obs_day
    ORDER BY CASE WHEN retired > obs_day THEN retired END NULLS LAST, retired DESC NULLS FIRST, vds_id)
"""

TRAFFIC_GROWTH = f"""
WITH years AS ({_MAINLINE_YEARS})
SELECT b.freeway_id, b.obs_year, count(*) AS station_count, sum(b.daily_average) AS volume,
       sum(a.daily_average) AS previous_volume, volume / nullif(previous_volume, 0) AS growth_factor
FROM years a JOIN years b ON b.vds_id = a.vds_id AND b.obs_year = a.obs_year + 1
WHERE b.freeway_id IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_STATIONS = f"""
SELECT district_id AS district, obs_year,
       (rank() OVER (PARTITION BY district_id, obs_year ORDER BY -daily_average, vds_id))::INT AS position,
       vds_id, day_count, daily_average
FROM ({_MAINLINE_YEARS}) WHERE district_id IS NOT NULL QUALIFY position <= 10
"""

LANE_CHANGE_EFFECT = f"""
WITH changes AS (
    SELECT b.id, b.version, a.lanes AS old_lanes, b.lanes AS new_lanes
    FROM station_versions b ASOF JOIN station_versions a ON a.id = b.id AND b.version > a.version
)
SELECT changes.*,
       count(*) FILTER (obs_day < version) AS days_before, avg(volume) FILTER (obs_day < version) AS mean_before,
       count(*) FILTER (obs_day >= version) AS days_after, avg(volume) FILTER (obs_day >= version) AS mean_after,
       mean_after / nullif(mean_before, 0) AS ratio
FROM changes LEFT JOIN ({STATION_DAYS}) ON vds_id = id AND obs_day BETWEEN version - 28 AND version + 27
WHERE old_lanes <> new_lanes GROUP BY 1, 2, 3, 4
"""

DAILY_COUNT_OUTLIERS = f"""
WITH days AS (SELECT *, year(obs_day) AS yr, isodow(obs_day) > 5 AS weekend FROM ({STATION_DAYS})),
centred AS (
    SELECT * FROM days NATURAL JOIN (SELECT vds_id, yr, weekend, median(volume) AS median_volume FROM days GROUP BY ALL)
), spreads AS (
    SELECT vds_id, yr, weekend, median(abs(volume - median_volume)) AS median_deviation
    FROM centred GROUP BY ALL HAVING count(*) >= 10 AND median_deviation > 0
)
SELECT vds_id, obs_day, volume, median_volume, median_deviation FROM centred NATURAL JOIN spreads
WHERE abs(volume - median_volume) > 6 * median_deviation
"""
