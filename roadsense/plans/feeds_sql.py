"""DuckDB SQL for ``feeds``: the expected contents of each stream's output table once all rows have arrived."""

from roadsense.plans.detectors_sql import ENRICHED_READINGS
from roadsense.plans.volumes_sql import ANNUAL_COUNTS

_READINGS = """
SELECT *, coalesce(list_sum(list_filter([n1, n2, n3, n4, n5, n6, n7, n8], lambda n: n >= 0)), 0)::BIGINT AS volume
FROM lane_readings WHERE vds_id IS NOT NULL AND ts IS NOT NULL
"""

ENRICHED_TOTALS = f"""
SELECT vds_id, ts, n, o, lane_counts, lanes, segment_length, version, pctobs FROM ({ENRICHED_READINGS})
"""

DISTRICT_HOURS = f"""
SELECT district_id AS district, date_trunc('hour', ts) AS hour_start, count(*) AS reading_count,
       count(DISTINCT vds_id) AS station_count, sum(volume)::BIGINT AS vehicles
FROM (SELECT DISTINCT * FROM ({_READINGS})) LEFT JOIN station_links USING (vds_id) GROUP BY ALL
"""

STATION_STATUS = f"""
SELECT vds_id, count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts,
       last(volume ORDER BY ts, volume) AS last_volume, max(ts) FILTER (volume > 0) AS last_vehicle_ts
FROM ({_READINGS}) GROUP BY vds_id
"""

REPORTING_SESSIONS = f"""
WITH samples AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY vds_id ORDER BY ts)) AS silence_us
    FROM (SELECT DISTINCT vds_id, ts FROM ({_READINGS}))
), starts AS (SELECT * FROM samples WHERE silence_us IS NULL OR silence_us > 300000000)
SELECT s.vds_id, starts.ts AS first_ts, max(s.ts) AS last_ts, count(*) AS sample_count,
       starts.silence_us // 1000000 AS outage_seconds
FROM samples s ASOF JOIN starts ON starts.vds_id = s.vds_id AND s.ts >= starts.ts GROUP BY ALL
"""

ANNUAL_COUNTS_WITH_VALID_KEYS = (
    f"SELECT * FROM ({ANNUAL_COUNTS}) WHERE vds_id IS NOT NULL AND obs_year IS NOT NULL"
)
