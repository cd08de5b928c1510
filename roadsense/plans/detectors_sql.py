"""DuckDB SQL for ``detectors``."""

from roadsense.plans.reports_sql import RETIRED_STATIONS
from roadsense.schemas import LANES

_COUNTS, _OCCUPANCIES, _SPEEDS = (
    f"[{', '.join(f'{measure}{lane}' for lane in LANES)}]" for measure in "nos"
)

ENRICHED_READINGS = f"""
SELECT r.*, coalesce(list_sum({_COUNTS}), 0)::BIGINT AS n,
       coalesce(list_sum({_OCCUPANCIES}), 0)::DOUBLE / nullif(lanes, 0) AS o,
       list_count({_COUNTS})::INT AS lane_counts, lanes, segment_length, version,
       lane_counts / nullif(lanes, 0) AS pctobs
FROM lane_readings r ASOF LEFT JOIN station_versions v ON v.id = r.vds_id AND r.ts >= v.version::TIMESTAMP
"""

# Unpivot each distinct reading into eight rows, one per lane.
_LANE_SAMPLES = f"""
SELECT vds_id, ts, o, pctobs, lanes, unnest(range(1, 9))::INT AS lane, unnest({_COUNTS}) AS counted,
       unnest({_OCCUPANCIES}) AS occupancy, unnest({_SPEEDS}) AS speed
FROM (SELECT DISTINCT * FROM ({ENRICHED_READINGS}) WHERE vds_id IS NOT NULL AND ts IS NOT NULL)
"""
_VALID_SPEED_FILTER = "FILTER (counted > 0 AND speed > 0 AND speed <= 120)"
_MEAN_SPEED = (
    f"sum(counted * speed) {_VALID_SPEED_FILTER} / sum(counted) {_VALID_SPEED_FILTER}"
)


def _build_rollup_sql(minutes: int) -> str:
    return f"""
    SELECT vds_id, time_bucket(INTERVAL {minutes} MINUTE, ts) AS interval_start, count(*) // 8 AS reading_count,
           coalesce(sum(counted) FILTER (counted >= 0), 0)::BIGINT AS n, avg(o) AS o, {_MEAN_SPEED} AS s,
           avg(pctobs) AS pctobs
    FROM ({_LANE_SAMPLES}) GROUP BY ALL
    """


FIVE_MINUTE_ROLLUP = _build_rollup_sql(5)

MERGED_HOURLY_OBSERVATIONS = f"""
WITH hours AS (
    SELECT vds_id, interval_start AS ts, floor(n * 120 / reading_count + 0.5)::BIGINT AS n, o, s
    FROM ({_build_rollup_sql(60)}) WHERE reading_count >= 60
)
SELECT *, 'kept' AS action FROM hourly_observations ANTI JOIN hours USING (vds_id, ts)
UNION ALL SELECT *, 'updated' FROM hours SEMI JOIN hourly_observations USING (vds_id, ts)
UNION ALL SELECT *, 'inserted' FROM hours ANTI JOIN hourly_observations USING (vds_id, ts)
"""

ARCHIVE_MANIFEST = """
SELECT vds_id, year(ts)::INT AS yr, count(*) AS row_count, count(DISTINCT ts::DATE) AS day_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM lane_readings WHERE vds_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

LANE_HEALTH = f"""
WITH tallies AS (
    SELECT vds_id, ts::DATE AS obs_day, lane, count(*) AS reading_count, count(counted) AS reported,
           count(*) FILTER (counted = 0) AS zero_counts, count(*) FILTER (counted < 0) AS error_counts,
           count(*) FILTER (occupancy > 0.7) AS high_occupancy
    FROM ({_LANE_SAMPLES}) WHERE lane <= lanes GROUP BY ALL
)
SELECT *, CASE WHEN reported = 0 THEN 'silent' WHEN error_counts * 10 > reported THEN 'erratic'
               WHEN high_occupancy * 2 > reported THEN 'stuck_on' WHEN zero_counts = reported THEN 'stuck_off'
               ELSE 'good' END AS status
FROM tallies
"""

LANE_MISMATCHES = f"""
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY vds_id, version, lane_counts) AS frequency,
           list_max(list_transform({_COUNTS}, lambda counted, lane: IF(counted IS NULL, 0, lane))) AS highest
    FROM ({ENRICHED_READINGS}) WHERE version IS NOT NULL AND lane_counts > 0
)
SELECT vds_id, version, lanes, count(*) AS reading_count,
       last(lane_counts ORDER BY frequency, lane_counts) AS usual_lanes, max(highest)::INT AS highest_lane
FROM used GROUP BY ALL HAVING usual_lanes <> lanes OR highest_lane > lanes
"""

READINGS_OUTSIDE_SERVICE = f"""
SELECT vds_id, CASE WHEN v.id IS NULL THEN 'no_history' WHEN ts < v.first_version THEN 'before_deployment'
                    WHEN ts >= r.retired THEN 'after_retirement' END AS reason,
       count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM lane_readings
LEFT JOIN (SELECT id, min(version) AS first_version FROM station_versions GROUP BY id) v ON v.id = vds_id
LEFT JOIN ({RETIRED_STATIONS}) r ON r.id = vds_id
WHERE vds_id IS NOT NULL AND ts IS NOT NULL AND reason IS NOT NULL GROUP BY ALL
"""

LANE_SHARES = f"""
SELECT vds_id, year(ts)::INT AS yr, lane, count(*) AS sample_count, sum(counted)::BIGINT AS vehicles,
       vehicles / nullif(sum(vehicles) OVER (PARTITION BY vds_id, yr), 0) AS share, {_MEAN_SPEED} AS mean_speed
FROM ({_LANE_SAMPLES}) WHERE counted >= 0 GROUP BY vds_id, yr, lane
"""

DOMINANT_REPORTERS = """
SELECT vds_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM lane_readings WHERE vds_id IS NOT NULL GROUP BY vds_id QUALIFY 100 * row_estimate >= total_rows
"""
