"""DuckDB SQL for the imputation in ``models``. The other models are evaluated by accuracy on held-out data."""

from roadsense.plans.flow_sql import STATION_HOURS
from roadsense.plans.places_sql import STATION_NEIGHBOURS

IMPUTED_VOLUMES = f"""
WITH volumes AS (SELECT vds_id, ts, volume::HUGEINT AS v FROM ({STATION_HOURS}) WHERE volume IS NOT NULL),
lines AS (
    SELECT id, upstream_id, count(*) AS training_hours,
           (count(*) * sum(x.v * y.v) - sum(x.v) * sum(y.v))
           / (count(*) * sum(x.v * x.v) - sum(x.v) * sum(x.v)) AS slope,
           avg(y.v) - slope * avg(x.v) AS intercept
    FROM ({STATION_NEIGHBOURS}) JOIN volumes x ON x.vds_id = upstream_id JOIN volumes y ON y.vds_id = id AND y.ts = x.ts
    GROUP BY id, upstream_id HAVING training_hours >= 24 AND count(DISTINCT x.v) > 1
)
SELECT id, ts, upstream_id, training_hours, slope, intercept, greatest(0, intercept + slope * v) AS volume_estimate
FROM lines JOIN volumes x ON x.vds_id = upstream_id
WHERE NOT EXISTS (SELECT 1 FROM volumes y WHERE y.vds_id = id AND y.ts = x.ts)
"""
