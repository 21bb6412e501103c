"""SQL equivalents of the readings jobs."""

from loopwatch.plans.backfill_sql import WEEKLY_READINGS
from loopwatch.plans.catalog_sql import EFFECTIVE_TRAINING_REQUESTS
from loopwatch.plans.fragments_sql import (
    HISTORY_READINGS,
    LOOKBACK_READINGS,
    finite_or_null,
    pivot_readings,
    select_loop_readings,
    utc_date,
)

TRAINING_READINGS = select_loop_readings(
    EFFECTIVE_TRAINING_REQUESTS, "dt BETWEEN start_ts AND end_ts"
)

JOIN_READINGS_PARAMS = f"""
SELECT description AS variable, dt AS ts, {finite_or_null("value")} AS value
FROM inspections JOIN params ON id = id_param_fk WHERE dt IS NOT NULL AND description IS NOT NULL
"""

AVERAGE_DUPLICATE_READINGS = f"""
SELECT variable, ts, avg(value) AS value, count(*) AS n_readings FROM ({JOIN_READINGS_PARAMS}) GROUP BY ALL
"""

PIVOT_LOOP_SIGNALS = (
    f"SELECT * EXCLUDE (part) FROM ({pivot_readings(HISTORY_READINGS)})"
)

EXTRACT_TRAINING_READINGS = f"""
SELECT loop_name, ts, variable, avg(value) AS value FROM ({TRAINING_READINGS}) GROUP BY ALL
"""

FILTER_TRAILING_HOURS = f"SELECT loop_name, ts, variable, avg(value) AS value FROM ({LOOKBACK_READINGS}) GROUP BY ALL"

JOIN_WEEK_SLICES = f"""
SELECT loop_name, part AS week, ts, variable, avg(value) AS value FROM ({WEEKLY_READINGS}) GROUP BY ALL
"""

ARCHIVE_READINGS_BY_DAY = f"""
SELECT {utc_date("dt")} AS reading_date, count(*) AS n_rows, count(DISTINCT id_param_fk) AS n_signals,
       count(*) - count(description) AS n_unnamed, min(dt) AS first_dt, max(dt) AS last_dt
FROM inspections LEFT JOIN params ON id = id_param_fk GROUP BY ALL
"""

MERGE_LANDED_READINGS = f"""
SELECT l.*, id_param_fk,
       CASE WHEN id_param_fk IS NULL THEN 'unknown' WHEN stored.value IS NULL THEN 'inserted'
            ELSE 'present' END AS action
FROM (SELECT variable, ts, avg(value) AS value FROM landed_readings
      WHERE variable IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL) l
LEFT JOIN (SELECT description AS variable, min(id) AS id_param_fk FROM params GROUP BY ALL) USING (variable)
LEFT JOIN ({AVERAGE_DUPLICATE_READINGS}) stored USING (variable, ts)
"""
