"""SQL equivalents of the signal reports."""

from loopwatch.plans.fragments_sql import (
    HISTORY_READINGS,
    LATEST_READING_TS,
    SHARED_SIGNAL,
    unpivot_by_role,
    finite_or_null,
    with_run_ids,
    trailing_window,
)
from loopwatch.plans.readings_sql import AVERAGE_DUPLICATE_READINGS

READING_QUALITY_REPORT = f"""
WITH readings AS (
    SELECT *, count(*) OVER same_time AS copies, count(DISTINCT {finite_or_null("value")}) OVER same_time AS variants
    FROM inspections WINDOW same_time AS (PARTITION BY id_param_fk, dt)
)
SELECT coalesce(id, id_param_fk) AS param_id, id IS NOT NULL AS in_catalog, count(copies) AS n_readings,
       count(copies) - count({finite_or_null("value")}) AS n_missing, count(copies) - count(dt) AS n_undated,
       count(*) FILTER (received_at > dt + INTERVAL 15 MINUTE) AS n_late,
       count(DISTINCT dt) FILTER (copies > 1) AS n_repeated_times,
       count(DISTINCT dt) FILTER (variants > 1) AS n_conflicting_times
FROM params FULL JOIN readings ON id = id_param_fk GROUP BY ALL
"""

SIGNAL_GAPS = f"""
SELECT loop_name, role, ts AS gap_start, coalesce(resumed, newest) AS gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS gap_seconds, resumed IS NULL AS ongoing
FROM (SELECT *, lead(ts) OVER (PARTITION BY loop_name, role ORDER BY ts) AS resumed, {LATEST_READING_TS} AS newest
      FROM ({unpivot_by_role(HISTORY_READINGS)}) WHERE value IS NOT NULL)
WHERE gap_seconds > 3600
"""

SIGNAL_ALIGNMENT_REPORT = f"""
SELECT loop_name, role, count(*) AS n_rows, count(*) FILTER (roles = 5) AS n_complete,
       count(*) FILTER (roles = 0) AS n_empty, count(value) AS n_values, count(value + previous) AS n_adjacent
FROM (SELECT *, count(value) OVER (PARTITION BY loop_name, ts) AS roles,
             lag(value) OVER (PARTITION BY loop_name, role ORDER BY ts) AS previous
      FROM ({unpivot_by_role(HISTORY_READINGS)}))
GROUP BY ALL
"""

_PLANT_LOAD = f"""
SELECT *, coalesce(avg(value) OVER {trailing_window("variable", 1)} - 16.5 > 1e-9, false) AS operating
FROM ({AVERAGE_DUPLICATE_READINGS}) WHERE variable = {SHARED_SIGNAL}
"""
OPERATING_PERIODS = f"""
SELECT min(ts) AS start_ts, max(ts) AS end_ts, operating, count(*) AS n_times, avg(value) AS mean_load
FROM ({with_run_ids(_PLANT_LOAD, "variable", "operating")}) GROUP BY operating, run
"""
