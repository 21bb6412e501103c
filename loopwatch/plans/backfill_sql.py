"""Reference SQL for the backfill jobs."""

from loopwatch.plans.fragments_sql import (
    LATEST_READING_TS,
    build_features,
    select_loop_readings,
    score_features,
)

BACKFILL_REQUESTS = """
SELECT tag_id, arg_max(loop_name, request_id) AS loop_name FROM backfill_requests
WHERE tag_id IS NOT NULL AND loop_name <> '' GROUP BY tag_id
"""
_BACKFILL_LOOPS = f"SELECT DISTINCT loop_name FROM ({BACKFILL_REQUESTS})"
_BACKFILL_START = f"{LATEST_READING_TS} - INTERVAL 672 HOUR"


def _in_week(ts_expr: str, weeks_ago: object) -> str:
    return f"{ts_expr} BETWEEN {LATEST_READING_TS} - to_hours(168 * ({weeks_ago} + 1)) AND {LATEST_READING_TS} - to_hours(168 * {weeks_ago})"


WEEKLY_READINGS = select_loop_readings(
    f"SELECT *, unnest([0, 1, 2, 3]) AS week FROM ({_BACKFILL_LOOPS})",
    _in_week("dt", "week"),
    "week",
)

BACKFILL_SCORES = f"""
WITH rebuilt AS (
    SELECT tag_id AS id_param_fk, ts AS dt, arg_min(anomaly_score, part) AS value
    FROM ({score_features(build_features(WEEKLY_READINGS))}) JOIN ({BACKFILL_REQUESTS}) USING (loop_name) GROUP BY ALL
)
SELECT * FROM rebuilt
UNION ALL SELECT id_param_fk, dt, value FROM inspections_calc ANTI JOIN rebuilt USING (id_param_fk)
"""

BACKFILL_SCORES_WARM = f"""
SELECT tag_id AS id_param_fk, ts AS dt, anomaly_score AS value
FROM ({score_features(build_features(select_loop_readings(_BACKFILL_LOOPS)))}) JOIN ({BACKFILL_REQUESTS}) USING (loop_name) WHERE ts >= {_BACKFILL_START}
"""

BACKFILL_PREVIEW = f"""
WITH requests AS ({BACKFILL_REQUESTS}), times AS (
    SELECT DISTINCT loop_name, ts FROM ({select_loop_readings(_BACKFILL_LOOPS, f"dt >= {_BACKFILL_START}")})
), gains AS (
    SELECT tag_id, loop_name, count(ts) AS n_new,
           [{", ".join(f"count(*) FILTER ({_in_week('ts', week)})" for week in range(4))}] AS slice_rows
    FROM requests LEFT JOIN times USING (loop_name) GROUP BY tag_id, loop_name
), losses AS (
    SELECT tag_id, count(id_param_fk) AS n_stored, count(id_param_fk) - count(ts) AS n_lost
    FROM requests LEFT JOIN inspections_calc ON id_param_fk = tag_id
    LEFT JOIN times ON times.loop_name = requests.loop_name AND ts = dt GROUP BY ALL
)
SELECT *, n_new > 0 AND loop_name IN (SELECT loop_name FROM saved_models) AS will_run
FROM gains JOIN losses USING (tag_id)
"""
