"""Reference SQL for the catalog jobs."""

from loopwatch.plans.fragments_sql import (
    LATEST_READING_TS,
    REGISTERED_LOOPS,
    SCORE_TAGS,
    SHARED_SIGNAL,
    signal_role,
    sanitize_name,
)


def _parse_timestamp(text: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d( \d\d:[0-5]\d:[0-5]\d([+-]\d\d:[0-5]\d)?)?')
              AND {text}[1:4] > '0000' AND {text}[12:13] < '24' AND {text}[21:25] <= '18:00'
    THEN TRY_CAST({text} || CASE length({text}) WHEN 10 THEN ' 00:00:00+00' WHEN 19 THEN '+00' ELSE '' END
                  AS TIMESTAMPTZ) END"""


LIST_SCORE_TAGS = SCORE_TAGS

LOAD_MODELS = f"SELECT * FROM saved_models SEMI JOIN ({SCORE_TAGS}) USING (loop_name)"

SAVE_MODELS = "SELECT * FROM saved_models"

LOOP_SIGNAL_MAP = f"""
SELECT loop_name, id AS param_id, description, {sanitize_name("description")} AS sanitized, {signal_role("description")} AS role
FROM ({REGISTERED_LOOPS}) JOIN params ON contains(description, loop_name) OR description = {SHARED_SIGNAL}
"""

RESOLVE_TRAINING_REQUESTS = f"""
SELECT request_id, loop_name, start_ts, end_ts,
       CASE WHEN coalesce(loop_name, '') = '' THEN 'no_loop'
            WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_bound'
            WHEN start_ts > end_ts THEN 'reversed'
            WHEN request_id < max(request_id) FILTER (start_ts <= end_ts) OVER (PARTITION BY loop_name)
            THEN 'superseded' ELSE 'used' END AS status
FROM (SELECT *, {_parse_timestamp("start_date")} AS start_ts, {_parse_timestamp("end_date")} AS end_ts FROM training_requests)
"""

EFFECTIVE_TRAINING_REQUESTS = f"""
SELECT loop_name, request_id, start_ts, end_ts FROM ({RESOLVE_TRAINING_REQUESTS}) WHERE status = 'used'
"""

LOOKUP_SCORE_TAGS = rf"""
SELECT loop_name, (SELECT min(id) FROM params_calc WHERE description = loop_name || '\AS') AS tag_id
FROM ({EFFECTIVE_TRAINING_REQUESTS})
"""

UNTRAINED_LOOPS = f"SELECT * FROM ({EFFECTIVE_TRAINING_REQUESTS}) ANTI JOIN saved_models USING (loop_name)"

REGISTER_SCORE_TAGS = rf"""
SELECT id, description, type, false AS is_new FROM params_calc
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM params_calc) + row_number() OVER (ORDER BY request_id),
       loop_name || '\AS', 'anomaly', true
FROM ({EFFECTIVE_TRAINING_REQUESTS}) ANTI JOIN params_calc ON description = loop_name || '\AS'
"""

LOOP_READINESS = f"""
WITH loops AS (
    SELECT loop_name FROM ({SCORE_TAGS})
    UNION SELECT loop_name FROM saved_models UNION SELECT loop_name FROM training_requests
), roles AS (
    SELECT loop_name, id, {signal_role("description")} AS role FROM loops JOIN params ON contains(description, loop_name)
    WHERE role <> 'shared'
), facts AS (
    SELECT loop_name,
           (SELECT count(*) FROM ({SCORE_TAGS}) t WHERE t.loop_name = l.loop_name) AS n_tags,
           loop_name IN (SELECT loop_name FROM saved_models) AS has_model,
           (SELECT CAST(count(DISTINCT role) AS INT) FROM roles r WHERE r.loop_name = l.loop_name) AS n_roles,
           (SELECT max(dt) FROM roles r JOIN inspections ON id = id_param_fk
            WHERE r.loop_name = l.loop_name AND isfinite(value)) AS last_reading
    FROM loops l WHERE loop_name <> ''
)
SELECT *, CASE WHEN NOT has_model THEN 'no_model' WHEN n_tags = 0 THEN 'no_tag' WHEN n_roles < 4 THEN 'missing_signals'
               WHEN last_reading IS NULL OR last_reading < {LATEST_READING_TS} - INTERVAL 12 HOUR THEN 'stale'
               ELSE 'ready' END AS status
FROM facts
"""
