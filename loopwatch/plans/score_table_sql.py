"""SQL equivalents of the score table maintenance jobs."""

from loopwatch.plans.fragments_sql import (
    AS_OF,
    LATEST_READING_TS,
    SCORE_FLOOR,
    SCORE_TAGS,
)


def deduplicate_valid_scores(table: str) -> str:
    return f"""
    SELECT id_param_fk, dt, max(value) AS value FROM {table}
    WHERE id_param_fk IS NOT NULL AND dt IS NOT NULL AND isfinite(value) GROUP BY ALL"""


APPEND_NEW_SCORES = f"""
SELECT * FROM ({deduplicate_valid_scores("incoming_scores")}) c
WHERE dt > (SELECT coalesce(max(dt), {SCORE_FLOOR}) FROM inspections_calc s WHERE s.id_param_fk = c.id_param_fk)
"""

PREPEND_OLD_SCORES = f"""
SELECT * FROM ({deduplicate_valid_scores("incoming_scores")}) c
WHERE dt < (SELECT coalesce(min(dt), {AS_OF}) FROM inspections_calc s WHERE s.id_param_fk = c.id_param_fk)
"""

DELETE_LOOP_SCORES = """
SELECT id_param_fk, dt, value FROM inspections_calc ANTI JOIN backfill_requests ON id_param_fk = tag_id
"""

SCORE_WATER_MARKS = f"""
SELECT *, (epoch_us({LATEST_READING_TS}) - epoch_us(high_mark)) / 1e6 AS lag_seconds
FROM (SELECT tag_id, loop_name, count(dt) AS n_scores,
             coalesce(min(dt), {AS_OF}) AS low_mark, coalesce(max(dt), {SCORE_FLOOR}) AS high_mark
      FROM ({SCORE_TAGS}) LEFT JOIN inspections_calc ON id_param_fk = tag_id GROUP BY ALL)
"""
