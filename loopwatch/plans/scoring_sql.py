"""SQL equivalents of the scoring jobs."""

from loopwatch.plans.features_sql import LATEST_FEATURE_ROWS
from loopwatch.plans.fragments_sql import (
    HISTORY_READINGS,
    SCORE_TAGS,
    SCORED_HISTORY,
    SHARED_SIGNAL,
    score_features,
)
from loopwatch.plans.score_table_sql import SCORE_WATER_MARKS


def _filter_after_watermark(scores_query: str) -> str:
    return f"""
    SELECT tag_id AS id_param_fk, ts AS dt, anomaly_score AS value
    FROM ({scores_query}) JOIN ({SCORE_WATER_MARKS}) USING (loop_name) WHERE ts > high_mark"""


SCORE_ANOMALIES = f"""
SELECT loop_name, ts, anomaly_score, CAST(anomaly_score > threshold AS INT) AS anomaly FROM ({SCORED_HISTORY})
"""

SCORE_INCREMENTAL = _filter_after_watermark(score_features(LATEST_FEATURE_ROWS))

SCORE_CATCH_UP = _filter_after_watermark(SCORED_HISTORY)

RESCORE_LATE_READINGS = f"""
WITH late AS (
    SELECT * FROM ({HISTORY_READINGS}) WHERE variable <> {SHARED_SIGNAL} AND received_at > ts + INTERVAL 15 MINUTE
), stale AS (
    SELECT s.* FROM (SELECT id_param_fk, dt, loop_name, count(*) AS n_replaced
                     FROM inspections_calc JOIN ({SCORE_TAGS}) ON id_param_fk = tag_id GROUP BY ALL) s
    SEMI JOIN late ON late.loop_name = s.loop_name AND ts <= dt AND ts > dt - INTERVAL 12 HOUR
                   AND received_at > dt + INTERVAL 15 MINUTE
)
SELECT id_param_fk, dt, anomaly_score AS value, n_replaced
FROM stale JOIN ({SCORE_ANOMALIES}) fresh ON fresh.loop_name = stale.loop_name AND ts = dt
"""
