"""SQL equivalents of the score reports."""

from loopwatch.plans.fragments_sql import (
    SCORE_TAGS,
    SHARED_SIGNAL,
    with_run_ids,
    utc_date,
)
from loopwatch.plans.readings_sql import JOIN_READINGS_PARAMS, PIVOT_LOOP_SIGNALS
from loopwatch.plans.score_table_sql import SCORE_WATER_MARKS, deduplicate_valid_scores

LABELED_SCORES = f"""
SELECT tag_id, loop_name, dt AS ts, value AS score, value > threshold AS anomalous,
       dt = max(dt) OVER (PARTITION BY tag_id) AS is_newest
FROM ({deduplicate_valid_scores("inspections_calc")}) JOIN ({SCORE_TAGS}) ON id_param_fk = tag_id JOIN saved_models USING (loop_name)
"""

ANOMALY_EPISODES = f"""
SELECT tag_id, min(ts) AS start_ts, max(ts) AS end_ts, loop_name, count(*) AS n_scores, max(score) AS peak_score,
       first(ts ORDER BY score DESC, ts) AS peak_ts, bool_or(is_newest) AS ongoing
FROM ({with_run_ids(LABELED_SCORES, "tag_id", "anomalous")}) WHERE anomalous GROUP BY tag_id, loop_name, run
"""

DAILY_SCORE_SUMMARY = f"""
SELECT tag_id, {utc_date("ts")} AS score_date, loop_name, count(*) AS n_scores,
       count(*) FILTER (anomalous) AS n_anomalous, avg(score) AS mean_score, median(score) AS median_score,
       max(score) AS max_score, first(ts ORDER BY score DESC, ts) AS peak_ts
FROM ({LABELED_SCORES}) GROUP BY ALL
"""

RANK_CURRENT_SCORES = f"""
WITH scores AS ({LABELED_SCORES})
SELECT *, rank() OVER (ORDER BY share_below DESC) AS plant_rank
FROM (SELECT tag_id, newest.loop_name, newest.ts AS last_ts, newest.score AS last_score, newest.anomalous,
             count(*) AS n_scores, count(*) FILTER (scores.score < newest.score) / count(*) AS share_below
      FROM scores newest JOIN scores USING (tag_id) WHERE newest.is_newest GROUP BY ALL)
"""

_SLOT_START_COLUMN = (
    "make_timestamptz(epoch_us(ts) - epoch_us(ts) % 900000000) AS slot_start"
)
PLANT_WIDE_ALARMS = f"""
SELECT * FROM (SELECT {_SLOT_START_COLUMN}, count(DISTINCT loop_name) AS n_loops,
                      count(DISTINCT loop_name) FILTER (anomalous) AS n_alarmed
               FROM ({LABELED_SCORES}) GROUP BY ALL)
LEFT JOIN (SELECT {_SLOT_START_COLUMN}, avg(value) AS mean_load FROM ({JOIN_READINGS_PARAMS}) WHERE variable = {SHARED_SIGNAL} GROUP BY ALL)
USING (slot_start)
"""

_EXPECTED_SCORE_TIMES = f"""
SELECT tag_id, loop_name, ts, value IS NULL AS missed
FROM ({SCORE_WATER_MARKS}) JOIN ({PIVOT_LOOP_SIGNALS}) USING (loop_name)
LEFT JOIN ({deduplicate_valid_scores("inspections_calc")}) ON id_param_fk = tag_id AND dt = ts
WHERE n_scores > 0 AND ts BETWEEN low_mark AND high_mark
"""
MISSED_SCORE_SPANS = f"""
SELECT tag_id, min(ts) AS first_ts, max(ts) AS last_ts, loop_name, count(*) AS n_missed
FROM ({with_run_ids(_EXPECTED_SCORE_TIMES, "tag_id", "missed")}) WHERE missed GROUP BY tag_id, loop_name, run
"""
