"""Reference SQL for the model reports."""

from loopwatch.plans.catalog_sql import EFFECTIVE_TRAINING_REQUESTS
from loopwatch.plans.features_sql import LOOP_FEATURES
from loopwatch.plans.fragments_sql import (
    ROLES,
    SCORED_HISTORY,
    unnest_features,
    utc_date,
)
from loopwatch.plans.score_reports_sql import LABELED_SCORES
from loopwatch.plans.scoring_sql import SCORE_ANOMALIES

LABEL_ANOMALIES = f"""
WITH scores AS ({SCORE_ANOMALIES}), thresholds AS (
    SELECT loop_name, quantile_cont(anomaly_score, 0.95) AS threshold
    FROM scores JOIN ({EFFECTIVE_TRAINING_REQUESTS}) USING (loop_name) WHERE ts BETWEEN start_ts AND end_ts GROUP BY ALL
)
SELECT loop_name, ts, anomaly_score, threshold, CAST(anomaly_score - threshold > 1e-9 AS INT) AS anomaly
FROM scores JOIN thresholds USING (loop_name)
"""

_CONTRIBUTION_COLUMNS = ", ".join(
    f"coalesce(sum(square) FILTER ((position - 1) // 19 = {index}), 0) / nullif(sum(square), 0) AS {role}_share"
    for index, role in enumerate(ROLES)
)
EXPLAIN_ANOMALIES = f"""
SELECT loop_name, ts, anomaly_score, sum(square) AS squared_distance, {_CONTRIBUTION_COLUMNS}
FROM (SELECT loop_name, ts, anomaly_score, unnest(positions) AS position,
             (unnest(x) - unnest(support_vectors[list_position(distances, list_min(distances))])) ** 2 AS square
      FROM ({SCORED_HISTORY}) WHERE anomaly_score > threshold)
GROUP BY loop_name, ts, anomaly_score
"""

COMPARE_STORED_SCORES = f"""
SELECT tag_id, loop_name, count(*) AS n_pairs, avg(anomaly_score - score) AS mean_difference,
       max(abs(anomaly_score - score)) AS max_abs_difference,
       count(*) FILTER (anomaly = 1 AND NOT anomalous) AS n_raised,
       count(*) FILTER (anomaly = 0 AND anomalous) AS n_cleared
FROM ({LABELED_SCORES}) JOIN ({SCORE_ANOMALIES}) USING (loop_name, ts) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
SELECT loop_name, CAST(date_trunc('week', {utc_date("ts")}) AS DATE) AS week_start, feature, count(*) AS n_rows,
       count(*) - count(value) AS n_missing, avg(value) AS week_mean, training_mean, avg(value) - training_mean AS shift
FROM ({unnest_features(LOOP_FEATURES)})
JOIN (SELECT loop_name, unnest(feature_names) AS feature, unnest(impute_means) AS training_mean FROM saved_models)
USING (loop_name, feature)
GROUP BY loop_name, week_start, feature, training_mean
"""
