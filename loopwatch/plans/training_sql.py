"""SQL equivalents of the preprocessing stages that run before model fitting."""

from loopwatch.plans.catalog_sql import EFFECTIVE_TRAINING_REQUESTS
from loopwatch.plans.fragments_sql import (
    FEATURE_NAMES,
    IN_LOOKBACK,
    MEASURES,
    build_features,
    select_loop_readings,
    unnest_features,
)
from loopwatch.plans.readings_sql import TRAINING_READINGS

_PROFILE_CTES = f"""
WITH cells AS ({unnest_features(build_features(TRAINING_READINGS))}), profile AS (
    SELECT loop_name, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
           stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
           count(value) > 0 AND bool_or(count(value) > 0 AND NOT contains(feature, 'crossings'))
                                OVER (PARTITION BY loop_name, (position - 1) // 19) AS kept
    FROM cells GROUP BY loop_name, feature, position
)
"""

TRAINING_FEATURE_PROFILE = f"{_PROFILE_CTES} SELECT * FROM profile"

IMPUTE_TRAINING_FEATURES = f"""{_PROFILE_CTES}
SELECT loop_name, ts, list(CASE WHEN kept THEN coalesce(value, mean_value) END ORDER BY position) AS features
FROM cells JOIN profile USING (loop_name, feature) GROUP BY ALL HAVING bool_or(kept)
"""

ALIGN_FEATURE_COLUMNS = f"""
WITH scoring AS (
    SELECT DISTINCT loop_name, role FROM ({select_loop_readings(EFFECTIVE_TRAINING_REQUESTS, IN_LOOKBACK)}) WHERE role IS NOT NULL
), compared AS (
    SELECT loop_name, role || '_' || unnest({MEASURES}) AS feature, seen IS NOT NULL AS in_training
    FROM scoring
    LEFT JOIN (SELECT DISTINCT loop_name, role, 1 AS seen FROM ({TRAINING_READINGS})) USING (loop_name, role)
)
SELECT loop_name, feature,
       CAST(row_number() OVER (PARTITION BY loop_name ORDER BY list_position({FEATURE_NAMES}, feature)) AS INT)
           AS position,
       in_training, bool_and(in_training) OVER (PARTITION BY loop_name) AS aligned
FROM compared
"""
