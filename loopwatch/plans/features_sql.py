"""Reference SQL for the feature jobs."""

from loopwatch.plans.fragments_sql import (
    FEATURE_NAMES,
    HISTORY_READINGS,
    LOOKBACK_READINGS,
    MEASURES,
    ROLES,
    WINDOW_MEASURES,
    build_features,
    compute_measures,
    unnest_features,
    with_rolling_statistics,
)
from loopwatch.plans.readings_sql import AVERAGE_DUPLICATE_READINGS, PIVOT_LOOP_SIGNALS

LOOP_FEATURES = (
    f"SELECT loop_name, ts, features FROM ({build_features(HISTORY_READINGS)})"
)

ROLLING_FEATURE_MATRIX = f"""
SELECT loop_name, ts, {", ".join(f"features[{index}] AS {name}" for index, name in enumerate(FEATURE_NAMES, 1))}
FROM ({LOOP_FEATURES})
"""

LATEST_FEATURE_ROWS = f"""
SELECT loop_name, ts, CAST(row_number() OVER (PARTITION BY loop_name ORDER BY ts DESC) AS INT) AS recency, features
FROM ({build_features(LOOKBACK_READINGS)}) QUALIFY recency <= 15
"""

FILTER_OPERATING_ROWS = f"""
SELECT * FROM ({LOOP_FEATURES}) WHERE features[{FEATURE_NAMES.index("shared_mean_1h") + 1}] - 16.5 > 1e-9
"""

_CLAMPED_COLUMNS = ", ".join(
    f"{f'CASE WHEN {name} < 0 THEN 0 ELSE {name} END' if name.startswith('mean') else name} AS shared_{name}"
    for name in MEASURES
)
CLAMP_NEGATIVE_MEANS = f"SELECT loop_name, ts, {_CLAMPED_COLUMNS} FROM ({compute_measures(HISTORY_READINGS)}) WHERE role = 'shared'"

UPWARD_CROSSINGS = f"""
SELECT loop_name, role, ts, previous_value, value, mean_6h, CAST(crossings_6h AS BIGINT) AS crossings_6h
FROM ({compute_measures(HISTORY_READINGS)}) WHERE crosses
"""

PREVIOUS_VALUE = f"""
SELECT *, {", ".join(f"lag({role}) OVER in_order AS previous_{role}" for role in ROLES)}
FROM ({PIVOT_LOOP_SIGNALS}) WINDOW in_order AS (PARTITION BY loop_name ORDER BY ts)
"""

IMPUTE_MODE = f"""
WITH wide AS ({PIVOT_LOOP_SIGNALS}), modes AS (
    SELECT loop_name, sp_int_ext AS state FROM wide WHERE sp_int_ext IS NOT NULL GROUP BY loop_name, sp_int_ext
    QUALIFY row_number() OVER (PARTITION BY loop_name ORDER BY count(*) DESC, sp_int_ext) = 1
)
SELECT loop_name, ts, coalesce(wide.sp_int_ext, state) AS sp_int_ext,
       wide.sp_int_ext IS NULL AND state IS NOT NULL AS imputed
FROM wide LEFT JOIN modes USING (loop_name)
"""

ROLLING_SIGNAL_STATISTICS = f"""
SELECT variable, ts, {", ".join(WINDOW_MEASURES)} FROM ({with_rolling_statistics(AVERAGE_DUPLICATE_READINGS, "variable")})
"""

EXPORT_NAMED_FEATURES = f"""
SELECT loop_name, position,
       [loop_name || '_-_SP_Int_Ext', loop_name || '_MV', loop_name || '_PV_IN', loop_name || '_SP',
        'JI900PL01_U'][(position - 1) // 19 + 1] || '_' || {MEASURES}[(position - 1) % 19 + 1] AS column_name,
       count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_value
FROM ({unnest_features(LOOP_FEATURES)}) GROUP BY loop_name, position
"""

REFRESH_FEATURE_TABLE = f"""
WITH times AS (
    SELECT loop_name, ts, bool_or(is_new) AS has_new, bool_and(is_new) AS all_new
    FROM (SELECT *, received_at > (SELECT max(received_at) FROM inspections) - INTERVAL 24 HOUR AS is_new
          FROM ({HISTORY_READINGS}))
    GROUP BY ALL
), affected AS (
    SELECT * FROM times
    QUALIFY max(ts) FILTER (has_new) OVER (PARTITION BY loop_name ORDER BY ts) > ts - INTERVAL 12 HOUR
)
SELECT loop_name, ts, CASE WHEN all_new THEN 'insert' ELSE 'update' END AS action, features
FROM ({LOOP_FEATURES}) JOIN affected USING (loop_name, ts)
"""
