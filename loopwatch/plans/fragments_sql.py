"""Building blocks for the ``*_sql`` modules, which state what each job returns in DuckDB's SQL.

The statements are plain definitions for the default settings, written for clarity and not for speed. They
share no code with the jobs, and the tests compare the two.
"""

ROLES = ["sp_int_ext", "mv", "pv_in", "sp", "shared"]
_STATISTICS = ["mean", "std", "max", "min", "median", "range"]
WINDOW_MEASURES = [
    f"{statistic}_{hours}h" for hours in (1, 6, 12) for statistic in _STATISTICS
]
MEASURES = [*WINDOW_MEASURES[:12], "crossings_6h", *WINDOW_MEASURES[12:]]
FEATURE_NAMES = [f"{role}_{measure}" for role in ROLES for measure in MEASURES]

SHARED_SIGNAL = r"'JI900PL01\U'"
LATEST_READING_TS = "(SELECT max(dt) FROM inspections)"
SCORE_FLOOR = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
AS_OF = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"

SCORE_TAGS = r"""
SELECT id AS tag_id, split_part(description, '\', 1) AS loop_name FROM params_calc
WHERE ends_with(description, '\AS') AND split_part(description, '\', 1) <> ''
"""
REGISTERED_LOOPS = f"SELECT DISTINCT loop_name FROM ({SCORE_TAGS})"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def utc_date(time: str) -> str:
    return f"CAST(make_timestamp(epoch_us({time})) AS DATE)"


def sanitize_name(name: str) -> str:
    return rf"translate({name}, '\/ ', '___')"


def signal_role(name: str) -> str:
    """The role of a signal name for the row's `loop_name`."""
    return f"""
    CASE WHEN {name} = {SHARED_SIGNAL} THEN 'shared'
         WHEN {sanitize_name(name)} = loop_name || '_-_SP_Int_Ext' THEN 'sp_int_ext'
         WHEN {sanitize_name(name)} = loop_name || '_MV' THEN 'mv'
         WHEN {sanitize_name(name)} = loop_name || '_PV_IN' THEN 'pv_in'
         WHEN {sanitize_name(name)} = loop_name || '_SP' THEN 'sp' END"""


def select_loop_readings(loops: str, where: str = "true", part: str = "0") -> str:
    """The readings of each row of `loops`. A series is a `loop_name` together with a `part`."""
    return f"""
    SELECT loop_name, {part} AS part, dt AS ts, variable, role, {finite_or_null("value")} AS value, received_at
    FROM (SELECT l.*, p.id AS id_param_fk, p.description AS variable, {signal_role("p.description")} AS role
          FROM ({loops}) l JOIN params p ON contains(p.description, loop_name) OR p.description = {SHARED_SIGNAL})
    JOIN inspections USING (id_param_fk)
    WHERE dt IS NOT NULL AND {where}"""


def pivot_readings(readings: str) -> str:
    means = ", ".join(
        f"avg(value) FILTER (role = '{name}') AS {name}" for name in ROLES
    )
    return f"SELECT loop_name, part, ts, {means} FROM ({readings}) GROUP BY ALL"


def unpivot_by_role(readings: str) -> str:
    """The pivoted rows with one row per role again, nulls included."""
    return f"""
    SELECT loop_name, part, ts, unnest({ROLES}) AS role, unnest([{", ".join(ROLES)}]) AS value
    FROM ({pivot_readings(readings)})"""


def trailing_window(keys: str, hours: int) -> str:
    return f"(PARTITION BY {keys} ORDER BY epoch_us(ts) RANGE {hours * 3_600_000_000 - 1} PRECEDING)"


def with_rolling_statistics(rows: str, keys: str) -> str:
    """Adds WINDOW_MEASURES of `value`, and `previous_value`."""
    columns = ", ".join(
        f"""avg(value) OVER w{h} AS mean_{h}h, stddev_samp(value) OVER w{h} AS std_{h}h,
            max(value) OVER w{h} AS max_{h}h, min(value) OVER w{h} AS min_{h}h,
            median(value) OVER w{h} AS median_{h}h, max(value) OVER w{h} - min(value) OVER w{h} AS range_{h}h"""
        for h in (1, 6, 12)
    )
    return f"""
    SELECT *, {columns}, lag(value) OVER (PARTITION BY {keys} ORDER BY epoch_us(ts)) AS previous_value
    FROM ({rows})
    WINDOW {", ".join(f"w{h} AS {trailing_window(keys, h)}" for h in (1, 6, 12))}"""


def compute_measures(readings: str) -> str:
    """One row per series, time and role, with MEASURES and the flag `crosses`."""
    return f"""
    SELECT *, CAST(sum(CAST(crosses AS INT)) OVER {trailing_window("loop_name, part, role", 6)} AS DOUBLE) AS crossings_6h
    FROM (SELECT *, coalesce(value - mean_6h > 1e-9 AND mean_6h - previous_value > 1e-9, false) AS crosses
          FROM ({with_rolling_statistics(unpivot_by_role(readings), "loop_name, part, role")}))"""


def build_features(readings: str, only: str | None = None) -> str:
    """One row per series and time, or per those in the table `only`, with the list `features`."""
    chosen = f"SEMI JOIN {only} USING (loop_name, part, ts)" if only else ""
    lists = ", ".join(f"any_value(measures) FILTER (role = '{name}')" for name in ROLES)
    return f"""
    SELECT loop_name, part, ts, flatten([{lists}]) AS features
    FROM (SELECT *, [{", ".join(MEASURES)}] AS measures FROM ({compute_measures(readings)}) {chosen})
    GROUP BY loop_name, part, ts"""


def score_features(features: str) -> str:
    """Feature rows with their loop's model, its inputs `x`, their `distances` and the `anomaly_score`."""
    return f"""
    SELECT *, rho - list_sum(list_transform(distances, lambda d, i: alphas[i] * exp(-gamma * d))) AS anomaly_score
    FROM (SELECT *, list_transform(support_vectors, lambda v: list_distance(v, x) ** 2) AS distances
          FROM (SELECT *, list_transform(positions, lambda p, i: coalesce(features[p], impute_means[i])) AS x
                FROM ({features})
                JOIN (SELECT *, list_transform(feature_names, lambda n: list_position({FEATURE_NAMES}, n)) AS positions
                      FROM saved_models) USING (loop_name)))"""


def unnest_features(features: str) -> str:
    """One row per feature row and `position`, with the `feature` name and its `value`."""
    return f"""
    SELECT loop_name, ts, CAST(generate_subscripts(features, 1) AS INT) AS position,
           unnest({FEATURE_NAMES}) AS feature, unnest(features) AS value
    FROM ({features})"""


def with_run_ids(rows: str, keys: str, state: str) -> str:
    """Adds `run`, which together with the keys and the state identifies a run of equal states."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts)
              - row_number() OVER (PARTITION BY {keys}, {state} ORDER BY ts) AS run
    FROM ({rows})"""


IN_LOOKBACK = f"dt >= {LATEST_READING_TS} - INTERVAL 12 HOUR"
HISTORY_READINGS = select_loop_readings(REGISTERED_LOOPS)
LOOKBACK_READINGS = select_loop_readings(REGISTERED_LOOPS, IN_LOOKBACK)
SCORED_HISTORY = score_features(build_features(HISTORY_READINGS))
