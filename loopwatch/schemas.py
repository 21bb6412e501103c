"""Schema definitions for the tables and files that the jobs read and write."""

READINGS = "id_param_fk bigint, value double, dt timestamp, received_at timestamp"
READING_SUBTOTALS = "id_param_fk bigint, dt timestamp, total double, n bigint"
SIGNALS = "id bigint, description string"
TAGS = "id bigint, description string, type string"
SCORES = "id_param_fk bigint, dt timestamp, value double"
MODELS = (
    "loop_name string, feature_names array<string>, impute_means array<double>, "
    "support_vectors array<array<double>>, alphas array<double>, rho double, gamma double, threshold double"
)
TRAINING_REQUESTS = (
    "request_id bigint, loop_name string, start_date string, end_date string"
)
BACKFILL_REQUESTS = "request_id bigint, tag_id bigint, loop_name string"
EXPORT_LINES = "file_name string, line_no bigint, line string"
LANDED_READINGS = "variable string, value double, ts timestamp"
FEATURES = "loop_name string, ts timestamp, features array<double>"
NOTICES = "job string, subject string, reason string, noted_at timestamp"

PLANT_TABLES = {
    "inspections": READINGS,
    "params": SIGNALS,
    "params_calc": TAGS,
    "inspections_calc": SCORES,
    "incoming_scores": SCORES,
    "saved_models": MODELS,
    "training_requests": TRAINING_REQUESTS,
    "backfill_requests": BACKFILL_REQUESTS,
    "export_lines": EXPORT_LINES,
    "landed_readings": LANDED_READINGS,
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a simple DDL schema string, like those above, into a mapping of column name to type."""
    return dict(field.split() for field in schema.split(","))


def column_names(schema: str) -> list[str]:
    return list(parse_column_types(schema))
