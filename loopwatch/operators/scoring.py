"""Anomaly scoring of loop features with saved one-class models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from loopwatch import schemas
from loopwatch.functions.kernel import kernel_sums, nearest_vectors
from loopwatch.operators.features import map_features
from loopwatch.operators.grouped import Columns
from loopwatch.operators.imputation import feature_positions, prepare_model_inputs
from loopwatch.operators.series import Series

MODEL_COLUMNS = schemas.column_names(schemas.MODELS)


def score_series(
    series: Series, models: DataFrame, *, latest: int | None = None
) -> DataFrame:
    """Return (keys, ts, anomaly_score, anomaly) for the `wanted` rows of each series whose loop has a model.

    A higher score is more anomalous, and `anomaly` is 1 above the model's threshold. Each model is sent
    once per block of its loop rather than once per row, and the model store is never broadcast.
    """
    names = series.settings.feature_names

    def score_batch(times: np.ndarray, matrix: np.ndarray, model: Columns) -> Columns:
        scores = score_matrix(matrix, model, names)
        return {
            "ts": times,
            "anomaly_score": scores,
            "anomaly": (scores > model["threshold"]).astype(np.int32),
        }

    schema = "ts timestamp, anomaly_score double, anomaly int"
    return map_features(
        series, score_batch, schema, models=models.select(MODEL_COLUMNS), latest=latest
    ).drop("recency")


def explain_series(series: Series, models: DataFrame) -> DataFrame:
    """Return each anomalous row's squared distance to the nearest support vector and each role's share of it."""
    names = series.settings.feature_names
    roles = series.settings.roles

    def explain_batch(times: np.ndarray, matrix: np.ndarray, model: Columns) -> Columns:
        scores = score_matrix(matrix, model, names)
        is_anomaly = scores > model["threshold"]
        inputs = prepare_model_inputs(matrix[is_anomaly], model, names)
        vectors = model["support_vectors"]
        sq_diffs = (inputs - vectors[nearest_vectors(inputs, vectors)]) ** 2
        sq_distance = sq_diffs.sum(axis=1)
        divisor = np.where(sq_distance > 0, sq_distance, np.nan)
        role_index = feature_positions(model, names) // (len(names) // len(roles))
        shares = {
            f"{role}_share": sq_diffs[:, role_index == i].sum(axis=1) / divisor
            for i, role in enumerate(roles)
        }
        return {
            "ts": times[is_anomaly],
            "anomaly_score": scores[is_anomaly],
            "squared_distance": sq_distance,
            **shares,
        }

    share_fields = ", ".join(f"{role}_share double" for role in roles)
    schema = (
        f"ts timestamp, anomaly_score double, squared_distance double, {share_fields}"
    )
    return map_features(
        series, explain_batch, schema, models=models.select(MODEL_COLUMNS)
    )


def score_matrix(
    matrix: np.ndarray, model: Columns, names: Sequence[str]
) -> np.ndarray:
    """Compute each row's anomaly score as rho minus its weighted kernel sum. `names` are the matrix's column names."""
    inputs = prepare_model_inputs(matrix, model, names)
    return model["rho"] - kernel_sums(
        inputs, model["support_vectors"], model["alphas"], model["gamma"]
    )
