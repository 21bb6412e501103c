"""Training row and feature selection, and missing value imputation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    sort_array,
    struct,
)

from loopwatch.config import TIE_MARGIN, Settings
from loopwatch.functions.names import feature_name_at
from loopwatch.operators.features import LOAD_FEATURE, map_features
from loopwatch.operators.grouped import Columns
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.series import Series

# Training set statistics available before fitting. `n_input` is the row count before filtering.
TRAINING_SUMMARY_SCHEMA = "n_input bigint, n_rows bigint, feature_names array<string>, impute_means array<double>"


def training_mask(
    matrix: np.ndarray, settings: Settings, operating_only: bool
) -> np.ndarray:
    """Return a mask of the feature rows to train on: all rows, or only those where the plant was operating."""
    if not operating_only:
        return np.ones(len(matrix), bool)
    return (
        matrix[:, settings.feature_names.index(LOAD_FEATURE)] - settings.operating_load
        > TIE_MARGIN
    )


def selected_feature_mask(has_values: np.ndarray, settings: Settings) -> np.ndarray:
    """Return a mask of the features to use in the model, given which have at least one training value.

    A crossing count is 0 even for a signal with no readings, so it is selected only if another feature of its role is.
    """
    by_role = has_values.reshape(len(settings.roles), -1)
    is_count = np.array(_crossing_count_mask(settings))
    return np.where(
        is_count, by_role[:, ~is_count].any(axis=1, keepdims=True), by_role
    ).ravel()


def with_selection_flag(
    profile: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Add a `kept` flag to rows of (keys, position, n_values), using the same rule as `selected_feature_mask`."""
    index = col("position") - 1
    width = len(settings.measures)
    has_values = col("n_values") > 0
    is_count = get(lit(_crossing_count_mask(settings)), index % width)
    role_is_selected = F.max(has_values & ~is_count).over(
        Window.partitionBy(*keys, floor(index / width))
    )
    return profile.withColumn("kept", has_values & role_is_selected)


def _crossing_count_mask(settings: Settings) -> list[bool]:
    return [statistic == "crossings" for statistic, _ in settings.measures]


def describe_training_sets(series: Series, operating_only: bool) -> DataFrame:
    """Compute the keys and TRAINING_SUMMARY_SCHEMA columns from per-block sums, for series with a selected feature."""
    keys, settings = series.keys, series.settings

    def compute_partial_sums(_: np.ndarray, matrix: np.ndarray) -> Columns:
        training_rows = matrix[training_mask(matrix, settings, operating_only)]
        n_features = matrix.shape[1]
        return {
            "position": np.arange(1, n_features + 1),
            "n_input": np.full(n_features, len(matrix)),
            "n_rows": np.full(n_features, len(training_rows)),
            "n_values": (~np.isnan(training_rows)).sum(axis=0),
            "total": np.nansum(training_rows, axis=0),
        }

    partials = map_features(
        series,
        compute_partial_sums,
        "position int, n_input bigint, n_rows bigint, n_values bigint, total double",
    )
    sums = [
        F.sum(name).alias(name) for name in ("n_input", "n_rows", "n_values", "total")
    ]
    selected = with_selection_flag(
        partials.groupBy(*keys, "position").agg(*sums), keys, settings
    ).filter("kept")
    name = feature_name_at(col("position"), settings)
    mean = col("total") / col("n_values")
    sorted_features = sort_array(
        collect_list(struct("position", name.alias("name"), mean.alias("mean")))
    )
    summaries = selected.groupBy(*keys, "n_input", "n_rows").agg(
        sorted_features.alias("kept")
    )
    return summaries.withColumns(
        {"feature_names": col("kept.name"), "impute_means": col("kept.mean")}
    ).drop("kept")


def feature_positions(model: Columns, names: Sequence[str]) -> np.ndarray:
    """Return the index in `names` of each feature of a model or training summary."""
    index_by_name = {name: index for index, name in enumerate(names)}
    unknown = [name for name in model["feature_names"] if name not in index_by_name]
    if unknown:
        raise ValueError(
            f"a model needs features that these settings do not produce: {unknown}"
        )
    return np.array([index_by_name[name] for name in model["feature_names"]])


def prepare_model_inputs(
    matrix: np.ndarray, model: Columns, names: Sequence[str]
) -> np.ndarray:
    """Select the model's features, in model order, from a matrix with columns `names` and fill NaNs with its means."""
    inputs = np.ascontiguousarray(matrix[:, feature_positions(model, names)])
    np.copyto(inputs, model["impute_means"], where=np.isnan(inputs))
    return inputs


def fill_with_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill nulls in a categorical column with the series' mode (smallest value on a tie) and flag them as `imputed`."""
    value = col(column)
    counts = df.filter(value.isNotNull()).groupBy(*keys, column).count()
    modes = counts.groupBy(*keys).agg(
        F.min(struct(-col("count"), value))[column].alias("mode")
    )
    joined = Lookup.of(modes).join(df, keys, "left")
    is_imputed = value.isNull() & col("mode").isNotNull()
    return joined.withColumns(
        {column: coalesce(value, "mode"), "imputed": is_imputed}
    ).drop("mode")
