"""Rolling-window features for time series.

A feature row is about twenty times the size of its input readings. Computations that only need a value
derived from the features, such as a score, are therefore passed to `map_features` and run in the same
task, so the features are never shuffled.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, sqrt, try_divide

from loopwatch.config import (
    CROSSING_HOURS,
    DAY,
    DEFAULTS,
    HOUR,
    SHARED_ROLE,
    WEEK,
    Settings,
    feature_name,
)
from loopwatch.functions import windows
from loopwatch.functions.values import exceeds_with_tolerance, clamp_non_negative
from loopwatch.operators.grouped import Columns
from loopwatch.operators.series import Series

Measures = Sequence[tuple[str, int]]

LOAD_FEATURE = feature_name(SHARED_ROLE, "mean", 1)

_CHUNK_ROWS = 16_384
_FIRST_MONDAY = 4 * DAY
_INTERLEAVE_ROWS = 8
# Interleave groups reset at this interval, so that a gap in one loop does not misalign it with the others.
_INTERLEAVE_INTERVAL = 4 * HOUR


def feature_chunks(
    block: Columns,
    row_indices: np.ndarray,
    signals: Sequence[str],
    measures: Measures,
    lookback: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, feature matrix) chunks for the given `row_indices` of a time-sorted block."""
    times = block["ts"]
    while len(row_indices):
        start = times.searchsorted(times[row_indices[0]] - lookback, "right")
        chunk, row_indices = np.split(
            row_indices, [max(_CHUNK_ROWS, (row_indices[0] - start) // 4)]
        )
        input_slice = slice(start, chunk[-1] + 1)
        yield chunk, windows.compute_rolling_statistics(
            times[input_slice],
            [block[name][input_slice] for name in signals],
            chunk - start,
            measures,
        )


def map_features(
    series: Series,
    func: Callable[..., Columns],
    schema: str,
    *,
    measures: Measures | None = None,
    latest: int | None = None,
    **options,
) -> DataFrame:
    """Apply ``func(times, matrix[, model])`` to each chunk of features for the rows flagged as ``wanted``.

    With `latest`, only that many of each series' most recent rows are computed, ranked by `recency`.
    The `options` are passed to ``Series.map_blocks``.
    """
    signals, lookback, measures = (
        series.signals,
        series.settings.reach,
        measures or series.settings.measures,
    )

    def process_block(block: Columns, *model: Columns) -> Iterator[Columns]:
        row_indices = np.flatnonzero(block["wanted"])[-(latest or 0) :]
        for chunk, matrix in feature_chunks(
            block, row_indices, signals, measures, lookback
        ):
            yield {
                **func(block["ts"][chunk], matrix, *model),
                "recency": len(row_indices) - row_indices.searchsorted(chunk),
            }

    result = series.map_blocks(
        process_block, schema if latest is None else f"{schema}, recency int", **options
    )
    if latest is None or not series.needs_cutting:
        return result
    recency = row_number().over(Window.partitionBy(*series.keys).orderBy(desc("ts")))
    return result.withColumn("recency", recency).filter(col("recency") <= latest)


def feature_rows(
    series: Series, *, latest: int | None = None, turns: bool = False, **options
) -> DataFrame:
    """Return (keys, ts, features), with all features in one array ordered as in ``Settings.feature_names``.

    With `turns`, add the interleave key `turn`: the first timestamp of each small group of rows in a series.
    """
    return map_features(
        series,
        lambda times, matrix: {
            "ts": times,
            "features": matrix,
            "turn": _interleave_group_starts(times),
        },
        "ts timestamp, features array<double>" + (", turn timestamp" if turns else ""),
        latest=latest,
        bulky=latest is None,
        **options,
    )


def interleaved_feature_rows(series: Series, **options) -> DataFrame:
    """Return `feature_rows` with the loops in each partition interleaved every few rows.

    The shared signal's features are identical for all loops. Interleaving keeps the duplicates close enough
    together for file compression to exploit them, regardless of the loops' sampling rates.
    """
    features = feature_rows(series, turns=True, **options)
    return features.sortWithinPartitions("turn", *series.keys, "ts").drop("turn")


def _interleave_group_starts(times: np.ndarray) -> np.ndarray:
    """Map each of the ascending `times` to the first timestamp of its interleave group."""
    row_indices = np.arange(len(times))
    offset_in_interval = row_indices - times.searchsorted(
        times - times % _INTERLEAVE_INTERVAL
    )
    return times[row_indices - offset_in_interval % _INTERLEAVE_ROWS]


def feature_columns(
    series: Series, measures: Measures | None = None, **options
) -> DataFrame:
    """Return the keys, ts and one column per signal and measure, named like ``mv_std_6h``."""
    measures = measures or series.settings.measures
    names = [
        feature_name(signal, *measure)
        for signal in series.signals
        for measure in measures
    ]
    return map_features(
        series,
        lambda times, matrix: {"ts": times, **dict(zip(names, matrix.T))},
        ", ".join(["ts timestamp", *(f"{name} double" for name in names)]),
        measures=measures,
        bulky=True,
        **options,
    )


def select_windows(df: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Select the feature columns with the given window sizes, along with all non-feature columns."""
    window_matches = {name: re.search(r"_(\d+)h$", name) for name in df.columns}
    return df.select(
        [
            name
            for name, match in window_matches.items()
            if match is None or int(match[1]) in hours
        ]
    )


def get_feature(name: str, settings: Settings = DEFAULTS) -> Column:
    """Look up an element of the `features` array by feature name."""
    return col("features")[settings.feature_names.index(name)]


def filter_operating_rows(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the feature rows where the mean plant load over the last hour exceeds the operating threshold."""
    return features.filter(
        exceeds_with_tolerance(
            get_feature(LOAD_FEATURE, settings), settings.operating_load
        )
    )


def clamp_load_means(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clamp negative load means, caused by sensor offset during shutdowns, to zero."""
    mean_columns = [
        feature_name(SHARED_ROLE, "mean", hours) for hours in settings.window_hours
    ]
    return df.withColumns({name: clamp_non_negative(name) for name in mean_columns})


def find_crossings(series: Series) -> DataFrame:
    """Return one row each time a signal crosses above its trailing mean, with the rolling count of crossings."""
    signals = series.signals
    measures = [("mean", CROSSING_HOURS), ("crossings", CROSSING_HOURS)]

    def process_block(block: Columns) -> Iterator[Columns]:
        for name in signals:
            times, signal = block["ts"], block[name]
            row_indices = windows.find_upward_crossings(times, signal, CROSSING_HOURS)
            row_indices = row_indices[block["wanted"][row_indices]]
            mean, count = windows.compute_rolling_statistics(
                times, [signal], row_indices, measures
            ).T
            yield {
                "role": np.full(len(row_indices), name),
                "ts": times[row_indices],
                "previous_value": signal[row_indices - 1],
                "value": signal[row_indices],
                "mean_6h": mean,
                "crossings_6h": count.astype(int),
            }

    schema = "role string, ts timestamp, previous_value double, value double, mean_6h double, crossings_6h bigint"
    return series.map_blocks(process_block, schema)


def feature_profile(series: Series, *, weekly: bool = False) -> DataFrame:
    """Compute n_rows, n_values, mean_value, std_value, min_value and max_value per series and feature.

    A feature is identified by its 1-based `position`. With `weekly` there is one row per `week_start`,
    a Monday in UTC. Each chunk is pre-aggregated before the shuffle, and Spark merges the partial aggregates.
    """

    def aggregate_chunk(times: np.ndarray, matrix: np.ndarray) -> Columns:
        weeks = (
            times - (times - _FIRST_MONDAY) % WEEK if weekly else np.zeros_like(times)
        )
        weeks, week_offsets, row_counts = np.unique(
            weeks, return_index=True, return_counts=True
        )
        values, missing = matrix.T, np.isnan(matrix.T)
        count = np.add.reduceat(~missing, week_offsets, axis=1)
        total = np.add.reduceat(np.where(missing, 0, values), week_offsets, axis=1)
        deviation = np.where(
            missing,
            0,
            values - (total / np.maximum(count, 1)).repeat(row_counts, axis=1),
        )
        return {
            "week_start": np.tile(weeks, len(values)),
            "position": np.arange(1, len(values) + 1).repeat(len(weeks)),
            "n_rows": np.tile(row_counts, len(values)),
            "n": count.ravel(),
            "total": total.ravel(),
            "squares": np.add.reduceat(deviation**2, week_offsets, axis=1).ravel(),
            "low": np.fmin.reduceat(values, week_offsets, axis=1).ravel(),
            "high": np.fmax.reduceat(values, week_offsets, axis=1).ravel(),
        }

    schema = (
        "week_start timestamp, position int, n_rows bigint, n bigint, "
        "total double, squares double, low double, high double"
    )
    keys = [*series.keys, *(["week_start"] if weekly else []), "position"]
    group_window = Window.partitionBy(*keys)
    partials = map_features(series, aggregate_chunk, schema)
    partials_with_mean = partials.withColumn(
        "mean",
        try_divide(F.sum("total").over(group_window), F.sum("n").over(group_window)),
    )
    between_chunk_squares = col("n") * (try_divide("total", "n") - col("mean")) ** 2
    return partials_with_mean.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_values"),
        F.max("mean").alias("mean_value"),
        sqrt(
            try_divide(F.sum(col("squares") + between_chunk_squares), F.sum("n") - 1)
        ).alias("std_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
