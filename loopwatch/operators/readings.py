"""Filtering, signal name lookup and aggregation of raw readings."""

import operator
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, unix_micros

from loopwatch.config import DEFAULTS, SECOND, Settings
from loopwatch.functions.times import instant, utc_date, utc_week
from loopwatch.functions.values import finite_or_null
from loopwatch.operators import catalog
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.series import Series

_TIME_PARTITIONS = {"reading_date": utc_date, "score_week": utc_week}


def get_latest_timestamp(readings: DataFrame, column: str = "dt") -> int | None:
    """Return the latest timestamp in epoch microseconds. As a literal, it lets later scans skip files and row groups.

    If the table is partitioned by date, only the latest partition's rows are read.
    """
    if column == "dt" and "reading_date" in readings.columns:
        readings = readings.filter(
            col("reading_date") == readings.agg(F.max("reading_date")).first()[0]
        )
    return readings.agg(unix_micros(F.max(column))).first()[0]


def between(
    readings: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Filter to readings with a non-null `dt` in [`start`, `end`], pruning time partitions. Both bounds are optional."""
    readings = readings.filter("dt IS NOT NULL")
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            readings = readings.filter(compare(col("dt"), instant(bound)))
            for column in _TIME_PARTITIONS.keys() & readings.columns:
                readings = readings.filter(
                    compare(col(column), _TIME_PARTITIONS[column](instant(bound)))
                )
    return readings


def tallies(readings: DataFrame) -> DataFrame:
    """Replace `value` with the partial aggregates `total` and `n`, the sum and count of finite values.

    This allows duplicates to be pre-aggregated and merged again later without changing their mean.
    """
    if "value" not in readings.columns:
        return readings
    value = finite_or_null("value")
    return readings.withColumns(
        {"total": value, "n": value.isNotNull().cast("long")}
    ).drop("value")


def merge_partial_aggregates() -> list[Column]:
    """Return the expressions that merge partial sums and counts."""
    return [F.sum("total").alias("total"), F.sum("n").alias("n")]


def mean_value(condition: str = "true") -> Column:
    """Return an expression that computes the mean from the partial aggregates matching a SQL condition."""
    return expr(
        f"try_divide(sum(total) FILTER (WHERE {condition}), sum(n) FILTER (WHERE {condition}))"
    )


def pivot_roles(
    long_df: DataFrame, keys: Sequence[str], roles: Sequence[str]
) -> DataFrame:
    """Pivot partial aggregates to one row per key with each role's mean. A reading with no role still yields a row."""
    return long_df.groupBy(*keys).agg(
        *(mean_value(f"role = '{role}'").alias(role) for role in roles)
    )


def named_readings(readings: DataFrame, signals: DataFrame) -> DataFrame:
    """Return (variable, ts, value) for each timestamped reading of a named signal. Non-finite values become null."""
    joined = Lookup.of(catalog.signal_names(signals)).join(
        between(readings), "id_param_fk"
    )
    return joined.select(
        "variable", col("dt").alias("ts"), finite_or_null("value").alias("value")
    )


def average_duplicates(named_df: DataFrame) -> DataFrame:
    """Return the mean `value` and row count (`n_readings`) per variable and timestamp."""
    return named_df.groupBy("variable", "ts").agg(
        avg("value").alias("value"), count("*").alias("n_readings")
    )


def signal_series(
    readings: DataFrame,
    signals: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    in_blocks: bool = False,
) -> Series:
    """Build one series per named signal, averaging duplicate readings.

    With `in_blocks`, duplicates are averaged within each block to avoid a shuffle. Row count bounds do not cover
    duplicates in a signal with a reading for every second of a cell, so those signals are always pre-aggregated.
    """
    named_df = named_readings(readings, signals)
    if not in_blocks:
        return Series.of(
            average_duplicates(named_df),
            ["variable"],
            ["value"],
            settings,
            counted=named_df,
        )
    series = replace(
        Series.of(named_df, ["variable"], ["value"], settings), repeats=True
    )
    dense_keys = Lookup.of(
        series.census.cells.filter(col("n") >= settings.reach // SECOND).select(
            "variable"
        )
    )
    if not dense_keys.facts.n_bytes:
        return series
    averaged = average_duplicates(
        dense_keys.join(named_df, "variable", "left_semi")
    ).withColumn("wanted", lit(True))
    sparse = dense_keys.join(series.rows, "variable", "left_anti")
    return replace(series, rows=sparse.union(averaged.select(sparse.columns)))
