"""Data quality reports on readings that are missing or that the jobs silently drop, average or impute."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    try_divide,
    try_element_at,
    unix_micros,
    when,
)

from loopwatch.config import DEFAULTS, HOUR, Settings
from loopwatch.functions.times import instant, seconds_between, shift_timestamp
from loopwatch.functions.values import exceeds_with_tolerance, finite_or_null
from loopwatch.operators import catalog
from loopwatch.operators.features import feature_columns
from loopwatch.operators.readings import named_readings, signal_series
from loopwatch.operators.sequences import runs, silences, with_previous
from loopwatch.plans.readings import load_full_history
from loopwatch.sources.plant import Plant, Source

# 2 ** 14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def reading_quality_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing, undated and late readings and duplicate and conflicting timestamps per signal id, known or not."""
    plant = Plant.of(spark, source)
    value = finite_or_null("value")
    per_timestamp = plant.readings.groupBy(
        col("id_param_fk").alias("param_id"), "dt"
    ).agg(
        F.count("*").alias("n"),
        F.count(value).alias("n_finite"),
        count_if(
            col("received_at") > shift_timestamp("dt", settings.run_interval)
        ).alias("n_late"),
        (F.min(value) < F.max(value)).alias("conflicting"),
    )
    has_timestamp = col("dt").isNotNull()
    counts = {
        "n_readings": F.sum("n"),
        "n_missing": F.sum(col("n") - col("n_finite")),
        "n_undated": F.sum(when(~has_timestamp, col("n"))),
        "n_late": F.sum("n_late"),
        "n_repeated_times": count_if(has_timestamp & (col("n") > 1)),
        "n_conflicting_times": count_if(has_timestamp & col("conflicting")),
    }
    per_signal = per_timestamp.groupBy("param_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    known_signals = plant.signals.select(
        col("id").alias("param_id"), lit(True).alias("in_catalog")
    )
    return known_signals.join(per_signal, "param_id", "full").fillna(
        {"in_catalog": False, **dict.fromkeys(counts, 0)}
    )


def signal_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in each loop's signals that exceed the shortest window and so cause features to be imputed."""
    plant = Plant.of(spark, source)
    values = load_full_history(plant, settings).long.filter(
        col("role").isNotNull() & (col("n") > 0)
    )
    gaps = silences(
        values,
        ["loop_name", "role"],
        min(settings.window_hours) * HOUR,
        instant(plant.newest_reading()),
    )
    gap_seconds = seconds_between("gap_start", "gap_end").alias("gap_seconds")
    return gaps.select(
        "loop_name", "role", "gap_start", "gap_end", gap_seconds, "ongoing"
    )


def signal_alignment_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report timestamp alignment across each loop's signals. A crossing requires values in consecutive rows."""
    roles = settings.roles
    role_bits = create_map(
        *(lit(item) for index, role in enumerate(roles) for item in (role, 1 << index))
    )
    presence_bit = when(col("n") > 0, try_element_at(role_bits, col("role")))
    readings = load_full_history(Plant.of(spark, source), settings).long
    masks = readings.groupBy("loop_name", "ts").agg(
        coalesce(bit_or(presence_bit), lit(0)).alias("present")
    )

    present = col("present")
    bit = col("bit")
    count = col("count")
    adjacent = present.bitwiseAND(coalesce("previous.present", lit(0))).alias(
        "adjacent"
    )
    mask_counts = (
        with_previous(masks, ["loop_name"], ["present"])
        .groupBy("loop_name", "present", adjacent)
        .count()
    )
    conditions = {
        "n_rows": lit(True),
        "n_complete": present == (1 << len(roles)) - 1,
        "n_empty": present == 0,
        "n_values": present.bitwiseAND(bit) != 0,
        "n_adjacent": col("adjacent").bitwiseAND(bit) != 0,
    }
    per_role = mask_counts.select("*", explode(role_bits).alias("role", "bit")).groupBy(
        "loop_name", "role"
    )
    return per_role.agg(
        *(
            F.sum(when(cond, count).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )


def operating_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the plant's history into operating and idle periods using the one-hour rolling mean of its load."""
    plant = Plant.of(spark, source)
    hourly_settings = replace(settings, window_hours=(1,))
    load = signal_series(
        plant.readings,
        catalog.filter_shared_signals(plant.signals, settings),
        hourly_settings,
    ).materialized()
    features = feature_columns(load, [("mean", 1)]).join(load.rows, ["variable", "ts"])
    states = features.withColumns(
        {
            "operating": exceeds_with_tolerance(
                col("value_mean_1h"), settings.operating_load
            ),
            "n_values": col("value").isNotNull().cast("long"),
        }
    )
    periods = runs(states, ["variable"], "operating", value=F.sum, n_values=F.sum)
    mean_load = try_divide("value", "n_values").alias("mean_load")
    return periods.select(
        "start_ts", "end_ts", "operating", col("length").alias("n_times"), mean_load
    )


def approx_signal_profile(
    spark: SparkSession, source: Source, *, rank_error: float = 0.002
) -> DataFrame:
    """Profile each signal's value distribution and distinct timestamp count in one pass using mergeable sketches."""
    plant = Plant.of(spark, source)
    values = named_readings(plant.readings, plant.signals).filter(
        col("value").isNotNull()
    )
    profile = values.groupBy("variable").agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        hll_sketch_estimate(
            hll_sketch_agg(unix_micros("ts"), _HLL_PRECISION_BITS)
        ).alias("n_times"),
        percentile_approx("value", [0.05, 0.5, 0.95], int(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: col("quantiles")[index]
        for index, name in enumerate(("p05", "p50", "p95"))
    }
    return profile.withColumns(quantiles).drop("quantiles")
