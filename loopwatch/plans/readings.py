"""Jobs that enrich, aggregate, extract and store readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
    unix_micros,
    when,
)

from loopwatch import schemas
from loopwatch.config import DEFAULTS, Settings
from loopwatch.functions.values import is_finite
from loopwatch.operators import catalog
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.loops import LoopReadings, lookback_spans, weekly_spans
from loopwatch.operators.readings import average_duplicates, between, named_readings
from loopwatch.operators.requests import (
    latest_valid_backfill_requests,
    latest_valid_training_requests,
)
from loopwatch.runtime import materialize
from loopwatch.sources.plant import Plant, Source, Store
from loopwatch.sources.tables import daily_layout


def load_loop_readings(
    plant: Plant, spans: DataFrame, settings: Settings, **options
) -> LoopReadings:
    """Load the plant's readings for the loops and time ranges in `spans`."""
    return LoopReadings(plant.fetch_readings, plant.signals, spans, settings, **options)


def load_full_history(plant: Plant, settings: Settings) -> LoopReadings:
    """Load all readings for the registered loops."""
    return load_loop_readings(plant, catalog.registered_loops(plant.tags), settings)


def lookback(plant: Plant, settings: Settings) -> LoopReadings:
    """Load the registered loops' readings in the lookback window ending at the plant's latest reading."""
    spans = lookback_spans(
        catalog.registered_loops(plant.tags), plant.newest_reading(), settings
    )
    return load_loop_readings(plant, spans, settings)


def load_training_readings(plant: Plant, settings: Settings) -> LoopReadings:
    """Load each requested loop's readings for its training period."""
    return load_loop_readings(
        plant, latest_valid_training_requests(plant.training_requests), settings
    )


def join_readings_params(spark: SparkSession, source: Source) -> DataFrame:
    """Join timestamped readings to their signal names. Missing values become null and unknown ids are dropped."""
    plant = Plant.of(spark, source)
    return named_readings(plant.readings, plant.signals)


def average_duplicate_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean value and reading count per signal name and timestamp for the whole plant."""
    return average_duplicates(join_readings_params(spark, source))


def pivot_loop_signals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each registered loop's signals to wide format, with one row per timestamp that has a reading."""
    return load_full_history(Plant.of(spark, source), settings).pivot().drop("wanted")


def extract_training_readings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each requested loop's averaged readings for its training period, in long format."""
    return load_training_readings(Plant.of(spark, source), settings).by_variable()


def filter_trailing_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the scoring input: each registered loop's averaged readings in the lookback window, in long format."""
    return lookback(Plant.of(spark, source), settings).by_variable()


def join_week_slices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the backfill input: averaged readings by loop and `week`. Boundary readings appear in both weeks."""
    plant = Plant.of(spark, source)
    loops = (
        latest_valid_backfill_requests(plant.backfill_requests)
        .select("loop_name")
        .distinct()
    )
    spans = weekly_spans(loops, plant.newest_reading(), settings)
    return load_loop_readings(
        plant, spans, settings, keys=("loop_name", "week")
    ).by_variable()


def archive_readings_by_day(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Write the readings with their signal names, partitioned by UTC date, and return statistics per partition.

    Rewriting a date overwrites its partition. Jobs that read from the archive scan only the partitions they need.
    """
    store = Store.of(spark, source, store_dir)
    signal_names = Lookup.of(
        store.plant.signals.select(col("id").alias("id_param_fk"), "description")
    )
    layout = daily_layout("reading_date", "dt", "id_param_fk")
    archive = store.table(
        "readings_by_day", f"{schemas.READINGS}, description string", layout
    )
    archive.replace_partitions(
        signal_names.join(store.plant.readings, "id_param_fk", "left")
    )
    return (
        archive.read_partitioned()
        .groupBy("reading_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id_param_fk").alias("n_signals"),
            count_if(col("description").isNull()).alias("n_unnamed"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def merge_landed_readings(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Insert new landed readings into the readings table. Return each with its action: unknown, present or inserted.

    A reading is present if any id with the same signal name has a finite value at that timestamp. Only the
    time range covered by the landed readings is scanned.
    """
    store = Store.of(spark, source, store_dir)
    with store.readings.opening():
        existing = store.readings.read_partitioned()
        merged = materialize(
            _classify_landed_readings(
                store.landing.read(), existing, store.plant.signals
            )
        )
    inserted = merged.filter(col("action") == "inserted")
    store.readings.append(
        inserted.withColumns({"dt": col("ts"), "received_at": current_timestamp()})
    )
    return merged


def _classify_landed_readings(
    landed: DataFrame, readings: DataFrame, signals: DataFrame
) -> DataFrame:
    keys = ["variable", "ts"]
    means = (
        landed.dropna(subset=keys)
        .filter(is_finite("value"))
        .groupBy(*keys)
        .agg(avg("value").alias("value"))
    )
    incoming = Lookup.of(
        means, first=unix_micros(F.min("ts")), last=unix_micros(F.max("ts"))
    )
    readings_in_range = between(
        readings, incoming.facts.first, incoming.facts.last
    ).filter(is_finite("value"))
    existing = named_readings(readings_in_range, signals).select(keys)
    matched = (
        incoming.join(existing, keys, "left_semi", salt=False)
        .distinct()
        .withColumn("found", lit("present"))
    )

    min_ids = (
        catalog.signal_names(signals)
        .groupBy("variable")
        .agg(F.min("id_param_fk").alias("id_param_fk"))
    )
    joined = Lookup.of(min_ids).join(
        incoming.rows.join(matched, keys, "left"), "variable", "left"
    )
    action = when(col("id_param_fk").isNull(), "unknown").otherwise(
        coalesce("found", lit("inserted"))
    )
    return joined.withColumn("action", action).drop("found")
