"""Jobs that query and update the catalogs, the model store and the request tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size, when

from loopwatch.config import DEFAULTS, Settings
from loopwatch.functions.times import instant, shift_timestamp
from loopwatch.functions.values import is_finite
from loopwatch.operators import catalog
from loopwatch.operators.readings import get_latest_timestamp
from loopwatch.operators.requests import (
    resolved_training_requests,
    latest_valid_training_requests,
)
from loopwatch.runtime import materialize, meanwhile
from loopwatch.sources.plant import Plant, Source, Store


def list_score_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the score tags and their loops. These determine which loops the scoring jobs process."""
    return catalog.score_tags(Plant.of(spark, source).tags)


def lookup_score_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each requested loop with its score tag ID, or null if training will need to register one."""
    plant = Plant.of(spark, source)
    return catalog.with_tag_id(
        latest_valid_training_requests(plant.training_requests).select("loop_name"),
        plant.tags,
    )


def load_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active saved models, meaning those of registered loops."""
    plant = Plant.of(spark, source)
    return plant.models.join(catalog.score_tags(plant.tags), "loop_name", "left_semi")


def save_models(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the source's models into the store by loop name and return all stored models."""
    store = Store.of(spark, source, store_dir, settings)
    table = store.model_table("saved_models")
    models = store.plant.models
    table.replace(models.select("loop_name"), models)
    return table.read()


def loop_signal_map(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each registered loop to its input signals and their roles."""
    plant = Plant.of(spark, source)
    return catalog.signal_map(
        catalog.registered_loops(plant.tags), plant.signals, settings
    )


def resolve_training_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return every training request with its parsed period and whether it is its loop's effective request."""
    return resolved_training_requests(Plant.of(spark, source).training_requests)


def untrained_loops(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requested loops that have no saved model and are therefore trained at startup."""
    plant = Plant.of(spark, source)
    return catalog.filter_loops_without_model(
        latest_valid_training_requests(plant.training_requests), plant.models
    )


def register_score_tags(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Register a score tag for each requested loop that lacks one, and return the catalog with new rows flagged."""
    store = Store.of(spark, source, store_dir)
    new_tags = register(
        store, latest_valid_training_requests(store.plant.training_requests)
    )
    flagged_tags = store.tags.read().join(
        new_tags.select("id", lit(True).alias("is_new")), "id", "left"
    )
    return flagged_tags.fillna({"is_new": False})


def register(store: Store, requests: DataFrame) -> DataFrame:
    """Append any missing score tags for `requests` to the store's catalog and return the new tags."""
    new_tags = _find_missing_tags(store, requests)
    store.tags.append(new_tags)
    return new_tags


@contextmanager
def registering(store: Store, requests: DataFrame) -> Iterator[None]:
    """Like `register`, but find the tags concurrently with the ``with`` block and append them only if it succeeds."""
    pending_tags = []
    with meanwhile(
        store.spark, lambda: pending_tags.append(_find_missing_tags(store, requests))
    ):
        yield
    store.tags.append(*pending_tags)


def _find_missing_tags(store: Store, requests: DataFrame) -> DataFrame:
    with store.tags.opening():
        return materialize(catalog.missing_score_tags(requests, store.tags.read()))


def loop_readiness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each known loop is ready or is missing a model, a tag, signals or recent readings."""
    plant = Plant.of(spark, source)
    loop_refs = (
        catalog.score_tags(plant.tags)
        .select("loop_name", lit(1).alias("is_tag"), lit(False).alias("is_model"))
        .union(plant.models.select("loop_name", lit(0), lit(True)))
        .union(plant.training_requests.select("loop_name", lit(0), lit(False)))
    )
    refs_by_loop = loop_refs.filter(col("loop_name") != "").groupBy("loop_name")
    loops = materialize(
        refs_by_loop.agg(
            F.sum("is_tag").alias("n_tags"), F.max("is_model").alias("has_model")
        )
    )

    last_valid_ts = F.max(when(is_finite("value"), col("dt"))).alias("last_good")
    latest_by_signal = materialize(
        plant.readings.groupBy("id_param_fk").agg(
            last_valid_ts, F.max("dt").alias("dt")
        )
    )
    coverage = (
        catalog.match_loop_signals(loops, plant.signals, settings)
        .filter(col("role").isNotNull())
        .join(latest_by_signal, "id_param_fk", "left")
        .groupBy("loop_name")
        .agg(
            size(collect_set("role")).alias("n_roles"),
            F.max("last_good").alias("last_reading"),
        )
    )
    is_fresh = col("last_reading") >= shift_timestamp(
        instant(get_latest_timestamp(latest_by_signal)), -settings.lookback
    )
    status = (
        when(~col("has_model"), "no_model")
        .when(col("n_tags") == 0, "no_tag")
        .when(col("n_roles") < len(settings.own_roles), "missing_signals")
        .when(is_fresh, "ready")
        .otherwise("stale")
    )
    return (
        loops.join(coverage, "loop_name", "left")
        .fillna({"n_roles": 0})
        .withColumn("status", status)
    )
