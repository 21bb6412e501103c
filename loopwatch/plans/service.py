"""Jobs that chain training with scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loopwatch.config import DEFAULTS, Settings
from loopwatch.operators import catalog
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.requests import latest_valid_training_requests
from loopwatch.plans.backfill import rebuild_scores
from loopwatch.plans.catalog import register
from loopwatch.plans.scoring import score_latest
from loopwatch.plans.training import train_and_register, train_and_save
from loopwatch.runtime import materialize
from loopwatch.sources.plant import Source, Store


def start_up_and_score(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Service entry point: train the requested loops that have no model, register their tags and score once.

    Registers a tag for every requested loop with a model, including those trained by an interrupted run. Returns
    the appended scores with their loop, its model's `rho`, and whether the model was trained in this run.
    """
    store = Store.of(spark, source, store_dir, settings)
    requests = materialize(
        latest_valid_training_requests(store.plant.training_requests)
    )
    untrained = materialize(
        catalog.filter_loops_without_model(requests, store.models.read())
    )
    train_and_save(store, untrained)
    register(store, catalog.filter_loops_with_model(requests, store.models.read()))
    new_scores = score_latest(store)

    models = store.models.read().join(untrained, "loop_name", "left")
    model_info = Lookup.of(
        models.select(
            "loop_name", col("request_id").isNotNull().alias("newly_trained"), "rho"
        )
    )
    return model_info.join(new_scores, "loop_name").select(
        "id_param_fk", "dt", "loop_name", "newly_trained", "rho", "value"
    )


def retrain_and_backfill(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain the requested loops and rebuild their scores, so that a tag's history never mixes two models.

    Returns the rebuilt scores with their model's `rho` and `threshold`, and a 0/1 anomaly label.
    """
    store = Store.of(spark, source, store_dir, settings)
    models = train_and_register(
        store, latest_valid_training_requests(store.plant.training_requests)
    )
    trained = materialize(models.select("tag_id", "loop_name", "rho", "threshold"))
    rebuilt_tags = Lookup.of(rebuild_scores(store, trained).join(trained, "loop_name"))
    anomaly = (col("value") > col("threshold")).cast("int").alias("anomaly")
    scores = rebuilt_tags.join(store.scores.read(), "id_param_fk")
    return scores.select(
        "id_param_fk", "dt", "loop_name", "value", "rho", "threshold", anomaly
    )
