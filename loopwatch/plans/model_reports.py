"""Reports that evaluate the saved models against the readings: thresholds, explanations and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, count, count_if, inline

from loopwatch.config import DEFAULTS, Settings
from loopwatch.functions.names import feature_name_at
from loopwatch.functions.times import utc_date
from loopwatch.functions.values import exceeds_with_tolerance
from loopwatch.operators.features import feature_profile
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.ordering import exact_quantile
from loopwatch.operators.requests import latest_valid_training_requests
from loopwatch.operators.scores import classify_scores
from loopwatch.operators.scoring import explain_series, score_series
from loopwatch.plans.scoring import modelled_history, series_at
from loopwatch.runtime import materialize
from loopwatch.sources.plant import Plant, Source


def label_anomalies(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each loop's history with a new threshold, by default the 95th percentile of its training period scores."""
    plant = Plant.of(spark, source)
    requests = Lookup.of(latest_valid_training_requests(plant.training_requests))
    scores = materialize(
        score_series(modelled_history(plant, settings, requests.rows), plant.models)
    )
    training_scores = requests.join(scores, "loop_name").filter(
        col("ts").between(col("start_ts"), col("end_ts"))
    )
    quantiles = exact_quantile(
        training_scores, ["loop_name"], "anomaly_score", 1 - settings.contamination
    )
    thresholds = Lookup.of(
        quantiles.select("loop_name", col("quantile").alias("threshold"))
    )
    anomaly = (
        exceeds_with_tolerance(col("anomaly_score"), col("threshold"))
        .cast("int")
        .alias("anomaly")
    )
    return thresholds.join(scores, "loop_name").select(
        "loop_name", "ts", "anomaly_score", "threshold", anomaly
    )


def explain_anomalies(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each anomalous row, return each signal's share of the squared distance to the nearest support vector."""
    plant = Plant.of(spark, source)
    return explain_series(modelled_history(plant, settings), plant.models)


def compare_stored_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each tag's stored scores with its current model's scores to identify tags that need a backfill."""
    plant = Plant.of(spark, source)
    stored_scores = materialize(classify_scores(plant.scores, plant.tags, plant.models))
    score_pairs = score_series(
        series_at(plant, stored_scores, settings), plant.models
    ).join(stored_scores, ["loop_name", "ts"])
    difference = col("anomaly_score") - col("score")
    is_anomalous = col("anomaly") == 1
    was_anomalous = col("anomalous")
    return score_pairs.groupBy("tag_id", "loop_name").agg(
        count("*").alias("n_pairs"),
        avg(difference).alias("mean_difference"),
        F.max(F.abs(difference)).alias("max_abs_difference"),
        count_if(is_anomalous & ~was_anomalous).alias("n_raised"),
        count_if(was_anomalous & ~is_anomalous).alias("n_cleared"),
    )


def feature_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's weekly feature means with its training means to identify loops that need retraining."""
    plant = Plant.of(spark, source)
    profile = feature_profile(modelled_history(plant, settings), weekly=True)
    training_means = inline(arrays_zip("feature_names", "impute_means")).alias(
        "feature", "training_mean"
    )
    named_profile = profile.withColumn(
        "feature", feature_name_at(col("position"), settings)
    )
    return named_profile.join(
        plant.models.select("loop_name", training_means), ["loop_name", "feature"]
    ).select(
        "loop_name",
        utc_date("week_start").alias("week_start"),
        "feature",
        "n_rows",
        (col("n_rows") - col("n_values")).alias("n_missing"),
        col("mean_value").alias("week_mean"),
        "training_mean",
        (col("mean_value") - col("training_mean")).alias("shift"),
    )
