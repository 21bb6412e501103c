"""Reports on stored scores. Rows with a null timestamp or non-finite value are ignored, and duplicates count once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    max_by,
    percentile_approx,
    struct,
)

from loopwatch.config import DEFAULTS, Settings
from loopwatch.functions.times import floor_timestamp, utc_date
from loopwatch.functions.values import is_finite
from loopwatch.operators import catalog
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.ordering import exact_quantile, running_sum
from loopwatch.operators.readings import named_readings
from loopwatch.operators.scores import classify_scores, stored_ranges, clean_scores
from loopwatch.operators.sequences import runs
from loopwatch.plans.readings import load_loop_readings
from loopwatch.runtime import materialize
from loopwatch.sources.plant import Plant, Source


def anomaly_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tag's runs of consecutive scores above its model's threshold, with the peak of each run."""
    score_runs = runs(
        _with_peak(_load_labeled_scores(spark, source)),
        ["tag_id", "loop_name"],
        "anomalous",
        peak=F.min,
    )
    return score_runs.filter("anomalous").select(
        "tag_id",
        "start_ts",
        "end_ts",
        "loop_name",
        col("length").alias("n_scores"),
        (-col("peak.negated")).alias("peak_score"),
        col("peak.ts").alias("peak_ts"),
        col("is_last").alias("ongoing"),
    )


def daily_score_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the score table to one row per tag and UTC date, for trend charts."""
    keys = ["tag_id", "score_date"]
    scores = materialize(
        _load_labeled_scores(spark, source).withColumn("score_date", utc_date("ts"))
    )
    daily = (
        _with_peak(scores)
        .groupBy(*keys, "loop_name")
        .agg(
            count("*").alias("n_scores"),
            count_if("anomalous").alias("n_anomalous"),
            avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
            F.min("peak")["ts"].alias("peak_ts"),
        )
    )
    summary = daily.join(
        exact_quantile(scores, keys, "score", 0.5).withColumnRenamed(
            "quantile", "median_score"
        ),
        keys,
    )
    return summary.select(
        *keys,
        "loop_name",
        "n_scores",
        "n_anomalous",
        "mean_score",
        "median_score",
        "max_score",
        "peak_ts"
    )


def rank_current_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all tags by the fraction of their historical scores that are below their latest score.

    Unlike raw scores, these fractions are comparable across models. Ties get the same rank.
    """
    scores = materialize(_load_labeled_scores(spark, source))
    latest_scores = scores.groupBy("tag_id").agg(
        F.max("ts").alias("last_ts"),
        max_by("score", "ts").alias("last_score"),
        max_by("anomalous", "ts").alias("anomalous"),
    )
    share_below = count_if(col("score") < col("last_score")) / count("*")
    tags = materialize(
        Lookup.of(latest_scores)
        .join(scores.drop("anomalous"), "tag_id")
        .groupBy("tag_id", "loop_name", "last_ts", "last_score", "anomalous")
        .agg(count("*").alias("n_scores"), share_below.alias("share_below"))
    )
    cumulative = running_sum(
        tags.groupBy("share_below").count(),
        desc("share_below"),
        col("count"),
        "reached",
    )
    ranks = Lookup.of(
        cumulative.select(
            "share_below", (col("reached") - col("count") + 1).alias("plant_rank")
        )
    )
    return ranks.join(tags, "share_below").select(*tags.columns, "plant_rank")


def plant_wide_alarms(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count scored and alarmed loops per 15 minutes, with mean load, to distinguish plant upsets from single faults."""
    plant = Plant.of(spark, source)
    bucket = floor_timestamp("ts", settings.run_interval).alias("slot_start")
    loops = (
        _load_labeled_scores(spark, plant)
        .groupBy(bucket, "loop_name")
        .agg(F.max("anomalous").alias("alarmed"))
    )
    alarms = loops.groupBy("slot_start").agg(
        count("*").alias("n_loops"), count_if("alarmed").alias("n_alarmed")
    )
    plant_load = named_readings(
        plant.readings, catalog.filter_shared_signals(plant.signals, settings)
    )
    return alarms.join(
        plant_load.groupBy(bucket).agg(avg("value").alias("mean_load")),
        "slot_start",
        "left",
    )


def missed_score_spans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in each tag's score history: runs of unscored reading timestamps between its watermarks."""
    plant = Plant.of(spark, source)
    tags = Lookup.of(
        catalog.score_tags(plant.tags).join(stored_ranges(plant.scores), "tag_id")
    )
    spans = tags.rows.groupBy("loop_name").agg(
        F.min("low_mark").alias("start_ts"), F.max("high_mark").alias("end_ts")
    )
    timestamps = tags.join(
        load_loop_readings(plant, spans, settings).times(), "loop_name"
    )
    expected = timestamps.filter(col("ts").between(col("low_mark"), col("high_mark")))
    joined = expected.join(
        clean_scores(plant.scores).toDF("tag_id", "ts", "score"),
        ["tag_id", "ts"],
        "left",
    )
    score_runs = runs(
        joined.withColumn("missed", col("score").isNull()),
        ["tag_id", "loop_name"],
        "missed",
    )
    gaps = score_runs.filter("missed").select(
        "tag_id", "start_ts", "end_ts", "loop_name", "length"
    )
    return gaps.withColumnsRenamed(
        {"start_ts": "first_ts", "end_ts": "last_ts", "length": "n_missed"}
    )


def approx_score_thresholds(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    rank_error: float = 0.002
) -> DataFrame:
    """Estimate a model-free alarm threshold per tag: the approximate 95th percentile of all its stored rows."""
    plant = Plant.of(spark, source)
    threshold = percentile_approx(
        "value", 1 - settings.contamination, int(1 / rank_error)
    ).alias("threshold")
    by_tag = plant.scores.filter(is_finite("value")).groupBy(
        col("id_param_fk").alias("tag_id")
    )
    return catalog.score_tags(plant.tags).join(
        by_tag.agg(count("*").alias("n_scores"), threshold), "tag_id"
    )


def _load_labeled_scores(spark: SparkSession, source: Source) -> DataFrame:
    plant = Plant.of(spark, source)
    return classify_scores(plant.scores, plant.tags, plant.models)


def _with_peak(scores: DataFrame) -> DataFrame:
    """Add a `peak` sort key whose minimum selects the highest score, breaking ties by earliest timestamp."""
    return scores.withColumn("peak", struct((-col("score")).alias("negated"), "ts"))
