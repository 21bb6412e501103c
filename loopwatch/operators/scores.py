"""Score table operations: watermarks, filters for idempotent writes, and cleaning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from loopwatch.config import DEFAULTS, Settings
from loopwatch.functions.times import instant
from loopwatch.functions.values import is_finite
from loopwatch.operators import catalog
from loopwatch.operators.lookup import Lookup


def stored_ranges(scores: DataFrame) -> DataFrame:
    """Return (tag_id, n_scores, low_mark, high_mark) for each tag with timestamped rows, regardless of their values."""
    timestamped = scores.filter(col("id_param_fk").isNotNull() & col("dt").isNotNull())
    return timestamped.groupBy(col("id_param_fk").alias("tag_id")).agg(
        count("*").alias("n_scores"),
        F.min("dt").alias("low_mark"),
        F.max("dt").alias("high_mark"),
    )


def with_high_watermarks(
    tags: DataFrame, scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each tag's `high_mark`: its latest timestamp in `scores`, or the score floor if it has none."""
    joined = tags.join(
        stored_ranges(scores).select("tag_id", "high_mark"), "tag_id", "left"
    )
    return joined.withColumn(
        "high_mark", coalesce("high_mark", instant(settings.score_floor))
    )


def clean_scores(scores: DataFrame) -> DataFrame:
    """Drop rows lacking a tag, timestamp or finite value, then keep the highest score per tag and timestamp."""
    valid = scores.filter(
        col("id_param_fk").isNotNull() & col("dt").isNotNull() & is_finite("value")
    )
    return valid.groupBy("id_param_fk", "dt").agg(F.max("value").alias("value"))


def newer_than_stored(
    candidates: DataFrame, scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the candidates after their tag's high watermark, or after the score floor if it has none."""
    watermark = coalesce("high_mark", instant(settings.score_floor))
    return (
        _with_ranges(candidates, scores)
        .filter(col("dt") > watermark)
        .select(candidates.columns)
    )


def older_than_stored(
    candidates: DataFrame, scores: DataFrame, now: datetime
) -> DataFrame:
    """Return the candidates before their tag's low watermark, or before `now` if it has none."""
    watermark = coalesce("low_mark", instant(now))
    return (
        _with_ranges(candidates, scores)
        .filter(col("dt") < watermark)
        .select(candidates.columns)
    )


def _with_ranges(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    ranges = Lookup.of(stored_ranges(scores).withColumnRenamed("tag_id", "id_param_fk"))
    return ranges.join(candidates, "id_param_fk", "left")


def to_score_table_rows(scored: DataFrame, tags: Lookup, *extra_cols: str) -> DataFrame:
    """Convert each scored row to one score table row per tag of its loop, keeping those after `high_mark` if present."""
    rows = tags.join(scored, "loop_name")
    if "high_mark" in tags.rows.columns:
        rows = rows.filter(col("ts") > col("high_mark"))
    return rows.select(
        col("tag_id").alias("id_param_fk"),
        col("ts").alias("dt"),
        col("anomaly_score").alias("value"),
        *extra_cols
    )


def classify_scores(scores: DataFrame, tags: DataFrame, models: DataFrame) -> DataFrame:
    """Return (tag_id, loop_name, ts, score, anomalous) for valid scores of each score tag whose loop has a model."""
    thresholds = catalog.score_tags(tags).join(
        models.select("loop_name", "threshold"), "loop_name"
    )
    valid = clean_scores(scores).toDF("tag_id", "ts", "score")
    is_anomaly = (col("score") > col("threshold")).alias("anomalous")
    return (
        Lookup.of(thresholds)
        .join(valid, "tag_id")
        .select("tag_id", "loop_name", "ts", "score", is_anomaly)
    )
