"""Score table maintenance: watermark-filtered appends and prepends, deletes, and watermark reporting."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loopwatch.config import DEFAULTS, Settings
from loopwatch.functions.times import instant, seconds_between
from loopwatch.operators import catalog
from loopwatch.operators.scores import (
    newer_than_stored,
    older_than_stored,
    stored_ranges,
    clean_scores,
)
from loopwatch.runtime import materialize
from loopwatch.sources.plant import Plant, Source, Store


def append_new_scores(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert and return the incoming scores that are newer than their tag's high watermark."""
    store = Store.of(spark, source, store_dir, settings)
    candidates = clean_scores(store.plant.table("incoming_scores"))
    with store.scores.opening():
        inserted = materialize(
            newer_than_stored(candidates, store.scores.read(), settings)
        )
    store.scores.append(inserted)
    return inserted


def prepend_old_scores(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Insert and return the incoming scores that are older than their tag's low watermark.

    For a tag without scores, the cutoff is `now`, which defaults to the current time.
    """
    now = now or datetime.now(timezone.utc)
    store = Store.of(spark, source, store_dir, settings)
    candidates = clean_scores(store.plant.table("incoming_scores"))
    with store.scores.opening():
        inserted = materialize(older_than_stored(candidates, store.scores.read(), now))
    store.scores.append(inserted)
    return inserted


def delete_loop_scores(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete all stored scores for the tags in the backfill requests and return the updated table."""
    store = Store.of(spark, source, store_dir, settings)
    store.scores.replace(
        store.plant.backfill_requests.select(col("tag_id").alias("id_param_fk"))
        .dropna()
        .distinct()
    )
    return store.scores.read()


def score_water_marks(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Return each score tag's low and high watermarks and its lag behind the latest reading.

    For a tag without scores, the low watermark is `now`, which defaults to the current time.
    """
    plant = Plant.of(spark, source)
    now = now or datetime.now(timezone.utc)
    high_watermark = coalesce("high_mark", instant(settings.score_floor))
    return (
        catalog.score_tags(plant.tags)
        .join(stored_ranges(plant.scores), "tag_id", "left")
        .select(
            "tag_id",
            "loop_name",
            coalesce("n_scores", lit(0)).alias("n_scores"),
            coalesce("low_mark", instant(now)).alias("low_mark"),
            high_watermark.alias("high_mark"),
            seconds_between(
                high_watermark, plant.readings.agg(F.max("dt")).scalar()
            ).alias("lag_seconds"),
        )
    )
