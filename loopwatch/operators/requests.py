"""Validation and deduplication of manually entered training and backfill requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from loopwatch.functions.times import parse_timestamp


def latest_valid_training_requests(requests: DataFrame) -> DataFrame:
    """Return the latest valid request for each loop, as (loop_name, request_id, start_ts, end_ts)."""
    valid = _validate_requests(requests).filter(col("fault").isNull())
    latest = max_by(struct("request_id", "start_ts", "end_ts"), "request_id")
    return (
        valid.groupBy("loop_name")
        .agg(latest.alias("last"))
        .select("loop_name", "last.*")
    )


def resolved_training_requests(requests: DataFrame) -> DataFrame:
    """Return every request with its parsed time range and status: no_loop, bad_bound, reversed, superseded or used."""
    used = latest_valid_training_requests(requests).select(
        "request_id", lit("used").alias("verdict")
    )
    status = coalesce("fault", "verdict", lit("superseded")).alias("status")
    resolved = _validate_requests(requests).join(used, "request_id", "left")
    return resolved.select("request_id", "loop_name", "start_ts", "end_ts", status)


def invalid_training_requests(requests: DataFrame) -> DataFrame:
    """Return (request_id, fault) for each request that fails validation."""
    return (
        _validate_requests(requests)
        .filter(col("fault").isNotNull())
        .select("request_id", "fault")
    )


def latest_valid_backfill_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request with a non-empty loop name for each tag, as (tag_id, loop_name, request_id)."""
    valid = requests.filter(col("tag_id").isNotNull() & (col("loop_name") != ""))
    latest = max_by("loop_name", "request_id").alias("loop_name"), F.max(
        "request_id"
    ).alias("request_id")
    return valid.groupBy("tag_id").agg(*latest)


def _validate_requests(requests: DataFrame) -> DataFrame:
    parsed = requests.select(
        "request_id",
        "loop_name",
        parse_timestamp(col("start_date")).alias("start_ts"),
        parse_timestamp(col("end_date")).alias("end_ts"),
    )
    loop_name = col("loop_name")
    start = col("start_ts")
    end = col("end_ts")
    error_code = (
        when(loop_name.isNull() | (loop_name == ""), "no_loop")
        .when(start.isNull() | end.isNull(), "bad_bound")
        .when(start > end, "reversed")
    )
    return parsed.withColumn("fault", error_code)
