"""Signal and tag catalog operations that map each loop to its input signals and its score tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loopwatch.config import DEFAULTS, SCORE_TAG_SUFFIX, SCORE_TAG_TYPE, Settings
from loopwatch.functions.names import (
    loop_name_from_tag,
    get_signal_role,
    sanitize_name,
    score_tag_for_loop,
)
from loopwatch.operators.ordering import running_sum
from loopwatch.runtime import is_small_input, coalesce_if_small

NAME_LENGTHS = "collect_set(length(loop_name))"

# The distinct hashes of all substrings of `variable` whose length is in `lengths`, computed in one pass per length.
_SUBSTRING_HASHES = """
    array_distinct(transform(
        flatten(transform(lengths, n -> regexp_extract_all(variable, format_string('(?s)(?=(.{%d})).', n)))),
        part -> xxhash64(part)))"""


def score_tags(tags: DataFrame) -> DataFrame:
    """Return (tag_id, loop_name) for the calculated series that store a loop's anomaly scores."""
    suffixed_tags = tags.filter(col("description").endswith(SCORE_TAG_SUFFIX))
    parsed_tags = suffixed_tags.select(
        col("id").alias("tag_id"), loop_name_from_tag("description").alias("loop_name")
    )
    return parsed_tags.filter(col("loop_name") != "")


def registered_loops(tags: DataFrame) -> DataFrame:
    """Return the loops that have at least one score tag."""
    return score_tags(tags).select("loop_name").distinct()


def filter_loops_with_model(loops: DataFrame, models: DataFrame) -> DataFrame:
    """Return the rows of `loops` whose loop has a model."""
    return loops.join(models.select("loop_name"), "loop_name", "left_semi")


def filter_loops_without_model(loops: DataFrame, models: DataFrame) -> DataFrame:
    """Return the rows of `loops` whose loop has no model."""
    return loops.join(models.select("loop_name"), "loop_name", "left_anti")


def signal_names(signals: DataFrame) -> DataFrame:
    """Return (id_param_fk, variable) for the signals with a non-null name."""
    names = signals.select(
        col("id").alias("id_param_fk"), col("description").alias("variable")
    )
    return names.filter(col("variable").isNotNull())


def filter_shared_signals(
    signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the catalog rows for the shared plant load signal."""
    return signals.filter(col("description") == settings.shared_signal)


def match_loop_signals(
    loops: DataFrame,
    signals: DataFrame,
    settings: Settings = DEFAULTS,
    lengths: Column | None = None,
) -> DataFrame:
    """Join `loops` to the (id_param_fk, variable, role) of every signal whose name contains the loop name.

    A cross join of loops and signals is quadratic in the size of the plant. Instead, each signal name is
    exploded into the hashes of its substrings, limited to the few `lengths` that loop names have. An
    equi-join on the hash finds candidate pairs, and only those are verified against the actual names.
    """
    names = signal_names(signals).filter(col("variable") != settings.shared_signal)
    # The catalog compresses into a few files, which gives too few partitions for this much work per row.
    num_partitions = signals.sparkSession.sparkContext.defaultParallelism
    partitioned_names = (
        names
        if is_small_input(signals)
        else names.repartition(num_partitions, "id_param_fk")
    )
    names_with_lengths = partitioned_names.withColumn(
        "lengths",
        loops.selectExpr(NAME_LENGTHS).scalar() if lengths is None else lengths,
    )
    substrings = names_with_lengths.selectExpr(
        "id_param_fk", f"explode({_SUBSTRING_HASHES}) AS name_hash"
    )
    # Force a shuffle join: Spark's size estimate ignores the explode, so it would broadcast the substrings.
    hashed_loops = loops.selectExpr("*", "xxhash64(loop_name) AS name_hash").hint(
        "shuffle_hash"
    )
    candidates = substrings.join(hashed_loops, "name_hash")
    # Likewise, Spark estimates `names` from its compressed file size and would broadcast the whole catalog each time.
    matches = candidates.join(names.hint("shuffle_hash"), "id_param_fk").filter(
        "contains(variable, loop_name)"
    )
    role = get_signal_role(col("variable"), col("loop_name"), settings)
    return matches.selectExpr(*loops.columns, "id_param_fk", "variable").withColumn(
        "role", role
    )


def signal_map(
    loops: DataFrame, signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each loop's input signals, including the shared one, with their sanitized names and roles."""
    loop_signals = match_loop_signals(loops, signals, settings).select(
        "loop_name", "variable"
    )
    names = loop_signals.union(
        loops.select("loop_name", lit(settings.shared_signal))
    ).distinct()
    return names.join(signal_names(signals), "variable").select(
        "loop_name",
        col("id_param_fk").alias("param_id"),
        col("variable").alias("description"),
        sanitize_name("variable").alias("sanitized"),
        get_signal_role(col("variable"), col("loop_name"), settings).alias("role"),
    )


def with_tag_id(loops: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the lowest `tag_id` whose description exactly matches the loop's score tag, or null if there is none."""
    min_tag_ids = (
        coalesce_if_small(tags).groupBy("description").agg(F.min("id").alias("tag_id"))
    )
    loops_with_tag_name = loops.withColumn(
        "description", score_tag_for_loop("loop_name")
    )
    return loops_with_tag_name.join(min_tag_ids, "description", "left").drop(
        "description"
    )


def next_tag_id(tags: DataFrame) -> DataFrame:
    """Return a single row with `next_id`: the highest id in the catalog plus one, or 1 if it is empty."""
    return coalesce_if_small(tags).agg(
        (coalesce(F.max("id"), lit(0)) + 1).alias("next_id")
    )


def missing_score_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Build catalog rows for requested loops that lack a score tag, assigning the next ids in request order."""
    requested_tags = requests.select(
        "request_id", score_tag_for_loop("loop_name").alias("description")
    )
    missing_tags = requested_tags.join(tags, "description", "left_anti")
    numbered_tags = running_sum(missing_tags, col("request_id"), lit(1), "place")
    new_id = next_tag_id(tags).scalar() + col("place") - 1
    return numbered_tags.select(
        new_id.alias("id"), "description", lit(SCORE_TAG_TYPE).alias("type")
    )
