"""Counts of late readings, which arrive after a run has advanced the loop's watermark to or past their timestamp.

A reading is late if its loop has one from an earlier run with the same or a later timestamp. Only the first run
to deliver a timestamp can therefore be on time, and readings from subsequent runs only need to be counted.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from loopwatch.config import Settings
from loopwatch.functions.times import floor_timestamp
from loopwatch.operators import catalog
from loopwatch.operators.grouped import Columns, take
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.loops import LoopReadings, make_fetcher
from loopwatch.runtime import materialize

COUNTS_SCHEMA = "ts timestamp, run timestamp, n_late bigint, n_on_time bigint, last_received_at timestamp"

_MERGE_AGGREGATES = {"copies": F.sum, "repeats": F.sum, "received_at": F.max}


def arrival_counts(
    arrivals: DataFrame,
    signals: DataFrame,
    loops: DataFrame,
    watermarks: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return `loop_name` and the COUNTS_SCHEMA columns per loop and timestamp, with the first `run` to deliver it.

    `arrivals` holds readings with their `run`. `watermarks` holds (loop_name, run, ts) for previously read timestamps.
    """
    merged = _merge_shared_duplicates(arrivals, signals, settings)
    readings = LoopReadings(
        make_fetcher(merged), signals, loops, settings, by=["run"], **_MERGE_AGGREGATES
    )
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()
    ]
    own = readings.own.groupBy("loop_name", "ts", "run", "wanted").agg(*agg_exprs)
    previous = watermarks.selectExpr(
        "*", "false AS wanted", "0L AS copies", "0L AS repeats", "run AS received_at"
    )
    series = readings.unmerged(own.unionByName(previous))
    counts = series.map_blocks(_count_block_arrivals, COUNTS_SCHEMA)
    return (
        _adjust_counts_across_blocks(materialize(counts), watermarks, settings)
        if series.needs_cutting
        else counts
    )


def _merge_shared_duplicates(
    arrivals: DataFrame, signals: DataFrame, settings: Settings
) -> DataFrame:
    """Assign shared signal readings to the first run for their timestamp, counting later runs' copies as `repeats`."""
    keys = ["id_param_fk", "dt"]
    ids = Lookup.of(
        catalog.signal_names(catalog.filter_shared_signals(signals, settings))
    )
    first_runs = (
        ids.join(arrivals, "id_param_fk", "left_semi")
        .groupBy(*keys)
        .agg(F.min("run").alias("first_run"))
    )
    is_duplicate = coalesce(col("run") > col("first_run"), lit(False))
    run = when(is_duplicate, col("first_run")).otherwise(col("run"))
    joined = Lookup.of(first_runs).join(
        arrivals.filter("run IS NOT NULL"), keys, "left", salt=False
    )
    return joined.withColumns(
        {"copies": lit(1), "repeats": is_duplicate.cast("int"), "run": run}
    )


def _count_block_arrivals(block: Columns) -> Iterator[Columns]:
    block = take(block, np.lexsort((-block["run"], block["ts"])))
    block["passed_by"] = np.minimum.accumulate(block["run"][::-1])[::-1]
    rows = take(block, block["wanted"])
    times, group_starts = np.unique(rows["ts"], return_index=True)
    n_on_time = np.add.reduceat(
        (rows["copies"] - rows["repeats"]) * (rows["run"] == rows["passed_by"]),
        group_starts,
    )
    yield {
        "ts": times,
        "run": np.minimum.reduceat(rows["run"], group_starts),
        "n_late": np.add.reduceat(rows["copies"], group_starts) - n_on_time,
        "n_on_time": n_on_time,
        "last_received_at": np.maximum.reduceat(rows["received_at"], group_starts),
    }


def _adjust_counts_across_blocks(
    counts: DataFrame, watermarks: DataFrame, settings: Settings
) -> DataFrame:
    """Reclassify readings as late if an earlier run reached a later cell, which a block cannot detect on its own."""
    cell = floor_timestamp("ts", settings.reach).alias("cell")
    cells = (
        counts.select(watermarks.columns)
        .union(watermarks)
        .groupBy("loop_name", cell)
        .agg(F.min("run").alias("run"))
    )
    later_cells = (
        Window.partitionBy("loop_name")
        .orderBy(desc("cell"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_runs = Lookup.of(
        cells.select(
            "loop_name", "cell", F.min("run").over(later_cells).alias("passed_by")
        )
    )
    delta = when(col("passed_by") < col("run"), col("n_on_time")).otherwise(0)
    joined = first_runs.join(
        counts.select("*", cell), ["loop_name", "cell"], salt=False
    )
    corrected = joined.withColumns(
        {"n_late": col("n_late") + delta, "n_on_time": col("n_on_time") - delta}
    )
    return corrected.select(counts.columns)
