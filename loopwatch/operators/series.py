"""Multiple time series in one DataFrame, partitioned into blocks that fit in a single task."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, expr, floor, lead, struct, unix_micros

from loopwatch.config import SECOND, SHARED_ROLE, Settings
from loopwatch.functions.times import floor_timestamp
from loopwatch.operators.grouped import (
    Columns,
    GroupFunction,
    apply_to_groups,
    sort_by_time,
    take,
)
from loopwatch.operators.lookup import Lookup
from loopwatch.runtime import ROWS_PER_TASK, materialize, compute_task_count

# When a series must be split, target blocks well below the size limit so they distribute evenly across tasks.
_BLOCKS_PER_LIMIT = 4
# Blocks are hash-partitioned. Extra tasks make it unlikely that two large blocks land in the same partition.
_TASKS_PER_DENSE_BLOCK = 8
_SINGLE_BLOCK_EXPR = "0L AS block"
# Prefix of the array columns in a pack that are unpacked into columns of its block.
PACKED_PREFIX = "packed_"


@dataclass(frozen=True)
class RowCountBounds:
    """Upper bounds on the row counts of a set of series, computed before they are assigned to tasks.

    `cells` has columns (keys, cell, n), where a cell is a time bucket as long as the windows' maximum lookback.
    A cell may have several rows, whose counts are summed. `members` contains the keys of these series, and
    possibly others. `densest`, `largest` and `total` bound one cell, one series and all series, respectively.
    """

    cells: DataFrame
    members: Lookup
    densest: int
    largest: int
    total: int


def distinct_timestamps_upper_bound(settings: Settings) -> Column:
    """Return an aggregate that bounds a cell's distinct timestamps without an expensive distinct count.

    Regardless of duplicates, a cell has at most one distinct whole-second timestamp per second.
    """
    subsecond_count = f"count_if(unix_micros(ts) % {SECOND} != 0)"
    return expr(f"least(count(*), {subsecond_count} + {settings.reach // SECOND})")


@dataclass(frozen=True)
class Series:
    """Time series rows of (keys, ts, one double per signal, wanted).

    Rows where `wanted` is false only provide lookback context for later windows.

    The shared signal is identical for every loop, and replicating it row by row would double the shuffle size.
    It can instead be supplied as `packs`, with one row per series and cell holding timestamp and value arrays
    and the bounds `first`, `wanted_from` and `last`. Each task then merges the packs into its blocks.

    `tallies` stores each pack's arrays once, keyed by `cell` and `pack`, so they can be joined after the shuffle.
    If `unmerged` is set, the arrays are appended to the block as unsorted rows instead of merged by timestamp.
    If `repeats` is set, rows may have duplicate timestamps and are averaged after the shuffle into blocks.
    `mean` builds the aggregate used to average a signal.
    `restarts` lists ascending timestamps, in microseconds, at which windows reset: rows at or after a restart
    never see rows before it.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    signals: tuple[str, ...]
    settings: Settings
    census: RowCountBounds
    packs: DataFrame | None = None
    tallies: Lookup | None = None
    unmerged: bool = False
    repeats: bool = False
    restarts: tuple[int, ...] = ()
    mean: Callable[[str], Column] = avg

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        signals: Sequence[str],
        settings: Settings,
        counted: DataFrame | None = None,
    ) -> "Series":
        """Build a Series with row count bounds from `rows`, or from `counted`, their cheaper unaggregated source."""
        cell = floor_timestamp("ts", settings.reach).alias("cell")
        counts = (
            (rows if counted is None else counted)
            .groupBy(*keys, cell)
            .agg(distinct_timestamps_upper_bound(settings).alias("n"))
        )
        counts_with_size = counts.withColumn(
            "size", F.sum("n").over(Window.partitionBy(*keys))
        )
        bound_aggs = {
            "densest": F.max("n"),
            "largest": F.max("size"),
            "total": F.sum("n"),
        }
        cells = Lookup.of(counts_with_size, **bound_aggs)
        bounds = RowCountBounds(
            cells.rows.drop("size"),
            cells,
            **{name: cells.facts[name] or 0 for name in bound_aggs},
        )
        flagged_rows = rows.selectExpr(*keys, "ts", *signals, "true AS wanted")
        return cls(flagged_rows, tuple(keys), tuple(signals), settings, bounds)

    @property
    def needs_cutting(self) -> bool:
        """Whether any series may exceed the block size limit."""
        return self.census.largest > self.settings.block_readings

    def materialized(self) -> "Series":
        """Return a copy with its rows materialized for reuse."""
        return replace(self, rows=materialize(self.rows))

    def only(self, *signals: str) -> "Series":
        """Return a copy with only the given signal columns."""
        return replace(
            self,
            rows=self.rows.drop(*set(self.signals) - set(signals)),
            signals=signals,
        )

    def sliced(self, intervals: DataFrame) -> "Series":
        """Return a copy whose windows reset at each `start_ts` in `intervals`, a small table that applies to all series.

        Slices stay in their series' blocks, so a model is shuffled once per block rather than once per slice.
        """
        starts = intervals.select(unix_micros("start_ts")).dropna().collect()
        return replace(self, restarts=tuple(sorted(start for (start,) in starts)))

    def split(self, max_rows: int) -> tuple["Series", "Series | None"]:
        """Split into the series guaranteed to have at most `max_rows` rows and the rest (None if there are none)."""
        if self.census.largest <= max_rows:
            return self, None
        oversized = Lookup.of(
            self._sizes(self.keys).filter(col("n") > max_rows), total=F.sum("n")
        )
        if not oversized.facts.total:
            return self, None

        def filter_series(how: str, **bounds: int) -> Series:
            dfs = (self.rows, self.packs, self.census.cells)
            rows, packs, cells = (
                None if df is None else oversized.join(df, self.keys, how) for df in dfs
            )
            return replace(
                self,
                rows=rows,
                packs=packs,
                census=replace(self.census, cells=cells, **bounds),
            )

        small_series = filter_series(
            "left_anti", densest=min(self.census.densest, max_rows), largest=max_rows
        )
        return small_series, filter_series("left_semi", total=oversized.facts.total)

    def map_blocks(
        self,
        func: GroupFunction,
        schema: str,
        *,
        models: DataFrame | None = None,
        whole: bool = False,
        bulky: bool = False,
        ordered: bool = False,
        task_readings: int = ROWS_PER_TASK,
    ) -> DataFrame:
        """Apply `func` to each block, passing its columns sorted by time and its loop's row of `models`.

        A typical series is a single block. A long or dense series is split at cell boundaries, and each block
        gets a copy of the preceding cell with `wanted` set to false, which covers its windows' full lookback.
        If a single cell is too expensive for one task, its block is replicated across several tasks, each of
        which outputs one shard of the rows. The result does not depend on how the series is split.

        `whole` disables splitting, for series whose size is already bounded by `split`.
        `bulky` marks the output as large, so it is emitted in chunks for very dense blocks.
        `ordered` preserves block order.
        `task_readings` is the approximate maximum number of readings per task.
        """
        is_split = self.needs_cutting and not whole
        is_dense = self.census.densest > self.settings.block_readings
        rows, packs, blocks = self._cut() if is_split else self._uncut()
        packs, attach = self._with_tallies(packs)
        merge_shared = _with_shared_rows if self.unmerged else _with_shared
        side_inputs = {"packs": packs, "shares": blocks if is_split else None}
        if models is not None:
            model_keys = [key for key in self.keys if key in models.columns]
            matched_models = self.census.members.join(
                models, model_keys, "left_semi", salt=False
            )
            if is_split or len(model_keys) < len(self.keys):
                distinct_blocks = blocks.select(*self.keys, "block").distinct()
                side_inputs["model"] = distinct_blocks.hint("shuffle_hash").join(
                    matched_models, model_keys
                )
            else:
                side_inputs["model"] = matched_models.selectExpr(
                    "*", _SINGLE_BLOCK_EXPR
                )
        side_inputs = {name: df for name, df in side_inputs.items() if df is not None}
        side_names = list(side_inputs)
        restarts = self.restarts

        def process_block(block: Columns, *side_groups: Columns) -> Iterable[Columns]:
            side_data = dict(zip(side_names, side_groups))
            if "model" in side_data and not len(side_data["model"]["block"]):
                return ()
            block = (
                merge_shared(block, side_data["packs"])
                if "packs" in side_data
                else sort_by_time(block)
            )
            block = (
                _restrict_to_assigned_times(block, side_data["shares"])
                if "shares" in side_data
                else block
            )
            model_args = (
                [{name: column[0] for name, column in side_data["model"].items()}]
                if "model" in side_data
                else []
            )
            return (
                result
                for part in _split_at_restarts(block, restarts)
                if part["wanted"].any()
                for result in func(part, *model_args)
            )

        num_tasks = compute_task_count(
            rows.sparkSession, self.census.total, task_readings
        )
        return apply_to_groups(
            rows,
            self.keys,
            process_block,
            schema,
            tasks=num_tasks * (_TASKS_PER_DENSE_BLOCK if is_dense else 1),
            split_by=["block"] if is_split else [],
            sides=list(side_inputs.values()),
            attach=attach,
            combine=self._averaged,
            piecewise=bulky and is_dense,
            ordered=ordered,
        )

    def _averaged(self, rows: DataFrame) -> DataFrame:
        if not self.repeats:
            return rows
        means = [
            self.mean(name).alias(name) for name in self.signals if name in rows.columns
        ]
        return rows.groupBy(*self.keys, "block", "ts", "wanted").agg(*means)

    def _with_tallies(
        self, packs: DataFrame | None
    ) -> tuple[DataFrame | None, Callable | None]:
        """Return the packs to shuffle and an optional function that joins their arrays back on afterwards.

        The arrays are only shuffled with the packs when `tallies` is too large to broadcast.
        """
        if self.tallies is None or not self.tallies.is_small:
            return packs, None
        join_keys = ["cell", "pack"]
        pack_metadata = packs.drop(*self.tallies.rows.drop(*join_keys).columns)
        return pack_metadata, lambda shuffled: self.tallies.join(
            shuffled, join_keys, "left"
        )

    def _sizes(self, keys: Sequence[str]) -> DataFrame:
        return self.census.cells.groupBy(*keys).agg(F.sum("n").alias("n"))

    def _uncut(self) -> tuple[DataFrame, DataFrame | None, DataFrame]:
        """Return the rows, packs and block list, with a `block` column that assigns each series to a single block."""
        packs = (
            None
            if self.packs is None
            else self.packs.selectExpr("*", _SINGLE_BLOCK_EXPR, "true AS at_home")
        )
        return (
            self.rows.selectExpr("*", _SINGLE_BLOCK_EXPR),
            packs,
            self.census.cells.selectExpr(*self.keys, _SINGLE_BLOCK_EXPR),
        )

    def _cut(self) -> tuple[DataFrame, DataFrame | None, DataFrame]:
        """Like `_uncut`, but split long series and add each block's shard index (`share`) and shard count (`shares`).

        The lookup only contains cells of long series. Block IDs are based on the cumulative count of preceding
        readings, so a dense cell leaves enough unused IDs for its shards.
        """
        max_rows = self.settings.block_readings
        cell_keys = [*self.keys, "cell"]
        series_window = Window.partitionBy(*self.keys)
        target_rows = max_rows / _BLOCKS_PER_LIMIT
        running_count = F.sum("n").over(series_window.orderBy("cell"))
        cells = self._sizes(cell_keys).select(
            *cell_keys,
            "n",
            floor((running_count - col("n")) / target_rows).alias("home"),
            (F.sum("n").over(series_window) > max_rows).alias("is_long"),
        )
        max_cell_rows = F.max("n").over(
            series_window.orderBy("home").rangeBetween(0, 0)
        )
        cells = cells.filter("is_long").withColumn(
            "shares", ceil(max_cell_rows / (max_rows * len(self.signals)))
        )
        next_assignment = (
            lead(struct("home", "shares"))
            .over(series_window.orderBy("cell"))
            .alias("next")
        )
        assignments = Lookup.of(
            cells.select(*cell_keys, "home", "shares", next_assignment)
        )
        block_ids = "sequence(home, home + shares - 1)"
        next_block_ids = "sequence(next.home, next.home + next.shares - 1)"

        def assign_blocks(df: DataFrame) -> DataFrame:
            assigned = assignments.join(df, cell_keys, "left").fillna(
                {"home": 0, "shares": 1}
            )
            replicated = assigned.selectExpr(
                "*",
                f"explode(if(next.home > home, {block_ids} || {next_block_ids}, {block_ids})) AS block",
            )
            return replicated.selectExpr(
                *df.columns, "block", "block < home + shares AS at_home"
            )

        rows = assign_blocks(
            self.rows.withColumn("cell", floor_timestamp("ts", self.settings.reach))
        )
        rows = rows.withColumn("wanted", expr("wanted AND at_home")).drop(
            "cell", "at_home"
        )
        blocks = assignments.rows.selectExpr(
            *self.keys, "shares", f"posexplode({block_ids}) AS (share, block)"
        )
        blocks = blocks.unionByName(
            self._uncut()[2].selectExpr("*", "0 AS share", "1L AS shares")
        ).distinct()
        return rows, None if self.packs is None else assign_blocks(self.packs), blocks


def _split_at_restarts(block: Columns, restarts: Sequence[int]) -> Iterable[Columns]:
    """Split a block into slices at the restart timestamps. A row exactly at a restart belongs to the later slice."""
    if not restarts:
        return [block]
    slice_ids = np.searchsorted(restarts, block["ts"], "right")
    return (take(block, slice_ids == slice_id) for slice_id in np.unique(slice_ids))


def _restrict_to_assigned_times(block: Columns, assignment: Columns) -> Columns:
    """Return the block with `wanted` cleared for timestamps outside its assigned shard."""
    shard_index = assignment["share"].max(initial=0)
    num_shards = assignment["shares"].max(initial=1)
    if num_shards == 1:
        return block
    assigned_times = np.array_split(
        np.unique(block["ts"][block["wanted"]]), num_shards
    )[shard_index]
    return {**block, "wanted": block["wanted"] & np.isin(block["ts"], assigned_times)}


def _with_shared(block: Columns, packs: Columns) -> Columns:
    """Full outer join a block's rows with its packed shared signal on timestamp."""
    if not len(packs["cell"]):
        return {**sort_by_time(block), SHARED_ROLE: np.full(len(block["ts"]), np.nan)}
    shared_times = np.concatenate(packs["times"])
    shared_values = np.concatenate(packs["means"])
    in_range = (packs["first"][0] <= shared_times) & (shared_times <= packs["last"][0])
    times, inverse = np.unique(
        np.append(block["ts"], shared_times[in_range]), return_inverse=True
    )
    block_indices, shared_indices = np.split(inverse, [len(block["ts"])])

    def scatter(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        column = np.full(len(times), np.nan)
        column[rows] = values
        return column

    wanted = np.empty(len(times), bool)
    in_primary_block = np.repeat(
        packs["at_home"], [len(pack) for pack in packs["times"]]
    )
    wanted[shared_indices] = (
        in_primary_block & (shared_times >= packs["wanted_from"][0])
    )[in_range]
    wanted[block_indices] = block["wanted"]
    block_signals = {
        name: scatter(block_indices, column)
        for name, column in block.items()
        if column.dtype == float
    }
    return {
        "ts": times,
        "wanted": wanted,
        SHARED_ROLE: scatter(shared_indices, shared_values[in_range]),
        **block_signals,
    }


def _with_shared_rows(block: Columns, packs: Columns) -> Columns:
    """Append one row per packed aggregate to a block, filling columns missing from either side with zeros."""
    arrays = {
        name.removeprefix(PACKED_PREFIX): column
        for name, column in packs.items()
        if name.startswith(PACKED_PREFIX)
    }
    shared = {
        name: np.concatenate(column) if len(column) else column.ravel()
        for name, column in arrays.items()
    }
    times = shared["ts"]
    pack_indices = np.arange(len(packs["cell"])).repeat(
        np.fromiter(map(len, arrays["ts"]), int)
    )
    shared["wanted"] = packs["at_home"][pack_indices].astype(bool) & (
        times >= packs["wanted_from"][pack_indices]
    )
    parts = block, take(
        shared,
        (packs["first"][pack_indices] <= times)
        & (times <= packs["last"][pack_indices]),
    )
    return {
        name: np.concatenate(
            [
                part[name] if name in part else np.zeros(len(part["ts"]), int)
                for part in parts
            ]
        )
        for name in {*block, *shared}
    }
