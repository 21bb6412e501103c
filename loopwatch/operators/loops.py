"""Transformations from plant readings to one row per loop and timestamp."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from loopwatch.config import DEFAULTS, SECOND, SHARED_ROLE, WEEK, Settings
from loopwatch.functions.times import instant, shift_timestamp, floor_timestamp
from loopwatch.operators import catalog
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.readings import between, mean_value, pivot_roles, tallies
from loopwatch.operators.series import (
    PACKED_PREFIX,
    RowCountBounds,
    Series,
    distinct_timestamps_upper_bound,
)
from loopwatch.operators.subtotals import mean_of_subtotals, role_subtotals
from loopwatch.runtime import materialize_with_metrics, compute_task_count

# Sentinel for the missing bound of an open-ended span, in microseconds.
_UNBOUNDED_MICROS = 1 << 62
# Upper bound on the size of one packed partial aggregate of the shared signal.
_PARTIAL_AGG_BYTES = 80
# Shared signal readings match once in the join and are not assigned to any span.
_IS_SHARED = "loop_name IS NULL"
_PARTIAL_AGGS_PER_PACK = 10_000

# Returns readings between two timestamps for the signals listed in `id_param_fk`. May include other signals too.
ReadingsFetcher = Callable[[DataFrame, int | None, int | None], DataFrame]


def make_fetcher(readings: DataFrame) -> ReadingsFetcher:
    return lambda _, start, end: between(readings, start, end)


def lookback_spans(
    loops: DataFrame, latest_ts: int | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each loop's lookback span for a scoring run, ending at `latest_ts`."""
    end = instant(latest_ts)
    return loops.withColumns(
        {"start_ts": shift_timestamp(end, -settings.lookback), "end_ts": end}
    )


def backfill_spans(
    loops: DataFrame, latest_ts: int | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one span per loop covering all backfill weeks, ending at `latest_ts`."""
    end = instant(latest_ts)
    return loops.withColumns(
        {
            "start_ts": shift_timestamp(end, -settings.backfill_weeks * WEEK),
            "end_ts": end,
        }
    )


def weekly_spans(
    loops: DataFrame, latest_ts: int | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one span per loop and backfill `week`, where week 0 is the latest. Adjacent spans share a boundary."""
    weeks = loops.withColumn(
        "week", explode(sequence(lit(0), lit(settings.backfill_weeks - 1)))
    )
    end = shift_timestamp(instant(latest_ts), -col("week") * WEEK)
    return weeks.withColumns({"start_ts": shift_timestamp(end, -WEEK), "end_ts": end})


class LoopReadings:
    """Readings of each loop's own signals and the plant's shared signal, within given time spans.

    `spans` has one row per series: its `keys`, which include `loop_name`, and optionally `start_ts` and
    `end_ts`, both inclusive. With `warm_up`, earlier readings needed by a span's first windows are
    included with `wanted` set to false. `by` lists additional grouping columns. Each extra keyword
    argument maps a column to retain to the aggregate function that merges it.

    The shared signal is the hot key: every collector duplicates it and every loop reads it. A first pass
    reduces it to one partial aggregate per timestamp, batched into arrays of bounded size (packs). Only the packs
    are joined to the loops, on time buckets (`stretch`). That pass reads only the shared signal, unless the
    readings will be split into blocks, in which case it also computes row count bounds for the other signals.
    """

    def __init__(
        self,
        fetch: ReadingsFetcher,
        signals: DataFrame,
        spans: DataFrame,
        settings: Settings = DEFAULTS,
        *,
        keys: Sequence[str] = ("loop_name",),
        warm_up: bool = False,
        by: Sequence[str] = (),
        **extra_aggs: Callable[[str], Column],
    ):
        self.settings, self.keys = settings, tuple(keys)
        self._lead = settings.reach if warm_up else 0
        self._by = list(by)
        self._merges = {"total": F.sum, "n": F.sum, **extra_aggs}

        self._spans = Lookup.of(
            self._in_micros(spans),
            n_spans=expr("count(*)"),
            first=expr(f"nullif(min(first), {-_UNBOUNDED_MICROS})"),
            last=expr(f"nullif(max(last), {_UNBOUNDED_MICROS})"),
            name_lengths=expr(catalog.NAME_LENGTHS),
        )
        metrics = self._spans.facts
        own = catalog.match_loop_signals(
            self._spans.rows,
            signals,
            settings,
            _long_array_literal(metrics.name_lengths),
        )
        shared = catalog.signal_names(catalog.filter_shared_signals(signals, settings))
        self._readers = Lookup.of(
            own.unionByName(shared, allowMissingColumns=True),
            shared_ids=expr(f"collect_set(if({_IS_SHARED}, id_param_fk, null))"),
        )
        partials = tallies(fetch(self._readers.rows, metrics.first, metrics.last))
        projected = partials.selectExpr(
            "id_param_fk", "dt AS ts", *self._by, *self._merges
        )
        self._matched = self._readers.join(projected, "id_param_fk")

    @cached_property
    def own(self) -> DataFrame:
        """Readings of each loop's own signals, as (keys, ts, variable, role, total, n, wanted)."""
        return self._within_span(self._matched)

    @cached_property
    def long(self) -> DataFrame:
        """The union of `own` and the shared signal, which contributes one row per series and timestamp."""
        n_tasks = compute_task_count(self._visits.sparkSession, self._digest[1].total)
        packs = self._with_shared(
            self._visits.repartition(n_tasks, *self.keys, "stretch"), "items"
        )
        labels = {
            "variable": lit(self.settings.shared_signal),
            "role": lit(SHARED_ROLE),
        }
        return self.own.union(
            self._within_span(
                packs.selectExpr("*", "inline(items)").withColumns(labels)
            )
        )

    def times(self) -> DataFrame:
        """Return the distinct (keys, ts) combinations that have a reading."""
        return self.long.select(*self.keys, "ts").distinct()

    def active_loops(self) -> DataFrame:
        """Return the loops with at least one reading in any of their spans, excluding warm-up."""
        in_span = f"exists(times, ts -> unix_micros(ts) BETWEEN first + {self._lead} AND last)"
        own = self._full_digest[0].filter("any_wanted")
        shared = self._with_shared(self._visits, "items.ts AS times").filter(in_span)
        return shared.select("loop_name").union(own.select("loop_name")).distinct()

    def by_variable(self) -> DataFrame:
        """Return the mean per signal name and timestamp, as (keys, ts, variable, value)."""
        return self.long.groupBy(*self.keys, "ts", "variable").agg(
            mean_value().alias("value")
        )

    def pivot(self) -> DataFrame:
        """Pivot to one row per series and timestamp, with `wanted` and each role's mean. Does not resample or fill."""
        return pivot_roles(self.long, [*self.keys, "ts", "wanted"], self.settings.roles)

    def series(self, build_rows: Callable[[], DataFrame] | None = None) -> Series:
        """Build a `Series` for block processing from the pivot, or from rows `build_rows` aggregates from `long`."""
        if build_rows is not None:
            bounds = self._census()
            return Series(
                build_rows(), self.keys, self.settings.roles, self.settings, bounds
            )
        rows = pivot_roles(
            self.own, [*self.keys, "ts", "wanted"], self.settings.own_roles
        )
        means = "transform(items, item -> try_divide(item.total, item.n)) AS means"
        return self._packed(rows, ["items.ts AS times", means])

    def series_in_blocks(self) -> Series:
        """Like `series`, but finish the pivot within each block to avoid a shuffle of all readings.

        Row count bounds do not cover duplicates in a series with a reading for every second of a cell, so
        those series are still pre-aggregated before being split into blocks.
        """
        series = self.series()
        keys = [*self.keys, "ts", "wanted"]
        cell_seconds = self.settings.reach // SECOND
        if series.census.densest < cell_seconds:
            rows = role_subtotals(self.own, keys, self.settings.own_roles)
        else:
            dense_keys = Lookup.of(
                series.census.cells.filter(col("n") >= cell_seconds)
                .select(*self.keys)
                .distinct()
            )
            sparse, dense = (
                role_subtotals(
                    dense_keys.join(self.own, self.keys, how),
                    keys,
                    self.settings.own_roles,
                )
                for how in ("left_anti", "left_semi")
            )
            rows = sparse.union(dense.groupBy(*keys).sum(*dense.drop(*keys).columns))
        return replace(series, rows=rows, repeats=True, mean=mean_of_subtotals)

    def unmerged(self, rows: DataFrame, **aliases: str) -> Series:
        """Build a `Series` from `rows` aggregated from `own`. Each task appends the shared signal's partial aggregates.

        Partial aggregates grouped by a `by` column grow with the number of collectors that duplicate the signal,
        so they are never shuffled per loop. Keyword arguments rename their columns.
        """
        arrays = [
            f"items.{name} AS {PACKED_PREFIX}{aliases.get(name, name)}"
            for name in ("ts", *self._by, *self._merges)
        ]
        return self._packed(rows, arrays, unmerged=True)

    def series_at(self, times: DataFrame) -> Series:
        """Return the pivoted series with `wanted` true only for rows whose keys and `ts` appear in `times`."""
        keys = [*self.keys, "ts"]
        flags = times.select(keys).distinct().withColumn("wanted", lit(True))
        return self.series(
            lambda: self.pivot()
            .drop("wanted")
            .join(flags, keys, "left")
            .fillna({"wanted": False})
        )

    def _packed(
        self, rows: DataFrame, arrays: Sequence[str], unmerged: bool = False
    ) -> Series:
        """Build a `Series` from `rows` and the packed shared signal. `arrays` are SQL expressions over `items`."""
        bounds, (summary, metrics) = self._census(), self._digest
        shared = Lookup(
            summary.filter(_IS_SHARED).selectExpr("cell", "pack", *arrays), metrics
        )
        packs = self._with_shared(
            self._visits.selectExpr("*", f"first + {self._lead} AS wanted_from"),
            "pack",
            *arrays,
        )
        return Series(
            rows,
            self.keys,
            self.settings.roles,
            self.settings,
            bounds,
            packs,
            shared,
            unmerged,
        )

    def _in_micros(self, spans: DataFrame) -> DataFrame:
        start, end = (
            f"unix_micros({name})" if name in spans.columns else "bigint(null)"
            for name in ("start_ts", "end_ts")
        )
        first = f"coalesce({start} - {self._lead}, {-_UNBOUNDED_MICROS})"
        last = f"coalesce({end}, {_UNBOUNDED_MICROS})"
        return spans.selectExpr(*self.keys, f"{first} AS first", f"{last} AS last")

    @cached_property
    def _digest(self) -> tuple[DataFrame, Row]:
        """The first-pass summary and its metrics, covering at least the shared signal."""
        return self._first_pass(
            self._matched.filter(
                col("id_param_fk").isin(self._readers.facts.shared_ids)
            )
        )

    @cached_property
    def _full_digest(self) -> tuple[DataFrame, Row]:
        self._digest = self._first_pass(self._matched)
        return self._digest

    def _first_pass(self, matched: DataFrame) -> tuple[DataFrame, Row]:
        """Pre-aggregate the readings and return the materialized summary with its metrics.

        The summary has one row per pack of the shared signal, whose `items` are per-timestamp partial aggregates
        from one cell, and one row per series, whose `items` hold the `size` of each cell of its own signals.
        """
        partials = (
            matched.filter(f"{_IS_SHARED} OR unix_micros(ts) BETWEEN first AND last")
            .withColumn("cell", floor_timestamp("ts", self.settings.reach))
            .selectExpr(
                *self.keys,
                *self._merges,
                *(
                    f"if({_IS_SHARED}, {name}, null) AS {name}"
                    for name in ("cell", *self._by)
                ),
                f"if({_IS_SHARED}, ts, cell) AS moment",
                "ts",
                self._wanted,
            )
            .groupBy(*self.keys, "cell", "moment", *self._by)
            .agg(
                (
                    count("*")
                    if self._by
                    else distinct_timestamps_upper_bound(self.settings)
                ).alias("size"),
                expr("max(wanted) AS wanted"),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in self._merges.items()
                ),
            )
        )
        item_fields = ", ".join(["moment AS ts", "size", *self._by, *self._merges])
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys, "cell").orderBy("moment")
        )
        pack_id = expr(
            f"if({_IS_SHARED}, place div {_PARTIAL_AGGS_PER_PACK}, 0) AS pack"
        )
        packs = partials.withColumn("place", row_number).groupBy(
            *self.keys, "cell", pack_id
        )
        summary = packs.agg(
            expr(f"collect_list(struct({item_fields})) AS items"),
            expr(f"count_if({_IS_SHARED}) AS n_shared"),
            expr(f"max(if({_IS_SHARED}, place, 0)) AS shared_peak"),
            expr(f"sum(if({_IS_SHARED}, 0, size)) AS n_own"),
            expr(f"max(if({_IS_SHARED}, 0, size)) AS own_peak"),
            expr("max(wanted) AS any_wanted"),
        )
        return materialize_with_metrics(
            summary,
            first_cell=expr("coalesce(unix_micros(min(cell)), 0)"),
            last_cell=expr("coalesce(unix_micros(max(cell)), 0)"),
            n_packs=expr("count(cell)"),
            n_bytes=expr(f"coalesce(sum(n_shared), 0) * {_PARTIAL_AGG_BYTES}"),
            densest=expr("coalesce(max(own_peak) + max(shared_peak), 0)"),
            largest=expr("coalesce(max(n_own) + sum(n_shared), 0)"),
            total=expr(
                f"coalesce(sum(n_own) + sum(n_shared) * {self._spans.facts.n_spans}, 0)"
            ),
        )

    def _census(self) -> RowCountBounds:
        summary, metrics = self._full_digest
        shared = self._with_shared(self._visits, "size(items) AS n").selectExpr(
            *self.keys, "cell", "n"
        )
        own = summary.filter(f"NOT {_IS_SHARED}").selectExpr(
            *self.keys, "inline(items)"
        )
        cells = shared.union(own.selectExpr(*self.keys, "ts", "size"))
        return RowCountBounds(
            cells, self._spans, metrics.densest, metrics.largest, metrics.total
        )

    def _stretch_of(self, micros: str) -> str:
        """Build SQL for the time bucket joining spans to packs: one cell, or more if outlier dates leave most empty."""
        metrics = self._digest[1]
        reach = self.settings.reach
        cells_per_bucket = math.ceil(
            ((metrics.last_cell - metrics.first_cell) // reach + 1)
            / max(metrics.n_packs, 1)
        )
        clipped = (
            f"least(greatest({micros}, {metrics.first_cell}), {metrics.last_cell})"
        )
        return f"({clipped} - ({metrics.first_cell})) div {cells_per_bucket * reach}"

    @cached_property
    def _visits(self) -> DataFrame:
        """One row per span and overlapping time bucket, within the shared signal's time range."""
        buckets = f"sequence({self._stretch_of('first')}, {self._stretch_of('last')})"
        return self._spans.rows.selectExpr("*", f"explode({buckets}) AS stretch")

    def _with_shared(self, spans: DataFrame, *columns: str) -> DataFrame:
        """Join bucketed spans to the packs they overlap. `columns` are SQL expressions over a pack's `items`."""
        summary, metrics = self._digest
        bucket = f"{self._stretch_of('unix_micros(cell)')} AS stretch"
        joined = Lookup(
            summary.filter(_IS_SHARED).selectExpr(bucket, "cell", *columns), metrics
        ).join(spans, "stretch")
        return joined.filter(
            f"unix_micros(cell) > first - {self.settings.reach} AND unix_micros(cell) <= last"
        )

    @property
    def _wanted(self) -> str:
        return f"unix_micros(ts) >= first + {self._lead} AS wanted"

    def _within_span(self, rows: DataFrame) -> DataFrame:
        in_span = rows.filter("unix_micros(ts) BETWEEN first AND last")
        return in_span.selectExpr(
            *self.keys, "ts", "variable", "role", *self._by, *self._merges, self._wanted
        )


def _long_array_literal(values: Sequence[int]) -> Column:
    return expr(f"cast(array({', '.join(map(str, sorted(values)))}) AS array<bigint>)")
