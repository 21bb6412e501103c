"""Streaming jobs that ingest readings and incrementally maintain views of them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from loopwatch import schemas
from loopwatch.functions.times import instant, ceil_timestamp, shift_timestamp, utc_date
from loopwatch.operators import catalog
from loopwatch.operators.features import feature_rows
from loopwatch.operators.lateness import COUNTS_SCHEMA, arrival_counts
from loopwatch.operators.lookup import Lookup
from loopwatch.operators.readings import (
    between,
    merge_partial_aggregates,
    named_readings,
    get_latest_timestamp,
    tallies,
)
from loopwatch.plans.exports import file_notices
from loopwatch.plans.readings import load_loop_readings
from loopwatch.runtime import materialize, compute_task_count
from loopwatch.sources.exports import Exports, copy_hidden, scan_lines
from loopwatch.sources.folders import Folder
from loopwatch.sources.plant import Store
from loopwatch.sources.tables import PER_LOAD_LAYOUT, daily_layout, keyed_layout
from loopwatch.streaming.job import StreamJob

# Number of readings that one task aggregates and sorts in memory.
_AVERAGED_ROWS_PER_TASK = 500_000


class CsvIngest(StreamJob):
    """Ingest each new CSV export into the landing table exactly once, and report rejected files.

    Every file is ingested regardless of its name, so files must appear atomically: write elsewhere, then move in.
    """

    name = "csv_ingest"
    _inbox: Folder | None = None

    def watch(self, folder: str, files_per_batch: int | None = None) -> DataFrame:
        self._inbox = Folder(self.spark, folder)
        return scan_lines(
            self._reader(files_per_batch), folder, self._copy_hidden().path
        )

    def tick(self, now: datetime, idle_since: datetime) -> None:
        self._copy_hidden()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._copy_hidden()
        exports = Exports.from_scan(batch_df)
        load_id = f"{self.name}-{batch_id}"
        self.store.landing.append(
            Lookup.of(exports.digests).join(exports.landed(self.settings), "file_name"),
            load_id,
        )
        self.store.report(self.name, file_notices(exports.rejections()), load=load_id)

    def result(self) -> DataFrame:
        """Return the landing table rows ingested by this stream."""
        return (
            self.store.landing.read_partitioned()
            .filter(col("load").startswith(self.name))
            .drop("load", "digest")
        )

    def _copy_hidden(self) -> Folder:
        staging_folder = Folder(self.spark, f"{self.folder}/hidden_exports")
        if self._inbox is not None:
            copy_hidden(self._inbox, staging_folder)
        return staging_folder


class AverageReadings(StreamJob):
    """Maintain the mean per signal name and timestamp, updating it when duplicate or late readings arrive.

    The output table also holds the state: each row stores its sum, its counts and the last batch merged into it.
    Only readings at or before the table's latest timestamp are looked up in it. The affected files are merged with
    the batch in a single shuffle, range-partitioned by time, which also partitions the rows for writing.
    """

    name = "average_readings"

    def __init__(self, store: Store):
        super().__init__(store)
        schema = "variable string, ts timestamp, value double, n_readings bigint, total double, n bigint, batch bigint"
        options = {
            "file_rows": self.settings.file_rows,
            "shuffled": False,
            "compression": "zstd",
        }
        self.table = store.table(
            "average_readings",
            schema,
            daily_layout("reading_date", "ts", "ts", "variable", **options),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stats = (
            count("*"),
            collect_set(unix_date(utc_date("dt"))),
            unix_micros(F.min("dt")),
        )
        row_count, days, min_ts = between(batch_df).agg(*stats).first()
        in_range = unix_date("reading_date").isin(days) & (col("ts") >= instant(min_ts))
        stored_df = self.table.open().read_partitioned().filter(in_range)
        last_batch_id, max_stored_ts = stored_df.agg(
            F.max("batch"), unix_micros(F.max("ts"))
        ).first()
        if last_batch_id == batch_id:
            return
        keys = ["ts", "variable"]
        partials_df = tallies(named_readings(batch_df, self.store.plant.signals))
        incoming_df = partials_df.withColumns(
            {"n_readings": lit(1), "batch": lit(batch_id)}
        )
        late_keys = Lookup.of(
            partials_df.filter(col("ts") <= instant(max_stored_ts))
            .select(keys)
            .distinct()
        )

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            num_tasks = compute_task_count(
                self.spark, row_count + existing_df.count(), _AVERAGED_ROWS_PER_TASK
            )
            df = incoming_df.union(
                existing_df.select(incoming_df.columns)
            ).repartitionByRange(num_tasks, *keys)
            aggs = (
                F.sum("n_readings").alias("n_readings"),
                *merge_partial_aggregates(),
                F.max("batch").alias("batch"),
            )
            return (
                df.groupBy(*keys)
                .agg(*aggs)
                .withColumn("value", try_divide("total", "n"))
            )

        self.table.rewrite(
            lambda df: late_keys.join(
                df.filter(in_range), keys, "left_semi", salt=False
            ),
            merge_batch,
        )

    def result(self) -> DataFrame:
        return self.table.read().select("variable", "ts", "value", "n_readings")


class SignalFreshness(StreamJob):
    """Track each signal's last valid value, and flag it as stale if it has none within the scoring lookback."""

    name = "signal_freshness"

    def __init__(self, store: Store):
        super().__init__(store)
        self.last_values = self.carry(
            "last_values", f"{schemas.READING_SUBTOTALS}, seen_until timestamp"
        )
        schema = "param_id bigint, last_ts timestamp, last_value double, stale boolean"
        self.table = store.table("signal_freshness", schema, PER_LOAD_LAYOUT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_dt = when(col("n") > 0, col("dt"))
        new_df = tallies(between(batch_df)).select(
            "id_param_fk", valid_dt, "total", "n", col("dt").alias("seen_until")
        )
        combined_df = self.last_values.before(batch_id).union(new_df)
        keys = ["id_param_fk", "dt"]
        aggs = [F.max(name).alias(name) for name in ("dt", "seen_until")]
        latest = Lookup.of(
            combined_df.groupBy("id_param_fk").agg(*aggs),
            seen_until=unix_micros(F.max("seen_until")),
        )
        values_df = (
            latest.join(combined_df, keys, "left_semi")
            .groupBy(*keys)
            .agg(*merge_partial_aggregates())
        )
        state_df = self.last_values.leave(
            batch_id, latest.rows.join(values_df, keys, "left")
        )

        stale_cutoff = shift_timestamp(
            instant(latest.facts.seen_until), -self.settings.lookback
        )
        signals_df = self.store.plant.signals.select(col("id").alias("id_param_fk"))
        self.table.replace_partitions(
            signals_df.join(state_df, "id_param_fk", "left").select(
                col("id_param_fk").alias("param_id"),
                col("dt").alias("last_ts"),
                try_divide("total", "n").alias("last_value"),
                coalesce(col("dt") < stale_cutoff, lit(True)).alias("stale"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentFeatures(StreamJob):
    """Maintain the latest feature row for each registered loop, even when readings arrive out of order.

    A loop's latest timestamp is never earlier than that of any of its signals, so it is enough to retain readings
    within `settings.reach` of each signal's latest one. Only loops with readings in the batch are recomputed.
    """

    name = "current_features"

    def __init__(self, store: Store):
        super().__init__(store)
        self.recent = self.backlog(schemas.READING_SUBTOTALS, self.settings.reach)
        layout = keyed_layout(
            "loop_name", self.settings.file_rows // len(self.settings.feature_names) + 1
        )
        self.table = store.table("current_features", schemas.FEATURES, layout)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_batch = self.recent.add(batch_id, tallies(batch_df))
        if stored_batch is None:
            return
        plant = self.store.plant.with_tables(
            inspections=self.recent.context(batch_id + 1)
        )
        mapping_df = catalog.signal_map(
            catalog.registered_loops(self.store.tags.read()),
            plant.signals,
            self.settings,
        )
        latest_df = (
            self.recent.read(stored_batch)
            .groupBy("id_param_fk")
            .agg(F.max("dt"))
            .toDF("param_id", "dt")
        )
        # A loop's latest feature row cannot be earlier than its latest reading in this batch.
        ranges_df = (
            mapping_df.join(latest_df, "param_id")
            .groupBy("loop_name")
            .agg(F.max("dt").alias("start_ts"))
        )
        series = load_loop_readings(
            plant, ranges_df, self.settings, warm_up=True
        ).series()
        features_df = materialize(feature_rows(series, latest=1))
        self.table.replace(features_df.select("loop_name"), features_df)

    def result(self) -> DataFrame:
        return self.table.read()


class LateReadings(StreamJob):
    """Track readings that arrive after a scoring run has passed their event time. Requires `received_at` order.

    Each batch appends its counts per loop and timestamp. The only state kept between batches is each loop's
    high-water marks: the latest event time seen before the last run, and the latest seen in that run.
    """

    name = "late_readings"

    def __init__(self, store: Store):
        super().__init__(store)
        self.frontiers = self.carry(
            "frontiers", "loop_name string, run timestamp, newest timestamp"
        )
        self.counts = store.table(
            "arrival_counts", f"loop_name string, {COUNTS_SCHEMA}", PER_LOAD_LAYOUT
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.withColumn(
            "run", ceil_timestamp("received_at", self.settings.run_interval)
        )
        last_run = get_latest_timestamp(new_df, "run")
        if last_run is None:
            return
        loops_df = catalog.registered_loops(self.store.tags.read())
        load_id = str(batch_id)
        state_df = self.frontiers.before(batch_id).withColumnRenamed("newest", "ts")
        self.counts.append(
            arrival_counts(
                new_df, self.store.plant.signals, loops_df, state_df, self.settings
            ),
            load_id,
        )

        df = state_df.union(
            self.counts.read_partitioned()
            .filter(col("load") == load_id)
            .select(state_df.columns)
        )
        by_run = df.groupBy("loop_name", col("run") >= instant(last_run))
        self.frontiers.leave(
            batch_id, by_run.agg(F.max("run").alias("run"), F.max("ts").alias("newest"))
        )

    def result(self) -> DataFrame:
        """Return loop timestamps with late readings. `missed` marks those never scored, as nothing arrived on time."""
        totals_df = (
            self.counts.read()
            .groupBy("loop_name", "ts")
            .agg(
                F.sum("n_late").alias("n_late"),
                F.sum("n_on_time").alias("n_on_time"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        return totals_df.filter(col("n_late") > 0).withColumn(
            "missed", col("n_on_time") == 0
        )
