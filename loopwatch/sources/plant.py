"""Access to a plant's input tables and the output store that jobs write to."""

import logging
from contextlib import AbstractContextManager
from copy import copy
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, current_timestamp, lit

from loopwatch import schemas
from loopwatch.config import DEFAULTS, Settings
from loopwatch.operators.readings import between, get_latest_timestamp
from loopwatch.runtime import (
    meanwhile,
    create_empty_df,
    new_scratch_path,
    coalesce_if_small,
)
from loopwatch.sources.folders import Folder
from loopwatch.sources.tables import (
    PER_LOAD_LAYOUT,
    TableLayout,
    Table,
    daily_layout,
    keyed_layout,
    weekly_layout,
)

log = logging.getLogger(__name__)

# These tables may be missing if no job has run on the plant yet.
_OPTIONAL_TABLES = (
    "params_calc",
    "inspections_calc",
    "saved_models",
    "landed_readings",
)
_LOOKUP_TABLES = ("params", "params_calc", "training_requests", "backfill_requests")
_TAGS_PER_BUCKET = 64


class Plant:
    """A plant's input tables, each read from ``<folder>/<table>.parquet`` unless passed as a DataFrame.

    Jobs never modify the folder. Pass DataFrames to read from a catalog or any other source.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        unknown = set(tables) - set(schemas.PLANT_TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self._tables = tables

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Plant":
        return source if isinstance(source, Plant) else cls(spark, str(source))

    def with_tables(self, **tables: DataFrame) -> "Plant":
        """Return a copy of the plant with the given tables overridden."""
        plant = copy(self)
        plant._tables = {**self._tables, **tables}
        return plant

    def table(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._load(name)

    def writable(self, name: str) -> Table | None:
        """Return the table if jobs should update it in place. Always None for a folder-backed plant."""
        return None

    def newest_reading(self) -> int | None:
        """Return the latest reading's `dt` in epoch microseconds. Scoring and backfill look back from this time."""
        return get_latest_timestamp(self.readings)

    def fetch_readings(
        self, signal_ids: DataFrame, start: int | None, end: int | None
    ) -> DataFrame:
        """Return the readings from `start` to `end` for `signal_ids`. Other signals may be included."""
        return between(self.readings, start, end)

    def scores_for_marks(self, since: int | None) -> DataFrame:
        """Return enough stored scores to find each tag's high-water mark, unless it is before `since`."""
        return between(self.scores, since)

    def _load(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if name in _OPTIONAL_TABLES and (
            self.folder is None or not Folder(self.spark, path).exists()
        ):
            return create_empty_df(self.spark, schemas.PLANT_TABLES[name])
        if self.folder is None:
            raise ValueError(
                f"the table {name} is needed, but neither it nor a folder was given"
            )
        df = self.spark.read.schema(schemas.PLANT_TABLES[name]).parquet(path)
        return coalesce_if_small(df) if name in _LOOKUP_TABLES else df

    @property
    def readings(self) -> DataFrame:
        return self.table("inspections")

    @property
    def signals(self) -> DataFrame:
        return self.table("params")

    @property
    def tags(self) -> DataFrame:
        return self.table("params_calc")

    @property
    def scores(self) -> DataFrame:
        return self.table("inspections_calc")

    @property
    def models(self) -> DataFrame:
        return self.table("saved_models")

    @property
    def training_requests(self) -> DataFrame:
        return self.table("training_requests")

    @property
    def backfill_requests(self) -> DataFrame:
        return self.table("backfill_requests")


Source = str | Plant


class Store:
    """The tables that jobs write, under one folder. Each is initialized from the plant table of the same name.

    If no folder is given, a new scratch folder is used, which makes any job a dry run.
    """

    def __init__(
        self, plant: Plant, folder: str | None = None, settings: Settings = DEFAULTS
    ):
        self.plant = plant
        self.spark = plant.spark
        self.settings = settings
        self.folder = str(folder or new_scratch_path(plant.spark, "store"))

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: Source,
        folder: str | None,
        settings: Settings = DEFAULTS,
    ) -> "Store":
        return cls(Plant.of(spark, source), folder, settings)

    def table(self, name: str, schema: str, layout: TableLayout, initial=None) -> Table:
        """Define an additional table in this store."""
        return Table(
            self.spark, f"{self.folder}/{name}.parquet", schema, layout, initial
        )

    def model_table(
        self, name: str, schema: str = schemas.MODELS, key: str = "loop_name"
    ) -> Table:
        """Define an additional, initially empty model table."""
        return self.table(
            name, schema, keyed_layout(key, self.settings.file_models, dictionary=False)
        )

    @cached_property
    def scores(self) -> Table:
        """The scores table, partitioned by week (all that a scoring run reads) and clustered by tag range."""
        options = {
            "together": f"id_param_fk div {_TAGS_PER_BUCKET}",
            "file_rows": self.settings.file_rows,
        }
        return self._copy_of(
            "inspections_calc",
            weekly_layout("score_week", "dt", "id_param_fk", "dt", **options),
        )

    @cached_property
    def models(self) -> Table:
        return self._copy_of(
            "saved_models",
            keyed_layout("loop_name", self.settings.file_models, dictionary=False),
        )

    @cached_property
    def tags(self) -> Table:
        return self._copy_of("params_calc", PER_LOAD_LAYOUT)

    @cached_property
    def readings(self) -> Table:
        return self._copy_of(
            "inspections", daily_layout("reading_date", "dt", "id_param_fk")
        )

    @cached_property
    def landing(self) -> Table:
        """The landing table, which also records the name and digest of each row's source file."""

        def read_previous_loads() -> DataFrame:
            return self.plant.table("landed_readings").withColumns(
                {"file_name": lit(None), "digest": lit(None)}
            )

        schema = f"file_name string, {schemas.LANDED_READINGS}, digest bigint"
        return self.table(
            "landed_readings", schema, PER_LOAD_LAYOUT, read_previous_loads
        )

    @cached_property
    def notices(self) -> Table:
        """The table that records what jobs skipped and why."""
        return self.table("notices", schemas.NOTICES, PER_LOAD_LAYOUT)

    def report(self, job: str, *notices: DataFrame, load: str | None = None) -> None:
        """Append `build_notices` output to the notices table. There can be one row per loop, too many to log."""
        df = reduce(DataFrame.union, notices)
        self.notices.append(
            df.withColumns({"job": lit(job), "noted_at": current_timestamp()}), load
        )
        log.info(
            "%s: whatever was skipped is listed in %s", job, self.notices.folder.path
        )

    def reporting(self, job: str, *notices: DataFrame) -> AbstractContextManager:
        """Run `report` in the background while the ``with`` block does the job's main work."""
        return meanwhile(self.spark, lambda: self.report(job, *notices))

    def current_plant(self) -> Plant:
        """Return the plant with job writes applied. Readings and scores keep their partition columns for pruning."""
        time_tables = {"inspections": self.readings, "inspections_calc": self.scores}
        other_tables = {
            "saved_models": self.models,
            "params_calc": self.tags,
            "landed_readings": self.landing,
        }
        return self.plant.with_tables(
            **{
                name: table.read_partitioned()
                for name, table in time_tables.items()
                if table.exists()
            },
            **{
                name: table.read()
                for name, table in other_tables.items()
                if table.exists()
            },
        )

    def _copy_of(self, name: str, layout: TableLayout) -> Table:
        writable_table = self.plant.writable(name)
        return writable_table or self.table(
            name, schemas.PLANT_TABLES[name], layout, lambda: self.plant.table(name)
        )


def build_notices(df: DataFrame, subject_col: str, reason: Column | str) -> DataFrame:
    """Return one (subject, reason) per row. The subject is a column name and its value, such as ``tag_id 7``."""
    label = concat_ws(" ", lit(subject_col), col(subject_col).cast("string"))
    return df.select(label.alias("subject"), lit(reason).alias("reason"))
