"""Plain partitioned Parquet tables with atomic writes."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    substring_index,
    unix_date,
    unix_micros,
)

from loopwatch import schemas
from loopwatch.functions.times import instant, utc_date, utc_week
from loopwatch.operators.lookup import Lookup
from loopwatch.runtime import meanwhile, create_empty_df
from loopwatch.sources.folders import Folder, PartitionedFolder

# Compact a partition's files smaller than _SMALL_BYTES once there are more than _SMALL_FILES of them.
_SMALL_BYTES, _SMALL_FILES = 1 << 20, 32


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, clustering and file options for a table.

    `partition` computes the value of the partition `column`; if unset, each write creates its own partition. Rows
    with the same value of the SQL expression `together` are written by one task, sorted by `order`, into files of
    at most `file_rows` rows. This clusters each key into a few files, so an update rewrites only those files.
    Disable `shuffled` for rows that are too large to shuffle or already partitioned: each task writes its own rows.
    Disable `dictionary` encoding for high-cardinality data to avoid a dictionary lookup per value.
    """

    column: str
    kind: str
    partition: Callable[[], Column] | None = None
    order: Sequence[str] = ()
    together: str | None = None
    file_rows: int = 0
    shuffled: bool = True
    compression: str | None = None
    dictionary: bool = True


def keyed_layout(key: str, file_rows: int, **options) -> TableLayout:
    """Return a layout with small files in one partition, for tables that are updated by a unique key."""
    return TableLayout(
        "state", "string", lambda: lit("current"), (key,), key, file_rows, **options
    )


def daily_layout(
    partition_col: str, time_col: str, *sort_cols: str, **options
) -> TableLayout:
    """Return a layout partitioned by UTC date, for tables that are read and updated by time."""
    return TableLayout(
        partition_col, "date", lambda: utc_date(time_col), sort_cols, **options
    )


def weekly_layout(
    partition_col: str, time_col: str, *sort_cols: str, **options
) -> TableLayout:
    """Return a layout partitioned by UTC week (from Monday), for tables where a key's full history may change."""
    return TableLayout(
        partition_col, "date", lambda: utc_week(time_col), sort_cols, **options
    )


# Layout for append-only tables: each append atomically adds one partition.
PER_LOAD_LAYOUT = TableLayout("load", "string")


class Table:
    """A Parquet table at `path`. Before the first write, reads return the rows from `initial`, if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: TableLayout,
        initial: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = PartitionedFolder(spark, path)
        self.layout = layout
        self.columns = schemas.column_names(schema)
        self._types = schemas.parse_column_types(schema)
        self._schema = f"{schema}, {layout.column} {layout.kind}"
        self._initial = initial

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Read the current rows. A later write invalidates the returned DataFrame."""
        return self.read_partitioned().drop(self.layout.column)

    def read_partitioned(self) -> DataFrame:
        """Read the table with its partition column, so that filters can prune partitions.

        A commit left partially applied by an interrupted job is read as if it had completed.
        """
        if self._is_unwritten():
            return self._placed(self._initial(), "initial")
        df = (
            self._scan(self.folder)
            if self.exists()
            else create_empty_df(self.spark, self._schema)
        )
        for change in self.folder.unfinished_changes():
            if removed_files := self.folder.retired_by(change):
                df = df.filter(~_relative_file_path().isin(removed_files))
            df = df.union(self._scan(change))
        return df

    def open(self) -> "Table":
        """Prepare the table for writing by creating it or completing any interrupted commits."""
        if self._is_unwritten():
            self.folder.initialize(self._writer(self._initial(), "initial"))
        invalid = [
            name
            for name in self.folder.names()
            if not name.startswith(f"{self.layout.column}=")
        ]
        if invalid:
            raise ValueError(
                f"{self.folder.path} holds {invalid[0]}, but is to be laid out by {self.layout.column}"
            )
        self.folder.finish_changes()
        return self

    def opening(self) -> AbstractContextManager:
        """Like `open`, but initialize a new table in the background while the ``with`` block runs."""
        return (
            nullcontext(self.open())
            if self.exists()
            else meanwhile(self.spark, self.open)
        )

    def has_load(self, load_id: str) -> bool:
        return (self.folder / f"{self.layout.column}={load_id}").exists()

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append `rows` atomically. In a table partitioned by load, passing `load_id` makes the append idempotent."""
        self.open()
        if load_id is None or not self.has_load(load_id):
            self._merge_small_files(self.folder.add(self._writer(rows, load_id)))

    def replace(self, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Delete the rows matching `keys` and insert `rows`, if given. Only files containing a match are rewritten."""
        (first_key, dtype), *_ = keys.dtypes
        value, to_lit = (
            (unix_micros(first_key), instant)
            if dtype == "timestamp"
            else (col(first_key), lit)
        )
        stats = {"low": F.min(value), "high": F.max(value)}
        if self.layout.partition and "timestamp" in dict(keys.dtypes).values():
            stats["days"] = collect_set(unix_date(self.layout.partition()))
        lookup = Lookup.of(self._typed(keys, keys.columns), **stats)

        def join_with_keys(df: DataFrame, how: str) -> DataFrame:
            return lookup.join(df, keys.columns, how, salt=len(keys.columns) == 1)

        def replace_matches(df: DataFrame) -> DataFrame:
            unmatched_df = join_with_keys(
                self._typed(df, self.columns), "left_anti"
            ).select(self.columns)
            return (
                unmatched_df
                if rows is None
                else unmatched_df.union(self._typed(rows, self.columns))
            )

        def find_matches(df: DataFrame) -> DataFrame:
            pruned_df = df.filter(
                col(first_key).between(
                    to_lit(lookup.facts.low), to_lit(lookup.facts.high)
                )
            )
            if "days" in stats:
                pruned_df = pruned_df.filter(
                    unix_date(self.layout.column).isin(lookup.facts.days)
                )
            return join_with_keys(pruned_df, "left_semi")

        if self._is_unwritten():
            self.folder.initialize(
                self._writer(replace_matches(self._initial()), "initial")
            )
        else:
            self.rewrite(find_matches, replace_matches)

    def rewrite(
        self,
        find_rows: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files containing a row selected by `find_rows`, applying `transform` to all their rows."""
        files = []
        if self.open().exists():
            matched_df = find_rows(
                self._scan(self.folder).withColumn("_file", _relative_file_path())
            )
            files = [
                file for (file,) in matched_df.select("_file").distinct().collect()
            ]
        self._merge_small_files(
            self.folder.add(self._writer(transform(self._scan_files(files))), files)
        )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self.open().folder.replace(self._writer(rows, "current"))

    def _is_unwritten(self) -> bool:
        return self._initial is not None and not self.exists()

    def _merge_small_files(self, partitions: Sequence[str]) -> None:
        """Compact small files so that frequent small writes do not grow the file count without bound."""
        for partition in partitions if self.layout.partition else ():
            files = [
                f"{partition}/{name}" for name in (self.folder / partition).names()
            ]
            if len(files) > _SMALL_FILES:
                df = self._scan(self.folder / partition).filter(
                    col("_metadata.file_size") < _SMALL_BYTES
                )
                counts = (
                    df.groupBy(_relative_file_path().alias("file"))
                    .count()
                    .filter(col("count") != self.layout.file_rows)
                )
                if (
                    len(small_files := [row.file for row in counts.collect()])
                    > _SMALL_FILES
                ):
                    self.folder.add(
                        self._writer(self._scan_files(small_files), gather=True),
                        small_files,
                    )

    def _scan(self, folder: Folder) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(folder.path)

    def _scan_files(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(f"{self.folder.path}/{file}" for file in files))

    def _typed(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST({name} AS {self._types[name]}) AS {name}" for name in columns)
        )

    def _placed(self, rows: DataFrame, load_id: str) -> DataFrame:
        partition = (
            lit(load_id) if self.layout.partition is None else self.layout.partition()
        )
        return self._typed(rows, self.columns).withColumn(self.layout.column, partition)

    def _writer(
        self, rows: DataFrame, load_id: str | None = None, gather: bool = False
    ) -> Callable[[str], None]:
        """Return a function that writes `rows` to a path.

        Rebalancing keeps the file count per partition low while still splitting very large partitions.
        """
        layout = self.layout
        df = self._placed(rows, load_id or uuid.uuid4().hex)
        if layout.together is not None:
            df = df.withColumn("together", expr(layout.together))
            df = df.hint("rebalance", layout.column, "together").drop("together")
        elif layout.partition is not None and (layout.shuffled or gather):
            df = df.hint("rebalance", layout.column)
        writer = df.sortWithinPartitions(
            layout.column, *layout.order
        ).write.partitionBy(layout.column)
        if layout.compression is not None:
            writer = writer.option("compression", layout.compression)
        if not layout.dictionary:
            writer = writer.option("parquet.enable.dictionary", False)
        return writer.option("maxRecordsPerFile", layout.file_rows).parquet


def _relative_file_path() -> Column:
    """Return each row's source file path as ``partition/name``."""
    return substring_index("_metadata.file_path", "/", -2)
