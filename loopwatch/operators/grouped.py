"""Apply a NumPy function to each group of rows, using Arrow to transfer data between Spark and Python."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loopwatch.runtime import create_empty_df

# One array per column. Timestamps are microseconds, null doubles are NaN, and lists add a dimension.
Columns = dict[str, np.ndarray]
GroupFunction = Callable[..., Iterable[Columns]]


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    *,
    tasks: int,
    split_by: Sequence[str] = (),
    sides: Sequence[DataFrame] = (),
    attach: Callable[[DataFrame], DataFrame] | None = None,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    piecewise: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Apply `func` to each group and return the rows it yields, prefixed with the group's `keys`.

    Rows are grouped by `keys` and `split_by`, and the caller must bound the group size. `func` receives
    the group's rows from `df` and then from each side input in `sides`, any of which may be empty. `attach`
    adds columns to the first side input after the shuffle, and must preserve all rows, including those of
    other inputs. `combine` aggregates `df` within each group, reusing the grouping shuffle where possible.

    By default a group is transferred to and from Python as a whole, which is about twice as fast. Use
    `piecewise` to stream results that may be too large for that. `ordered` also keeps the groups in order.
    """
    keys, group_keys = list(keys), [*keys, *split_by]
    output_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    source_columns = [frame.columns for frame in (combine(df), *sides)]
    if attach is not None:
        source_columns[1] = attach(sides[0]).columns

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _iter_result_batches(
            func,
            _split_by_source(pa.Table.from_batches(batches), source_columns),
            keys,
            arrow_schema,
        )

    def apply_to_cogroup(main_table: pa.Table, side_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _iter_result_batches(
                func,
                [main_table, *_split_by_source(side_table, source_columns[1:])],
                keys,
                arrow_schema,
            ),
            arrow_schema,
        )

    def repartition_by_keys(frame: DataFrame) -> DataFrame:
        return (frame.repartitionByRange if ordered else frame.repartition)(
            tasks, *group_keys
        )

    def group_by_keys(unioned_df: DataFrame) -> GroupedData:
        return (
            repartition_by_keys(unioned_df)
            if attach is None
            else _fill_null_arrays(attach(repartition_by_keys(unioned_df)))
        ).groupBy(*group_keys)

    if piecewise or ordered:
        return group_by_keys(_union_frames([combine(df), *sides])).applyInArrow(
            apply_to_batches, output_schema
        )
    side_inputs = _union_frames(
        sides or [create_empty_df(df.sparkSession, df.select(group_keys).schema)]
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
    cogrouped = (
        combine(repartition_by_keys(df))
        .groupBy(*group_keys)
        .cogroup(group_by_keys(side_inputs.toDF(*side_inputs.columns)))
    )
    return cogrouped.applyInArrow(apply_to_cogroup, output_schema)


def take(columns: Columns, rows: np.ndarray) -> Columns:
    """Select the given rows from every column."""
    return {name: column[rows] for name, column in columns.items()}


def sort_by_time(columns: Columns) -> Columns:
    return take(columns, np.argsort(columns["ts"], kind="stable"))


def split_by_series(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray, Columns]]:
    """Yield (key values, row indices, columns) for each series in `table`."""
    indexed_keys = table.select(list(keys)).append_column(
        "place", pa.array(np.arange(len(table)))
    )
    for series in (
        indexed_keys.group_by(list(keys), use_threads=False)
        .aggregate([("place", "list")])
        .to_pylist()
    ):
        row_indices = np.array(series["place_list"])
        rows = table.drop_columns(list(keys)).take(row_indices)
        yield tuple(series[key] for key in keys), row_indices, {
            name: _to_numpy(rows[name]) for name in rows.column_names
        }


def _union_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Union `frames` by column name, tagging each row with the index of its source in ``_origin``."""
    tagged = [
        frame.selectExpr("*", f"{index} AS _origin")
        for index, frame in enumerate(frames)
    ]
    return _fill_null_arrays(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
    )


def _fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones, because Spark's Arrow writer is very slow on runs of null arrays."""
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    return df.withColumns(
        {name: expr(f"coalesce({name}, array())") for name in array_columns}
    )


def _split_by_source(
    table: pa.Table, source_columns: Sequence[Sequence[str]]
) -> list[pa.Table]:
    source_indices = table["_origin"].to_numpy()
    return [
        table.select(names).filter(source_indices == index)
        for index, names in enumerate(source_columns)
    ]


def _iter_result_batches(
    func: GroupFunction,
    tables: list[pa.Table],
    keys: list[str],
    arrow_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    non_empty_table = next(table for table in tables if table.num_rows)
    inputs = [
        {
            name: _to_numpy(table[name])
            for name in table.column_names
            if name not in keys
        }
        for table in tables
    ]
    for columns in func(*inputs):
        arrays = [
            _to_arrow(np.asarray(columns[field.name]), field.type)
            for field in list(arrow_schema)[len(keys) :]
        ]
        key_arrays = [
            pa.repeat(non_empty_table[key][0], len(arrays[0])) for key in keys
        ]
        yield pa.record_batch(key_arrays + arrays, schema=arrow_schema)


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray | list[np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        items = _to_numpy(column.flatten())
        lengths = column.value_lengths().to_numpy()
        width = lengths.max(initial=0)
        if (lengths != width).any():
            return np.split(items, lengths.cumsum()[:-1])
        return items.reshape(len(column), width, *items.shape[1:])
    if pa.types.is_timestamp(column.type):
        column = column.view(pa.int64())
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_list(arrow_type):
        offsets = np.arange(len(values) + 1) * values.shape[1]
        items = _to_arrow(values.reshape(-1, *values.shape[2:]), arrow_type.value_type)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), items, type=arrow_type
        )
    if pa.types.is_float64(arrow_type):
        # Building the array from buffers is several times faster than having Arrow check each value for NaN.
        values = np.ascontiguousarray(values, float)
        validity_bitmap = np.packbits(values == values, bitorder="little")
        return pa.Array.from_buffers(
            arrow_type,
            len(values),
            [pa.py_buffer(validity_bitmap), pa.py_buffer(values)],
        )
    return pa.array(values, arrow_type)
