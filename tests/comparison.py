"""Helpers for comparing a Spark result with a DuckDB or Spark result, ignoring row order."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loopwatch.schemas import PLANT_TABLES


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run `sql` in DuckDB against the plant tables in `folder`."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in PLANT_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that column names, types and rows match, comparing floats within `tolerance`."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(column: str, *plans: str) -> int:
    """Count the shuffle exchanges in `plans` whose input includes `column`."""
    exchanges = re.findall(r"\(\d+\) Exchange\nInput .*", "\n".join(plans))
    return sum(bool(re.search(rf"\b{column}#", exchange)) for exchange in exchanges)


def count_broadcasts(column: str, *plans: str) -> int:
    """Count the broadcast exchanges in `plans` whose input includes `column`."""
    exchanges = re.findall(r"\(\d+\) BroadcastExchange\nInput .*", "\n".join(plans))
    return sum(bool(re.search(rf"\b{column}#", exchange)) for exchange in exchanges)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sortable = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_normalize_type(dtype.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths of {name}"
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), 1e-9, tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
