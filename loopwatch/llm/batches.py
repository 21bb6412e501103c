"""Utilities for passing text to Python workers as size-bounded Arrow arrays."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so this keeps worker memory around 100 MB.
SLICE_SIZE = 2 << 20

Annotator = Callable[[pa.Array], Mapping[str, Sequence]]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def get_python_parallelism(spark: SparkSession) -> int:
    """Return the parallelism for stages dominated by Python compute rather than shuffle size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def annotate(
    df: DataFrame,
    input_col: Column,
    make_annotator: Callable[[], Annotator],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` to `df`, computed from the non-null string or array column `input_col`.

    Each task calls `make_annotator` once to get a function that maps a slice of values to one sequence per column.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    @arrow_udf(struct_type)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = make_annotator()
        for batch in batches:
            for start, count in iter_slice_ranges(batch, slice_size):
                columns = annotator(batch.slice(start, count))
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    result = annotate_batches(input_col)
    return df.withColumns({name: result[name] for name in struct_type.names})


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `slice_size` bytes of ``text`` each."""
    for batch in batches:
        for start, count in iter_slice_ranges(batch["text"], slice_size):
            yield batch.slice(start, count)


def iter_slice_ranges(values: pa.Array, slice_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, row count) for slices of at most `slice_size` bytes or items. A larger value gets its own slice."""
    value_offsets, start = offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    value_offsets, value_offsets[start] + slice_size, "right"
                )
            )
            - 1,
        )
        yield start, stop - start
        start = stop


def offsets(values: pa.Array) -> np.ndarray:
    """Return the Arrow offsets of a string or list array: the start of each value, then the end of the last."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    raw_offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return raw_offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    text_offsets = offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ],
        text_offsets - text_offsets[0],
    )


def binary_array_from_buffers(data: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(value_offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(value_offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def take_segments(
    values: np.ndarray, segment_offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the segments of `values` at `indices`, returning their concatenated values and new offsets."""
    lengths = np.diff(segment_offsets)[indices]
    new_offsets = lengths_to_offsets(lengths)
    positions = np.repeat(segment_offsets[indices] - new_offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return values[positions], new_offsets
