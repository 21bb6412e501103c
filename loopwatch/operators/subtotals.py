"""Map-side pivot of a loop's signals, so the shuffle moves one row per timestamp instead of one per reading."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import StructType

# Readings stored in time order interleave all loops, so a task needs a large buffer to find rows with the same key.
_MAX_BUFFERED_READINGS = 1_000_000


def role_subtotals(
    long_df: DataFrame, keys: Sequence[str], roles: Sequence[str]
) -> DataFrame:
    """Pivot sums and counts to rows of (keys, total per role, `n_<role>` per role), aggregating within partitions.

    There is no shuffle, so a key may appear in several rows. A reading without a role still produces a row.
    """
    keys, num_slots = list(keys), len(roles) + 1
    subtotal_fields = [
        *(f"{role} double" for role in roles),
        *(f"n_{role} bigint" for role in roles),
    ]
    schema = StructType(
        [long_df.schema[key] for key in keys]
        + StructType.fromDDL(", ".join(subtotal_fields)).fields
    ).toNullable()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            groups, group_ids = _deduplicate_with_inverse(table.select(keys))
            bin_indices = group_ids * num_slots + table["place"].to_numpy()
            totals, counts = (
                np.bincount(
                    bin_indices,
                    table[name].fill_null(0).to_numpy(),
                    len(groups) * num_slots,
                )
                .reshape(-1, num_slots)
                .T[1:]
                for name in ("total", "n")
            )
            yield from pa.table(
                [*groups.columns, *totals, *counts.astype(np.int64)], schema.names
            ).to_batches()

    role_index = coalesce(
        *(when(col("role") == role, index) for index, role in enumerate(roles, 1)),
        lit(0),
    )
    return long_df.select(*keys, role_index.alias("place"), "total", "n").mapInArrow(
        aggregate_partition, schema
    )


def mean_of_subtotals(role: str) -> Column:
    """Return an aggregate that computes a role's mean from its subtotals, weighting every reading equally."""
    return try_divide(F.sum(role), F.sum(f"n_{role}"))


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _MAX_BUFFERED_READINGS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _deduplicate_with_inverse(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    inverse = np.zeros(len(table), np.int64)
    for column in table.columns:
        encoded = column.combine_chunks().dictionary_encode("encode")
        composite_keys = pa.array(
            inverse * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        inverse = composite_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct_indices = np.empty(inverse.max() + 1, np.int64)
    distinct_indices[inverse] = np.arange(len(table))
    return table.take(distinct_indices), inverse
