"""Joins between a large, possibly skewed table and a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, sequence, spark_partition_id
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from loopwatch.runtime import SMALL_INPUT_BYTES, materialize_with_metrics

BROADCAST_LIMIT_KEY = "spark.loopwatch.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_NUM_SALTS = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class Lookup:
    """The smaller side of an equi-join, materialized and measured once for reuse across joins.

    Lookup tables grow with the plant, so they are broadcast only if their measured size, ``facts.n_bytes``,
    is within ``spark.loopwatch.maxBroadcastBytes``. Above that limit the join is salted, which distributes
    the rows of a hot key across many tasks.
    """

    rows: DataFrame
    facts: Row

    @classmethod
    def of(cls, rows: DataFrame, **agg_exprs: Column) -> "Lookup":
        """Materialize `rows` and estimate their size. Keyword arguments are extra metrics computed in the same pass."""
        row_bytes = " + ".join(
            _bytes(f"`{field.name}`", field.dataType) for field in rows.schema
        )
        rows, metrics = materialize_with_metrics(
            rows, n_bytes=F.expr(f"coalesce(sum({row_bytes}), 0)"), **agg_exprs
        )
        return cls(
            rows.coalesce(1) if metrics.n_bytes <= SMALL_INPUT_BYTES else rows, metrics
        )

    @property
    def is_small(self) -> bool:
        """Whether the lookup table is small enough to broadcast, which avoids shuffling the other side of a join."""
        return self.facts.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def join(
        self,
        large_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        salt: bool = True,
    ) -> DataFrame:
        """Join `large_df` with the lookup table. `how` must be inner, left, left_semi or left_anti.

        Salting replicates the lookup rows. Disable it for keys that include a timestamp, which are already well distributed.
        """
        on = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return large_df.join(broadcast(self.rows), on, how)
        if not salt:
            return large_df.join(self.rows.hint("merge"), on, how)
        salted = large_df.withColumn("_salt", spark_partition_id() % _NUM_SALTS)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _bytes(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of a value, in bytes."""
    if isinstance(dtype, StringType):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (size, item) -> size + {_bytes('item', dtype.elementType)}), 8L)"
    if isinstance(dtype, StructType):
        return f"(16L + {' + '.join(_bytes(f'{expr}.`{field.name}`', field.dataType) for field in dtype)})"
    return "8L"
