"""Column expressions for measured values, where null, NaN and infinity are all treated as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from loopwatch.config import TIE_MARGIN


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(col_name) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def exceeds_with_tolerance(value: Column, threshold: Column | float) -> Column:
    """Check whether `value` exceeds `threshold` beyond floating-point tolerance; false if either is null."""
    return coalesce(value - threshold > TIE_MARGIN, lit(False))


def clamp_non_negative(col_name: str) -> Column:
    """Clamp negative values to zero, preserving nulls."""
    return when(col(col_name) < 0, 0.0).otherwise(col(col_name))
