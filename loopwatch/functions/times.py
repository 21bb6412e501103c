"""Exact timestamp arithmetic in microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    length,
    lit,
    pmod,
    substr,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from loopwatch.config import DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# A date, optionally followed by a time, optionally followed by a UTC offset of at most 18 hours.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"([+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?\z"
)
_MIDNIGHT_UTC = "yyyy-MM-dd 00:00:00+00:00"


def to_epoch_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (moment - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def instant(moment: int | datetime | None) -> Column:
    """Build a timestamp literal from epoch microseconds or a timezone-aware datetime."""
    micros = to_epoch_micros(moment) if isinstance(moment, datetime) else moment
    return timestamp_micros(lit(micros).cast("long"))


def shift_timestamp(time: Column | str, micros: Column | int) -> Column:
    """Shift `time` by an exact number of microseconds."""
    return timestamp_micros(unix_micros(time) + micros)


def floor_timestamp(time: Column | str, interval_micros: int) -> Column:
    """Round `time` down to a multiple of `interval_micros` since the epoch."""
    return shift_timestamp(time, -pmod(unix_micros(time), lit(interval_micros)))


def ceil_timestamp(time: Column | str, interval_micros: int) -> Column:
    """Round `time` up to a multiple of `interval_micros` since the epoch."""
    return shift_timestamp(time, pmod(-unix_micros(time), lit(interval_micros)))


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of `time` in UTC."""
    return date_from_unix_date(
        (unix_seconds(floor_timestamp(time, DAY)) / 86_400).cast("int")
    )


def utc_week(time: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing `time`."""
    return trunc(utc_date(time), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def from_epoch_ms(millis: Column | str, offset_micros: int = 0) -> Column:
    """Convert epoch milliseconds to a timestamp, shifted by `offset_micros`."""
    return shift_timestamp(timestamp_millis(millis), offset_micros)


def parse_timestamp(text: Column) -> Column:
    """Parse a manually entered date or datetime, assuming UTC unless it has an offset. Return null if invalid."""
    padded = concat(text, substr(lit(_MIDNIGHT_UTC), length(text) + 1))
    return when(text.rlike(_TIMESTAMP_PATTERN), padded.try_cast("timestamp"))
