"""Time helpers for TIMESTAMP_NTZ columns (wall-clock time, no zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _c(col))


def from_epoch_micros(col: Column | str) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", _c(col), F.lit(_EPOCH).cast("timestamp_ntz"))


def hour_of_day(col: Column | str) -> Column:
    """Hour 0 to 23 of the stored wall-clock time."""
    return F.hour(_c(col)).cast("int")


def weekday_monday0(col: Column | str) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_c(col)).cast("int")
