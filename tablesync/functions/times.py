"""Helpers for ``timestamp_ntz`` values. All results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.errors import InvalidLoadError

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Unlike local time, it has no DST shifts."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if timestamp.tzinfo is not None:
        raise InvalidLoadError(
            f"instants carry no time zone, but got {timestamp.isoformat()}"
        )
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def open_end_literal() -> Column:
    """Return the sentinel ``valid_to`` value of an open-ended version."""
    return timestamp_ntz_literal(OPEN_END_TIMESTAMP)


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.lit(timedelta(microseconds=1)))


def epoch_micros(timestamp: Column) -> Column:
    """Return the wall-clock microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which would use the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("interval hour")


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, for consumers whose timestamps cannot reach 9999.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    prefix_length = len("yyyy-MM-dd HH:mm:ss")
    padded = F.rpad(timestamp.cast("string"), prefix_length + len(".SSSSSS"), "0")
    return F.overlay(padded, F.lit("."), prefix_length + 1)
