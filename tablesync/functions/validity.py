"""Column expressions for a version's half-open validity interval, ``[valid_from, valid_to)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.conventions import IS_CURRENT, STATUS, VALID_FROM, VALID_TO, Status
from tablesync.functions.times import open_end_literal


def is_current() -> Column:
    """Return whether a version is flagged as current."""
    return F.col(IS_CURRENT) == "Y"


def is_not_current() -> Column:
    """Return whether a version is not flagged as current. Never null."""
    return ~F.col(IS_CURRENT).eqNullSafe("Y")


def is_tombstone() -> Column:
    """Return whether a row is marked as deleted. Never null."""
    return F.col(STATUS).eqNullSafe(Status.DELETED)


def has_valid_interval() -> Column:
    """Return whether ``valid_from`` is strictly before ``valid_to``."""
    return F.col(VALID_FROM) < F.col(VALID_TO)


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version was valid at ``timestamp``."""
    return (F.col(VALID_FROM) <= timestamp) & (F.col(VALID_TO) > timestamp)


def current_flag(valid_to: Column) -> Column:
    """Derive the ``is_current`` flag from ``valid_to``."""
    return F.when(valid_to == open_end_literal(), "Y").otherwise("N")


def version_end_columns(valid_to: Column, succeeded: Column) -> dict[str, Column]:
    """Return the status, ``valid_to`` and ``is_current`` columns of a version.

    The status is ``I`` while the version is open, ``U`` if it has a successor, and ``D`` otherwise.
    """
    closing_status = F.when(succeeded, Status.UPDATED).otherwise(Status.DELETED)
    return {
        STATUS: F.when(valid_to == open_end_literal(), Status.INSERTED).otherwise(
            closing_status
        ),
        VALID_TO: valid_to,
        IS_CURRENT: current_flag(valid_to),
    }


def open_version_columns() -> dict[str, Column]:
    """Return the status, ``valid_to`` and ``is_current`` columns of an open version."""
    return {
        STATUS: F.lit(Status.INSERTED),
        VALID_TO: open_end_literal(),
        IS_CURRENT: F.lit("Y"),
    }
