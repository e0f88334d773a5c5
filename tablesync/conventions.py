"""Column names and codes shared by all target tables."""

from datetime import datetime
from enum import StrEnum

SURROGATE_KEY = "sk"
STATUS = "status"
STORED_CHECKSUM = "stored_checksum"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
SNAPSHOT_AT = "snapshot_at"
ACTION = "action"
REASON = "reason"

# Sentinel valid_to value for current (open-ended) versions.
OPEN_END_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)

# Column defaults are SQL expressions. This one is a placeholder for the write timestamp.
WRITE_TIMESTAMP_EXPR = "write_instant()"
HISTORY_DEFAULTS = {
    VALID_FROM: WRITE_TIMESTAMP_EXPR,
    VALID_TO: f"TIMESTAMP_NTZ '{OPEN_END_TIMESTAMP}'",
    IS_CURRENT: "'Y'",
}


class Action(StrEnum):
    """The change type recorded in change logs and cross-reference tables."""

    INSERT = "INSERT"
    UPDATE = "UPDATE"
    DELETE = "DELETE"


class Status(StrEnum):
    """The most recent operation a load applied to a target row."""

    INSERTED = "I"
    UPDATED = "U"
    DELETED = "D"
