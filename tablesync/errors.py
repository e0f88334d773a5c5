"""Exceptions that abort a job before it publishes anything."""


class TablesyncError(Exception):
    """Base class for all tablesync exceptions."""


class InvalidRuleError(TablesyncError, ValueError):
    """A character class is null, empty or unknown, or contains a reversed range."""


class InvalidLoadError(TablesyncError, ValueError):
    """A load's options conflict with each other or with the state of the target table."""


class SchemaError(TablesyncError):
    """A column is missing, has a reserved name or has a type that cannot be compared."""


class ColumnWidthError(TablesyncError):
    """A value exceeds its column's declared width."""


class DuplicateKeyError(TablesyncError):
    """A key that must be unique has duplicates."""


class PublishConflictError(TablesyncError):
    """A concurrent writer has published to the table."""


class NotPublishedError(TablesyncError):
    """The requested table version or output does not exist."""
