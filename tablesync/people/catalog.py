"""Discovery of the person registry's jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablesync.people import (
    audits,
    backfills,
    cleansing,
    corrections,
    dimensions,
    drills,
    estimates,
    histories,
    merges,
    previews,
    streams,
    upkeep,
)

_LOAD_MODULES = (
    merges,
    dimensions,
    histories,
    backfills,
    corrections,
    streams,
    upkeep,
    cleansing,
)
_VALIDATION_MODULES = (previews, audits, estimates, drills)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (*_LOAD_MODULES, *_VALIDATION_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
