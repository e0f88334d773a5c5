"""Time-travel queries on an SCD Type 2 history, which is not assumed to be consistent."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import ACTION, SURROGATE_KEY, VALID_FROM, VALID_TO
from tablesync.functions.detectors import has_changed
from tablesync.functions.times import timestamp_ntz_literal, open_end_literal
from tablesync.functions.validity import has_valid_interval, is_valid_at, is_tombstone
from tablesync.operators.grouping import any_null
from tablesync.operators.matching import NEW, OLD, pending_action
from tablesync.operators.numbering import assign_row_numbers, with_running_total

LOAD_AT = "load_at"


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    return history.where(is_valid_at(timestamp_ntz_literal(timestamp)))


def sort_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the versions sorted by key and start time, with their row number in ``row_no``."""
    return assign_row_numbers(
        history, [*keys, VALID_FROM, SURROGATE_KEY], "row_no"
    ).rows


def get_changes_between(
    history: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the net change per key from ``start`` to ``end``, with the old and new versions.

    Keys with a null field are excluded. If versions overlap, the one with the latest start is
    used, with ties broken by the highest surrogate key.
    """
    output_columns = [SURROGATE_KEY, *value_columns]
    version = F.struct(VALID_FROM, *output_columns)
    valid_at_start = is_valid_at(timestamp_ntz_literal(start))
    valid_at_end = is_valid_at(timestamp_ntz_literal(end))
    version_pairs = (
        history.where(~any_null(keys) & (valid_at_start | valid_at_end))
        .groupBy(*keys)
        .agg(
            F.max(F.when(valid_at_start, version)).alias(OLD),
            F.max(F.when(valid_at_end, version)).alias(NEW),
        )
    )
    is_changed = has_changed(
        F.col(NEW), F.col(OLD), [history.schema[name] for name in value_columns]
    )
    return version_pairs.select(
        *keys,
        pending_action(is_changed).alias(ACTION),
        *[F.col(OLD)[name].alias(f"old_{name}") for name in output_columns],
        *[F.col(NEW)[name].alias(f"new_{name}") for name in output_columns],
    ).where(F.col(ACTION).isNotNull())


def summarize_load_activity(history: DataFrame) -> DataFrame:
    """Count the versions that each load opened, superseded and deleted, and those live after it."""

    def build_event(timestamp_column: str, event_type: Column) -> Column:
        return F.struct(
            F.col(timestamp_column).alias(LOAD_AT), event_type.alias("kind")
        )

    event_types = ("opened", "superseded", "deleted")
    end_event_type = F.when(is_tombstone(), "deleted").otherwise("superseded")
    load_counts = (
        history.where(has_valid_interval())
        .select(
            F.inline(
                F.array(
                    build_event(VALID_FROM, F.lit("opened")),
                    build_event(VALID_TO, end_event_type),
                )
            )
        )
        .where(F.col(LOAD_AT) < open_end_literal())
        .groupBy(LOAD_AT)
        .agg(
            *[
                F.count_if(F.col("kind") == event_type).alias(event_type)
                for event_type in event_types
            ]
        )
    )
    net_change = F.col("opened") - F.col("superseded") - F.col("deleted")
    return with_running_total(load_counts, [LOAD_AT], net_change, "live_versions")
