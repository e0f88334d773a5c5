"""Retroactively correct an SCD Type 2 history using only the stored history and the correction."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.conventions import (
    IS_CURRENT,
    STATUS,
    SURROGATE_KEY,
    VALID_FROM,
    VALID_TO,
    Status,
)
from tablesync.functions.comparable import row_comparison_key
from tablesync.functions.times import timestamp_ntz_literal, open_end_literal
from tablesync.functions.validity import version_end_columns
from tablesync.operators.edits import EditFeed
from tablesync.operators.grouping import (
    salt_null_keys,
    get_latest_per_key,
    with_sort_prefix_hash,
)
from tablesync.operators.ordered import (
    SkewAwareWindow,
    count_before,
    max_before,
    min_after,
)
from tablesync.operators.rows import update_rows
from tablesync.operators.skew import with_group_aggregates
from tablesync.sources.workspace import staged


def apply_late_edits(history: DataFrame, edits: DataFrame, feed: EditFeed) -> DataFrame:
    """Apply late-arriving edits to the history as if processed one by one in event-time order.

    An edit closes the versions that are valid at its timestamp and differ from it, and opens a new
    version unless one of them has equal values. The new version ends when the key's next stored
    version starts, the stored history no longer covers the key, or a later edit closes it. New
    versions have no surrogate key yet. Only the last edit per key and timestamp is applied, and
    key columns must not be null.

    Versions and edits are unioned and scanned in time order, which avoids joining them.
    """
    deduped_edits = get_latest_per_key(
        edits.select(*feed.columns), [*feed.keys, feed.time], [feed.edit_id]
    )
    state = row_comparison_key(history.schema[name] for name in feed.values)
    edit = F.struct(
        F.col(feed.time).alias("at"), F.when(~feed.deletes, state).alias("state")
    )
    deduped_edits = deduped_edits.select(*feed.keys, *feed.values, edit.alias("_edit"))
    combined_df = history.unionByName(
        deduped_edits.withColumn(VALID_FROM, F.col("_edit.at")),
        allowMissingColumns=True,
    )
    combined_df, group_keys = with_sort_prefix_hash(combined_df, feed.keys)
    combined_df = staged(combined_df.withColumn("_is_edit", F.col("_edit").isNotNull()))
    window = SkewAwareWindow(
        combined_df, group_keys, [VALID_FROM, "_is_edit", SURROGATE_KEY]
    )

    is_edit = F.col("_is_edit")
    valid_from = F.col(VALID_FROM)
    df = window.scan(
        combined_df,
        _last_edit=max_before(F.col("_edit")),
        _next_edit=min_after(F.col("_edit")),
        _last_start=max_before(F.when(~is_edit, valid_from)),
        _next_start=min_after(F.when(~is_edit, valid_from)),
        _reach=max_before(F.col(VALID_TO)),
    )
    row_state = F.when(is_edit, F.col("_edit.state")).otherwise(state)
    next_change = F.when(
        ~F.col("_next_edit.state").eqNullSafe(row_state), F.col("_next_edit")
    )
    df = window.scan(df, _later_change=min_after(F.when(is_edit, next_change)))

    # Treat each edit as a candidate version, then close every version, stored or new, at the first
    # subsequent edit that differs from it.
    end = F.least(
        "_next_start",
        F.when(F.col("_reach") > valid_from, F.col("_reach")),
        open_end_literal(),
    )
    df = update_rows(
        df, is_edit, version_end_columns(end, succeeded=end == F.col("_next_start"))
    )
    closing_edit = F.coalesce(next_change, "_later_change")
    end_columns = version_end_columns(
        closing_edit["at"], succeeded=closing_edit["state"].isNotNull()
    )
    df = update_rows(df, closing_edit["at"] < F.col(VALID_TO), end_columns)

    df = window.scan(staged(df), _held_to=max_before(F.when(~is_edit, F.col(VALID_TO))))
    return df.where(~is_edit | _opens_version()).select(*history.columns)


def is_affected_by_retraction(bad_load_at: datetime, next_load_at: datetime) -> Column:
    """Return whether a version must be included in the input to ``without_load``. Never null."""
    starts_at_either_load = F.col(VALID_FROM).isin(
        timestamp_ntz_literal(bad_load_at), timestamp_ntz_literal(next_load_at)
    )
    return (
        starts_at_either_load | (F.col(VALID_TO) == timestamp_ntz_literal(bad_load_at))
    ).eqNullSafe(True)


def without_load(
    history: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    bad_load_at: datetime,
    next_load_at: datetime,
) -> DataFrame:
    """Return the history as if the load at ``bad_load_at`` had been skipped.

    Version starts and ends written by the bad load are deferred to ``next_load_at``. A version that
    then ends where another with equal ``value_columns`` starts is merged with it; multiple matches
    are paired in surrogate key order. A key with a null field never matches another key.
    """
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    bad_ts = timestamp_ntz_literal(bad_load_at)
    next_ts = timestamp_ntz_literal(next_load_at)
    df = history.where(~((start == bad_ts) & (end <= next_ts)).eqNullSafe(True))
    df = update_rows(df, start == bad_ts, {VALID_FROM: next_ts})
    role = F.when((start < bad_ts) & (end == bad_ts), "extended")
    role = role.when((start == next_ts) & (end > next_ts), "successor")
    state = row_comparison_key(history.schema[name] for name in value_columns)
    df = df.withColumns({"_role": role, "_state": state})
    df, group_keys = salt_null_keys(df, keys, F.col(SURROGATE_KEY))
    df = staged(df)

    is_extended, is_successor = (
        F.col("_role").eqNullSafe(name) for name in ("extended", "successor")
    )
    rank_window = SkewAwareWindow(df, [*group_keys, "_state", "_role"], [SURROGATE_KEY])
    df = staged(rank_window.scan(df, _rank=count_before()))
    df = with_group_aggregates(df, group_keys, {"_succeeded": F.bool_or(is_successor)})
    pair_window = Window.partitionBy(*group_keys, "_state", "_rank")
    successor_end = F.max(F.when(is_successor, F.struct(VALID_TO, STATUS, IS_CURRENT)))
    df = df.withColumns(
        {
            "_paired": F.bool_or(is_extended).over(pair_window),
            "_ends": successor_end.over(pair_window),
        }
    )

    status = F.when(F.col("_succeeded"), Status.UPDATED).otherwise(Status.DELETED)
    df = update_rows(df, is_extended, {VALID_TO: next_ts, STATUS: status})
    end_columns = {
        name: F.col("_ends")[name] for name in (VALID_TO, STATUS, IS_CURRENT)
    }
    df = update_rows(df, is_extended & F.col("_ends").isNotNull(), end_columns)
    return df.where(~(is_successor & F.col("_paired"))).select(*history.columns)


def _opens_version() -> Column:
    """Return whether an edit writes values that no version has at the edit's timestamp.

    A stored version that is still valid after the edit must have equal values. The same is true of
    the version required by a preceding identical edit, unless the stored history has since started
    a new version or deleted the key.
    """

    def has_later_time(timestamp: Column, column_name: str) -> Column:
        return (F.col(column_name) > timestamp).eqNullSafe(True)

    edit_at = F.col("_edit.at")
    previous_edit_at = F.col("_last_edit.at")
    is_interrupted = has_later_time(previous_edit_at, "_last_start") | (
        has_later_time(previous_edit_at, "_reach") & ~has_later_time(edit_at, "_reach")
    )
    is_repeat = F.col("_last_edit.state").eqNullSafe(F.col("_edit.state"))
    continues_version = (
        is_repeat & ~has_later_time(previous_edit_at, "_held_to") & ~is_interrupted
    )
    return (
        F.col("_edit.state").isNotNull()
        & ~has_later_time(edit_at, "_held_to")
        & ~continues_version
    )
