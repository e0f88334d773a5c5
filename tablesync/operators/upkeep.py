"""Audit and repair an SCD Type 2 history.

Within a key, versions are ordered by ``valid_from``, then surrogate key. A key with a null field
never matches another key, so each such version is evaluated independently.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import (
    IS_CURRENT,
    REASON,
    STATUS,
    SURROGATE_KEY,
    VALID_FROM,
    VALID_TO,
    Status,
)
from tablesync.functions.comparable import row_comparison_key
from tablesync.functions.times import timestamp_ntz_literal, open_end_literal
from tablesync.functions.validity import (
    current_flag,
    has_valid_interval,
    is_current,
    is_not_current,
    open_version_columns,
)
from tablesync.operators.grouping import any_null, salt_null_keys
from tablesync.operators.ordered import (
    SkewAwareWindow,
    max_after,
    max_before,
    next_row,
    previous_row,
)
from tablesync.operators.rows import delete_rows, update_rows
from tablesync.operators.skew import lookup, with_group_aggregates

SURVIVOR_KEY = "kept_sk"
VERSION_COUNT = "version_count"


def find_integrity_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per version and violated integrity rule.

    ``empty_interval``  the version does not end after it starts
    ``flag_mismatch``   it is flagged as current but is not open-ended, or vice versa
    ``extra_current``   it is current, and so is a later version
    ``overlap``         it starts before an earlier version has ended
    ``no_successor``    it was closed by an update, but no version starts at its end
    ``null_key``        its key has a null field
    """
    df, window = _build_key_window(history, keys)
    scanned_df = window.scan(
        df,
        _earlier_end=max_before(F.col(VALID_TO)),
        _later_current=max_after(is_current()),
    )
    checks = {
        "empty_interval": ~has_valid_interval(),
        "flag_mismatch": is_current() != (F.col(VALID_TO) == open_end_literal()),
        "extra_current": is_current() & F.col("_later_current"),
        "overlap": has_valid_interval() & (F.col("_earlier_end") > F.col(VALID_FROM)),
        "null_key": any_null(keys),
    }
    violated_rules = F.explode(
        F.array(*[F.when(condition, rule) for rule, condition in checks.items()])
    )
    violations_df = scanned_df.select(
        SURROGATE_KEY, violated_rules.alias("fault")
    ).where(F.col("fault").isNotNull())
    no_successor_df = _find_versions_without_successor(history, keys).select(
        SURROGATE_KEY, F.lit("no_successor")
    )
    return violations_df.union(no_successor_df)


def repaired(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Truncate overlaps, correct current flags, and set a ``reason`` on the versions to drop.

    Versions with empty intervals or null bounds are marked to be dropped, as are all but the
    highest surrogate key among versions with the same start. Gaps are not filled.
    """
    df, window = _build_key_window(history.where(has_valid_interval()), keys)
    df = window.scan(df, _next=next_row(VALID_FROM))
    next_start = F.col("_next")[VALID_FROM]
    df = df.withColumn(REASON, F.when(next_start == F.col(VALID_FROM), "same_start"))

    is_retained = F.col(REASON).isNull()
    end_columns = {VALID_TO: next_start, STATUS: F.lit(Status.UPDATED)}
    df = update_rows(df, is_retained & (F.col(VALID_TO) > next_start), end_columns)
    df = update_rows(df, is_retained, {IS_CURRENT: current_flag(F.col(VALID_TO))})
    invalid_df = delete_rows(history, has_valid_interval()).withColumn(
        REASON, F.lit("empty_interval")
    )
    return df.select(*invalid_df.columns).union(invalid_df)


def with_survivor_keys(
    history: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Identify runs of adjacent versions with equal ``value_columns``.

    ``kept_sk`` is set to the surrogate key of the first version in the run, or to null for versions
    that are not part of a run.
    """
    df, window = _build_key_window(history, keys)
    state = row_comparison_key(history.schema[name] for name in value_columns).alias(
        "state"
    )
    start, end = (F.col(bound).alias("at") for bound in (VALID_FROM, VALID_TO))
    df = window.scan(
        df, _before=previous_row(end, state), _after=next_row(start, state)
    )
    df = df.withColumns(
        {
            "_continues": F.col("_before").eqNullSafe(F.struct(start, state)),
            "_continued": F.col("_after").eqNullSafe(F.struct(end, state)),
        }
    )
    run_start = F.when(~F.col("_continues"), F.struct(VALID_FROM, SURROGATE_KEY))
    survivor_key = F.when(F.col("_continues"), F.col("_first")[SURROGATE_KEY]).when(
        F.col("_continued"), F.col(SURROGATE_KEY)
    )
    return window.scan(df, _first=max_before(run_start)).select(
        *history.columns, survivor_key.alias(SURVIVOR_KEY)
    )


def collapse_version_runs(versions: DataFrame) -> DataFrame:
    """Collapse each ``kept_sk`` group into its first version, with the end columns of its last."""
    sort_key = F.struct(VALID_FROM, SURROGATE_KEY)

    def aggregate_column(name: str) -> Column:
        if name == VERSION_COUNT:
            return F.sum(name)
        agg_fn = F.max_by if name in (STATUS, VALID_TO, IS_CURRENT) else F.min_by
        return agg_fn(name, sort_key)

    aggregates = [
        aggregate_column(name).alias(name)
        for name in versions.columns
        if name != SURVIVOR_KEY
    ]
    return versions.groupBy(SURVIVOR_KEY).agg(*aggregates).drop(SURVIVOR_KEY)


def rolled_back(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Roll back to ``timestamp``: delete versions started after it and reopen those closed since."""
    rollback_ts = timestamp_ntz_literal(timestamp)
    retained_df = delete_rows(history, F.col(VALID_FROM) > rollback_ts)
    return update_rows(
        retained_df, F.col(VALID_TO) > rollback_ts, open_version_columns()
    )


def purge_expired_keys(
    history: DataFrame, keys: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Remove the keys that have no current version and ended before ``cutoff``."""
    df, group_keys = salt_null_keys(history, keys, F.col(SURROGATE_KEY))
    has_unexpired_version = F.bool_or(
        ~(
            is_not_current() & (F.col(VALID_TO) < timestamp_ntz_literal(cutoff))
        ).eqNullSafe(True)
    )
    flagged_df = with_group_aggregates(
        df, group_keys, {"_needed": has_unexpired_version}
    )
    return flagged_df.where("_needed").select(*history.columns)


def _build_key_window(
    history: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, SkewAwareWindow]:
    df, group_keys = salt_null_keys(history, keys, F.col(SURROGATE_KEY))
    return df, SkewAwareWindow(df, group_keys, [VALID_FROM, SURROGATE_KEY])


def _find_versions_without_successor(
    history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    start_counts = history.groupBy(*keys, F.col(VALID_FROM).alias(VALID_TO)).count()
    superseded_df = history.where(F.col(STATUS) == Status.UPDATED)
    self_match_count = (F.col(VALID_FROM) == F.col(VALID_TO)).cast("int")
    joined_df = lookup(
        superseded_df,
        start_counts.withColumnRenamed("count", "_begin"),
        [*keys, VALID_TO],
    )
    return joined_df.where(F.coalesce("_begin", F.lit(0)) <= self_match_count)
