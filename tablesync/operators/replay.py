"""Replay a sequence of snapshot loads in a single pass.

Loading n snapshots sequentially shuffles and rewrites the target n times. The result for each key
depends only on its runs of equal values, so a single shuffle of the archive is sufficient.
Each replay resumes from the target of an earlier replay, or starts from None. Target-only
columns are preserved on existing rows and are null on new rows.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import (
    IS_CURRENT,
    SNAPSHOT_AT,
    STATUS,
    SURROGATE_KEY,
    VALID_FROM,
    VALID_TO,
    Action,
    Status,
)
from tablesync.errors import InvalidLoadError
from tablesync.functions.validity import version_end_columns, is_current
from tablesync.operators.archive import Archive, SnapshotFeed
from tablesync.operators.history import append_closed_versions
from tablesync.operators.keys import get_max_surrogate_key
from tablesync.operators.matching import OUTRANKED, SOURCE_ID
from tablesync.operators.merge import change_log_columns
from tablesync.operators.outcome import (
    DISPOSITION,
    LOGGED_ACTION,
    Disposition,
    LoadResult,
)
from tablesync.operators.rows import update_rows
from tablesync.operators.schemas import align_types, require_columns
from tablesync.operators.timeline import (
    FOLLOWED,
    FOLLOWS,
    START,
    STOP,
    along,
    includes_last_snapshot,
    is_from_target,
    merge_adjacent_intervals,
)

CHANGED_AT = "changed_at"
INSERTED_AT = "inserted_at"

ReplayFn = Callable[[Archive, DataFrame | None, int], LoadResult]

_METADATA_COLUMN_TYPES = {
    SURROGATE_KEY: "long",
    STATUS: "string",
    IS_CURRENT: "string",
    **dict.fromkeys([CHANGED_AT, INSERTED_AT, VALID_FROM, VALID_TO], "timestamp_ntz"),
}


def replay_merges(
    archive: Archive, target: DataFrame | None = None, last_key: int = 0
) -> LoadResult:
    """Replay merges on a shared key, with hard deletes.

    ``changed_at`` is the timestamp of the snapshot that last wrote the row. The change log contains
    the entries from all loads, each with its ``snapshot_at``.
    """
    feed = archive.feed
    archive, target, extra_columns = _prepared(
        archive, target, [*feed.data, STATUS, CHANGED_AT]
    )
    observations, group_keys = archive.sightings(target)
    runs = merge_adjacent_intervals(
        observations,
        group_keys,
        feed.values,
        from_first=[STATUS, CHANGED_AT, *extra_columns],
    )
    never_deleted = F.bool_and(is_from_target() | F.col(FOLLOWS)).over(
        along(group_keys)
    )
    runs = runs.withColumns(
        {
            n: F.when(never_deleted, F.first(n).over(along(group_keys)))
            for n in extra_columns
        }
    )

    def build_event(disposition: Column, action: Column, timestamp: Column) -> Column:
        return F.struct(
            disposition.alias(DISPOSITION),
            action.alias(LOGGED_ACTION),
            timestamp.alias("_at"),
        )

    from_target = is_from_target()
    in_last_snapshot = includes_last_snapshot()
    start_event = build_event(
        F.when(~in_last_snapshot, Disposition.REMOVED)
        .when(from_target, Disposition.KEPT)
        .otherwise(Disposition.WRITTEN),
        F.when(F.col(FOLLOWS), Action.UPDATE).when(~from_target, Action.INSERT),
        _run_start_time(CHANGED_AT),
    )
    delete_action = F.when(~in_last_snapshot & ~F.col(FOLLOWED), Action.DELETE)
    end_event = build_event(F.lit(Disposition.REMOVED), delete_action, F.col(STOP))
    outcome = (
        runs.select("*", F.inline(F.array(start_event, end_event)))
        .where(
            F.col(LOGGED_ACTION).isNotNull() | (F.col(DISPOSITION) == Disposition.KEPT)
        )
        .withColumns(
            {STATUS: _resolve_status(F.col(FOLLOWS)), CHANGED_AT: F.col("_at")}
        )
        .select(*target.columns, DISPOSITION, LOGGED_ACTION)
    )
    log_columns = [
        F.col(CHANGED_AT).alias(SNAPSHOT_AT),
        *change_log_columns(feed.data, soft_deletes=False),
    ]
    return LoadResult(outcome, target.columns, log_columns, previous_last_key=last_key)


def replay_dimension_loads(
    archive: Archive, target: DataFrame | None = None, last_key: int = 0
) -> LoadResult:
    """Replay dimension loads by natural key, with hard deletes.

    Each period in which a key is continuously present gets one surrogate key, even if it ends by
    the last snapshot. ``inserted_at`` is the first snapshot of that period. If the target has
    duplicate keys, the row with the highest surrogate key is matched and the rest are unchanged.
    """
    feed = _get_ranked_feed(archive)
    columns = [SURROGATE_KEY, *feed.data, STATUS, INSERTED_AT]
    archive, target, extra_columns = _prepared(archive, target, columns)
    observations, group_keys = archive.ranked_sightings(target)
    from_first = [SURROGATE_KEY, STATUS, INSERTED_AT, SOURCE_ID, *extra_columns]
    runs = merge_adjacent_intervals(observations, group_keys, feed.values, from_first)
    periods = merge_adjacent_intervals(
        runs.withColumn("_overwritten", F.col(FOLLOWS)), group_keys, [], from_first
    )

    from_target = is_from_target()
    in_last_snapshot = includes_last_snapshot()
    classified_df = periods.where(
        in_last_snapshot | ~from_target | F.col(OUTRANKED)
    ).withColumns(
        {
            DISPOSITION: F.when(from_target, Disposition.WRITTEN)
            .when(in_last_snapshot, Disposition.UNKEYED)
            .otherwise(Disposition.FLEETING),
            STATUS: _resolve_status(F.col("_overwritten")),
            INSERTED_AT: _run_start_time(INSERTED_AT),
        }
    )
    return _build_load_result(classified_df, feed, target, [START, SOURCE_ID], last_key)


def replay_history_loads(
    archive: Archive, target: DataFrame | None = None, last_key: int = 0
) -> LoadResult:
    """Replay SCD Type 2 loads by natural key, each effective at its snapshot timestamp.

    Each run becomes a version. If the target has several current versions of a key, the one with
    the highest surrogate key is matched and the rest are closed at the first snapshot.
    """
    feed = _get_ranked_feed(archive)
    columns = [SURROGATE_KEY, *feed.data, STATUS, VALID_FROM, VALID_TO, IS_CURRENT]
    archive, target, extra_columns = _prepared(archive, target, columns)
    observations, group_keys = archive.ranked_sightings(target.where(is_current()))
    from_first = [SURROGATE_KEY, STATUS, VALID_FROM, SOURCE_ID, *extra_columns]
    runs = merge_adjacent_intervals(observations, group_keys, feed.values, from_first)

    from_target = is_from_target()
    in_last_snapshot = includes_last_snapshot()
    end_columns = version_end_columns(F.col(STOP), succeeded=F.col(FOLLOWED))
    versions = update_rows(
        runs, ~(from_target & in_last_snapshot), {STATUS: end_columns.pop(STATUS)}
    ).withColumns(
        {
            DISPOSITION: F.when(~from_target, Disposition.UNKEYED)
            .when(in_last_snapshot, Disposition.KEPT)
            .otherwise(Disposition.CLOSED),
            VALID_FROM: _run_start_time(VALID_FROM),
            **end_columns,
        }
    )
    result = _build_load_result(
        versions, feed, target, [START, FOLLOWS, SOURCE_ID], last_key
    )
    return replace(result, outcome=append_closed_versions(result.outcome, target))


def _get_ranked_feed(archive: Archive) -> SnapshotFeed:
    if archive.feed.source_id is None:
        raise InvalidLoadError(
            "a replay by natural key needs a source_id to rank and number rows"
        )
    return archive.feed


def _prepared(
    archive: Archive, target: DataFrame | None, columns: list[str]
) -> tuple[Archive, DataFrame, list[str]]:
    """Return the archive and target with aligned types, plus the target-only column names."""
    data_columns = archive.feed.data
    if target is None:
        null_columns = {
            n: F.lit(None).cast(_METADATA_COLUMN_TYPES[n])
            for n in columns
            if n not in data_columns
        }
        return (
            archive,
            archive.rows.select(*data_columns)
            .limit(0)
            .withColumns(null_columns)
            .select(*columns),
            [],
        )
    require_columns(target, columns, "target")
    archive_df, target = align_types(archive.rows, target, data_columns)
    return (
        replace(archive, rows=archive_df),
        target,
        [n for n in target.columns if n not in columns],
    )


def _run_start_time(target_column: str) -> Column:
    """Return a run's start time: ``target_column`` for target rows, else its first snapshot."""
    return F.when(is_from_target(), F.col(target_column)).otherwise(F.col(START))


def _resolve_status(is_overwritten: Column) -> Column:
    default_status = F.coalesce(STATUS, F.lit(Status.INSERTED))
    return F.when(is_overwritten, Status.UPDATED).otherwise(default_status)


def _build_load_result(
    classified_df: DataFrame,
    feed: SnapshotFeed,
    target: DataFrame,
    key_order: list[str],
    last_key: int,
) -> LoadResult:
    disposition = F.when(
        F.col(OUTRANKED) & ~is_from_target(), Disposition.SET_ASIDE
    ).otherwise(F.col(DISPOSITION))
    id_columns = F.col(SOURCE_ID).alias(feed.source_id), F.col(START).alias(SNAPSHOT_AT)
    return LoadResult(
        classified_df.select(
            *target.columns, disposition.alias(DISPOSITION), *key_order
        ),
        target.columns,
        quarantine_columns=[*id_columns, *feed.data],
        key_order=key_order,
        previous_last_key=get_max_surrogate_key(target, last_key),
    )
