"""Backfill a stored table from an archive of snapshots.

Each table version records the snapshots it has loaded, so an interrupted backfill resumes at the
first missing snapshot and a rerun loads only new ones. Snapshots are assumed to be complete; only
``merge_snapshots_into_history`` accepts additional rows for a snapshot that is already loaded.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SNAPSHOT_AT
from tablesync.errors import InvalidLoadError
from tablesync.operators.archive import BATCH, Archive, SnapshotFeed
from tablesync.operators.calendar import STEP, Calendar
from tablesync.operators.churn import compute_pairwise_churn
from tablesync.operators.history import Scd2Load
from tablesync.operators.ledger import Ledger, build_history_from_snapshots
from tablesync.operators.loads import BaseLoad
from tablesync.operators.ordered import (
    count_before,
    max_before,
    next_row,
    apply_global_window,
)
from tablesync.operators.replay import ReplayFn, replay_merges
from tablesync.plans.loads import (
    LAST_KEY,
    LOADED_AT,
    require_load_time_after_versions,
    stage_load,
    store_load_result,
)
from tablesync.sources.literal import create_literal_df
from tablesync.sources.table import (
    CHANGES,
    CLOSED_ROWS,
    QUARANTINE,
    REJECTED_SNAPSHOTS,
    ROWS,
    SNAPSHOTS,
    Draft,
    Table,
    TableVersion,
)
from tablesync.sources.workspace import staged

_log = logging.getLogger(__name__)

# Output where a guarded backfill records whether each snapshot was accepted or rejected.
GUARD_RESULTS = "verdicts"
_GUARD_RESULT_SCHEMA = (
    "snapshot_at timestamp_ntz, inserts long, updates long, deletes long, "
    "accepted boolean, target_rows long"
)
_GUARDED_SNAPSHOTS_PER_COMMIT = 8


def get_snapshot_calendar(version: TableVersion, output: str = SNAPSHOTS) -> Calendar:
    """Return a version's loaded snapshots, or its rejected ones with ``REJECTED_SNAPSHOTS``."""
    timestamps = version.output_if_any(output)
    return Calendar.at(version.spark) if timestamps is None else Calendar(timestamps)


def record_snapshots(draft: Draft, calendar: Calendar) -> Draft:
    """Add the calendar's snapshots to those the draft records as loaded."""
    if calendar:
        draft.write(SNAPSHOTS, (get_snapshot_calendar(draft.base) | calendar).instants)
        latest_snapshot_at = calendar.last.isoformat()
        draft.properties[LOADED_AT] = max(
            draft.properties.get(LOADED_AT, latest_snapshot_at), latest_snapshot_at
        )
    return draft


def backfill(
    table: Table, archive: Archive, replay_fn: ReplayFn, snapshots_per_commit: int = 32
) -> TableVersion:
    """Load the archive's new snapshots in batches, using a function from ``operators.replay``.

    The change log and the quarantine accumulate across batches.
    """
    for batch in _iter_pending_batches(table, archive, snapshots_per_commit):
        _replay_into_draft(table.draft(), batch, replay_fn).commit()
    return table.latest()


def load_snapshots_sequentially(
    table: Table, archive: Archive, load: BaseLoad
) -> TableVersion:
    """Load the archive's new snapshots one at a time, committing a version for each.

    This is slower than ``backfill``, but supports any load type, change detector and delete policy.
    """
    load = replace(load, redelivered=True)
    for batch in _iter_pending_batches(table, archive, size=1):
        if isinstance(load, Scd2Load):
            load = replace(load, as_of=batch.calendar.last or datetime.min)
        source = batch.rows.select(*archive.feed.columns).drop(SNAPSHOT_AT)
        record_snapshots(stage_load(table, source, load), batch.calendar).commit()
    return table.latest()


def guarded_backfill(
    table: Table, archive: Archive, max_delete_share: float = 0.2
) -> TableVersion:
    """Merge the archive's new snapshots, rejecting any that exceed the delete threshold.

    A truncated extract is indistinguishable from a mass delete. Each snapshot is compared with the
    last accepted one before it is applied, and every decision is written to ``GUARD_RESULTS``.
    """
    threshold = Fraction(str(max_delete_share))
    for batch in _iter_pending_batches(table, archive, _GUARDED_SNAPSHOTS_PER_COMMIT):
        draft = table.draft()
        pairwise_churn = compute_pairwise_churn(batch, draft.base.output_if_any(ROWS))
        results, accepted, last_accepted_step = [], [], 0
        for step, snapshot_at in enumerate(batch.calendar, start=1):
            churn = pairwise_churn[last_accepted_step, step]
            is_accepted = churn.deletes <= threshold * churn.rows_before
            row_count = churn.rows_after if is_accepted else churn.rows_before
            results.append(
                (
                    snapshot_at,
                    churn.inserts,
                    churn.updates,
                    churn.deletes,
                    is_accepted,
                    row_count,
                )
            )
            if is_accepted:
                accepted.append(snapshot_at)
                last_accepted_step = step
            else:
                _log.warning(
                    "snapshot %s is refused for deleting too much: %s",
                    snapshot_at,
                    churn,
                )

        draft.carry(GUARD_RESULTS).write(
            GUARD_RESULTS, create_literal_df(table.spark, results, _GUARD_RESULT_SCHEMA)
        )
        draft.write(
            REJECTED_SNAPSHOTS,
            draft.read(GUARD_RESULTS).where(~F.col("accepted")).select(SNAPSHOT_AT),
        )
        _replay_into_draft(
            draft, batch.only(Calendar.at(table.spark, accepted)), replay_merges
        ).commit()
    return table.latest()


def rebuild_history(
    table: Table, archive: Archive, tracked_columns: Sequence[str] | None = None
) -> TableVersion:
    """Rebuild an SCD2 history from the full archive and quarantine invalid rows.

    Only a change in ``tracked_columns`` (all value columns by default) opens a new version.
    """
    outputs = {
        ROWS: lambda: build_history_from_snapshots(archive, tracked_columns),
        QUARANTINE: archive.unusable,
    }
    return table.draft().write_all(outputs).commit()


def merge_snapshots_into_history(table: Table, incoming: Archive) -> TableVersion:
    """Merge snapshots of any date into a stored history without rereading other snapshots.

    A backdated snapshot splits versions it conflicts with and merges those it makes contiguous. The
    history must be empty or built by this function; otherwise the contents of previously loaded
    snapshots cannot be derived from it.
    """
    draft = table.draft()
    history = draft.base.output_if_any(ROWS)
    loaded = get_snapshot_calendar(draft.base)
    if history is not None and not loaded and not history.isEmpty():
        raise InvalidLoadError(
            "the history has no record of the snapshots that it was built from"
        )
    ledger = Ledger.of_history(history, incoming.feed, loaded).absorb(incoming)
    return record_snapshots(
        draft.write(ROWS, ledger.dated_runs()), incoming.calendar
    ).commit()


def load_in_arrival_order(
    table: Table, snapshots: DataFrame, feed: SnapshotFeed, arrival: str
) -> TableVersion:
    """Build a history from complete snapshots, ordered by each snapshot's earliest arrival time.

    The history is committed before a backdated snapshot is read, then corrected using only that
    snapshot. Consecutive snapshots that are all in order, or all backdated, are merged as one batch.
    """
    archive = Archive.of(snapshots, feed)
    first_arrivals = snapshots.groupBy(SNAPSHOT_AT).agg(F.min(arrival).alias(arrival))
    pending = staged(
        first_arrivals.join(
            get_snapshot_calendar(table.latest()).instants, SNAPSHOT_AT, "left_anti"
        )
    )

    order_by = [arrival, SNAPSHOT_AT]
    snapshot_at = F.col(SNAPSHOT_AT)
    is_backdated = (snapshot_at < F.col("_newest")).eqNullSafe(True).alias("backdated")
    pending = staged(
        apply_global_window(pending, order_by, _newest=max_before(snapshot_at))
    )
    pending = staged(
        apply_global_window(pending, order_by, _next=next_row(is_backdated))
    )
    batch_id = count_before(is_backdated != F.col("_next.backdated"))
    for batch in archive.in_batches(
        staged(apply_global_window(pending, order_by, **{BATCH: batch_id}))
    ):
        merge_snapshots_into_history(table, batch)
    return (
        table.latest()
        if table.latest_number()
        else merge_snapshots_into_history(table, archive)
    )


def _iter_pending_batches(
    table: Table, archive: Archive, size: int
) -> Iterator[Archive]:
    """Yield pending snapshots in batches. A new table always gets one, so that it is created."""
    latest = table.latest()
    if latest.number:
        loaded = get_snapshot_calendar(latest)
        archive = archive.only(
            archive.calendar
            - (loaded | get_snapshot_calendar(latest, REJECTED_SNAPSHOTS))
        )
        if not archive.calendar:
            return
        if loaded and (first_pending := archive.calendar.first) < loaded.last:
            raise InvalidLoadError(
                f"snapshot {first_pending} is older than the loaded {loaded.last}"
            )
    if len(archive.calendar) <= size:
        yield archive
    else:
        batch_id = F.floor((F.col(STEP) - 1) / size).alias(BATCH)
        yield from archive.in_batches(
            archive.calendar.entries.select(SNAPSHOT_AT, batch_id)
        )


def _replay_into_draft(draft: Draft, archive: Archive, replay_fn: ReplayFn) -> Draft:
    target = draft.base.output_if_any(ROWS)
    draft.carry(CLOSED_ROWS, CHANGES, QUARANTINE)
    if target is not None and not archive.calendar:
        return draft.carry(ROWS)
    require_load_time_after_versions(draft.base, archive.calendar.first)
    result = replay_fn(archive, target, draft.properties.get(LAST_KEY, 0))
    return record_snapshots(store_load_result(draft, result), archive.calendar)
