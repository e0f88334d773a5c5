"""History tables without surrogate keys, which can therefore be corrected retroactively.

A ledger stores each key's intervals of unchanged values. Together with its calendar, it fully
describes every snapshot in roughly the space of one. It can therefore ingest late-arriving rows
and backdated snapshots, in any order, without access to the full archive.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import (
    IS_CURRENT,
    OPEN_END_TIMESTAMP,
    SNAPSHOT_AT,
    STATUS,
    VALID_FROM,
    VALID_TO,
    Status,
)
from tablesync.functions.comparable import row_comparison_key
from tablesync.functions.times import timestamp_ntz_literal
from tablesync.functions.validity import version_end_columns
from tablesync.operators.archive import Archive, SnapshotFeed
from tablesync.operators.calendar import NEXT_AT, STEP, Calendar
from tablesync.operators.grouping import with_sort_prefix_hash
from tablesync.operators.matching import SOURCE_ID
from tablesync.operators.timeline import (
    FOLLOWED,
    START,
    STOP,
    along,
    target_to_initial_intervals,
    includes_last_snapshot,
    is_from_target,
    merge_adjacent_intervals,
    deduplicate_by_start,
    overlay_observations,
    deduplicate_hot_keys,
)
from tablesync.sources.workspace import staged

_VALIDITY_COLUMNS = [VALID_FROM, VALID_TO, IS_CURRENT]


def build_history_from_snapshots(
    archive: Archive, tracked_columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of an archive, with a status for each version.

    Only a change in ``tracked_columns`` (all value columns by default) opens a new version. Other
    columns are overwritten, so a version holds their values as of its last snapshot. Keys with a
    null field are excluded.
    """
    tracked_columns = (
        archive.feed.values if tracked_columns is None else tracked_columns
    )
    intervals = merge_adjacent_intervals(
        *archive.with_complete_keys().sightings(), tracked_columns
    )
    validity_columns = {
        VALID_FROM: F.col(START),
        **version_end_columns(F.col(STOP), succeeded=F.col(FOLLOWED)),
    }
    return intervals.withColumns(validity_columns).select(
        *archive.feed.data, STATUS, *_VALIDITY_COLUMNS
    )


def with_previous_value(archive: Archive, column: str) -> DataFrame:
    """Return the latest snapshot as SCD Type 3, adding ``previous_<column>`` and ``replaced_at``.

    ``replaced_at`` is null for a key that has only ever had one value. Being absent from a
    snapshot does not count as a value change.
    """
    observations, group_columns = archive.sightings()
    window = along(group_columns)
    previous = F.lag(F.struct(column)).over(window)
    change = F.when(F.col("_before") != F.struct(column), F.struct(START, "_before"))
    latest_df = (
        observations.withColumn("_before", previous)
        .withColumn("_change", F.max(change).over(window))
        .where(includes_last_snapshot())
    )
    return latest_df.select(
        *archive.feed.data,
        F.col("_change._before")[column].alias(f"previous_{column}"),
        F.col("_change")[START].alias("replaced_at"),
    )


@dataclass(frozen=True)
class Ledger:
    """Intervals of unchanged values and the snapshots they span. Excludes keys with a null field.

    Each row of ``runs`` is a timeline interval. With a natural key, an interval also ends when a
    different source row wins deduplication, because a late-arriving row with the same key must be
    ranked against the row that was selected at the time.
    """

    runs: DataFrame | None
    feed: SnapshotFeed
    calendar: Calendar

    @classmethod
    def of_history(
        cls, history_df: DataFrame | None, feed: SnapshotFeed, calendar: Calendar
    ) -> "Ledger":
        """Build a ledger from a history table. This is the inverse of ``dated_runs``."""
        intervals = history_df and history_df.withColumns(
            {START: F.col(VALID_FROM), STOP: F.col(VALID_TO)}
        )
        return cls(intervals, feed, calendar)

    @property
    def columns(self) -> list[str]:
        """The column names of an interval row."""
        return [*self.feed.data, *self.feed.rank, START, STOP]

    def dated_runs(self) -> DataFrame:
        """Return the intervals as a history table without a status column."""
        validity_columns = {
            VALID_FROM: F.col(START),
            **version_end_columns(F.col(STOP), succeeded=F.lit(False)),
        }
        return self.runs.withColumns(validity_columns).select(
            *self.feed.data, *self.feed.rank, *_VALIDITY_COLUMNS
        )

    def precedes(self, batch: Archive) -> bool:
        """Return whether every snapshot in ``batch`` is newer than every snapshot in the ledger."""
        existing, incoming = self.calendar, batch.calendar
        return (
            self.runs is None
            or not (existing and incoming)
            or existing.last < incoming.first
        )

    def absorb(self, batch: Archive) -> "Ledger":
        """Return a ledger that includes ``batch`` as if its rows had always been present.

        The batch may contain new, backdated or partial snapshots, or previously ingested rows.
        """
        rank_columns = self.feed.rank
        is_in_order = self.precedes(batch)
        calendar = (
            batch.calendar if self.runs is None else self.calendar | batch.calendar
        )
        aligned_batch = batch if is_in_order else replace(batch, calendar=calendar)
        valid_batch = aligned_batch.with_complete_keys()
        intervals, group_columns = with_sort_prefix_hash(
            valid_batch.pieces().select(*self.columns), self.feed.keys
        )
        intervals = deduplicate_hot_keys(
            intervals, group_columns, rank_columns, valid_batch.hot_keys(self.feed.keys)
        )
        if self.runs is not None:
            # A stored interval does not cover snapshots that were unknown when it was written.
            batch_calendar = batch.calendar
            runs = (
                self._up_to(batch_calendar.first)
                if is_in_order
                else self._within_known(calendar, batch_calendar)
            )
            runs, _ = with_sort_prefix_hash(runs.select(*self.columns), self.feed.keys)
            intervals = (
                runs.unionByName(intervals)
                if is_in_order
                else overlay_observations(runs, intervals, group_columns)
            )
        runs = merge_adjacent_intervals(
            deduplicate_by_start(intervals, group_columns, rank_columns),
            group_columns,
            [*self.feed.values, *rank_columns],
        )
        return Ledger(runs, self.feed, calendar)

    def unusable(self, batch: Archive) -> DataFrame:
        """Return the batch's rejected rows, plus previously selected rows that it supersedes."""
        candidates = batch.rows.select(*self.feed.columns)
        if self.feed.source_id and not self.precedes(batch):
            late_keys = (
                self.calendar.select_from(candidates)
                .select(*self.feed.keys, SNAPSHOT_AT)
                .distinct()
            )
            existing_rows = (
                staged(late_keys)
                .join(self.runs, list(self.feed.keys))
                .where(
                    (F.col(START) <= F.col(SNAPSHOT_AT))
                    & (F.col(SNAPSHOT_AT) < F.col(STOP))
                )
                .withColumnRenamed(SOURCE_ID, self.feed.source_id)
            )
            candidates = candidates.union(
                staged(existing_rows.select(*candidates.columns))
            )
        return replace(batch, rows=candidates).unusable()

    def merged_into(self, initial_target: DataFrame) -> DataFrame:
        """Return ``initial_target`` after merging in every snapshot in order, with soft deletes.

        Only the last two intervals of each key affect the result. A tombstone whose key reappears
        with unchanged values remains a tombstone.
        """
        initial_intervals = target_to_initial_intervals(
            initial_target.select(*self.feed.data, STATUS), self.calendar.first
        )
        intervals = self.runs.select(*self.columns).unionByName(
            initial_intervals, allowMissingColumns=True
        )
        window = along(self.feed.keys)
        comparison_key = row_comparison_key(
            intervals.schema[name] for name in self.feed.values
        )
        previous = F.lag(F.struct(STOP, STATUS, comparison_key.alias("state"))).over(
            window
        )
        intervals = intervals.withColumns(
            {"_before": previous, "_last": F.lead(START).over(window).isNull()}
        )

        previous = F.col("_before")
        status = (
            F.when(~includes_last_snapshot(), Status.DELETED)
            .when(is_from_target(), F.col(STATUS))
            .when(previous.isNull(), Status.INSERTED)
            .when(previous["state"] != comparison_key, Status.UPDATED)
            .when(previous[STOP] < F.col(START), Status.DELETED)
            .otherwise(previous[STATUS])
        )
        return intervals.where("_last").select(*self.feed.data, status.alias(STATUS))

    def _up_to(self, cutoff: datetime | None) -> DataFrame:
        return self.runs.withColumn(
            STOP, F.least(STOP, timestamp_ntz_literal(cutoff or OPEN_END_TIMESTAMP))
        )

    def _within_known(
        self, merged_calendar: Calendar, batch_calendar: Calendar
    ) -> DataFrame:
        """Split the intervals around the snapshots in ``batch_calendar`` that are new to the ledger.

        Known snapshots belong to the same segment if the same number of new snapshots precedes
        them in ``merged_calendar``.
        """
        if not batch_calendar.ends_after(self.calendar) and len(merged_calendar) == len(
            self.calendar
        ):
            return self.runs
        known_snapshots = self.calendar.entries.select(
            SNAPSHOT_AT, F.struct("*").alias("_known")
        )
        segment_id = (F.col(STEP) - F.col("_known")[STEP]).alias("_stretch")
        segments = staged(
            merged_calendar.entries.join(known_snapshots, SNAPSHOT_AT).select(
                "*", segment_id
            )
        )
        start_segments = segments.select(SNAPSHOT_AT, "_stretch").toDF(START, "_first")
        stop_segments = segments.select(F.col("_known")[NEXT_AT], "_stretch").toDF(
            STOP, "_last"
        )
        segment_bounds = F.min(SNAPSHOT_AT).alias("_from"), F.max(NEXT_AT).alias("_to")
        return (
            self.runs.join(start_segments, START)
            .join(stop_segments, STOP)
            .withColumn("_stretch", F.explode(F.sequence("_first", "_last")))
            .join(segments.groupBy("_stretch").agg(*segment_bounds), "_stretch")
            .withColumns(
                {START: F.greatest(START, "_from"), STOP: F.least(STOP, "_to")}
            )
        )
