"""Streaming consumers for full snapshots whose rows arrive incrementally and in any order.

A partial snapshot is indistinguishable from a mass deletion, so rows of the latest snapshot are
buffered until its completion marker arrives or a newer snapshot begins. The cost of buffering is
proportional to the batch size. Rows of older snapshots are applied in the batch they arrive in.

To support late data, the table stores a ``Ledger`` of every snapshot's contents. Folders of closed
runs are reread only if the incoming snapshots date back to where those runs end. An in-order
snapshot therefore reads only the open runs, and late rows recompute only their own keys.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablesync.conventions import (
    IS_CURRENT,
    OPEN_END_TIMESTAMP,
    SNAPSHOT_AT,
    STATUS,
    VALID_FROM,
    VALID_TO,
)
from tablesync.errors import InvalidLoadError
from tablesync.functions.comparable import row_comparison_key
from tablesync.functions.times import timestamp_ntz_literal
from tablesync.functions.validity import version_end_columns
from tablesync.operators.archive import Archive, SnapshotFeed
from tablesync.operators.calendar import Calendar
from tablesync.operators.grouping import SORT_PREFIX_HASH
from tablesync.operators.ledger import Ledger
from tablesync.operators.merge import MergeLoad
from tablesync.operators.rows import with_defaults
from tablesync.operators.skew import get_sample_rate
from tablesync.operators.timeline import (
    FOLLOWED,
    FOLLOWS,
    START,
    STOP,
    along,
    includes_last_snapshot,
)
from tablesync.plans.backfills import record_snapshots, get_snapshot_calendar
from tablesync.sources.files import (
    ParquetFiles,
    PartitionedFiles,
    require_stored_columns,
)
from tablesync.sources.literal import create_literal_df
from tablesync.sources.table import (
    CLOSED_ROWS,
    QUARANTINE,
    ROWS,
    Draft,
    Table,
    TableVersion,
)
from tablesync.sources.workspace import staged
from tablesync.streaming.batches import publish_batches

# Auxiliary outputs: the ledger, the buffered rows and summary of the latest snapshot while it is
# incomplete, and the target's rows from before the stream started.
OPEN_RUNS = "open_runs"
CLOSED_RUNS = "closed_runs"
WAITING = "waiting"
WAITING_OUTLINE = "waiting_outline"
INITIAL_ROWS = "starting_rows"

# Table version properties: the pending snapshot's timestamp and, for each folder of closed runs,
# an upper bound on their end times.
PENDING_SNAPSHOT = "waiting_snapshot"
CLOSED_BY = "closed_by"

_ONE_MICROSECOND = timedelta(microseconds=1)


def create_completion_marker(
    spark: SparkSession, schema: StructType, snapshot_at: datetime
) -> DataFrame:
    """Create the row a producer writes to end a snapshot: all null except for ``snapshot_at``."""
    marker = create_literal_df(spark, [(snapshot_at,)], f"{SNAPSHOT_AT} timestamp_ntz")
    return with_defaults(marker, schema, {})


class _LedgerRevision:
    """Incoming snapshot rows and the subset of the stored ledger they can affect."""

    def __init__(self, draft: Draft, incoming: Archive, known_snapshots: Calendar):
        self.draft = draft
        self.delivery = incoming
        self.known = known_snapshots
        self.since = incoming.calendar.first or OPEN_END_TIMESTAMP
        self.is_timely = not self.known or self.known.last < self.since

        base = draft.base
        folders = (
            base.outputs[CLOSED_RUNS].folders if CLOSED_RUNS in base.outputs else ()
        )
        end_times = map(datetime.fromisoformat, base.properties.get(CLOSED_BY, []))
        self.untouched = {
            folder: end for folder, end in zip(folders, end_times) if end < self.since
        }
        self.reopened = self.closed = None
        if open_runs := base.outputs.get(OPEN_RUNS):
            affected_folders = tuple(
                folder for folder in folders if folder not in self.untouched
            )
            self.reopened = ParquetFiles(
                open_runs.folders + affected_folders, open_runs.schema
            ).read(base.spark)
            self.closed = ParquetFiles(affected_folders, open_runs.schema)

    @cached_property
    def late_keys(self) -> DataFrame | None:
        """The distinct incoming keys, or None if there is a new snapshot, which affects every key."""
        incoming_snapshots = self.delivery.calendar
        if (
            self.is_timely
            or incoming_snapshots.ends_after(self.known)
            or incoming_snapshots - self.known
        ):
            return None
        return staged(self.delivery.rows.select(*self.delivery.feed.keys).distinct())

    def concerned(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are affected by the incoming data."""
        keys_df = self.late_keys
        return df if keys_df is None else df.join(keys_df, keys_df.columns, "left_semi")

    def unconcerned(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not affected by the incoming data."""
        keys_df = self.late_keys
        return (
            df.limit(0)
            if keys_df is None
            else df.join(keys_df, keys_df.columns, "left_anti")
        )

    @property
    def ledger(self) -> Ledger:
        """The runs that can change: those of affected keys that end at or after ``since``."""
        runs = self.reopened and self.concerned(self.reopened.where(self._is_recent()))
        return Ledger(runs, self.delivery.feed, self.known)

    def store(self, runs: DataFrame, run_type: Column) -> PartitionedFiles:
        """Write the new runs and the rest of the reopened folders, partitioned by age and type."""
        if self.reopened is not None and not self.is_timely:
            unaffected_runs = self.unconcerned(self.reopened.where(self._is_recent()))
            # Open runs are always recent, so only the closed folders can contain old runs.
            old_runs = self.closed.read(runs.sparkSession).where(~self._is_recent())
            runs = runs.unionByName(unaffected_runs).unionByName(old_runs)
        age = F.when(self._is_recent(), "recent").otherwise("old")
        partition = F.when(includes_last_snapshot(), "open").otherwise(
            F.concat_ws("_", age, run_type)
        )
        written_files = self.draft.write_split(
            runs.withColumn("_part", partition), "_part"
        )

        latest_snapshot = max(
            filter(None, [self.known.last, self.delivery.calendar.last]), default=None
        )
        end_times = self.untouched | {
            folder: (
                self.since - _ONE_MICROSECOND
                if name.startswith("old")
                else latest_snapshot
            )
            for name, folder in written_files.folders.items()
            if name != "open"
        }
        self.draft.link(OPEN_RUNS, written_files.part(["open"], runs.columns))
        self.draft.link(CLOSED_RUNS, ParquetFiles(tuple(end_times), runs.schema))
        self.draft.properties[CLOSED_BY] = [
            end.isoformat() for end in end_times.values()
        ]
        return written_files

    def _is_recent(self) -> Column:
        return F.col(STOP) >= timestamp_ntz_literal(self.since)


@dataclass(frozen=True)
class SnapshotStreamConsumer(ABC):
    """Loads a stream of snapshot rows into a table. Must be the table's only writer."""

    table: Table
    feed: SnapshotFeed

    def follow(
        self, snapshots: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        A Parquet file missing a feed column fails the stream until the file is replaced.
        """
        return publish_batches(
            snapshots.select(*self.feed.columns),
            self.table,
            self._land,
            trigger_interval,
        )

    def settle(self) -> TableVersion:
        """Commit the pending snapshot without its completion marker. Stop the stream first."""
        draft = self.table.draft()
        if not draft.properties.pop(PENDING_SNAPSHOT, None):
            return draft.base
        self._apply(
            draft, *self._waiting_in(draft.base), get_snapshot_calendar(draft.base)
        )
        return draft.commit()

    def _land(self, draft: Draft, batch_df: DataFrame) -> None:
        require_stored_columns(batch_df)
        base, snapshot_at = draft.base, F.col(SNAPSHOT_AT)
        prev_pending_at = draft.properties.pop(PENDING_SNAPSHOT, None)
        prev_pending_at = prev_pending_at and datetime.fromisoformat(prev_pending_at)
        summary_df = self._outline(batch_df, seed=base.number)
        min_snapshot_at, max_snapshot_at, max_marker_at, null_count = summary_df.agg(
            F.min(snapshot_at),
            F.max(snapshot_at),
            F.max(F.when(F.col("_marker"), snapshot_at)),
            F.count_if(snapshot_at.isNull()),
        ).first()
        if null_count:
            raise InvalidLoadError(f"some rows have no {SNAPSHOT_AT}")

        known_snapshots = get_snapshot_calendar(base)
        latest_snapshot = max(
            filter(None, [max_snapshot_at, prev_pending_at]), default=None
        )
        latest_complete = max(
            filter(None, [max_marker_at, known_snapshots.last]), default=datetime.min
        )
        pending_at = (
            latest_snapshot
            if latest_snapshot and latest_snapshot > latest_complete
            else None
        )
        is_pending = (
            snapshot_at.eqNullSafe(timestamp_ntz_literal(pending_at))
            if pending_at
            else F.lit(False)
        )

        ready_df = batch_df.where(~is_pending)
        if prev_pending_at:
            buffered_df, buffered_summary_df = self._waiting_in(base)
            summary_df = summary_df.unionByName(buffered_summary_df)
            ready_df = (
                ready_df
                if prev_pending_at == pending_at
                else ready_df.unionByName(buffered_df)
            )
        if {min_snapshot_at, prev_pending_at} <= {
            None,
            pending_at,
        } and OPEN_RUNS in base.outputs:
            draft.carry(*set(base.outputs) - {WAITING, WAITING_OUTLINE})
        else:
            self._apply(draft, ready_df, summary_df.where(~is_pending), known_snapshots)
        if pending_at:
            draft.carry(*[WAITING] if prev_pending_at == pending_at else [])
            draft.write(WAITING, batch_df.where(is_pending))
            draft.write(WAITING_OUTLINE, summary_df.where(is_pending))
            draft.properties[PENDING_SNAPSHOT] = pending_at.isoformat()

    def _outline(self, df: DataFrame, seed: int) -> DataFrame:
        """Summarize what is needed before applying rows: snapshot times, markers and sampled keys.

        Every scan of a micro-batch decodes all its columns, so all three are computed in one pass.
        Each sampled key keeps its random value so that ``distinct`` does not collapse repeated keys.
        """
        is_sampled = F.col("_draw") < get_sample_rate(df.sparkSession)
        sampled_key = F.when(is_sampled, F.struct("_draw", *self.feed.keys)).alias(
            "_sampled"
        )
        df = df.withColumns({"_marker": self._is_marker(), "_draw": F.rand(seed)})
        return staged(df.select(SNAPSHOT_AT, "_marker", sampled_key).distinct())

    def _waiting_in(self, version: TableVersion) -> tuple[DataFrame, DataFrame]:
        """Return the buffered rows and their summary, recomputing the summary if none was stored."""
        buffered_df = version.output(WAITING)
        return buffered_df, version.output_if_any(WAITING_OUTLINE) or self._outline(
            buffered_df, version.number
        )

    def _is_marker(self) -> Column:
        not_null_flags = [
            F.col(name).isNotNull() for name in self.feed.columns if name != SNAPSHOT_AT
        ]
        return ~F.array_contains(F.array(*not_null_flags), True)

    def _apply(
        self,
        draft: Draft,
        df: DataFrame,
        summary_df: DataFrame,
        known_snapshots: Calendar,
    ) -> None:
        sample_df = summary_df.where(F.col("_sampled").isNotNull()).select(
            SNAPSHOT_AT, "_sampled.*"
        )
        incoming = Archive.of(
            df.where(~self._is_marker()), self.feed, summary_df, sample_df
        )
        self._revise(_LedgerRevision(draft, incoming, known_snapshots))
        record_snapshots(draft, incoming.calendar)

    @abstractmethod
    def _revise(self, revision: _LedgerRevision) -> None:
        """Apply the incoming rows and write the updated ledger and table content."""


class MirrorStreamConsumer(SnapshotStreamConsumer):
    """Maintains a shared-key target with tombstones, as if full snapshots were merged in order."""

    def _revise(self, revision: _LedgerRevision) -> None:
        draft = revision.draft
        incoming = revision.delivery
        base_outputs = revision.draft.base.outputs
        ledger = revision.ledger.absorb(incoming)
        runs = revision.store(ledger.runs.select(*ledger.columns), F.lit("runs")).rows

        source_df = incoming.rows.select(*self.feed.data)
        empty_files = ParquetFiles(
            (), MergeLoad(self.feed.keys).empty_target(source_df).schema
        )
        target_df = base_outputs.get(ROWS, empty_files).read(self.table.spark)
        draft.link(
            INITIAL_ROWS,
            base_outputs.get(INITIAL_ROWS, base_outputs.get(ROWS, empty_files)),
        )
        if revision.is_timely:
            since = timestamp_ntz_literal(revision.since)
            runs = runs.where(F.col(STOP) > since).withColumn(
                START, F.greatest(START, since)
            )
            draft.write(
                ROWS, Ledger(runs, self.feed, incoming.calendar).merged_into(target_df)
            )
        else:
            # A row's status depends on its second-to-last run, however long ago that run ended.
            runs = revision.concerned(
                draft.read(OPEN_RUNS).union(draft.read(CLOSED_RUNS))
            )
            initial_df = revision.concerned(draft.read(INITIAL_ROWS))
            merged_df = replace(ledger, runs=runs).merged_into(initial_df)
            draft.write(ROWS, merged_df.unionByName(revision.unconcerned(target_df)))


class HistoryStreamConsumer(SnapshotStreamConsumer):
    """Maintains an SCD Type 2 history, as if full snapshots were loaded in order.

    Rows with an incomplete key and rows outranked by a duplicate of the same key are quarantined.
    The history needs no separate files: the last run of each version also stores that version.
    """

    def _revise(self, revision: _LedgerRevision) -> None:
        draft = revision.draft
        incoming = revision.delivery
        prev_ledger = revision.ledger
        if (
            prev_ledger.runs is None
            and ROWS in draft.base.outputs
            and not draft.base.rows().isEmpty()
        ):
            raise InvalidLoadError("a history that follows a stream has to start empty")
        draft.carry(QUARANTINE).write(QUARANTINE, prev_ledger.unusable(incoming))

        ledger = self._with_stand_ins(prev_ledger, revision.since).absorb(incoming)
        run_type = F.when(F.col("_ends_version"), "versions").otherwise("runs")
        written_files = revision.store(self._with_versions(ledger), run_type)

        columns = [*self.feed.data, STATUS, VALID_FROM, VALID_TO, IS_CURRENT]
        current_files = written_files.part(["open"], columns)
        closed_folders = [
            name
            for name in draft.files(CLOSED_RUNS).folders
            if name.endswith("versions")
        ]
        draft.link(ROWS, current_files).link(
            CLOSED_ROWS, ParquetFiles(tuple(closed_folders), current_files.schema)
        )

    def _with_stand_ins(self, ledger: Ledger, since: datetime) -> Ledger:
        """Add one null-rank placeholder run covering a version's runs that ended before ``since``."""
        if ledger.runs is None or not self.feed.rank:
            return ledger
        needs_placeholder = (F.col(VALID_FROM) < F.col(START)) & (
            F.col(START) < timestamp_ntz_literal(since)
        )
        placeholder_flags = F.when(needs_placeholder, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        placeholder_values = {
            START: F.col(VALID_FROM),
            STOP: F.col(START),
            **dict.fromkeys(self.feed.rank),
        }
        column_overrides = {
            name: F.when(F.col("_stands_in"), value).otherwise(F.col(name))
            for name, value in placeholder_values.items()
        }
        runs = ledger.runs.withColumn(
            "_stands_in", F.explode(placeholder_flags)
        ).withColumns(column_overrides)
        return replace(ledger, runs=runs.drop("_stands_in"))

    def _with_versions(self, ledger: Ledger) -> DataFrame:
        """Add each run's version validity so far and an end-of-version flag; drop placeholders."""
        runs = ledger.runs
        window = along(
            [
                name
                for name in (SORT_PREFIX_HASH, *self.feed.keys)
                if name in runs.columns
            ]
        )
        comparison_key = row_comparison_key(
            runs.schema[name] for name in self.feed.values
        )
        boundary_flags = {
            "_opens_version": ~(
                F.col(FOLLOWS)
                & F.lag(comparison_key).over(window).eqNullSafe(comparison_key)
            ),
            "_ends_version": ~(
                F.col(FOLLOWED)
                & F.lead(comparison_key).over(window).eqNullSafe(comparison_key)
            ),
        }
        version_columns = {
            VALID_FROM: F.max(F.when(F.col("_opens_version"), F.col(START))).over(
                window
            ),
            **version_end_columns(F.col(STOP), succeeded=F.col(FOLLOWED)),
        }
        runs = runs.withColumns(boundary_flags).withColumns(version_columns)
        runs = runs.dropna(subset=self.feed.rank) if self.feed.rank else runs
        return runs.select(*ledger.columns, *version_columns, "_ends_version")
