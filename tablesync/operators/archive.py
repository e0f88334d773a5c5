"""An archive of full snapshots stored in one table and identified by ``snapshot_at``."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.conventions import REASON, SNAPSHOT_AT, SURROGATE_KEY
from tablesync.operators.calendar import NEXT_AT, STEP, Calendar
from tablesync.operators.grouping import (
    SORT_PREFIX_HASH,
    any_null,
    salt_null_keys,
    get_latest_per_key,
    with_sort_prefix_hash,
)
from tablesync.operators.matching import OUTRANKED, SOURCE_ID
from tablesync.operators.schemas import require_columns
from tablesync.operators.skew import HotKeys, find_hot_keys, with_group_aggregates
from tablesync.operators.timeline import (
    START,
    STOP,
    along,
    target_to_initial_intervals,
    deduplicate_by_start,
    deduplicate_hot_keys,
)
from tablesync.sources.files import write_split
from tablesync.sources.workspace import staged, create_temp_dir

BATCH = "_batch"


@dataclass(frozen=True)
class SnapshotFeed:
    """Column configuration for a series of full snapshots, which may contain duplicate rows.

    Attributes:
        keys: The columns used to match rows across snapshots.
        values: The non-key columns to keep, compared with exact, null-safe equality.
        source_id: The source row ID column, for a natural key. Among rows with the same key in a
            snapshot, the highest ID wins, and a key with a null field never matches. None if
            ``keys`` is unique and non-null.
    """

    keys: Sequence[str]
    values: Sequence[str]
    source_id: str | None = None

    @property
    def data(self) -> list[str]:
        """The key and value columns."""
        return [*self.keys, *self.values]

    @property
    def columns(self) -> list[str]:
        """All required columns."""
        return [*([self.source_id] if self.source_id else []), SNAPSHOT_AT, *self.data]

    @property
    def rank(self) -> list[str]:
        """The interval columns used to break ties between duplicate keys."""
        return [SOURCE_ID] if self.source_id else []


@dataclass(frozen=True)
class Archive:
    """Snapshot rows and their calendar. A key with no row in a snapshot is treated as absent.

    The optional ``sample`` holds the keys and ``snapshot_at`` of rows sampled at the rate given by
    ``get_sample_rate``.
    """

    rows: DataFrame
    feed: SnapshotFeed
    calendar: Calendar
    sample: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feed: SnapshotFeed,
        timestamps: DataFrame | None = None,
        sample: DataFrame | None = None,
    ) -> "Archive":
        """Create an archive of all snapshots in ``df``.

        Pass ``timestamps``, a small table of each snapshot's ``snapshot_at``, to avoid a full scan.
        """
        require_columns(df, feed.columns, "archive")
        return cls(
            df, feed, Calendar.of(df if timestamps is None else timestamps), sample
        )

    def hot_keys(self, columns: Sequence[str]) -> HotKeys:
        """Find hot keys in ``columns``: the key columns, with or without ``snapshot_at``."""
        return find_hot_keys(self.rows, columns, self.sample)

    def only(self, calendar: Calendar) -> "Archive":
        """Return an archive restricted to the snapshots in ``calendar``."""
        return Archive(calendar.select_from(self.rows), self.feed, calendar)

    def in_batches(self, batches: DataFrame) -> Iterator["Archive"]:
        """Yield one archive per batch. ``batches`` maps ``snapshot_at`` to a zero-based ``BATCH``.

        Multiple batches are first written to one directory each, so the archive is scanned once
        rather than once per batch, regardless of its layout.
        """
        last_batch_id = batches.agg(F.max(BATCH)).first()[0]
        if last_batch_id == 0:
            yield self.only(Calendar(batches))
        elif last_batch_id is not None:
            spark = self.rows.sparkSession
            columns = self.feed.columns
            batched_df = self.only(Calendar(batches)).rows.join(batches, SNAPSHOT_AT)
            temp_dir = create_temp_dir(spark, "batches")
            partitions = write_split(
                batched_df.select(*columns, BATCH), temp_dir, BATCH
            )
            for batch_id in range(last_batch_id + 1):
                df = partitions.part([str(batch_id)], columns).read(spark)
                yield Archive(
                    df, self.feed, Calendar(batches.where(F.col(BATCH) == batch_id))
                )

    def pieces(self) -> DataFrame:
        """Convert each row to an interval that is valid until the next snapshot, with its ``STEP``."""
        rank_columns = [
            F.col(self.feed.source_id).alias(name) for name in self.feed.rank
        ]
        bounds = F.col(SNAPSHOT_AT).alias(START), F.col(NEXT_AT).alias(STOP)
        joined_df = self.rows.join(self.calendar.entries, SNAPSHOT_AT)
        return joined_df.select(*self.feed.data, *rank_columns, *bounds, STEP)

    def sightings(self, target: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
        """Return intervals deduplicated by key and snapshot, and the columns to group them by.

        The rows of ``target``, with all their columns, are placed before the first snapshot.
        """
        intervals, group_keys = self._grouped(self._after(target))
        intervals = deduplicate_hot_keys(intervals, group_keys, self.feed.rank)
        return deduplicate_by_start(intervals, group_keys, self.feed.rank), group_keys

    def ranked_sightings(self, target: DataFrame) -> tuple[DataFrame, list[str]]:
        """Like ``sightings`` for a natural key, but also keep the lower-ranked duplicates.

        Each one is flagged in ``OUTRANKED`` and placed in its own group, so it can pass through all
        downstream windows without a second shuffle of the archive.
        """
        intervals, group_keys = self._grouped(self._after(target))
        max_source_id = F.max(SOURCE_ID)
        is_outranked = (F.col(SOURCE_ID) < F.col("_best")) & ~any_null(self.feed.keys)

        def rank_hot_keys(df: DataFrame) -> DataFrame:
            snapshot_keys = [*self.feed.keys, START]
            ranked_df = staged(
                with_group_aggregates(
                    staged(df), snapshot_keys, {"_best": max_source_id}
                )
            )
            top_df = get_latest_per_key(
                ranked_df.where(~is_outranked), [*group_keys, START], [STOP]
            )
            salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
            return top_df.unionByName(
                ranked_df.where(is_outranked).withColumn(SORT_PREFIX_HASH, salt)
            )

        intervals = find_hot_keys(intervals, group_keys).route(
            intervals,
            lambda df: df.withColumn("_best", F.col(SOURCE_ID)),
            rank_hot_keys,
        )
        timeline_window = along(group_keys, SOURCE_ID)
        snapshot_window = Window.partitionBy(*group_keys, START)
        ranked_df = intervals.withColumns(
            {
                "_best": F.max("_best").over(snapshot_window),
                "_counts": ~F.lead(START)
                .over(timeline_window)
                .eqNullSafe(F.col(START)),
                "_place": F.row_number().over(timeline_window),
            }
        ).where(is_outranked | F.col("_counts"))
        markers = {
            OUTRANKED: is_outranked,
            "_place": F.when(is_outranked, F.col("_place")),
        }
        return ranked_df.withColumns(markers).drop("_best", "_counts"), [
            *group_keys,
            "_place",
        ]

    def _after(self, target: DataFrame | None) -> DataFrame:
        if target is None:
            return self.pieces()
        target = target.withColumns(
            {name: F.col(SURROGATE_KEY) for name in self.feed.rank}
        )
        initial_intervals = target_to_initial_intervals(target, self.calendar.first)
        return self.pieces().unionByName(initial_intervals, allowMissingColumns=True)

    def _grouped(self, intervals: DataFrame) -> tuple[DataFrame, list[str]]:
        if not self.feed.source_id:
            return intervals, list(self.feed.keys)
        return salt_null_keys(intervals, self.feed.keys, F.struct(START, SOURCE_ID))

    def outranked(self, or_incomplete: bool = False) -> DataFrame:
        """Return rows outranked by a row with the same key and a higher source ID in their snapshot.

        With ``or_incomplete``, the same pass also returns rows whose key has a null field.
        """
        keys = self.feed.keys
        source_id = self.feed.source_id
        archive = self if or_incomplete else self.with_complete_keys()
        snapshot_keys = [*keys, SNAPSHOT_AT]
        df, group_keys = with_sort_prefix_hash(
            archive.rows.select(*self.feed.columns), snapshot_keys
        )
        hot_keys = archive.hot_keys(snapshot_keys)
        ranked_df = with_group_aggregates(
            df, group_keys, {"_best": F.max(source_id)}, hot=hot_keys
        )
        is_outranked = F.col(source_id) < F.col("_best")
        return ranked_df.where(is_outranked | any_null(keys)).select(*self.feed.columns)

    def with_complete_keys(self) -> "Archive":
        """Return the same snapshots without the rows whose key has a null field."""
        has_complete_key = ~any_null(self.feed.keys)
        sample = self.sample and self.sample.where(has_complete_key)
        return Archive(
            self.rows.where(has_complete_key), self.feed, self.calendar, sample
        )

    def unusable(self) -> DataFrame:
        """Return rejected rows with a reason: ``incomplete_key`` or ``namesake`` (duplicate key)."""
        has_null_key = any_null(self.feed.keys)
        if self.feed.source_id:
            df = self.outranked(or_incomplete=True)
        else:
            df = self.rows.select(*self.feed.columns).where(has_null_key)
        return df.withColumn(
            REASON, F.when(has_null_key, "incomplete_key").otherwise("namesake")
        )
