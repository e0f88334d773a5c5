"""Timestamps of full snapshots, kept as a DataFrame that snapshot rows are joined to."""

from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tablesync.conventions import SNAPSHOT_AT
from tablesync.errors import InvalidLoadError, SchemaError
from tablesync.functions.times import timestamp_ntz_literal, open_end_literal
from tablesync.operators.ordered import count_before, next_row, apply_global_window
from tablesync.sources.literal import create_literal_df
from tablesync.sources.workspace import staged

# A snapshot's 1-based sequence number, and the next snapshot's timestamp or the open-end sentinel.
STEP, NEXT_AT = "_step", "_next_at"

_TIMESTAMPS_PER_PAGE = 10_000


class Calendar:
    """A set of snapshot timestamps. Only the count, min and max are collected, unless iterated."""

    def __init__(self, timestamps: DataFrame):
        """``timestamps`` must have distinct ``snapshot_at`` values and be cheap to compute."""
        self.instants = timestamps.select(SNAPSHOT_AT)

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Calendar":
        """Create a calendar from the distinct ``snapshot_at`` values of a table."""
        if snapshots.schema[SNAPSHOT_AT].dataType != TimestampNTZType():
            raise SchemaError(f"{SNAPSHOT_AT} has to be a timestamp_ntz")
        calendar = cls(snapshots.select(SNAPSHOT_AT).distinct())
        calendar.instants = calendar.entries.select(SNAPSHOT_AT)
        if calendar._extent.nulls:
            raise InvalidLoadError(f"some rows have no {SNAPSHOT_AT}")
        return calendar

    @classmethod
    def at(cls, spark: SparkSession, timestamps: Iterable[datetime] = ()) -> "Calendar":
        """Create a calendar from a small in-memory collection of timestamps."""
        rows = [(timestamp,) for timestamp in set(timestamps)]
        return cls(create_literal_df(spark, rows, f"{SNAPSHOT_AT} timestamp_ntz"))

    @cached_property
    def entries(self) -> DataFrame:
        """Each timestamp with ``STEP`` and ``NEXT_AT``, staged so joins get accurate size statistics."""
        windowed_df = apply_global_window(
            self.instants,
            [SNAPSHOT_AT],
            earlier=count_before(),
            next=next_row(SNAPSHOT_AT),
        )
        step = F.col("earlier") + 1
        next_at = F.coalesce(F.col("next")[SNAPSHOT_AT], open_end_literal())
        return staged(
            windowed_df.select(SNAPSHOT_AT, step.alias(STEP), next_at.alias(NEXT_AT))
        )

    @property
    def first(self) -> datetime | None:
        """The earliest timestamp, or None if the calendar is empty."""
        return self._extent.first

    @property
    def last(self) -> datetime | None:
        """The latest timestamp, or None if the calendar is empty."""
        return self._extent.last

    def __len__(self) -> int:
        return self._extent.size

    def __iter__(self) -> Iterator[datetime]:
        """Yield the timestamps in order, fetching them to the driver one page at a time."""
        remaining_df = self.instants
        while page := remaining_df.orderBy(SNAPSHOT_AT).take(_TIMESTAMPS_PER_PAGE):
            yield from (timestamp for (timestamp,) in page)
            remaining_df = self.instants.where(
                F.col(SNAPSHOT_AT) > timestamp_ntz_literal(page[-1][0])
            )

    def __or__(self, other: "Calendar") -> "Calendar":
        return Calendar(self.instants.union(other.instants).distinct())

    def __sub__(self, other: "Calendar") -> "Calendar":
        return Calendar(
            staged(self.instants.join(other.instants, SNAPSHOT_AT, "left_anti"))
        )

    def ends_after(self, other: "Calendar") -> bool:
        """Return whether a timestamp is later than all of ``other``, proving it new without a join."""
        return bool(self) and (not other or other.last < self.last)

    def where(self, condition: Column) -> "Calendar":
        """Filter the calendar by a condition on ``snapshot_at``."""
        return Calendar(self.instants.where(condition))

    def select_from(self, snapshots: DataFrame) -> DataFrame:
        """Return the rows of ``snapshots`` whose ``snapshot_at`` is in this calendar.

        The range filter enables partition pruning on a table partitioned by ``snapshot_at``. It
        skips no row groups, because Spark does not push ``timestamp_ntz`` filters down to Parquet.
        """
        if not self:
            return snapshots.limit(0)
        in_range = F.col(SNAPSHOT_AT).between(
            timestamp_ntz_literal(self.first), timestamp_ntz_literal(self.last)
        )
        filtered_df = snapshots.where(in_range).join(
            self.instants, SNAPSHOT_AT, "left_semi"
        )
        return filtered_df.select(*snapshots.columns)

    @cached_property
    def _extent(self):
        return self.instants.agg(
            F.count(SNAPSHOT_AT).alias("size"),
            F.count_if(F.col(SNAPSHOT_AT).isNull()).alias("nulls"),
            F.min(SNAPSHOT_AT).alias("first"),
            F.max(SNAPSHOT_AT).alias("last"),
        ).first()
