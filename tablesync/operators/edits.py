"""Apply row-level change data capture (CDC) events, which may be duplicated, late or out of order.

Each event carries the full after-image of its row. Events are reduced to one net change per key
before the shuffle, so a frequently updated key does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import (
    IS_CURRENT,
    STATUS,
    STORED_CHECKSUM,
    VALID_FROM,
    VALID_TO,
    Action,
    Status,
)
from tablesync.functions.checksums import portable_checksum
from tablesync.functions.comparable import row_comparison_key
from tablesync.functions.times import open_end_literal
from tablesync.functions.validity import version_end_columns
from tablesync.operators.grouping import get_latest_per_key
from tablesync.operators.ordered import SkewAwareWindow, next_row, previous_row
from tablesync.operators.rows import delete_rows, update_rows


@dataclass(frozen=True)
class EditFeed:
    """Column mapping for a CDC feed.

    Attributes:
        keys: The primary key columns of the target table (unique and non-null).
        values: The non-key columns that an event sets.
        action: The operation column. ``DELETE`` deletes the row; any other value upserts it.
        time: The event time column. Events are applied in order of ``time``, then ``edit_id``.
        edit_id: The event ID column. Rows with the same ID are duplicate deliveries of one event.
    """

    keys: Sequence[str]
    values: Sequence[str]
    action: str = "edit_action"
    time: str = "edited_at"
    edit_id: str = "edit_id"

    @property
    def order(self) -> list[str]:
        """The columns that order events within a key."""
        return [self.time, self.edit_id]

    @property
    def columns(self) -> list[str]:
        """All key, value, action and ordering columns."""
        return [*self.keys, *self.values, self.action, *self.order]

    @property
    def deletes(self) -> Column:
        """A predicate that is true for delete events. Never null."""
        return F.col(self.action).eqNullSafe(Action.DELETE)


def get_latest_cdc_events(events: DataFrame, feed: EditFeed) -> DataFrame:
    """Return the latest CDC event for each key."""
    return get_latest_per_key(events.select(*feed.columns), feed.keys, feed.order)


def edited_rows(df: DataFrame, events: DataFrame, feed: EditFeed) -> DataFrame:
    """Apply CDC events to a table and return only its key and value columns."""
    latest_df = get_latest_cdc_events(
        df.unionByName(events, allowMissingColumns=True), feed
    )
    return latest_df.where(~feed.deletes).select(*feed.keys, *feed.values)


def apply_edits(
    target: DataFrame, events: DataFrame, feed: EditFeed, soft_deletes: bool = False
) -> DataFrame:
    """Merge CDC events into a target table that has a status column.

    With hard deletes, only the latest event per key applies, and it counts as an insert if the key
    is not in the target. With soft deletes, the result is as if events were applied sequentially:
    a tombstone keeps the values of the preceding upsert, and a row gets status ``I`` only if its
    key is new and was upserted exactly once.
    """
    event_order = F.struct(*feed.order)
    upsert_id = F.when(~feed.deletes, F.col(feed.edit_id))
    net_changes_df = events.groupBy(*feed.keys).agg(
        F.max_by(feed.deletes, event_order).alias("_ends_deleted"),
        F.max_by(F.struct(*feed.values), F.when(~feed.deletes, event_order)).alias(
            "_last_write"
        ),
        (F.min(upsert_id) < F.max(upsert_id)).alias("_rewritten"),
    )
    joined_df = target.withColumn("_stored", F.lit(True)).join(
        net_changes_df, list(feed.keys), "full"
    )
    in_target = F.col("_stored").isNotNull()
    has_upsert = F.col("_last_write").isNotNull()

    updates = {name: F.col("_last_write")[name] for name in feed.values}
    if STORED_CHECKSUM in target.columns:
        updates[STORED_CHECKSUM] = portable_checksum(
            [*map(F.col, feed.keys), *updates.values()]
        )
    is_update = in_target | F.col("_rewritten") if soft_deletes else in_target
    updates[STATUS] = F.when(is_update, Status.UPDATED).otherwise(Status.INSERTED)
    merged_df = update_rows(
        joined_df.where(in_target | has_upsert), has_upsert, updates
    )

    if soft_deletes:
        merged_df = update_rows(
            merged_df, F.col("_ends_deleted"), {STATUS: F.lit(Status.DELETED)}
        )
    else:
        merged_df = delete_rows(merged_df, F.col("_ends_deleted"))
    return merged_df.select(*target.columns)


def build_history_from_edits(events: DataFrame, feed: EditFeed) -> DataFrame:
    """Build an SCD Type 2 history from CDC events, ignoring events that change nothing.

    No key is assumed to exist before its first event. Events with the same key and timestamp are
    deduplicated to the last one, so no version has zero duration.
    """
    window = SkewAwareWindow(events, feed.keys, [feed.time])
    state = _values_after_edit(events, feed)
    deduplicated_df = window.without_ties(
        events.select(*feed.columns), rank=feed.edit_id
    )
    changes_df = window.scan(
        deduplicated_df, _before=previous_row(state.alias("state"))
    ).where(~state.eqNullSafe(F.col("_before.state")))
    with_next_df = window.scan(
        changes_df, _after=next_row(feed.time, feed.deletes.alias("deletes"))
    )
    valid_to = F.coalesce(F.col("_after")[feed.time], open_end_literal())
    return (
        with_next_df.where(~feed.deletes)
        .withColumns(
            {
                VALID_FROM: F.col(feed.time),
                **version_end_columns(valid_to, ~F.col("_after.deletes")),
            }
        )
        .select(*feed.keys, *feed.values, STATUS, VALID_FROM, VALID_TO, IS_CURRENT)
    )


def find_inconsistent_edits(
    initial_df: DataFrame, events: DataFrame, feed: EditFeed
) -> DataFrame:
    """Find events that conflict with the row's prior state, a sign of lost or misordered events.

    Events are replayed on top of ``initial_df``. The ``fault`` column is one of insert_of_present,
    update_of_absent, delete_of_absent or no_change.
    """
    window = SkewAwareWindow(events, feed.keys, feed.order)
    combined_df = initial_df.select(*feed.keys, *feed.values).unionByName(
        events.select(*feed.columns), allowMissingColumns=True
    )
    combined_df = window.without_ties(combined_df, rank=feed.action)
    state = _values_after_edit(combined_df, feed)
    previous_state = F.col("_before.state")
    is_insert = F.col(feed.action) == Action.INSERT
    fault = (
        F.when(is_insert, F.when(previous_state.isNotNull(), "insert_of_present"))
        .when(previous_state.isNull() & feed.deletes, "delete_of_absent")
        .when(previous_state.isNull(), "update_of_absent")
        .when(previous_state == state, "no_change")
    )
    return (
        window.scan(combined_df, _before=previous_row(state.alias("state")))
        .select(feed.edit_id, *feed.keys, feed.time, fault.alias("fault"))
        .dropna(subset=[feed.edit_id, "fault"])
    )


def _values_after_edit(events: DataFrame, feed: EditFeed) -> Column:
    """Return a comparison key for the row's values after an event, or null for a delete."""
    return F.when(
        ~feed.deletes, row_comparison_key(events.schema[name] for name in feed.values)
    )
