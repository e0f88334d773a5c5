"""Row-level changes to stored tables: CDC events from the source system and ad hoc DML."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.conventions import STATUS, STORED_CHECKSUM, Status
from tablesync.functions.checksums import portable_checksum
from tablesync.functions.validity import is_tombstone
from tablesync.operators.changes import apply_row_images, invert_row_images
from tablesync.operators.edits import build_history_from_edits
from tablesync.operators.keys import find_unmatched_rows
from tablesync.people import previews, tables
from tablesync.people.tables import (
    EDIT_FEED,
    EMAIL_COLUMN,
    KEY_COLUMNS,
    NAME_COLUMNS,
    TARGET_COLUMNS,
    format_validity_timestamps,
)
from tablesync.plans import maintenance
from tablesync.plans.corrections import correct_dimension, fit_late_edits
from tablesync.sources.literal import create_literal_df


def apply_changes_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply the net effect of the source's CDC events to the mirror, with hard deletes."""
    return _apply_edits(spark, data_dir, target_dir, soft_deletes=False)


def apply_changes_soft(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply the source's CDC events in order. Soft-deleted rows keep their last values."""
    return _apply_edits(spark, data_dir, target_dir, soft_deletes=True)


def apply_change_feeds(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync a replica of the mirror using only the stored insert, update and delete feeds."""
    changes_df = previews.route_by_action(spark, data_dir)
    replica = tables.get_or_clone_target(spark, data_dir, "person_mirror", target_dir)
    version = maintenance.rewrite_table(
        replica, lambda df: apply_row_images(df, changes_df, KEY_COLUMNS)
    )
    return version.rows().select(*TARGET_COLUMNS)


def undo_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the mirror's pre-load state from the source and that load's change feeds."""
    inverse_changes_df = invert_row_images(
        previews.route_by_action(spark, data_dir), KEY_COLUMNS
    )
    source_df = tables.read(spark, data_dir, "person_source")
    loaded_df = source_df.withColumn(STATUS, F.lit(Status.INSERTED))
    return apply_row_images(loaded_df, inverse_changes_df, KEY_COLUMNS).drop(STATUS)


def scd2_from_edits(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build an SCD2 history from CDC events, capturing changes that occur between snapshots."""
    history_df = build_history_from_edits(
        tables.read(spark, data_dir, "person_edits"), EDIT_FEED
    )
    return format_validity_timestamps(
        tables.target(spark, target_dir).replace(history_df).rows()
    )


def update_where(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Change the email suffix from ``.test`` to ``.example`` in the mirror's active rows."""
    table = tables.get_or_clone_target(spark, data_dir, "person_mirror", target_dir)
    new_email = F.regexp_replace(EMAIL_COLUMN, r"\.test\z", ".example")
    assignments = {
        EMAIL_COLUMN: new_email,
        STATUS: F.lit(Status.UPDATED),
        STORED_CHECKSUM: portable_checksum(
            [*map(F.col, KEY_COLUMNS + NAME_COLUMNS), new_email]
        ),
    }
    condition = ~is_tombstone() & F.col(EMAIL_COLUMN).endswith(".test")
    return (
        maintenance.update_where(table, condition, assignments)
        .rows()
        .select(*TARGET_COLUMNS)
    )


def delete_where(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Delete the mirror's tombstones and the rows whose email address has no ``@``."""
    table = tables.get_or_clone_target(spark, data_dir, "person_mirror", target_dir)
    condition = is_tombstone() | ~F.col(EMAIL_COLUMN).contains("@")
    return maintenance.delete_where(table, condition).rows().select(*TARGET_COLUMNS)


def append_with_defaults(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append new names, plus an unknown member for unmatched facts, to the history table."""
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    unmatched_df = find_unmatched_rows(
        tables.read(spark, data_dir, "person_source"), table.read(), NAME_COLUMNS
    )
    new_members_df = unmatched_df.select(
        *NAME_COLUMNS, EMAIL_COLUMN, F.lit(Status.INSERTED).alias(STATUS)
    )
    unknown_member_df = create_literal_df(
        spark,
        [("Unknown", "Person", None)],
        "first_name string, last_name string, valid_from timestamp_ntz",
    )
    batches = [new_members_df, unknown_member_df]
    version = maintenance.append_rows(table, batches, as_of=tables.SOURCE_SNAPSHOT_AT)
    return format_validity_timestamps(version.output(maintenance.APPENDED))


def declared_width_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply manual corrections to the dimension, rejecting values that exceed its column widths."""
    table = tables.get_or_clone_target(spark, data_dir, "person_dim", target_dir)
    corrections_df = tables.read(spark, data_dir, "person_corrections")
    return correct_dimension(
        table, corrections_df, tables.CORRECTION_FEED, tables.COLUMN_WIDTHS
    ).rows()


def scd2_late_edits(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge backdated manual corrections into the stored SCD2 history without rebuilding it."""
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    corrections_df = tables.read(spark, data_dir, "person_corrections")
    return format_validity_timestamps(
        fit_late_edits(table, corrections_df, tables.CORRECTION_FEED).rows()
    )


def _apply_edits(
    spark: SparkSession, data_dir: str, target_dir: str | None, soft_deletes: bool
) -> DataFrame:
    table = tables.get_or_clone_target(spark, data_dir, "person_mirror", target_dir)
    events_df = tables.read(spark, data_dir, "person_edits")
    version = maintenance.apply_edit_batch(table, events_df, EDIT_FEED, soft_deletes)
    return version.rows().select(*TARGET_COLUMNS)
