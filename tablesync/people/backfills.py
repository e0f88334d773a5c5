"""Backfill target tables from the nightly snapshot archive. Reruns resume where they left off."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.archive import Archive
from tablesync.operators.cleansing import clean_columns
from tablesync.operators.ledger import with_previous_value
from tablesync.operators.replay import (
    replay_dimension_loads,
    replay_history_loads,
    replay_merges,
)
from tablesync.people import tables
from tablesync.people.merges import build_mirror_load
from tablesync.people.tables import (
    ARRIVED_AT,
    EMAIL_COLUMN,
    NAME_COLUMNS,
    SNAPSHOT_FEED_BY_KEY,
    SNAPSHOT_FEED_BY_NAME,
    format_validity_timestamps,
)
from tablesync.plans import backfills
from tablesync.sources.workspace import staged


def merge_load_sequence(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the mirror and its nightly change logs as if each snapshot were merged in order."""
    archive = tables.read_archive(spark, data_dir, SNAPSHOT_FEED_BY_KEY)
    return backfills.backfill(
        tables.target(spark, target_dir), archive, replay_merges
    ).rows()


def xref_load_sequence(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the dimension from all snapshots without reusing surrogate keys."""
    table = tables.target(spark, target_dir)
    archive = tables.read_archive(spark, data_dir, SNAPSHOT_FEED_BY_NAME)
    return backfills.backfill(table, archive, replay_dimension_loads).rows()


def scd2_load_sequence(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the SCD2 history, keyed by name, from all snapshots."""
    table = tables.target(spark, target_dir)
    archive = tables.read_archive(spark, data_dir, SNAPSHOT_FEED_BY_NAME)
    return format_validity_timestamps(
        backfills.backfill(table, archive, replay_history_loads).rows()
    )


def load_sequence(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge snapshots sequentially with soft deletes, keeping each night's table version.

    Soft-deleted rows are reactivated if their key reappears.
    """
    archive = tables.read_archive(spark, data_dir, SNAPSHOT_FEED_BY_KEY)
    load = build_mirror_load(soft_deletes=True, revive=True)
    return backfills.load_snapshots_sequentially(
        tables.target(spark, target_dir), archive, load
    ).rows()


def scd3_previous_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person in the latest snapshot with their previous email address (SCD3)."""
    return with_previous_value(
        tables.read_archive(spark, data_dir, SNAPSHOT_FEED_BY_KEY), EMAIL_COLUMN
    )


def guarded_load_sequence(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the mirror, rejecting snapshots that would delete more than 20% of its rows.

    Return the guard result for each snapshot.
    """
    table = tables.target(spark, target_dir)
    archive = tables.read_archive(spark, data_dir, SNAPSHOT_FEED_BY_KEY)
    return backfills.guarded_backfill(table, archive, 0.2).output(
        backfills.GUARD_RESULTS
    )


def scd2_tracked_columns(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    tracked: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """Build an SCD2 history by source key, versioning only the ``tracked`` columns.

    By default, a name change creates a new version and an email change overwrites in place.
    """
    table = tables.target(spark, target_dir)
    archive = tables.read_archive(spark, data_dir, SNAPSHOT_FEED_BY_KEY)
    return format_validity_timestamps(
        backfills.rebuild_history(table, archive, tracked).rows().drop("status")
    )


def clean_then_scd2(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the history on cleaned names, so stray characters and case do not split a key's history."""
    snapshots_df = tables.read(spark, data_dir, "person_snapshots").select(
        *SNAPSHOT_FEED_BY_NAME.columns
    )
    snapshots_df = clean_columns(
        snapshots_df, NAME_COLUMNS, ":print:", "keep strip upper"
    )
    snapshots_df = clean_columns(
        snapshots_df, [EMAIL_COLUMN], ":print:", "keep strip lower"
    )
    snapshots_df = snapshots_df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in NAME_COLUMNS}
    )
    # Materialize the cleaned names, or Spark would recompute them in every filter that uses them.
    archive = Archive.of(staged(snapshots_df), SNAPSHOT_FEED_BY_NAME)
    table = tables.target(spark, target_dir)
    return format_validity_timestamps(backfills.rebuild_history(table, archive).rows())


def scd2_late_snapshot(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build an SCD2 history in arrival order, applying late snapshots at their effective time."""
    table = tables.target(spark, target_dir)
    snapshots_df = tables.read(spark, data_dir, "person_snapshots")
    loaded = backfills.load_in_arrival_order(
        table, snapshots_df, SNAPSHOT_FEED_BY_KEY, ARRIVED_AT
    )
    return format_validity_timestamps(loaded.rows())
