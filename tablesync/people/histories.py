"""Loads and temporal queries for the SCD Type 2 person history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.conventions import (
    ACTION,
    HISTORY_DEFAULTS,
    SNAPSHOT_AT,
    VALID_FROM,
    Action,
)
from tablesync.operators import time_travel
from tablesync.operators.changes import resolve_xref
from tablesync.operators.history import HistoryLoad, SharedKeyHistoryLoad
from tablesync.operators.identity import resolve_lineage
from tablesync.operators.interval_join import join_histories
from tablesync.operators.version_lookup import versions_at
from tablesync.people import tables
from tablesync.people.tables import (
    ATTRIBUTE_COLUMNS,
    EMAIL_COLUMN,
    KEY_COLUMNS,
    NAME_COLUMNS,
    SOURCE_SNAPSHOT_AT,
    format_validity_timestamps,
)
from tablesync.plans.loads import publish_pending_changes, run_load
from tablesync.plans.maintenance import append_rows
from tablesync.sources.table import CHANGES


def scd2_null_safe(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    as_of: datetime = SOURCE_SNAPSHOT_AT,
) -> DataFrame:
    """Run an SCD2 load: insert new names, supersede changed versions and expire missing ones."""
    return _run_history_load(
        spark, data_dir, target_dir, HistoryLoad(NAME_COLUMNS, as_of=as_of)
    )


def scd2_checksum(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    as_of: datetime = SOURCE_SNAPSHOT_AT,
) -> DataFrame:
    """Run an SCD2 load, comparing 64-bit checksums of the source and target rows."""
    return _run_history_load(
        spark,
        data_dir,
        target_dir,
        HistoryLoad(NAME_COLUMNS, as_of=as_of, detector="checksum"),
    )


def initial_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Create the history table and insert the first version of every name."""
    table = tables.target(spark, target_dir)
    source_df = tables.read(spark, data_dir, "person_source")
    load = HistoryLoad(NAME_COLUMNS, as_of=SOURCE_SNAPSHOT_AT)
    return format_validity_timestamps(
        run_load(table, source_df, load, load.as_of.isoformat()).rows()
    )


def table_defaults_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    as_of: datetime = datetime(2025, 2, 10, 2),
) -> DataFrame:
    """Seed a history with a plain append, using defaults for the SCD2 columns, then load it.

    The load reads the latest nightly snapshot and joins on the source system's key.
    """
    table = tables.target(spark, target_dir)
    source_df = tables.read(spark, data_dir, "person_source")
    load = SharedKeyHistoryLoad(
        KEY_COLUMNS, as_of=as_of, redelivered=True, refuse_repeated_keys=False
    )
    table.create(load.empty_target(source_df).schema, HISTORY_DEFAULTS)
    append_rows(
        table,
        [source_df],
        load_id=SOURCE_SNAPSHOT_AT.isoformat(),
        as_of=SOURCE_SNAPSHOT_AT,
    )

    snapshots_df = tables.read(spark, data_dir, "person_snapshots")
    latest_df = snapshots_df.where(
        F.col(SNAPSHOT_AT) == snapshots_df.agg(F.max(SNAPSHOT_AT)).scalar()
    )
    version = run_load(
        table, latest_df.select(*source_df.columns), load, as_of.isoformat()
    )
    return format_validity_timestamps(version.rows())


def xref_before_after(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store an SCD2 load's cross-reference and return pending updates with old and new values."""
    source_df = tables.read(spark, data_dir, "person_source")
    history_df = _read_history(spark, data_dir)
    load = HistoryLoad(NAME_COLUMNS, as_of=SOURCE_SNAPSHOT_AT)
    version = publish_pending_changes(
        tables.target(spark, target_dir), load.apply(source_df, history_df)
    )
    updates_df = version.output(CHANGES).where(F.col(ACTION) == Action.UPDATE)
    return resolve_xref(
        updates_df, source_df, load.matchable(history_df), ATTRIBUTE_COLUMNS
    ).select(
        "tgt_sk",
        "src_sk",
        *[F.col(f"new_{name}").alias(name) for name in NAME_COLUMNS],
        "old_email_address",
        "new_email_address",
    )


def scd2_history_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history with row numbers, sorted by name and ``valid_from``."""
    return format_validity_timestamps(
        time_travel.sort_history(_read_history(spark, data_dir), NAME_COLUMNS)
    )


def scd2_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 7, 1, 2)
) -> DataFrame:
    """Return the person versions that were valid at the given point in time."""
    versions_df = time_travel.as_of(_read_history(spark, data_dir), moment)
    return versions_df.select("sk", *ATTRIBUTE_COLUMNS, VALID_FROM)


def scd2_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each note to the person version that was valid when the note was written."""
    notes_df = tables.read(spark, data_dir, "person_notes")
    return versions_at(
        notes_df,
        _read_history(spark, data_dir),
        NAME_COLUMNS,
        "note_id",
        "written_at",
        [EMAIL_COLUMN],
    )


def scd2_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person's email and postal address histories on overlapping validity intervals."""
    addresses_df = tables.read(spark, data_dir, "address_history")
    histories = {
        "person_sk": (_read_history(spark, data_dir), [EMAIL_COLUMN]),
        "address_sk": (addresses_df, ["street", "town", "postcode"]),
    }
    return format_validity_timestamps(join_histories(histories, NAME_COLUMNS))


def scd2_changes_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1, 2),
    end: datetime = datetime(2024, 12, 30, 2),
) -> DataFrame:
    """Return the net changes between two timestamps, so a lagging consumer can catch up."""
    return time_travel.get_changes_between(
        _read_history(spark, data_dir), NAME_COLUMNS, [EMAIL_COLUMN], start, end
    )


def scd2_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past load's change counts and the number of current versions after it."""
    return time_travel.summarize_load_activity(_read_history(spark, data_dir))


def scd2_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each version through updates and renames to its last version, giving a durable key."""
    valid_email = F.when(F.col(EMAIL_COLUMN).contains("@"), F.col(EMAIL_COLUMN))
    return resolve_lineage(
        _read_history(spark, data_dir), NAME_COLUMNS, rename_evidence=valid_email
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "person_history")


def _run_history_load(
    spark: SparkSession, data_dir: str, target_dir: str | None, load: HistoryLoad
) -> DataFrame:
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    source_df = tables.read(spark, data_dir, "person_source")
    # A version that starts after the source snapshot time is misdated, so it is expired as usual.
    load = replace(load, refuse_backdating=load.as_of < SOURCE_SNAPSHOT_AT)
    return format_validity_timestamps(
        run_load(table, source_df, load, load.as_of.isoformat()).rows()
    )
