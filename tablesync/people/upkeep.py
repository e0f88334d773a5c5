"""Integrity audit, repair and maintenance jobs for the SCD2 person history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.upkeep import find_integrity_violations
from tablesync.people import tables
from tablesync.people.tables import (
    EMAIL_COLUMN,
    NAME_COLUMNS,
    format_validity_timestamps,
)
from tablesync.plans import maintenance
from tablesync.plans.corrections import retract_load


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every SCD2 integrity violation for each version."""
    return find_integrity_violations(
        tables.read(spark, data_dir, "person_history"), NAME_COLUMNS
    )


def scd2_repair(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Repair the history so each name has no overlapping versions and at most one current version."""
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    return format_validity_timestamps(
        maintenance.repair_history(table, NAME_COLUMNS).rows()
    )


def scd2_compact(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge contiguous versions with the same email address, caused by false-positive changes."""
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    return format_validity_timestamps(
        maintenance.compact_history(table, NAME_COLUMNS, [EMAIL_COLUMN]).rows()
    )


def scd2_rollback(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    moment: datetime = datetime(2024, 2, 26, 2),
) -> DataFrame:
    """Roll back to the last good load at ``moment``, undoing all later loads."""
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    return format_validity_timestamps(
        maintenance.roll_back_history(table, moment).rows()
    )


def scd2_retract_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    bad: datetime = datetime(2024, 3, 4, 2),
    following: datetime = datetime(2024, 3, 11, 2),
) -> DataFrame:
    """Retract one bad load, merging the versions it split and preserving all later loads."""
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    return format_validity_timestamps(
        retract_load(table, NAME_COLUMNS, [EMAIL_COLUMN], bad, following).rows()
    )


def scd2_purge_departed(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    limit: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Purge all versions of people whose history ended before the retention cutoff ``limit``."""
    table = tables.get_or_clone_target(spark, data_dir, "person_history", target_dir)
    return format_validity_timestamps(
        maintenance.purge_history(table, NAME_COLUMNS, limit).rows()
    )
