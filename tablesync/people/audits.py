"""Data quality checks on the registry's keys, checksums, snapshots and target tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.checksums import portable_checksum
from tablesync.functions.cleansing import clean_text, email_key
from tablesync.functions.validity import is_current, is_tombstone
from tablesync.operators import audits, churn
from tablesync.operators.digests import compare_by_digest
from tablesync.operators.edits import find_inconsistent_edits
from tablesync.operators.identity import find_rename_candidates, cluster_linked_rows
from tablesync.people import merges, tables
from tablesync.people.tables import (
    ARRIVED_AT,
    ATTRIBUTE_COLUMNS,
    EDIT_FEED,
    EMAIL_COLUMN,
    KEY_COLUMNS,
    NAME_COLUMNS,
)


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names in the source or the dimension before running a load keyed by name.

    To make the load reject duplicates instead, pass it ``refuse_repeated_keys``.
    """
    source_df, dimension_df = tables.read_tables(
        spark, data_dir, "person_source", "person_dim"
    )
    duplicates_df = audits.find_duplicate_keys(
        source_df, dimension_df, NAME_COLUMNS, [EMAIL_COLUMN]
    )
    return duplicates_df.withColumnRenamed("source_variants", "source_emails")


def cleaned_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct names that would collide after cleaning."""
    first_name, last_name = (
        clean_text(name, ":alnum:", "keep upper") for name in NAME_COLUMNS
    )
    source_df = tables.read(spark, data_dir, "person_source")
    return audits.find_key_collisions(
        source_df,
        NAME_COLUMNS,
        {"clean_first": first_name, "clean_last": last_name},
        "sk",
    )


def checksum_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CRC-32 collisions between emails, to assess whether 32 bits suffice to detect changes."""
    source_df, mirror_df = tables.read_tables(
        spark, data_dir, "person_source", "person_mirror"
    )
    emails_df = (
        source_df.select(EMAIL_COLUMN).union(mirror_df.select(EMAIL_COLUMN)).dropna()
    )
    return audits.find_checksum_collisions(
        emails_df, [EMAIL_COLUMN], portable_checksum([F.col(EMAIL_COLUMN)])
    )


def stored_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirror rows with missing or stale checksums, which a checksum merge would misclassify."""
    return audits.find_invalid_checksums(
        tables.read(spark, data_dir, "person_mirror"), KEY_COLUMNS, ATTRIBUTE_COLUMNS
    )


def reconcile_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the source and the active rows of its three target tables."""
    active_dfs = {
        "source_rows": tables.read(spark, data_dir, "person_source"),
        "mirror_rows": tables.read(spark, data_dir, "person_mirror").where(
            ~is_tombstone()
        ),
        "dim_rows": tables.read(spark, data_dir, "person_dim").where(~is_tombstone()),
        "history_rows": tables.read(spark, data_dir, "person_history").where(
            is_current()
        ),
    }
    return audits.find_content_mismatches(active_dfs, ATTRIBUTE_COLUMNS)


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare digests to find the updates missed by a merge that ignores changes to or from null."""
    merged_df = merges.merge_not_equal_hard(spark, data_dir)
    source_df = tables.read(spark, data_dir, "person_source")
    return compare_by_digest(source_df, merged_df, KEY_COLUMNS).changed_columns()


def edit_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that are inconsistent with the row's prior state, indicating gaps in the feed."""
    source_df, edits_df = tables.read_tables(
        spark, data_dir, "person_source", "person_edits"
    )
    return find_inconsistent_edits(source_df, edits_df, EDIT_FEED)


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's size, duplicate and late rows, and changes since the previous one."""
    archive = tables.read_archive(spark, data_dir, tables.SNAPSHOT_FEED_BY_KEY)
    return churn.build_churn_report(archive, ARRIVED_AT, late_after=timedelta(hours=24))


def returning_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that disappeared and later reappeared, and so may still be marked as tombstones."""
    return churn.find_key_gaps(
        tables.read_archive(spark, data_dir, tables.SNAPSHOT_FEED_BY_KEY)
    )


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on email to detect renames, which a load keyed by name treats as a delete and an insert."""
    source_df, dimension_df = tables.read_tables(
        spark, data_dir, "person_source", "person_dim"
    )
    renames_df = find_rename_candidates(
        source_df, dimension_df, NAME_COLUMNS, email_key(EMAIL_COLUMN)
    )
    return renames_df.withColumnRenamed("evidence", "email_key")


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster source rows linked by a cleaned name or email, directly or transitively."""
    first_name, last_name = (
        F.nullif(clean_text(name, ":alpha:", "keep upper"), F.lit(""))
        for name in NAME_COLUMNS
    )
    match_keys = [F.concat(first_name, F.lit(" "), last_name), email_key(EMAIL_COLUMN)]
    return cluster_linked_rows(
        tables.read(spark, data_dir, "person_source"), "sk", match_keys
    )
