"""Merge source data into the mirror table, which shares the source's primary key."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.conventions import Action
from tablesync.operators.cleansing import clean_columns
from tablesync.operators.merge import MergeLoad
from tablesync.people import tables
from tablesync.people.tables import (
    EMAIL_COLUMN,
    EXPORT_LAYOUT,
    KEY_COLUMNS,
    NAME_COLUMNS,
    TARGET_COLUMNS,
)
from tablesync.plans.extracts import load_extract, validate_extract
from tablesync.plans.loads import run_load, store_load_result
from tablesync.sources.table import CHANGES, QUARANTINE, TableVersion


def build_mirror_load(**options) -> MergeLoad:
    """Build a merge keyed on the source's identity column, which needs no duplicate key check."""
    return MergeLoad(KEY_COLUMNS, refuse_repeated_keys=False, **options)


def merge_null_safe_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync the mirror with the source, using null-safe change detection and hard deletes."""
    return _run_merge(spark, data_dir, target_dir).rows().select(*TARGET_COLUMNS)


def merge_not_equal_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge using ``<>``, so a change to or from null does not trigger an update on its own."""
    version = _run_merge(spark, data_dir, target_dir, detector="not_equal")
    return version.rows().select(*TARGET_COLUMNS)


def merge_concat_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge by comparing concatenated values, which ignores characters shifted between columns."""
    return (
        _run_merge(spark, data_dir, target_dir, detector="concat")
        .rows()
        .select(*TARGET_COLUMNS)
    )


def merge_checksum_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge using each row's stored checksum for change detection instead of its column values."""
    return _run_merge(spark, data_dir, target_dir, detector="stored_checksum").rows()


def merge_null_safe_soft(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge with soft deletes. A deleted row that reappears unchanged remains a tombstone."""
    return (
        _run_merge(spark, data_dir, target_dir, soft_deletes=True)
        .rows()
        .select(*TARGET_COLUMNS)
    )


def merge_soft_revive(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge with soft deletes, restoring rows that reappear so active rows match the source."""
    version = _run_merge(spark, data_dir, target_dir, soft_deletes=True, revive=True)
    return version.rows().select(*TARGET_COLUMNS)


def upsert_without_deletes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert without deleting missing rows, for a snapshot that may be incomplete."""
    version = _run_merge(
        spark, data_dir, target_dir, actions=[Action.INSERT, Action.UPDATE]
    )
    return version.rows().select(*TARGET_COLUMNS)


def merge_change_log(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge with hard deletes and return the audit log."""
    return _run_merge(spark, data_dir, target_dir).output(CHANGES)


def merge_change_log_soft(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge with soft deletes and return the audit log, which reports each delete only once."""
    return _run_merge(spark, data_dir, target_dir, soft_deletes=True).output(CHANGES)


def clean_then_merge(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Normalize both sides, then merge, ignoring control characters, padding and email case."""

    def normalize(df: DataFrame) -> DataFrame:
        df = clean_columns(df, NAME_COLUMNS, ":cntrl:", "delete strip")
        return clean_columns(df, [EMAIL_COLUMN], ":cntrl:", "delete strip lower")

    draft = tables.get_or_clone_target(
        spark, data_dir, "person_mirror", target_dir
    ).draft()
    source_df = normalize(tables.read(spark, data_dir, "person_source"))
    # Drop the stored checksums, since normalization would make them stale.
    mirror_df = normalize(draft.base.rows().select(*TARGET_COLUMNS))
    return (
        store_load_result(draft, build_mirror_load().apply(source_df, mirror_df))
        .commit()
        .rows()
    )


def schema_drift_merge(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge nested profiles with schema evolution: the source adds ``locale_code``, drops ``fax``.

    The target keeps both columns, and the version's ``schema_drift`` property reports them.
    """
    table = tables.get_or_clone_target(spark, data_dir, "profile_mirror", target_dir)
    source_df = tables.read(spark, data_dir, "profile_source")
    merged_df = run_load(table, source_df, build_mirror_load(evolve_schema=True)).rows()
    return merged_df.select(
        "sk",
        "birth_date",
        "credit_limit",
        "last_seen_at",
        "locale_code",
        "fax",
        "status",
    )


def extract_file_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the source's tab-separated extract. A rejected line never causes a delete."""
    table = tables.get_or_clone_target(spark, data_dir, "person_mirror", target_dir)
    lines_df = tables.read(spark, data_dir, "extract_lines")
    return load_extract(table, lines_df, EXPORT_LAYOUT).rows().select(*TARGET_COLUMNS)


def extract_rejects(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store the extract as a typed table and return each quarantined line with its reason."""
    lines_df = tables.read(spark, data_dir, "extract_lines")
    return validate_extract(
        tables.target(spark, target_dir), lines_df, EXPORT_LAYOUT
    ).output(QUARANTINE)


def _run_merge(
    spark: SparkSession, data_dir: str, target_dir: str | None, **options
) -> TableVersion:
    table = tables.get_or_clone_target(spark, data_dir, "person_mirror", target_dir)
    return run_load(
        table,
        tables.read(spark, data_dir, "person_source"),
        build_mirror_load(**options),
    )
