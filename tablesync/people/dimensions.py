"""Load the person dimension, which has its own surrogate keys and uses name as its natural key."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.changes import resolve_xref
from tablesync.operators.dimension import DimensionLoad
from tablesync.operators.keys import lookup_dimension_keys
from tablesync.people import tables
from tablesync.people.tables import ATTRIBUTE_COLUMNS, NAME_COLUMNS
from tablesync.plans.loads import publish_pending_changes, run_load
from tablesync.plans.maintenance import APPENDED, add_inferred_members
from tablesync.sources.table import CHANGES


def xref_null_safe_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dimension by name, with null-safe change detection and hard deletes."""
    return _run_dimension_load(spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS))


def xref_not_equal_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dimension, ignoring email address changes to or from null."""
    return _run_dimension_load(
        spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS, detector="not_equal")
    )


def xref_concat_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dimension, comparing concatenated column values, so null equals ``''``."""
    return _run_dimension_load(
        spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS, detector="concat")
    )


def xref_checksum_hard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dimension, comparing 64-bit checksums of the source and target rows."""
    return _run_dimension_load(
        spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS, detector="checksum")
    )


def xref_null_safe_soft(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dimension with soft deletes, so facts never reference a missing key."""
    return _run_dimension_load(
        spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS, soft_deletes=True)
    )


def xref_collated(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dimension using a case-insensitive collation that also ignores trailing spaces."""
    return _run_dimension_load(
        spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS, ignore_case=True)
    )


def xref_null_safe_keys(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the dimension with a null-safe join, so incomplete names keep their surrogate keys."""
    return _run_dimension_load(
        spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS, null_safe_keys=True)
    )


def full_reload(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Atomically replace the dimension with a full load, restarting surrogate keys at 1."""
    return _run_dimension_load(
        spark, data_dir, target_dir, DimensionLoad(NAME_COLUMNS), reload=True
    )


def xref_change_set(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store the pending changes of a dimension load as pairs of source and target keys."""
    source_df, dimension_df = tables.read_tables(
        spark, data_dir, "person_source", "person_dim"
    )
    load_result = DimensionLoad(NAME_COLUMNS).apply(source_df, dimension_df)
    return publish_pending_changes(
        tables.target(spark, target_dir), load_result
    ).output(CHANGES)


def xref_source_lookup(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store the dimension's pending changes and return them with their old and new values."""
    source_df, dimension_df = tables.read_tables(
        spark, data_dir, "person_source", "person_dim"
    )
    return resolve_xref(
        xref_change_set(spark, data_dir, target_dir),
        source_df,
        dimension_df,
        ATTRIBUTE_COLUMNS,
    )


def inferred_members(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Add an inferred member for each unknown name, then look up each note's dimension key."""
    table = tables.get_or_clone_target(spark, data_dir, "person_dim", target_dir)
    notes_df = tables.read(spark, data_dir, "person_notes").select(
        "note_id", *NAME_COLUMNS
    )
    dimension_df = add_inferred_members(table, notes_df, NAME_COLUMNS).rows()
    return lookup_dimension_keys(notes_df, dimension_df, NAME_COLUMNS, "person_sk")


def surrogate_keys(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Assign the next surrogate keys, in name order, to snapshot names not in the dimension."""
    table = tables.get_or_clone_target(spark, data_dir, "person_dim", target_dir)
    snapshots_df = tables.read(spark, data_dir, "person_snapshots")
    return (
        add_inferred_members(table, snapshots_df, NAME_COLUMNS)
        .output(APPENDED)
        .select(*NAME_COLUMNS, "sk")
    )


def _run_dimension_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    load: DimensionLoad,
    reload: bool = False,
) -> DataFrame:
    table = tables.get_or_clone_target(spark, data_dir, "person_dim", target_dir)
    source_df = tables.read(spark, data_dir, "person_source")
    return run_load(table, source_df, load, reload=reload).rows()
