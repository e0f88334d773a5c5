"""Dry-run jobs that preview a load's changes without applying them."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.checksums import row_fingerprint
from tablesync.operators.changes import Comparison
from tablesync.operators.keys import find_unmatched_rows
from tablesync.operators.matching import Matching
from tablesync.people import tables
from tablesync.people.tables import ATTRIBUTE_COLUMNS, KEY_COLUMNS, NAME_COLUMNS
from tablesync.plans.loads import publish_change_feeds, read_change_feeds


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every key in the source or the mirror with its merge action and a changed flag."""
    return _compare_with_mirror(spark, data_dir).actions()


def route_by_action(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish separate insert, update and delete feeds with the key and before/after images."""
    changes = _compare_with_mirror(spark, data_dir).row_images()
    feeds = publish_change_feeds(tables.target(spark, target_dir), changes)
    return read_change_feeds(feeds).select(*changes.columns)


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which change detectors flag or miss each changed row, to help choose a detector."""
    return _compare_with_mirror(spark, data_dir).detector_verdicts()


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending changes by column and change type, to separate real edits from noise."""
    return _compare_with_mirror(spark, data_dir).text_change_kinds()


def typed_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed profiles and their changed columns, including numerics, arrays and structs."""
    source, mirror = tables.read_tables(
        spark, data_dir, "profile_source", "profile_mirror"
    )
    return Comparison(source, mirror, Matching(KEY_COLUMNS)).changed_columns()


def source_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows with no matching name in the dimension."""
    source, dimension = tables.read_tables(
        spark, data_dir, "person_source", "person_dim"
    )
    return find_unmatched_rows(source, dimension, NAME_COLUMNS)


def target_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows with no matching name in the source."""
    source, dimension = tables.read_tables(
        spark, data_dir, "person_source", "person_dim"
    )
    return find_unmatched_rows(dimension, source, NAME_COLUMNS)


def row_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 64-bit fingerprint of the attributes to each row, for later change detection."""
    source = tables.read(spark, data_dir, "person_source")
    return source.withColumn("checksum", row_fingerprint(source, ATTRIBUTE_COLUMNS))


def _compare_with_mirror(spark: SparkSession, data_dir: str) -> Comparison:
    source, mirror = tables.read_tables(
        spark, data_dir, "person_source", "person_mirror"
    )
    return Comparison(source, mirror, Matching(KEY_COLUMNS))
