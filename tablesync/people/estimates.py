"""Approximate and ML-based queries for when exact results are too expensive or unavailable."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tablesync.conventions import SNAPSHOT_AT
from tablesync.learning.anomalies import detect_load_anomalies
from tablesync.learning.renames import QUALITY_OUTPUT, train_rename_model
from tablesync.operators import estimates
from tablesync.people import tables
from tablesync.people.tables import (
    ATTRIBUTE_COLUMNS,
    EMAIL_COLUMN,
    KEY_COLUMNS,
    NAME_COLUMNS,
    SNAPSHOT_FEED_BY_KEY,
)
from tablesync.plans.summaries import (
    publish_row_filter,
    read_row_filter,
    summarise_new_snapshots,
)

_log = logging.getLogger(__name__)


def approx_snapshot_churn(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each snapshot and estimate each load's churn from the sketches alone."""
    snapshots_df = tables.read(spark, data_dir, "person_snapshots")
    version = summarise_new_snapshots(
        tables.target(spark, target_dir), snapshots_df, SNAPSHOT_FEED_BY_KEY
    )
    return estimates.estimate_churn(version.rows())


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of each candidate key per snapshot, to help choose a join key."""
    snapshots_df = tables.read(spark, data_dir, "person_snapshots")
    candidate_keys = {
        "sk": KEY_COLUMNS,
        "name": NAME_COLUMNS,
        EMAIL_COLUMN: [EMAIL_COLUMN],
    }
    return estimates.profile_candidate_keys(snapshots_df, [SNAPSHOT_AT], candidate_keys)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values, typically placeholders, that make up at least 1% of a column."""
    return estimates.find_frequent_values(
        tables.read(spark, data_dir, "person_snapshots"), ATTRIBUTE_COLUMNS
    )


def approx_changed_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the mirror and preview new and changed rows using only the filter."""
    table = tables.target(spark, target_dir)
    publish_row_filter(
        table,
        tables.read(spark, data_dir, "person_mirror"),
        KEY_COLUMNS + ATTRIBUTE_COLUMNS,
    )
    return read_row_filter(table).surely_absent(
        tables.read(spark, data_dir, "person_source")
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetime percentiles, to help choose load frequency and retention."""
    history_df = tables.read(spark, data_dir, "person_history")
    return estimates.estimate_lifetime_percentiles(history_df, [25, 50, 90, 99])


def learned_rename_match(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Train a model on manually labeled pairs to detect renamed people, and score every pair."""
    table = tables.target(spark, target_dir)
    labeled_pairs_df = tables.read(spark, data_dir, "reviewed_pairs")
    scored_df = train_rename_model(table, labeled_pairs_df, "pair_id", "same_person")
    _log.info(
        "stored the rename model in %s: %s",
        table.root,
        table.latest().properties[QUALITY_OUTPUT],
    )
    return scored_df.select("pair_id", "same_person", "score")


def learned_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose anomalous volume or mix of changes suggests a broken extract."""
    return detect_load_anomalies(tables.read(spark, data_dir, "person_history"))
