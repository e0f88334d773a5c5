"""Tests for the rename model and load anomaly detection, evaluated on held-out data."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.learning.anomalies import detect_load_anomalies
from tablesync.learning.renames import RenameModel, train_rename_model
from tablesync.people import tables
from tablesync.people.estimates import learned_load_anomalies
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import to_multiset, day, create_df


def compute_roc_auc(labeled_scores):
    negatives = sorted(score for label, score in labeled_scores if label == 0)
    positives = [score for label, score in labeled_scores if label == 1]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


@pytest.fixture
def pairs(spark, data_root):
    return tables.read(spark, str(data_root / "sf0.01"), "reviewed_pairs")


def collect_pair_scores(table, pairs_df):
    scored_df = train_rename_model(table, pairs_df, "pair_id", "same_person")
    return dict(scored_df.select("pair_id", "score").collect())


def test_held_out_auc_beats_email_match_baseline(table, pairs):
    scores = collect_pair_scores(table, pairs)
    rows = pairs.collect()
    model_auc = compute_roc_auc(
        [(row.same_person, scores[row.pair_id]) for row in rows]
    )
    same_email = F.coalesce(
        pairs.old_email_address == pairs.new_email_address, F.lit(False)
    )
    assert (
        model_auc
        > compute_roc_auc(pairs.select("same_person", same_email).collect()) + 0.15
    )
    assert table.latest().properties["quality"]["held_out_auc"] == pytest.approx(
        model_auc
    )


def test_pair_score_is_independent_of_partitioning_and_own_label(table, pairs):
    original_scores = collect_pair_scores(table, pairs)
    assert collect_pair_scores(table, pairs.repartition(5)) == original_scores

    pair_id = pairs.where("same_person = 1").first().pair_id
    flipped_label = F.when(pairs.pair_id == pair_id, 0).otherwise(pairs.same_person)
    new_scores = collect_pair_scores(
        table, pairs.withColumn("same_person", flipped_label)
    )
    assert (
        new_scores[pair_id] == original_scores[pair_id]
        and new_scores != original_scores
    )


def test_saved_model_scores_unlabeled_pairs(table, pairs):
    scores = collect_pair_scores(table, pairs)
    unlabeled_df = pairs.where("same_person IS NULL").drop("same_person")
    rescored_rows = RenameModel.read(table.latest()).score(unlabeled_df).collect()
    assert rescored_rows and all(
        row.score == scores[row.pair_id] for row in rescored_rows
    )


@pytest.mark.parametrize("label", ["same_person", "1", "int(null)"])
def test_edge_case_pairs_and_degenerate_labels_yield_valid_probabilities(
    spark, table, label
):
    edge_case_df = create_df(
        spark,
        EdgeCaseDataGenerator(10).reviewed_pairs(),
        tables.SCHEMAS["reviewed_pairs"],
    )
    scores = collect_pair_scores(
        table, edge_case_df.withColumn("same_person", F.expr(label))
    )
    assert len(scores) == edge_case_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_flags_only_anomalous_load_and_its_recovery(spark):
    rng = random.Random(0)
    versions = [(day(0), OPEN_END_TIMESTAMP, "I")] * 3000
    for night in range(1, 40):
        versions += [(day(0), day(night), "D")] * rng.randint(8, 16)
        versions += [(day(night), OPEN_END_TIMESTAMP, "I")] * rng.randint(8, 16)
    versions += [(day(0), day(20), "D"), (day(21), OPEN_END_TIMESTAMP, "I")] * 200
    schema = "valid_from timestamp_ntz, valid_to timestamp_ntz, status string"
    flagged_df = (
        detect_load_anomalies(create_df(spark, versions, schema))
        .select("load_at", "finding")
        .dropna()
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(day(20), "mass_deletion"), (day(21), "mass_insertion")]
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_detects_bad_extract_at_every_scale_factor(spark, data_root, size):
    loads_df = learned_load_anomalies(spark, str(data_root / size))
    assert to_multiset(loads_df.select("load_at", "finding").dropna()) == to_multiset(
        [
            (datetime(2024, 3, 4, 2), "mass_deletion"),
            (datetime(2024, 3, 11, 2), "mass_insertion"),
        ]
    )
