"""Tests for reports and lookups on small tables with hand-computed expected results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tablesync import Archive, Comparison, EditFeed, Matching, SnapshotFeed
from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.operators import audits, churn, identity, ledger, time_travel
from tablesync.operators.changes import resolve_xref
from tablesync.operators.digests import compare_by_digest
from tablesync.operators.edits import find_inconsistent_edits, build_history_from_edits
from tablesync.operators.interval_join import join_histories
from tablesync.operators.keys import find_unmatched_rows
from tests.support import to_multiset, day, create_df

ROW_SCHEMA = "sk long, name string, v string"
VERSION_SCHEMA = (
    f"{ROW_SCHEMA}, status string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
FEED = EditFeed(["sk"], ["v"])


def assert_rows_equal(result_df, *expected):
    assert to_multiset(result_df) == to_multiset(list(expected))


@pytest.fixture(scope="module")
def history(spark):
    """On day 1, Ann is updated, Bob is deleted and Cy is inserted. On day 2, Ann is renamed Anne."""
    rows = [
        (1, "Ann", "a", "U", day(0), day(1)),
        (2, "Bob", "b", "D", day(0), day(1)),
        (3, "Ann", "a2", "D", day(1), day(2)),
        (4, "Cy", "c", "I", day(1), OPEN_END_TIMESTAMP),
        (5, "Anne", "a2", "I", day(2), OPEN_END_TIMESTAMP),
    ]
    return create_df(spark, rows, VERSION_SCHEMA)


@pytest.fixture(scope="module")
def archive(spark):
    """Key 1 changes value, then name. Key 2 skips a snapshot. Key 3 is a late-arriving duplicate."""
    rows = [(1, "Ann", "a", 0, 0), (1, "Ann", "a2", 1, 1), (1, "Anne", "a2", 2, 2)]
    rows += [(2, "Bob", "b", 0, 0), (2, "Bob", "b", 2, 2), *[(3, "Cy", None, 1, 5)] * 2]
    dated_rows = [
        (*row, day(snapshot_day), day(arrival_day))
        for *row, snapshot_day, arrival_day in rows
    ]
    snapshots_df = create_df(
        spark,
        dated_rows,
        f"{ROW_SCHEMA}, snapshot_at timestamp_ntz, landed timestamp_ntz",
    )
    return Archive.of(snapshots_df, SnapshotFeed(["sk"], ["name", "v"]))


@pytest.fixture(scope="module")
def edits(spark):
    events = [
        ("INSERT", "a"),
        ("UPDATE", "a"),
        ("UPDATE", "b"),
        ("DELETE", None),
        ("DELETE", None),
    ]
    rows = [
        (i, 7, *event, day(i)) for i, event in enumerate([*events, ("UPDATE", "c")])
    ]
    schema = (
        "edit_id long, sk long, edit_action string, v string, edited_at timestamp_ntz"
    )
    return create_df(spark, rows, schema)


def test_resolve_xref_returns_old_and_new_values(spark):
    source_df = create_df(spark, [(1, "Ann", "new"), (2, "Cy", "c")], ROW_SCHEMA)
    target_df = create_df(spark, [(1, "Bob", "b"), (9, "Ann", "old")], ROW_SCHEMA)
    xref_df = create_df(
        spark, [(1, 9), (2, None), (None, 1)], "src_sk long, tgt_sk long"
    )
    result_df = resolve_xref(xref_df, source_df, target_df, ["v"])
    assert_rows_equal(
        result_df, (1, 9, "old", "new"), (2, None, None, "c"), (None, 1, "b", None)
    )


def test_unmatched_rows_include_duplicate_and_null_keys(spark):
    source_df = create_df(
        spark, [(1, "Ann", ""), (2, "Cy", ""), (3, "Cy", ""), (4, None, "")], ROW_SCHEMA
    )
    target_df = create_df(
        spark, [(5, "Ann", ""), (6, "ann", ""), (7, None, "")], ROW_SCHEMA
    )
    assert_rows_equal(
        find_unmatched_rows(source_df, target_df, ["name"]).select("sk"),
        (2,),
        (3,),
        (4,),
    )
    assert_rows_equal(
        find_unmatched_rows(target_df, source_df, ["name"]).select("sk"), (6,), (7,)
    )


def test_as_of_includes_valid_from_and_excludes_valid_to(history):
    assert_rows_equal(time_travel.as_of(history, day(1)).select("sk"), (3,), (4,))


def test_net_changes_between_two_timestamps(history):
    assert_rows_equal(
        time_travel.get_changes_between(history, ["name"], ["v"], day(0), day(1)),
        ("Ann", "UPDATE", 1, "a", 3, "a2"),
        ("Bob", "DELETE", 2, "b", None, None),
        ("Cy", "INSERT", None, None, 4, "c"),
    )


def test_summarizes_activity_per_load(history):
    expected = [(day(0), 2, 0, 0, 2), (day(1), 2, 1, 1, 2), (day(2), 1, 0, 1, 2)]
    assert_rows_equal(time_travel.summarize_load_activity(history), *expected)


def test_lineage_follows_updates_and_renames(history):
    result_df = identity.resolve_lineage(history, ["name"], F.col("v"))
    assert_rows_equal(result_df, (1, 5, 2), (2, 2, 0), (3, 5, 1), (4, 4, 0), (5, 5, 0))


def test_join_histories_resumes_enclosing_version_after_nested_interval(spark, history):
    place_rows = [
        (8, "Ann", "home", "I", day(0.5), OPEN_END_TIMESTAMP),
        (9, "Ann", "inn", "D", day(1), day(1.5)),
    ]
    histories = {
        "person": (history, []),
        "place": (create_df(spark, place_rows, VERSION_SCHEMA), ["v"]),
    }
    assert_rows_equal(
        join_histories(histories, ["name"]),
        ("Ann", day(0.5), day(1), 1, 8, "home"),
        ("Ann", day(1), day(1.5), 3, 9, "inn"),
        ("Ann", day(1.5), day(2), 3, 8, "home"),
    )


def test_rename_candidates_require_unique_match_value(spark):
    source_df = create_df(
        spark, [(1, "Anne", "a"), (2, "Di", "shared"), (3, "Ed", "shared")], ROW_SCHEMA
    )
    target_rows = [(7, "Ann", "a", "I"), (8, "Bob", "shared", "I")]
    target_df = create_df(spark, target_rows, f"{ROW_SCHEMA}, status string")
    result_df = identity.find_rename_candidates(
        source_df, target_df, ["name"], F.col("v")
    )
    assert_rows_equal(result_df, ("a", 7, "Ann", 1, "Anne"))


def test_clusters_rows_transitively_on_any_link_column(spark):
    rows = [
        (1, "Ann", "x"),
        (2, "Ann", "y"),
        (3, "Bob", "y"),
        (4, None, None),
        (5, "y", None),
    ]
    result_df = identity.cluster_linked_rows(
        create_df(spark, rows, ROW_SCHEMA), "sk", [F.col("name"), F.col("v")]
    )
    assert_rows_equal(result_df, (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1))


def test_reports_churn_between_consecutive_snapshots(archive):
    assert_rows_equal(
        churn.build_churn_report(archive, "landed", timedelta(days=1)),
        (day(0), 2, 0, 0, 2, 0, 0),
        (day(1), 2, 1, 1, 1, 1, 1),
        (day(2), 2, 0, 0, 1, 1, 1),
    )


def test_finds_gap_for_key_missing_from_snapshot(archive):
    assert_rows_equal(churn.find_key_gaps(archive), (2, day(0), day(2), 1, True))


def test_adds_previous_value_to_latest_rows(archive):
    result_df = ledger.with_previous_value(archive, "v")
    assert_rows_equal(
        result_df, (1, "Anne", "a2", "a", day(1)), (2, "Bob", "b", None, None)
    )


def test_only_tracked_column_changes_create_versions(archive):
    assert_rows_equal(
        ledger.build_history_from_snapshots(archive, ["name"]).where("sk = 1"),
        (1, "Ann", "a2", "U", day(0), day(2), "N"),
        (1, "Anne", "a2", "I", day(2), OPEN_END_TIMESTAMP, "Y"),
    )


def test_noop_edits_do_not_create_versions(edits):
    assert_rows_equal(
        build_history_from_edits(edits, FEED),
        (7, "a", "U", day(0), day(2), "N"),
        (7, "b", "D", day(2), day(3), "N"),
        (7, "c", "I", day(5), OPEN_END_TIMESTAMP, "Y"),
    )


def test_finds_edits_inconsistent_with_row_state(spark, edits):
    result_df = find_inconsistent_edits(
        create_df(spark, [(7, "z")], "sk long, v string"), edits, FEED
    )
    assert dict(result_df.select("edit_id", "fault").collect()) == {
        0: "insert_of_present",
        1: "no_change",
        4: "delete_of_absent",
        5: "update_of_absent",
    }


def test_classifies_text_changes_and_reports_detector_results(spark):
    value_pairs = [
        (None, ""),
        ("a", None),
        ("a", "a "),
        ("a", "A"),
        ("a", "a\t"),
        ("a", "b"),
        ("a", "a"),
    ]
    old_df, new_df = (
        create_df(spark, list(enumerate(values)), "sk int, v string")
        for values in zip(*value_pairs)
    )
    comparison = Comparison(new_df, old_df, Matching(["sk"]))
    change_types = [
        "from_null",
        "to_null",
        "padding",
        "letter_case",
        "unprintable",
        "content",
    ]
    assert_rows_equal(
        comparison.text_change_kinds(),
        *[("v", change_type, 1) for change_type in change_types],
    )
    assert_rows_equal(
        comparison.detector_verdicts(),
        (0, True, False, False, True),
        (1, True, False, True, True),
        *[(key, True, True, True, key > 3) for key in (2, 3, 4, 5)],
    )


def test_digest_comparison_prunes_most_rows_of_large_table(spark):
    old_df = spark.range(4_000_000).selectExpr("id", "0 AS v")
    new_df = spark.range(4_000_000).selectExpr("id", "int(id % 1000 = 0) AS v")
    actions_df = compare_by_digest(new_df, old_df, ["id"]).actions()
    row_count, changed_count = actions_df.agg(F.count("*"), F.sum("changed")).first()
    assert changed_count == 4000 and row_count < 150_000


def test_audits_find_duplicate_keys_collisions_and_content_mismatches(spark):
    source_df = create_df(
        spark,
        [(1, "Ann", "a"), (2, "Ann", None), (3, "ANN", "a"), (4, None, "")],
        ROW_SCHEMA,
    )
    target_df = create_df(
        spark, [(sk, "Ann", "a") for sk in range(3)] + [(9, None, "")], ROW_SCHEMA
    )
    assert_rows_equal(
        audits.find_duplicate_keys(source_df, target_df, ["name"], ["v"]),
        ("Ann", 2, 3, 6, 2),
    )
    collisions_df = audits.find_key_collisions(
        source_df, ["name"], {"folded": F.lower("name")}, "sk"
    )
    assert_rows_equal(collisions_df, ("ann", 2, 3, 1))
    mismatches_df = audits.find_content_mismatches(
        {"source": source_df, "target": target_df}, ["name"]
    )
    assert_rows_equal(mismatches_df, ("Ann", 2, 3), ("ANN", 1, 0))
