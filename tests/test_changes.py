"""Tests for applying and reverting change sets and for applying edit feeds."""

import pytest

from tablesync import Comparison, Matching, MergeLoad
from tablesync.conventions import Action
from tablesync.errors import SchemaError
from tablesync.operators.audits import find_invalid_checksums
from tablesync.operators.changes import apply_row_images, invert_row_images
from tablesync.operators.digests import compare_by_digest
from tablesync.operators.edits import apply_edits
from tablesync.people.tables import ATTRIBUTE_COLUMNS, EDIT_FEED, KEY_COLUMNS, SCHEMAS
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import PERSON_SCHEMA, TARGET_SCHEMA, to_multiset, create_df


@pytest.fixture(scope="module")
def source(spark):
    return create_df(spark, EdgeCaseDataGenerator(2).person_source(), PERSON_SCHEMA)


@pytest.fixture(scope="module")
def target(spark):
    return create_df(spark, EdgeCaseDataGenerator(3).person_dim(), TARGET_SCHEMA)


@pytest.mark.parametrize(
    ("actions", "soft"),
    [*(([action], False) for action in Action), (list(Action), True)],
)
def test_applying_change_set_matches_merge(source, target, actions, soft):
    changes_df = Comparison(source, target, Matching(KEY_COLUMNS)).row_images()
    merged_df = (
        MergeLoad(KEY_COLUMNS, actions=actions, soft_deletes=soft)
        .apply(source, target)
        .target
    )
    assert to_multiset(
        apply_row_images(target, changes_df, KEY_COLUMNS, actions, soft)
    ) == to_multiset(merged_df)


def test_inverted_change_set_reverts_original(source, target):
    changes_df = Comparison(source, target, Matching(KEY_COLUMNS)).row_images()
    reverted_df = apply_row_images(
        apply_row_images(target, changes_df, KEY_COLUMNS),
        invert_row_images(changes_df, KEY_COLUMNS),
        KEY_COLUMNS,
    )
    assert to_multiset(reverted_df.drop("status")) == to_multiset(target.drop("status"))


def test_digest_comparison_skips_unchanged_rows_and_finds_all_changes(source, target):
    full_comparison = Comparison(source, target, Matching(KEY_COLUMNS))
    digest_comparison = compare_by_digest(source, target, KEY_COLUMNS)
    assert to_multiset(digest_comparison.row_images()) == to_multiset(
        full_comparison.row_images()
    )
    assert digest_comparison.actions().count() < full_comparison.actions().count()


def test_comparison_rejects_missing_key_and_incompatible_types(source):
    with pytest.raises(SchemaError, match="target lacks"):
        Comparison(source, source.drop("sk"), Matching(KEY_COLUMNS))
    with pytest.raises(SchemaError, match="last_name"):
        Comparison(
            source, source.withColumn("last_name", source.sk), Matching(KEY_COLUMNS)
        )


def test_edits_with_soft_deletes_match_sequential_application(spark, target):
    edits = EdgeCaseDataGenerator(4).person_edits()
    expected = {row.sk: tuple(row) for row in target.collect()}
    for _, action, key, *attributes, _, _ in sorted(
        set(edits), key=lambda edit: (edit[6], edit[0])
    ):
        if action != "DELETE":
            expected[key] = (key, *attributes, "U" if key in expected else "I")
        elif key in expected:
            expected[key] = (*expected[key][:4], "D")
    edited_df = apply_edits(
        target, create_df(spark, edits, SCHEMAS["person_edits"]), EDIT_FEED, True
    )
    assert to_multiset(edited_df) == to_multiset(list(expected.values()))


def test_merges_and_edits_update_stored_checksums(spark, source, target):
    mirror_df = (
        MergeLoad(KEY_COLUMNS, detector="stored_checksum")
        .apply(target.drop("status"))
        .target
    )
    mirror_df = MergeLoad(KEY_COLUMNS).apply(source, mirror_df).target
    edits_df = create_df(
        spark, EdgeCaseDataGenerator(4).person_edits()[:40], SCHEMAS["person_edits"]
    )
    assert (
        to_multiset(
            find_invalid_checksums(
                apply_edits(mirror_df, edits_df, EDIT_FEED),
                KEY_COLUMNS,
                ATTRIBUTE_COLUMNS,
            )
        )
        == {}
    )
