"""Tests for manual corrections to dimension and SCD2 history tables."""

import pytest

from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.people.tables import (
    CORRECTION_FEED,
    EMAIL_COLUMN,
    NAME_COLUMNS,
    SCHEMAS,
    COLUMN_WIDTHS,
)
from tablesync.plans.corrections import correct_dimension, fit_late_edits, retract_load
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import HISTORY_SCHEMA, TARGET_SCHEMA, to_multiset, day, create_df


def apply_edits_sequentially(history, edits):
    """Apply edits in timestamp order using plain Python. New versions get no surrogate key."""
    versions = [list(row) for row in history]
    latest_edits = {
        (edited_at, first, last): (action, email)
        for _, action, first, last, email, edited_at, _ in sorted(edits)
    }
    for key in sorted(key for key in latest_edits if None not in key):
        (edited_at, *name), (action, email) = key, latest_edits[key]
        active_versions = [
            row for row in versions if row[1:3] == name and row[5] <= edited_at < row[6]
        ]
        for row in active_versions:
            if action == "DELETE" or row[3] != email:
                row[4], row[6], row[7] = (
                    "D" if action == "DELETE" else "U",
                    edited_at,
                    "N",
                )
        if action != "DELETE" and all(row[3] != email for row in active_versions):
            intervals = [row[5:7] for row in history if list(row[1:3]) == name]
            deletion_times = [
                end
                for start, end in intervals
                if start < end and not any(lo <= end < hi for lo, hi in intervals)
            ]
            boundaries = [(start, 1, "U") for start, _ in intervals] + [
                (end, 2, "D") for end in deletion_times
            ]
            valid_to, _, status = min(
                [
                    (OPEN_END_TIMESTAMP, 0, "I"),
                    *(boundary for boundary in boundaries if boundary[0] > edited_at),
                ]
            )
            versions.append(
                [None, *name, email, status, edited_at, valid_to, "NY"[status == "I"]]
            )
    return versions


@pytest.mark.parametrize("thinned", [1, 6])
def test_late_edits_match_sequential_application(spark, table, each_route, thinned):
    generator = EdgeCaseDataGenerator(thinned)
    history = generator.person_history()[::thinned]
    edits = generator.person_corrections()
    table.replace(create_df(spark, history, HISTORY_SCHEMA))
    version = fit_late_edits(
        table, create_df(spark, edits, SCHEMAS["person_corrections"]), CORRECTION_FEED
    )

    rows = version.rows().collect()
    max_existing_key = max(row[0] for row in history)
    normalized_rows = [
        (row.sk if row.sk <= max_existing_key else None, *row[1:]) for row in rows
    ]
    assert to_multiset(normalized_rows) == to_multiset(
        apply_edits_sequentially(history, edits)
    )
    new_keys = sorted(row.sk for row in rows if row.sk > max_existing_key)
    assert new_keys == list(
        range(max_existing_key + 1, version.properties["last_key"] + 1)
    )
    assert version.output("quarantine").count() == sum(
        None in edit[2:4] for edit in edits
    )


def test_late_edits_are_idempotent(spark, table):
    generator = EdgeCaseDataGenerator(2)
    table.replace(create_df(spark, generator.person_history()[::3], HISTORY_SCHEMA))
    edits_df = create_df(
        spark, generator.person_corrections(), SCHEMAS["person_corrections"]
    )
    first_df, second_df = (
        fit_late_edits(table, edits_df, CORRECTION_FEED).rows() for _ in range(2)
    )
    assert to_multiset(first_df) == to_multiset(second_df)


def test_oversized_values_are_rejected_only_when_column_widths_are_set(spark, table):
    table.replace(
        create_df(
            spark,
            [(5, "Ann", "Lee", "a", "I"), (9, "Bob", "Ray", "b", "I")],
            TARGET_SCHEMA,
        )
    )
    rows = [
        (1, "UPDATE", "Ann", "Lee", "new"),
        (2, "UPDATE", "Ann", "Lee", "new".ljust(51)),
        (3, "DELETE", "Bob", "Ray", None),
        (4, "INSERT", "Cy", None, None),
        (5, "INSERT", "Cy", "Fox", None),
    ]
    edits_df = create_df(
        spark, [(*row, day(0), day(0)) for row in rows], SCHEMAS["person_corrections"]
    )
    strict_version = correct_dimension(table, edits_df, CORRECTION_FEED, COLUMN_WIDTHS)
    assert to_multiset(strict_version.rows()) == to_multiset(
        [(5, "Ann", "Lee", "new", "U"), (10, "Cy", "Fox", None, "I")]
    )
    quarantine_df = strict_version.output("quarantine").select(
        "edit_id", "column_name", "reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(2, EMAIL_COLUMN, "too_wide"), (4, "last_name", "incomplete_key")]
    )
    lenient_df = correct_dimension(table, edits_df, CORRECTION_FEED).rows()
    assert lenient_df.where("sk = 5").first()[EMAIL_COLUMN] == "new".ljust(51)


def test_retract_load_merges_split_versions_and_preserves_last_key(spark, table):
    history = [
        (1, "Ann", "Lee", "a", "D", day(0), day(1), "N"),
        (2, "Bob", "Ray", "b", "U", day(0), day(1), "N"),
        (3, "Bob", "Ray", "wrong", "D", day(1), day(2), "N"),
        (4, "Cy", "Fox", "c", "I", day(1), OPEN_END_TIMESTAMP, "Y"),
        (5, "Ann", "Lee", "a", "I", day(2), OPEN_END_TIMESTAMP, "Y"),
    ]
    table.replace(create_df(spark, history, HISTORY_SCHEMA))
    retracted = retract_load(table, NAME_COLUMNS, [EMAIL_COLUMN], day(1), day(2))
    assert sorted(retracted.rows().collect()) == [
        (1, "Ann", "Lee", "a", "I", day(0), OPEN_END_TIMESTAMP, "Y"),
        (2, "Bob", "Ray", "b", "D", day(0), day(2), "N"),
        (4, "Cy", "Fox", "c", "I", day(2), OPEN_END_TIMESTAMP, "Y"),
    ]
    assert retracted.properties["last_key"] == 5
