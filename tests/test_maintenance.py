"""Tests for DML, repair and compaction on stored tables, including their side outputs."""

import pytest
from pyspark.sql import functions as F

from tablesync import DimensionLoad, run_load
from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.errors import SchemaError
from tablesync.operators.upkeep import find_integrity_violations
from tablesync.people.tables import EDIT_FEED, EMAIL_COLUMN, NAME_COLUMNS, SCHEMAS
from tablesync.plans import maintenance
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import (
    HISTORY_SCHEMA,
    PERSON_SCHEMA,
    TARGET_SCHEMA,
    to_multiset,
    day,
    create_df,
)


def test_assignments_use_pre_update_values_and_null_predicates_skip_rows(spark, table):
    table.replace(create_df(spark, [(1, 2), (None, 3), (9, 4)], "a int, b int"))
    maintenance.update_where(table, F.col("a") < 5, {"a": F.col("b"), "b": F.col("a")})
    maintenance.delete_where(table, F.col("a") > 5)
    assert to_multiset(table.read()) == to_multiset([(2, 1), (None, 3)])
    with pytest.raises(SchemaError):
        maintenance.update_where(table, F.lit(True), {"c": F.lit(1)})


def test_append_fills_defaults_preserves_explicit_nulls_and_never_reuses_keys(
    spark, table
):
    existing_rows = [
        (key, "Ann", "Lee", None, "I", day(0), OPEN_END_TIMESTAMP, "Y")
        for key in (1, 7)
    ]
    table.replace(create_df(spark, existing_rows, HISTORY_SCHEMA))
    existing_files = set(
        maintenance.delete_where(table, F.col("sk") == 7).rows().inputFiles()
    )
    batches = [
        create_df(spark, [("Zed",)], "first_name string"),
        create_df(
            spark, [("Abe", None)], "first_name string, valid_from timestamp_ntz"
        ),
    ]
    result_df = maintenance.append_rows(table, batches, as_of=day(1)).rows()
    assert sorted(result_df.collect()) == [
        existing_rows[0],
        (8, "Zed", None, None, None, day(1), OPEN_END_TIMESTAMP, "Y"),
        (9, "Abe", None, None, None, None, OPEN_END_TIMESTAMP, "Y"),
    ]
    assert existing_files < set(result_df.inputFiles())


def test_surrogate_keys_assigned_outside_loads_are_not_reused(spark, table):
    ann_df, bob_df = (
        create_df(spark, [(1, name, "Lee", None)], PERSON_SCHEMA)
        for name in ("Ann", "Bob")
    )
    run_load(table, ann_df, DimensionLoad(NAME_COLUMNS))
    maintenance.update_where(table, F.lit(True), {"sk": F.col("sk") + 1})
    maintenance.append_rows(table, [create_df(spark, [("Cy",)], "first_name string")])
    maintenance.update_where(table, F.lit(True), {"sk": F.col("sk") + 1})
    loaded_df = run_load(
        table, bob_df, DimensionLoad(NAME_COLUMNS, soft_deletes=True)
    ).rows()
    assert to_multiset(loaded_df.select("sk", "first_name")) == to_multiset(
        [(3, "Ann"), (4, "Cy"), (5, "Bob")]
    )


def test_append_and_edit_batch_are_idempotent_with_load_id(spark, table):
    table.replace(create_df(spark, [], TARGET_SCHEMA))
    insert_edit = (1, "INSERT", 7, "Ann", "Lee", None, day(0), day(0))
    edits_df = create_df(spark, [insert_edit], SCHEMAS["person_edits"])
    for _ in range(2):
        maintenance.apply_edit_batch(table, edits_df, EDIT_FEED, load_id="edits-1")
        maintenance.append_rows(
            table, [edits_df.select(*NAME_COLUMNS)], load_id="append-1"
        )
    assert to_multiset(table.read().select("sk", "status")) == to_multiset(
        [(7, "I"), (8, None)]
    )


def test_inferred_members_get_one_surrogate_key_per_natural_key(spark, table):
    table.replace(create_df(spark, [(5, "Ann", "Lee", None, "D")], TARGET_SCHEMA))
    names = [
        ("Zed", "Fox"),
        ("Ann", "Lee"),
        ("Bob", None),
        ("Cy", "Fox"),
        ("Abe", "Fox"),
    ]
    for row_count in (4, 5):
        names_df = create_df(
            spark, names[:row_count], "first_name string, last_name string"
        )
        version = maintenance.add_inferred_members(table, names_df, NAME_COLUMNS)
    members_df = version.rows().select("first_name", "sk")
    assert to_multiset(members_df) == to_multiset(
        [("Ann", 5), ("Cy", 6), ("Zed", 7), ("Abe", 8)]
    )
    assert version.properties["last_key"] == 8


def test_inferred_member_keeps_surrogate_key_when_source_row_arrives(spark, table):
    table.replace(create_df(spark, [], TARGET_SCHEMA))
    source = create_df(
        spark,
        [(40, "Bob", "Ray", "b@x.test"), (41, "Ann", "Lee", "a@x.test")],
        PERSON_SCHEMA,
    )
    maintenance.add_inferred_members(table, source.where("sk = 41"), NAME_COLUMNS)
    loaded_df = run_load(table, source, DimensionLoad(NAME_COLUMNS)).rows()
    assert to_multiset(loaded_df.select("sk", EMAIL_COLUMN)) == to_multiset(
        [(1, "a@x.test"), (2, "b@x.test")]
    )


def test_repair_is_lossless_fixes_violations_and_is_idempotent(spark, table):
    history = table.replace(
        create_df(spark, EdgeCaseDataGenerator(6).person_history(), HISTORY_SCHEMA)
    ).rows()
    repaired = maintenance.repair_history(table, NAME_COLUMNS)
    quarantine_df = repaired.output("quarantine")
    output_keys_df = repaired.rows().select("sk").union(quarantine_df.select("sk"))
    assert to_multiset(output_keys_df) == to_multiset(history.select("sk"))
    assert to_multiset(quarantine_df.drop("reason")) <= to_multiset(history)
    violations = {
        row.fault
        for row in find_integrity_violations(repaired.rows(), NAME_COLUMNS).collect()
    }
    assert violations <= {"no_successor", "null_key"}
    assert to_multiset(
        maintenance.repair_history(table, NAME_COLUMNS).rows()
    ) == to_multiset(repaired.rows())


def test_compaction_maps_dropped_keys_to_surviving_key(spark, table, each_route):
    contiguous_versions = [
        (20 - n, "Ann", "Lee", None, "U", day(n), day(n + 1), "N") for n in range(12)
    ]
    version_after_gap = (30, "Ann", "Lee", None, "I", day(13), OPEN_END_TIMESTAMP, "Y")
    table.replace(
        create_df(spark, [*contiguous_versions, version_after_gap], HISTORY_SCHEMA)
    )
    compacted = maintenance.compact_history(table, NAME_COLUMNS, [EMAIL_COLUMN])
    expected = [
        (20, "Ann", "Lee", None, "U", day(0), day(12), "N", 12),
        (*version_after_gap, 1),
    ]
    assert to_multiset(compacted.rows()) == to_multiset(expected)
    assert to_multiset(compacted.output("key_map")) == to_multiset(
        [(row[0], 20) for row in contiguous_versions[1:]]
    )
    assert to_multiset(
        maintenance.compact_history(table, NAME_COLUMNS, [EMAIL_COLUMN]).rows()
    ) == to_multiset(expected)
