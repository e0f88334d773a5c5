"""Edge cases for merge, dimension and history loads: tombstones, keys, schemas and query plans."""

from datetime import UTC

import pytest
from pyspark.errors import SparkRuntimeException

from tablesync import DimensionLoad, HistoryLoad, MergeLoad
from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.errors import InvalidLoadError, DuplicateKeyError, SchemaError
from tests.support import (
    HISTORY_SCHEMA,
    PERSON_SCHEMA,
    TARGET_SCHEMA,
    to_multiset,
    day,
    create_df,
    get_executed_plan,
)

NAME_COLUMNS = ["first_name", "last_name"]
ANN = (1, "Ann", "Lee", "a@x.test")
BOB = (2, "Bob", "Ray", "b@x.test")


@pytest.mark.parametrize(
    ("kind", "keys"), [(MergeLoad, ["sk"]), (DimensionLoad, NAME_COLUMNS)]
)
@pytest.mark.parametrize(
    ("revive", "status", "changes"), [(False, "D", 0), (True, "U", 1)]
)
def test_tombstones_are_reported_once_and_restored_only_with_revive(
    spark, kind, keys, revive, status, changes
):
    target = create_df(spark, [(*ANN, "D"), (*BOB, "D")], TARGET_SCHEMA)
    result = kind(keys, soft_deletes=True, revive=revive).apply(
        create_df(spark, [ANN], PERSON_SCHEMA), target
    )
    assert to_multiset(result.target) == to_multiset([(*ANN, status), (*BOB, "D")])
    assert result.changes.count() == changes


@pytest.mark.parametrize(
    ("kind", "keys"), [(MergeLoad, ["sk"]), (DimensionLoad, NAME_COLUMNS)]
)
def test_applies_only_configured_actions(spark, kind, keys):
    source = create_df(
        spark, [(1, "Ann", "Lee", None), (3, "Cy", "Fox", None)], PERSON_SCHEMA
    )
    target = create_df(spark, [(*ANN, "I"), (*BOB, "I")], TARGET_SCHEMA)
    result = kind(keys, actions=["DELETE"]).apply(source, target)
    assert to_multiset(result.target) == to_multiset([(*ANN, "I")])
    assert to_multiset(result.changes.select("action")) == {("DELETE",): 1}


@pytest.mark.parametrize("kind", [MergeLoad, DimensionLoad])
@pytest.mark.parametrize(
    ("stored", "delivered", "option"),
    [(None, None, "null_safe_keys"), ("Lee", "LEE ", "ignore_case")],
)
def test_null_safe_and_case_insensitive_key_matching_are_opt_in(
    spark, kind, stored, delivered, option
):
    source = create_df(spark, [(1, "Ann", delivered, "")], PERSON_SCHEMA)
    target = create_df(spark, [(1, "Ann", stored, "", "I")], TARGET_SCHEMA)
    default_changes = kind(NAME_COLUMNS).apply(source, target).changes
    assert to_multiset(default_changes.select("action")) == {
        ("INSERT",): 1,
        ("DELETE",): 1,
    }
    assert (
        to_multiset(kind(NAME_COLUMNS, **{option: True}).apply(source, target).changes)
        == {}
    )


def test_name_change_is_update_only_when_key_is_unchanged(spark):
    source = create_df(spark, [(1, "Ann", "Ray", "a@x.test")], PERSON_SCHEMA)
    target = create_df(spark, [(*ANN, "I")], TARGET_SCHEMA)
    merge_result = MergeLoad(["sk"]).apply(source, target)
    dimension_result = DimensionLoad(NAME_COLUMNS).apply(source, target)
    assert to_multiset(merge_result.target.select("sk", "status")) == {(1, "U"): 1}
    assert to_multiset(dimension_result.target.select("sk", "status")) == {(2, "I"): 1}


def test_deduplicates_natural_keys_by_highest_source_id(spark, each_route):
    source = [
        (source_id, "Ann", "Lee", f"{source_id}@x.test") for source_id in range(10)
    ]
    target = [(20, *source[9][1:], "I"), (21, *source[0][1:], "I")]
    result = DimensionLoad(NAME_COLUMNS).apply(
        create_df(spark, source, PERSON_SCHEMA), create_df(spark, target, TARGET_SCHEMA)
    )
    assert to_multiset(result.quarantine) == to_multiset(source[:9])
    assert to_multiset(result.target) == to_multiset(
        [target[0], (21, *source[9][1:], "U")]
    )


def test_deleted_surrogate_key_is_not_reused(spark):
    load = DimensionLoad(NAME_COLUMNS)
    delete_result = load.apply(
        create_df(spark, [], PERSON_SCHEMA),
        create_df(spark, [(*BOB, "I")], TARGET_SCHEMA),
    )
    insert_result = load.apply(
        create_df(spark, [ANN], PERSON_SCHEMA),
        delete_result.target,
        delete_result.last_key,
    )
    assert to_multiset(insert_result.target) == to_multiset([(3, *ANN[1:], "I")])


def test_reinserted_key_opens_new_version_and_preserves_closed_version(spark):
    closed_version = (*ANN, "D", day(1), day(2), "N")
    source = create_df(spark, [ANN], PERSON_SCHEMA)
    history = create_df(spark, [closed_version], HISTORY_SCHEMA)
    loaded_df = HistoryLoad(NAME_COLUMNS, as_of=day(3)).apply(source, history).target
    assert to_multiset(loaded_df) == to_multiset(
        [closed_version, (2, *ANN[1:], "I", day(3), OPEN_END_TIMESTAMP, "Y")]
    )
    assert to_multiset(
        HistoryLoad(NAME_COLUMNS, as_of=day(4)).apply(source, loaded_df).target
    ) == to_multiset(loaded_df)


def test_history_load_without_as_of_uses_one_timestamp_for_all_rows(spark):
    history = create_df(
        spark, [(*ANN, "I", day(1), OPEN_END_TIMESTAMP, "Y")], HISTORY_SCHEMA
    )
    loaded_df = (
        HistoryLoad(NAME_COLUMNS)
        .apply(create_df(spark, [BOB], PERSON_SCHEMA), history)
        .target
    )
    closed_version, open_version = loaded_df.orderBy("sk").collect()
    assert closed_version.valid_to == open_version.valid_from


@pytest.mark.parametrize(
    "load", [MergeLoad(["sk"]), DimensionLoad(NAME_COLUMNS, refuse_repeated_keys=True)]
)
def test_rejects_duplicate_keys_in_source_or_target(spark, load):
    with pytest.raises(DuplicateKeyError, match="source has 2 rows"):
        load.apply(create_df(spark, [ANN, ANN], PERSON_SCHEMA))
    with pytest.raises(DuplicateKeyError, match="target has 2 rows"):
        load.apply(
            create_df(spark, [ANN], PERSON_SCHEMA),
            create_df(spark, [(*ANN, "I")] * 2, TARGET_SCHEMA),
        )


def test_source_id_is_optional_when_keys_are_unique(spark):
    def create_customers_df(*rows):
        return create_df(spark, rows, "code string, tier int")

    load = DimensionLoad(["code"], source_id=None)
    initial_df = load.apply(create_customers_df(("b", 1), ("a", 1))).target
    updated_df = load.apply(
        create_customers_df(("b", 2), (None, 3), (None, 3)), initial_df
    ).target
    assert sorted(updated_df.collect()) == [
        (2, "b", 2, "U"),
        (3, None, 3, "I"),
        (4, None, 3, "I"),
    ]
    with pytest.raises(DuplicateKeyError):
        load.apply(create_customers_df(("a", 1), ("a", 2)))


def test_null_source_id_fails_load(spark):
    source = create_df(spark, [(None, "Ann", "Lee", "")], PERSON_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="must identify every source row"):
        DimensionLoad(NAME_COLUMNS).apply(source).changes.collect()


@pytest.mark.parametrize(
    ("source", "target", "message"),
    [
        ("id long, v int", "k long, v int, status string", "source lacks"),
        ("k long, v int", "k long, v int", "target lacks"),
        ("k long, Status string", "k long, status string", "rename"),
        ("k long, v int, w int", "k long, v int, status string", "evolve_schema"),
        ("k long, v string", "k long, v int, status string", "string in the source"),
        (
            "k long, v struct<a: int>",
            "k long, v struct<b: int>, status string",
            "column v",
        ),
    ],
)
def test_rejects_incompatible_schemas(spark, source, target, message):
    with pytest.raises(SchemaError, match=message):
        MergeLoad(["k"]).apply(
            create_df(spark, [], source), create_df(spark, [], target)
        )


def test_reports_schema_drift_and_widens_numeric_types(spark):
    source = create_df(
        spark, [(1, 5, None), (2, 2**40, "new")], "k int, v long, added string"
    )
    target_rows = [(1, 5, "x", "I"), (2, 5, "y", "I")]
    target = create_df(spark, target_rows, "k long, v int, gone string, status string")
    result = MergeLoad(["k"], detector="checksum", evolve_schema=True).apply(
        source, target
    )
    assert (result.drift.added, result.drift.missing) == (("added",), ("gone",))
    assert to_multiset(result.target) == to_multiset(
        [(1, 5, "x", "I", None), (2, 2**40, "y", "U", "new")]
    )


@pytest.mark.parametrize(
    "options",
    [{"keys": "sk"}, {"keys": []}, {"detector": "md5"}, {"actions": ["UPSERT"]}],
)
def test_rejects_invalid_options(options):
    with pytest.raises(InvalidLoadError):
        MergeLoad(**{"keys": ["sk"], **options})


def test_rejects_timezone_aware_as_of(spark):
    with pytest.raises(InvalidLoadError, match="no time zone"):
        HistoryLoad(NAME_COLUMNS, as_of=day(1).replace(tzinfo=UTC)).apply(
            create_df(spark, [ANN], PERSON_SCHEMA)
        )


def test_load_shuffles_each_row_once(spark):
    source = create_df(spark, [ANN, BOB], PERSON_SCHEMA)
    history = create_df(
        spark,
        [(*row, "I", day(1), OPEN_END_TIMESTAMP, "Y") for row in (ANN, BOB)],
        HISTORY_SCHEMA,
    )
    assert (
        get_executed_plan(MergeLoad(["sk"]).apply(source, history).outcome).count(
            "Exchange"
        )
        == 2
    )
    for load in (DimensionLoad(NAME_COLUMNS), HistoryLoad(NAME_COLUMNS)):
        assert (
            get_executed_plan(load.apply(source, history).outcome).count("Exchange")
            == 1
        )


def test_initial_merge_avoids_join(spark):
    assert "Join" not in get_executed_plan(
        MergeLoad(["id"]).apply(spark.range(9)).outcome
    )


def test_merge_of_bucketed_tables_avoids_shuffle(spark, tmp_path):
    inputs = {
        "source": create_df(spark, [ANN], PERSON_SCHEMA),
        "target": create_df(spark, [(*BOB, "I")], TARGET_SCHEMA),
    }
    for name, df in inputs.items():
        df.write.bucketBy(4, "sk").saveAsTable(name, path=str(tmp_path / name))
    result = MergeLoad(["sk"]).apply(*map(spark.table, inputs))
    assert "Exchange" not in get_executed_plan(result.outcome)
    assert to_multiset(result.target) == to_multiset([(*ANN, "I")])
