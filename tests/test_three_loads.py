"""Tests for an initial load, a no-op rerun and an incremental load with each type of change."""

import pytest

from tablesync import DimensionLoad, HistoryLoad, MergeLoad
from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.functions.detectors import DETECTORS
from tablesync.operators.time_travel import sort_history
from tests.support import PERSON_SCHEMA, to_multiset, day, create_df

# All names and email addresses are fictional test data.
JOHN = (1, "John", "Doe", "john.doe@foo.example")
MARY = (2, "Mary", "Jones", "mary.jones@bar.example")
JOE = (3, "Joe", "Bloggs", "joe@bloggs.example")
BILLY = (4, "Billy", "Bob", "william.robert@mail.example")
MARY_MARRIED = (2, "Mary", "Smith", "mary.smith@blah.example")
MARY_MOVED = (2, "Mary", "Jones", "mary.smith@blah.example")
NULL_PERSON = (None,) * 4


def run_three_loads(spark, loads, third_snapshot):
    source_df = create_df(spark, [JOHN, MARY, JOE], PERSON_SCHEMA)
    initial = loads[0].apply(source_df)
    assert to_multiset(initial.changes.select("action")) == {("INSERT",): 3}
    rerun = loads[1].apply(source_df, initial.target, initial.last_key)
    assert to_multiset(rerun.changes) == {}
    assert to_multiset(rerun.target) == to_multiset(initial.target)
    return loads[2].apply(
        create_df(spark, third_snapshot, PERSON_SCHEMA), initial.target, rerun.last_key
    )


@pytest.mark.parametrize("detector", MergeLoad.detectors)
def test_merge_with_hard_deletes(spark, detector):
    loads = [MergeLoad(["sk"], detector=detector)] * 3
    result = run_three_loads(spark, loads, [JOHN, MARY_MARRIED, BILLY])
    assert to_multiset(result.target.drop("stored_checksum")) == to_multiset(
        [(*JOHN, "I"), (*MARY_MARRIED, "U"), (*BILLY, "I")]
    )
    assert to_multiset(result.changes) == to_multiset(
        [("UPDATE", *MARY_MARRIED), ("DELETE", *NULL_PERSON), ("INSERT", *BILLY)]
    )


def test_merge_with_soft_deletes(spark):
    loads = [MergeLoad(["sk"], soft_deletes=True)] * 3
    result = run_three_loads(spark, loads, [JOHN, JOE, BILLY])
    assert to_multiset(result.target) == to_multiset(
        [(*JOHN, "I"), (*MARY, "D"), (*JOE, "I"), (*BILLY, "I")]
    )
    assert to_multiset(result.changes) == to_multiset(
        [("UPDATE", *NULL_PERSON), ("INSERT", *BILLY)]
    )


@pytest.mark.parametrize(
    ("detector", "soft"),
    [*((detector, False) for detector in DETECTORS), ("null_safe", True)],
)
def test_scd1_dimension_load(spark, detector, soft):
    loads = [
        DimensionLoad(["first_name", "last_name"], detector=detector, soft_deletes=soft)
    ] * 3
    result = run_three_loads(spark, loads, [JOHN, MARY_MOVED, BILLY])
    tombstones = [(*JOE, "D")] if soft else []
    assert to_multiset(result.target) == to_multiset(
        [(*JOHN, "I"), (*MARY_MOVED, "U"), (*BILLY, "I"), *tombstones]
    )
    unmatched_change_flag = 0 if detector == "not_equal" else 1
    assert to_multiset(result.changes) == to_multiset(
        [
            ("UPDATE", 2, 2, 1),
            ("DELETE", None, 3, unmatched_change_flag),
            ("INSERT", 4, None, unmatched_change_flag),
        ]
    )


@pytest.mark.parametrize("detector", ["null_safe", "checksum"])
def test_scd2_history_load(spark, detector):
    key_columns = ["first_name", "last_name"]
    loads = [
        HistoryLoad(key_columns, detector=detector, as_of=day(day_offset))
        for day_offset in (1, 2, 3)
    ]
    result = run_three_loads(spark, loads, [JOHN, MARY_MOVED, BILLY])
    assert sort_history(result.target, key_columns).collect() == [
        (*BILLY, "I", day(3), OPEN_END_TIMESTAMP, "Y", 1),
        (*JOE, "D", day(1), day(3), "N", 2),
        (*JOHN, "I", day(1), OPEN_END_TIMESTAMP, "Y", 3),
        (*MARY, "U", day(1), day(3), "N", 4),
        (5, *MARY_MOVED[1:], "I", day(3), OPEN_END_TIMESTAMP, "Y", 5),
    ]
    assert to_multiset(result.changes) == to_multiset(
        [("UPDATE", 2, 2, 1), ("DELETE", None, 3, 1), ("INSERT", 4, None, 1)]
    )
