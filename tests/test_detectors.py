"""Tests for change detectors and checksum collisions."""

import zlib

import pytest
from pyspark.sql import functions as F

from tablesync import Comparison, Matching
from tablesync.functions.checksums import portable_checksum, row_fingerprint
from tablesync.functions.detectors import DETECTORS
from tablesync.operators.audits import find_checksum_collisions
from tablesync.people.previews import row_checksum
from tablesync.people.tables import ATTRIBUTE_COLUMNS
from tests.support import to_multiset, create_df

# Each case is (old values, new values, detectors that report no change).
CASES = [
    (("a", "x"), ("b", "x"), set()),
    (("a", "x"), ("A", "x"), set()),
    (("a", "x"), ("a ", "x"), set()),
    (("a", "x"), (None, "x"), {"not_equal"}),
    (("a", "x"), (None, "y"), set()),
    ((None, "x"), ("", "x"), {"not_equal", "concat"}),
    (("ab", "c"), ("a", "bc"), {"concat"}),
    (("a", None), (None, "a"), {"not_equal", "concat"}),
    ((None, None), (None, None), set(DETECTORS)),
]

# Each case is two SQL expressions of a nested type and whether their values are equal.
NESTED_CASES = [
    ("array(double('NaN'), -0.0d)", "array(double('NaN'), 0.0d)", True),
    ("array('a', null)", "array(null, 'a')", False),
    ("slice(array(''), 1, 0)", "cast(null as array<string>)", False),
    ("array(array(1), array(2, 3))", "array(array(1, 2), array(3))", False),
    ("named_struct('a', string(null))", "cast(null as struct<a: string>)", False),
    (
        "array(map('a', map(1, 2), 'b', null))",
        "array(map('b', null, 'a', map(1, 2)))",
        True,
    ),
    ("struct(map('a', 1, 'b', null))", "struct(map('a', null, 'b', 1))", False),
]


@pytest.mark.parametrize("detector", DETECTORS)
def test_detector_reports_expected_changes(spark, detector):
    old_df, new_df = (
        create_df(
            spark,
            [(k, *c[side]) for k, c in enumerate(CASES)],
            "k int, a string, b string",
        )
        for side in (0, 1)
    )
    actual_df = (
        Comparison(new_df, old_df, Matching(["k"], detector=detector))
        .actions()
        .select("k", "changed")
    )
    assert to_multiset(actual_df) == to_multiset(
        [(k, detector not in case[2]) for k, case in enumerate(CASES)]
    )


@pytest.mark.parametrize("detector", ["null_safe", "checksum"])
def test_nested_types_are_compared_by_value(spark, detector):
    old_df, new_df = (
        spark.range(1).selectExpr(
            "id", *[f"{c[side]} AS c{i}" for i, c in enumerate(NESTED_CASES)]
        )
        for side in (0, 1)
    )
    result = (
        Comparison(new_df, old_df, Matching(["id"], detector=detector))
        .changed_columns()
        .first()
    )
    expected_columns = [f"c{i}" for i, case in enumerate(NESTED_CASES) if not case[2]]
    assert result.changed_columns == ",".join(expected_columns)


def test_portable_checksum_matches_zlib_crc32(spark):
    df = create_df(spark, [(7, "Zoë", None)], "a long, b string, c string")
    checksum = df.select(portable_checksum(map(F.col, "abc"))).first()[0]
    assert checksum == zlib.crc32("7|Zoë|<null>".encode())


def test_fingerprints_match_if_and_only_if_attributes_match(spark, data_root):
    rows = (
        row_checksum(spark, str(data_root / "sf0.1"))
        .select(*ATTRIBUTE_COLUMNS, "checksum")
        .collect()
    )
    assert None not in {row.checksum for row in rows}
    assert (
        len(set(rows))
        == len({row[:3] for row in rows})
        == len({row.checksum for row in rows})
    )


def test_finds_collisions_for_weak_checksum_but_not_fingerprint(spark, each_route):
    texts = [f"{number}Volvo Director {number}0" for number in (2, 3, 4)]
    df = create_df(spark, [(text,) for text in [*texts, "other"] * 3], "s string")
    collisions_df = find_checksum_collisions(df, ["s"], F.length("s"))
    assert to_multiset(collisions_df) == to_multiset(
        [(text, len(text), 3) for text in texts]
    )
    assert (
        to_multiset(find_checksum_collisions(df, ["s"], row_fingerprint(df, ["s"])))
        == {}
    )
