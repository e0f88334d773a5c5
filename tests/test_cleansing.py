"""Tests for text cleansing through the Python and SQL APIs. All dirty text is synthetic."""

import string
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync import CleanRule, clean_columns, clean_text, register_sql_functions
from tablesync.errors import InvalidRuleError, SchemaError
from tablesync.operators.cleansing import (
    apply_rule_table,
    count_removed_characters,
    summarize_rule_effects,
)
from tablesync.people import cleansing
from tablesync.people.cleansing import MATRIX_ACTIONS
from tablesync.people.tables import SCHEMAS
from tests.odd_register import CLEANSING_RULES, EdgeCaseDataGenerator
from tests.support import to_multiset, create_df, get_executed_plan

ASCII = "".join(map(chr, range(128)))
CHAR_CLASS_MEMBERS = {
    ":print:": ASCII[32:127],
    ":alnum:": string.ascii_letters + string.digits,
    ":alpha:": string.ascii_letters,
    ":upper:": string.ascii_uppercase,
    ":lower:": string.ascii_lowercase,
    ":punct:": string.punctuation,
    ":ascii:": ASCII,
    ":cntrl:": ASCII[:32] + ASCII[127],
    ":blank:": " \t",
    ":graph:": ASCII[33:127],
    ":space:": string.whitespace,
    ":word:": string.ascii_letters + string.digits + "_",
    ":xdigits:": string.hexdigits,
    "aeiou": "aeiou",
    "aeiouAEIOU": "aeiouAEIOU",
}
ALL_LATIN1_CHARS_PADDED = " " * 5 + "".join(map(chr, range(256))) + " " * 10


def compute_expected_clean_text(text: str, chars: str, action: str) -> str:
    text = "".join(c for c in text if (c in chars) != ("delete" in action))
    if "strip" in action or "ltrim" in action:
        text = text.lstrip(" ")
    if "strip" in action or "rtrim" in action:
        text = text.rstrip(" ")
    return (
        text.upper()
        if "upper" in action
        else text.lower() if "lower" in action else text
    )


@pytest.fixture(scope="module")
def both_ways(spark):
    """Return a function that cleans a string with each (character class, action) rule.

    The function asserts that the Python API, the SQL function and a rule table agree.
    """
    register_sql_functions(spark)

    def clean(text, rules):
        text_df = create_df(spark, [(text,)], "t string")
        results = list(
            text_df.select(*[CleanRule(*rule).apply("t") for rule in rules]).first()
        )
        test_cases = [(rule_id, *rule, text) for rule_id, rule in enumerate(rules)]
        test_cases = create_df(spark, test_cases, f"{SCHEMAS['clean_rules']}, t string")
        sql_result_df = test_cases.selectExpr(
            "rule_id", "clean_string(t, char_class, rule_action)"
        )
        rule_table_result_df = apply_rule_table(text_df, "t", test_cases, keep=[])
        assert (
            to_multiset(sql_result_df)
            == to_multiset(rule_table_result_df)
            == to_multiset(list(enumerate(results)))
        )
        return results

    return clean


def test_all_classes_and_actions_on_all_latin1_chars(both_ways):
    rules = list(product(CHAR_CLASS_MEMBERS, MATRIX_ACTIONS))
    expected = [
        compute_expected_clean_text(
            ALL_LATIN1_CHARS_PADDED, CHAR_CLASS_MEMBERS[name], action
        )
        for name, action in rules
    ]
    assert both_ways(ALL_LATIN1_CHARS_PADDED, rules) == expected
    assert [len(text) for text in expected[:5]] == [110, 161, 104, 100, 94]


def test_print_class_keeps_inner_spaces_and_graph_class_removes_them(both_ways):
    text = "\x00\n   John Doe Sydney, AUSTRALIA       ÈÉÊ"
    rules = product([":print:", ":GRAPH:"], ["keep", "keep strip", "KEEP STRIP UPPER"])
    assert both_ways(text, list(rules)) == [
        "   John Doe Sydney, AUSTRALIA       ",
        "John Doe Sydney, AUSTRALIA",
        "JOHN DOE SYDNEY, AUSTRALIA",
        "JohnDoeSydney,AUSTRALIA",
        "JohnDoeSydney,AUSTRALIA",
        "JOHNDOESYDNEY,AUSTRALIA",
    ]


def test_conflicting_unknown_and_missing_action_keywords(both_ways):
    expected = {
        "keep delete": "ß",
        "rtrim ltrim": "aB ",
        "ltrim strip": "aB",
        "lower upper": " AB ",
        "deleted,UPPER": "SS",
        "tidy": " aB ",
        None: " aB ",
    }
    assert both_ways(" aßB ", [(":print:", action) for action in expected]) == [
        *expected.values()
    ]


def test_custom_class_supports_ranges_and_escapes_other_metacharacters(both_ways):
    expected = {
        "0-9+-": "-5+",
        "^]\\": "^]\\",
        "a&&b": "a&",
        "\\E\\Q": "\\E",
        "à-😀": "é😀",
        ":": ":",
    }
    text = "a^]\\E-&5+é😀:"
    assert both_ways(text, [(char_class, "keep") for char_class in expected]) == [
        *expected.values()
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.text(),
    st.text(st.characters(codec="utf-8", exclude_characters="-:"), min_size=1),
)
def test_keep_and_delete_are_complementary_for_any_text_and_class(
    both_ways, text, chars
):
    text += chars
    expected = [
        compute_expected_clean_text(text, chars, action)
        for action in ("keep", "delete")
    ]
    assert both_ways(text, [(chars, "keep"), (chars, "delete")]) == expected


def test_default_rule_preserves_nulls_and_does_not_truncate(spark):
    long_text = "a" * 200_000 + "\n" * 200_000
    df = create_df(spark, [(1, long_text), (2, "é"), (3, None)], "k int, t string")
    assert to_multiset(clean_columns(df)) == to_multiset(
        [(1, "a" * 200_000), (2, ""), (3, None)]
    )
    with pytest.raises(SchemaError):
        clean_columns(df, ["missing"])


@pytest.mark.parametrize("char_class", [None, "", ":digit:", "::", "z-a"])
def test_rejects_invalid_char_classes(spark, char_class):
    with pytest.raises(InvalidRuleError):
        clean_text("t", char_class)
    register_sql_functions(spark)
    with pytest.raises(Exception, match="unusable character class|regexp"):
        create_df(spark, [(char_class,)], "c string").selectExpr(
            "clean_string('x', c)"
        ).collect()


def test_sql_function_constant_folds_to_single_regexp_replace(spark):
    register_sql_functions(spark)
    plan = get_executed_plan(
        spark.range(9).selectExpr("clean_string(string(id), '0-4', 'strip upper') c")
    )
    assert plan.count("regexp_replace") == 1
    assert "CASE" not in plan


def test_invalid_rules_are_quarantined_with_reason(spark, table, tmp_path):
    cleansing.clean_by_rules(
        spark, str(EdgeCaseDataGenerator(1).write(tmp_path)), table.root
    )
    quarantine_df = table.latest().output("quarantine").select("char_class", "reason")
    assert dict(quarantine_df.collect()) == {
        ":digit:": "unknown_class",
        "::": "unknown_class",
        "z-a": "backward_range",
        "": "empty_class",
        None: "null_class",
    }
    assert table.read().count() + quarantine_df.count() == 3 * len(CLEANSING_RULES)


def test_large_rule_table_scans_input_once(spark, table):
    notes_df = table.replace(
        create_df(spark, [(1, "a0123456789"), (2, None)], "id int, t string")
    ).rows()
    rules = [(rule_id, str(rule_id), "delete upper") for rule_id in range(10_001)]
    cleaned_df = apply_rule_table(
        notes_df, "t", create_df(spark, rules, SCHEMAS["clean_rules"]), ["id"]
    )
    assert get_executed_plan(cleaned_df).count("FileScan") == 1
    expected = [(2, rule_id, None) for rule_id, *_ in rules]
    expected += [
        (1, rule_id, compute_expected_clean_text("a0123456789", *rule))
        for rule_id, *rule in rules
    ]
    assert to_multiset(cleaned_df) == to_multiset(expected)


def test_rule_effects_for_non_ascii_classes_and_delete_with_strip(spark):
    texts = [" aß ", "ß", "", "É"]
    char_classes = ["aß", "É "]
    actions = ["keep upper", "delete strip"]
    expected = []
    for char_class, action in product(char_classes, actions):
        results = [
            compute_expected_clean_text(text, char_class, action) for text in texts
        ]
        changed_count = sum(result != text for result, text in zip(results, texts))
        expected.append(
            (
                char_class,
                action,
                len("".join(results)),
                changed_count,
                results.count(""),
            )
        )
    df = create_df(spark, [(text,) for text in [*texts, None]], "t string")
    assert to_multiset(
        summarize_rule_effects(df, "t", char_classes, actions)
    ) == to_multiset(expected)


def test_count_removed_characters_reports_occurrences_and_rows(spark):
    df = create_df(spark, [("a😀😀\x00",), ("😀",), (None,)], "t string")
    assert to_multiset(count_removed_characters(df, ["t"])) == to_multiset(
        [("t", 0x1F600, 3, 2), ("t", 0, 1, 1)]
    )
