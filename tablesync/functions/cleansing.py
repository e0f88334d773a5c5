"""Text cleansing: filter by character class, then trim, then convert case."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.char_classes import (
    NAMED_CLASSES,
    CLASS_MEMBER_PATTERN,
    to_regex_class_body,
)

DEFAULT_CLASS = ":print:"
DEFAULT_ACTION = "keep"

# Each stage maps action keywords to SQL functions. Only the first matching entry of a stage applies.
_POST_FILTER_STAGES = (
    {"strip": "trim", "ltrim": "ltrim", "rtrim": "rtrim"},
    {"upper": "upper", "lower": "lower"},
)


@dataclass(frozen=True)
class CleanRule:
    """A character class and a cleansing action. An invalid class raises ``InvalidRuleError``.

    ``action`` is free text whose keywords are matched as case-insensitive substrings, in any order.
    ``delete`` removes the characters in the class; otherwise only those characters are kept.
    ``strip``, ``ltrim`` or ``rtrim`` then trims spaces, and ``upper`` or ``lower`` converts case.
    """

    char_class: str = DEFAULT_CLASS
    action: str | None = DEFAULT_ACTION

    def __post_init__(self) -> None:
        to_regex_class_body(self.char_class)

    @property
    def deletes(self) -> bool:
        """Whether characters in the class are removed rather than kept."""
        return self._says("delete")

    @property
    def finishing(self) -> list[str]:
        """The trim and case conversion SQL functions to apply after filtering, in order."""
        stage_matches = [
            [f for keyword, f in stage.items() if self._says(keyword)]
            for stage in _POST_FILTER_STAGES
        ]
        return [functions[0] for functions in stage_matches if functions]

    def apply(self, text: Column | str) -> Column:
        """Return the cleaned text. Null stays null; removing every character yields ``''``."""
        return self.finish(self.filter(text))

    def filter(self, text: Column | str) -> Column:
        """Remove the characters that the rule excludes."""
        negation = "" if self.deletes else "^"
        return F.regexp_replace(
            text, f"[{negation}{to_regex_class_body(self.char_class)}]+", ""
        )

    def finish(self, filtered: Column) -> Column:
        """Apply the action's trimming and case conversion to already filtered text."""
        for function in self.finishing:
            filtered = F.call_function(function, filtered)
        return filtered

    def _says(self, keyword: str) -> bool:
        return keyword in (self.action or "").lower()


def clean_text(
    text: Column | str,
    char_class: str = DEFAULT_CLASS,
    action: str | None = DEFAULT_ACTION,
) -> Column:
    """Clean a string column, keeping only printable ASCII by default. See ``CleanRule``."""
    return CleanRule(char_class, action).apply(text)


def email_key(address: Column | str) -> Column:
    """Normalize an email address to a join key: lowercase visible ASCII, or null if it has no ``@``."""
    return F.when(
        F.contains(address, F.lit("@")), clean_text(address, ":graph:", "keep lower")
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``clean_string(text [, char_class [, action]])`` as a temporary SQL function.

    Spark inlines the function body. With literal arguments it is constant-folded to the same plan
    as ``clean_text``; the class and action may also be columns.
    """
    cleaned_sql = (
        f"regexp_replace(text, {_removal_pattern_sql('char_class', 'action')}, '')"
    )
    for stage in _POST_FILTER_STAGES:
        branches = (
            f"WHEN {_says('action', keyword)} THEN {f}({cleaned_sql})"
            for keyword, f in stage.items()
        )
        cleaned_sql = f"CASE {' '.join(branches)} ELSE {cleaned_sql} END"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION clean_string(
            text STRING,
            char_class STRING DEFAULT '{DEFAULT_CLASS}',
            action STRING DEFAULT '{DEFAULT_ACTION}'
        ) RETURNS STRING RETURN {cleaned_sql}
        """)


def compile_rule(char_class: str, action: str) -> Column:
    """Compile the rule in the two named columns for reuse across ``apply_compiled_rule`` calls."""
    functions = [
        F.coalesce(
            *[
                F.when(F.expr(_says(action, keyword)), name)
                for keyword, name in stage.items()
            ]
        )
        for stage in _POST_FILTER_STAGES
    ]
    return F.array(F.expr(_removal_pattern_sql(char_class, action)), *functions)


def apply_compiled_rule(text: Column, rule: Column) -> Column:
    """Apply a rule built by ``compile_rule``, with the same semantics as ``CleanRule.apply``."""
    cleaned = F.regexp_replace(text, rule[0], F.lit(""))
    for index, stage in enumerate(_POST_FILTER_STAGES, start=1):
        branches = [
            F.when(rule[index] == f, F.call_function(f, cleaned))
            for f in stage.values()
        ]
        cleaned = F.coalesce(*branches, cleaned)
    return cleaned


def _removal_pattern_sql(char_class: str, action: str) -> str:
    """Build SQL for a regex matching the characters removed by the rule in the two named columns."""
    named_branches = " ".join(
        f"WHEN '{name}' THEN r'{to_regex_class_body(name)}'" for name in NAMED_CLASSES
    )
    class_body_sql = rf"""
        CASE lower({char_class}) {named_branches} ELSE CASE
            WHEN {char_class} <> '' AND {char_class} NOT LIKE ':%:'
            THEN regexp_replace({char_class}, r'{CLASS_MEMBER_PATTERN}', r'\\Q$1\\E$2\\Q$3\\E')
            ELSE raise_error(concat('unusable character class: ', nvl({char_class}, 'null')))
        END END"""
    return f"concat(CASE WHEN {_says(action, 'delete')} THEN '[' ELSE '[^' END, {class_body_sql}, ']+')"


def _says(action: str, keyword: str) -> str:
    return f"{action} RLIKE '(?i){keyword}'"
