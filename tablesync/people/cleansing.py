"""Cleansing jobs for manually entered text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.conventions import REASON
from tablesync.functions.char_classes import NAMED_CLASSES
from tablesync.functions.cleansing import clean_text, register_sql_functions
from tablesync.operators.cleansing import (
    apply_rule_table,
    validate_rules,
    clean_columns,
    filter_by_each_class,
    count_removed_characters,
    summarize_rule_effects,
)
from tablesync.people import tables
from tablesync.people.tables import EMAIL_COLUMN, NAME_COLUMNS
from tablesync.sources.sizes import repartition_if_small
from tablesync.sources.table import QUARANTINE, ROWS

TEXT = "note_text"

# Character classes and actions evaluated by clean_class_matrix.
MATRIX_CLASSES = [*NAMED_CLASSES, "aeiou", "aeiouAEIOU"]
MATRIX_ACTIONS = [
    "keep",
    "delete",
    "keep ltrim",
    "keep rtrim",
    "keep strip",
    "keep strip upper",
    "keep strip lower",
]


def clean_table(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the notes table, keeping only printable ASCII characters in every text column."""
    return (
        tables.target(spark, target_dir)
        .replace(clean_columns(_read_notes(spark, data_dir)))
        .rows()
    )


def clean_by_rules(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply each user-defined cleansing rule to each note.

    Valid rules are published as a table. Invalid rules are quarantined with a rejection reason.
    """
    validated_df = validate_rules(tables.read(spark, data_dir, "clean_rules"))
    outputs = {
        ROWS: lambda: validated_df.where(F.col(REASON).isNull()).drop(REASON),
        QUARANTINE: lambda: validated_df.where(F.col(REASON).isNotNull()),
    }
    rules_df = (
        tables.target(spark, target_dir).draft().write_all(outputs).commit().rows()
    )
    return apply_rule_table(
        _read_notes(spark, data_dir), TEXT, rules_df, keep=["note_id"]
    )


def clean_named_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each note's text by each named character class."""
    notes_df = repartition_if_small(_read_notes(spark, data_dir))
    return filter_by_each_class(notes_df, TEXT, list(NAMED_CLASSES), keep=["note_id"])


def clean_class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each combination of 15 character classes and 7 actions would affect the notes."""
    notes_df = repartition_if_small(_read_notes(spark, data_dir))
    return summarize_rule_effects(notes_df, TEXT, MATRIX_CLASSES, MATRIX_ACTIONS)


def clean_removed_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which characters the default cleansing rule would remove from each column."""
    return count_removed_characters(
        _read_notes(spark, data_dir), [*NAME_COLUMNS, "phone", TEXT]
    )


def clean_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove one character class at a time, preserving accented and non-Latin characters."""
    char_classes = {
        "controls": ":cntrl:",
        "space": ":space:",
        "punct": ":punct:",
        "ascii": ":ascii:",
    }
    return _read_notes(spark, data_dir).select(
        "note_id",
        *[
            clean_text(TEXT, char_class, "delete").alias(f"no_{label}")
            for label, char_class in char_classes.items()
        ],
    )


def clean_custom_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean phone numbers and notes using custom character sets."""
    return _read_notes(spark, data_dir).select(
        "note_id",
        clean_text("phone", "0-9").alias("phone_digits"),
        clean_text("phone", "0-9+-").alias("phone_dial"),
        clean_text(TEXT, "aeiou").alias("vowels"),
        clean_text(TEXT, "aeiouAEIOU").alias("any_vowels"),
        clean_text(TEXT, "^[]\\", "delete").alias("no_markup"),
    )


def clean_trim_and_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the notes: filter characters, then trim, then convert case."""
    actions = {
        "left_trimmed": "keep ltrim",
        "right_trimmed": "keep rtrim",
        "stripped": "keep strip",
        "upper_text": "keep strip upper",
        "lower_text": "keep strip lower",
        "mixed_action": "RTrim ltrim Lower upper",
    }
    cleaned_columns = [
        clean_text(TEXT, action=action).alias(name) for name, action in actions.items()
    ]
    return _read_notes(spark, data_dir).select("note_id", *cleaned_columns)


def clean_filtered_rows(
    spark: SparkSession, data_dir: str, substring: str = "1"
) -> DataFrame:
    """Return the email addresses containing ``substring``, each with two cleaned variants."""
    source_df = tables.read(spark, data_dir, "person_source")
    return source_df.where(F.col(EMAIL_COLUMN).contains(substring)).select(
        "sk",
        EMAIL_COLUMN,
        clean_text(EMAIL_COLUMN, ":alpha:").alias("letters"),
        clean_text(EMAIL_COLUMN).alias("printable"),
    )


def clean_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean long documents with the SQL function, with and without its optional arguments."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT doc_id,
               clean_string(text) AS by_default,
               clean_string(text, ':alpha:') AS letters,
               clean_string(text, ':print:', 'KEEP STRIP UPPER') AS tidy
        FROM {documents}
        """,
        documents=repartition_if_small(tables.read(spark, data_dir, "documents")),
    )


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "person_notes")
