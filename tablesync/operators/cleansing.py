"""Apply text cleansing rules to DataFrames and profile their effects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync.conventions import REASON
from tablesync.functions.char_classes import char_class_error
from tablesync.functions.cleansing import (
    DEFAULT_ACTION,
    DEFAULT_CLASS,
    CleanRule,
    apply_compiled_rule,
    compile_rule,
)
from tablesync.operators.schemas import require_columns


def clean_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    char_class: str = DEFAULT_CLASS,
    action: str | None = DEFAULT_ACTION,
) -> DataFrame:
    """Replace ``columns`` with their cleaned values. Defaults to all string columns."""
    rule = CleanRule(char_class, action)
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    require_columns(df, columns, "table")
    return df.withColumns({name: rule.apply(name) for name in columns})


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add an error ``reason`` to ``rule_id, char_class, rule_action`` rows; null for valid rules."""
    return rules.withColumn(REASON, char_class_error(F.col("char_class")))


def apply_rule_table(
    df: DataFrame, column: str, rules: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Apply every valid rule to every row, returning ``keep`` columns, ``rule_id`` and ``cleaned``.

    The input is scanned once and hash-partitioned, and the rules are replicated to every
    partition. The sort-merge join applies one rule at a time to a whole partition, so each pattern
    is compiled once per partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid_rules = validate_rules(rules).where(F.col(REASON).isNull())
    compiled_rules = valid_rules.select(
        "rule_id", compile_rule("char_class", "rule_action").alias("_rule")
    )
    compiled_rules = compiled_rules.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    partition_id = F.pmod(F.hash(*keep, column), F.lit(num_partitions))
    text_df = df.select(
        *keep, F.col(column).alias("_text"), partition_id.alias("_lane")
    )
    compiled_rules, text_df = (
        side.repartitionById(num_partitions, "_lane")
        for side in (compiled_rules, text_df)
    )
    cleaned = apply_compiled_rule(F.col("_text"), F.col("_rule")).alias("cleaned")
    return (
        compiled_rules.hint("merge")
        .join(text_df, "_lane")
        .select(*keep, "rule_id", cleaned)
    )


def filter_by_each_class(
    df: DataFrame, column: str, char_classes: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return ``keep`` columns, ``char_class`` and ``kept`` for each row and each of a few classes."""
    results = [
        F.struct(
            F.lit(name).alias("char_class"), CleanRule(name).apply(column).alias("kept")
        )
        for name in char_classes
    ]
    return df.select(*keep, F.inline(F.array(*results)))


def summarize_rule_effects(
    df: DataFrame, column: str, char_classes: Sequence[str], actions: Sequence[str]
) -> DataFrame:
    """Return the total output length and the changed and empty row counts per class and action.

    Each value is filtered once per class, however many actions then trim or case-fold the result.
    """
    # A null row affects no metric, but ensures every combination appears even for an empty table.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(F.lit(None))
    text_df = df.select(F.col(column).alias("text")).union(null_row_df)
    text_df = text_df.withColumn("text_length", F.length("text"))
    filtered_df = filter_by_each_class(
        text_df, "text", char_classes, keep=text_df.columns
    )

    effects = []
    for action in actions:
        length, is_changed = _action_effect(char_classes, action)
        effects.append(
            F.struct(
                F.lit(action).alias("rule_action"),
                F.coalesce(F.sum(length), F.lit(0)).alias("total_length"),
                F.count_if(is_changed).alias("changed_rows"),
                F.count_if(length == 0).alias("empty_rows"),
            )
        )
    effects_df = filtered_df.groupBy("char_class").agg(
        F.array(*effects).alias("effects")
    )
    return effects_df.select("char_class", F.inline("effects"))


def _action_effect(char_classes: Sequence[str], action: str) -> tuple[Column, Column]:
    """Return an action's output length and changed flag, given the ``text`` and ``kept`` columns."""
    rule = CleanRule(action=action)
    text = F.col("text")
    kept = F.col("kept")
    # ASCII uses one byte per character, so octet_length gives the length without scanning the text.
    length_fn = (
        F.octet_length
        if all(char_class.isascii() for char_class in char_classes)
        else F.length
    )
    if not rule.deletes:
        result = rule.finish(kept)
        return length_fn(result), result != text
    if not rule.finishing:
        return F.col("text_length") - length_fn(kept), kept != ""
    results = [
        F.when(F.col("char_class") == c, CleanRule(c, action).apply(text))
        for c in char_classes
    ]
    return F.length(F.coalesce(*results)), F.coalesce(*results) != text


def count_removed_characters(
    df: DataFrame, columns: Sequence[str], rule: CleanRule = CleanRule()
) -> DataFrame:
    """Count the occurrences of each code point that ``rule`` would remove from each column."""
    inverse_rule = CleanRule(rule.char_class, "keep" if rule.deletes else "delete")
    removed_chars = [
        F.struct(
            F.lit(name).alias("column_name"), inverse_rule.filter(name).alias("lost")
        )
        for name in columns
    ]
    # Each value explodes to its distinct characters (to count rows), then to all its characters.
    is_distinct_entry = F.col("pos") < F.col("distinct_count")
    return (
        df.select(F.inline(F.array(*removed_chars)))
        .where(F.col("lost") != "")
        .select("column_name", F.split("lost", "").alias("all"))
        .withColumn("distinct", F.array_distinct("all"))
        .withColumn("distinct_count", F.size("distinct"))
        .select(
            "column_name", "distinct_count", F.posexplode(F.concat("distinct", "all"))
        )
        .groupBy("column_name", F.ascii("col").alias("code_point"))
        .agg(
            F.count_if(~is_distinct_entry).alias("occurrences"),
            F.count_if(is_distinct_entry).alias("row_count"),
        )
    )
