"""Match source rows to target rows, the one shuffle that every load requires.

A pair is a row with two structs: ``NEW`` from the source and ``OLD`` from the target. A missing
side is a null struct, so presence never has to be inferred from a nullable join key.
"""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SURROGATE_KEY, Action
from tablesync.errors import InvalidLoadError
from tablesync.functions.comparable import normalize_case_and_padding
from tablesync.functions.detectors import DETECTORS, has_changed
from tablesync.operators.grouping import any_null, salt_null_keys, with_sort_prefix_hash
from tablesync.operators.skew import with_group_aggregates

NEW, OLD = "_new", "_old"
SOURCE_ID = "_source_id"

# Flag columns for the two extra kinds of source-only row emitted by ``join_on_natural_key``.
OUTRANKED, SUCCESSOR = "_outranked", "_successor"


@dataclass(frozen=True)
class Matching:
    """Options for matching rows and detecting changes.

    Attributes:
        keys: The join key columns.
        compare: The columns checked for changes. Defaults to all non-key source columns.
        detector: The change detection strategy; see ``tablesync.functions.detectors``.
        ignore_case: Ignore case and trailing spaces in keys and compared columns.
        null_safe_keys: Let null key fields match each other. By default they match nothing.
        redelivered: The source may contain several copies of a row, which are deduplicated.
    """

    detectors: ClassVar[Sequence[str]] = DETECTORS

    keys: Sequence[str]
    _: KW_ONLY
    compare: Sequence[str] | None = None
    detector: str = "null_safe"
    ignore_case: bool = False
    null_safe_keys: bool = False
    redelivered: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise InvalidLoadError("keys must be a list of at least one column name")
        if self.detector not in self.detectors:
            raise InvalidLoadError(
                f"detector {self.detector!r} is not one of {self.detectors}"
            )

    def compared(self, columns: Sequence[str]) -> list[str]:
        """Return the columns to check for changes, given the source's data columns."""
        if self.compare is not None:
            return list(self.compare)
        return [name for name in columns if name not in self.keys]

    def differs_in(self, source: DataFrame, columns: Sequence[str]) -> Column:
        """Return whether the two sides of a pair differ in the given source columns."""
        fields = [source.schema[name] for name in columns]
        return has_changed(
            F.col(NEW), F.col(OLD), fields, self.detector, self.ignore_case
        )

    def key_values(self, df: DataFrame) -> dict[str, Column]:
        """Return the join key expressions, keyed by temporary column name."""
        key_exprs = [F.col(key) for key in self.keys]
        if self.ignore_case:
            key_exprs = [
                normalize_case_and_padding(F.col(key), df.schema[key].dataType)
                for key in self.keys
            ]
        return {f"_key{index}": expr for index, expr in enumerate(key_exprs)}

    def grouping(self, df: DataFrame, row_id: Column) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame and grouping columns that are equal only for matching rows."""
        key_columns = list(self.keys)
        if self.ignore_case:
            key_exprs = self.key_values(df)
            df = df.withColumns(key_exprs)
            key_columns = list(key_exprs)
        if self.null_safe_keys:
            return with_sort_prefix_hash(df, key_columns)
        return salt_null_keys(df, key_columns, row_id)


def action_by_presence() -> Column:
    """Return ``INSERT`` for source-only pairs, ``DELETE`` for target-only ones, else ``UPDATE``."""
    return (
        F.when(F.col(OLD).isNull(), Action.INSERT)
        .when(F.col(NEW).isNull(), Action.DELETE)
        .otherwise(Action.UPDATE)
    )


def pending_action(is_changed: Column) -> Column:
    """Like ``action_by_presence``, but return null for a matched pair that has not changed."""
    return F.when(
        F.col(OLD).isNull() | F.col(NEW).isNull() | is_changed, action_by_presence()
    )


def join_on_unique_key(
    source: DataFrame, target: DataFrame, matching: Matching, how: str = "full"
) -> DataFrame:
    """Run a full or inner join on a key that is unique on both sides, and so cannot be skewed.

    Unless ``null_safe_keys`` is set, rows with a null key field match nothing. They bypass the
    join so that they are not all shuffled to one task.
    """

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        keys = [expr.alias(side + key) for key, expr in matching.key_values(df).items()]
        return df.select(*keys, F.struct("*").alias(side))

    is_unmatchable = (
        F.lit(False) if matching.null_safe_keys else any_null(matching.keys)
    )
    new_df, old_df = prepare_side(source.where(~is_unmatchable), NEW), prepare_side(
        target.where(~is_unmatchable), OLD
    )
    if matching.redelivered:
        new_df = new_df.dropDuplicates(new_df.columns[:-1])
    key_pairs = [
        (F.col(a), F.col(b)) for a, b in zip(new_df.columns[:-1], old_df.columns[:-1])
    ]
    join_conditions = [
        a.eqNullSafe(b) if matching.null_safe_keys else a == b for a, b in key_pairs
    ]
    pairs = new_df.join(old_df, join_conditions, how)
    if how == "full":
        for df, side in ((source, NEW), (target, OLD)):
            pairs = pairs.unionByName(
                prepare_side(df.where(is_unmatchable), side), allowMissingColumns=True
            )
    return pairs.select(NEW, OLD)


def join_on_natural_key(
    source: DataFrame,
    target: DataFrame,
    matching: Matching,
    source_id: str,
    succeed_if: Column | None = None,
) -> DataFrame:
    """Match rows on a key that may have duplicates on both sides.

    For each key, the source row with the highest ``source_id`` is selected. It is paired with
    each of the key's target rows, or emitted unpaired if there are none. The other source rows
    are emitted unpaired and flagged ``OUTRANKED``. If ``succeed_if`` holds for every pair of a
    key, the selected source row is also emitted unpaired and flagged ``SUCCESSOR``.

    The tables are unioned and grouped by key rather than joined. Ranking, pairing and evaluating
    ``succeed_if`` then share a single shuffle, and duplicate keys never cause join fan-out.
    """
    data_columns = [name for name in source.columns if name != source_id]
    row_id = F.coalesce(
        source_id, F.raise_error(f"{source_id} must identify every source row")
    )
    combined_df = source.select(row_id.alias(SOURCE_ID), *data_columns).unionByName(
        target, allowMissingColumns=True
    )
    combined_df, group_columns = matching.grouping(
        combined_df, F.struct(SOURCE_ID, SURROGATE_KEY)
    )

    is_source = F.col(SOURCE_ID).isNotNull()
    source_row = F.struct(SOURCE_ID, *data_columns)
    target_row = F.when(~is_source, F.struct(*target.columns))
    aggregation_steps = [
        {NEW: F.max_by(source_row, SOURCE_ID), "_matched": F.bool_or(~is_source)}
    ]
    if succeed_if is not None:
        combined_df = combined_df.withColumn(OLD, target_row)
        aggregation_steps.append({"_succeeded": F.bool_and(is_source | succeed_if)})
    grouped_df = with_group_aggregates(combined_df, group_columns, *aggregation_steps)

    is_outranked = is_source & (F.col(SOURCE_ID) != F.col(NEW)[SOURCE_ID])
    has_successor = (
        F.lit(False) if succeed_if is None else F.col("_matched") & F.col("_succeeded")
    )
    return grouped_df.where(
        ~is_source | is_outranked | ~F.col("_matched") | has_successor
    ).select(
        F.when(is_source, source_row).otherwise(F.col(NEW)).alias(NEW),
        target_row.alias(OLD),
        is_outranked.alias(OUTRANKED),
        (is_source & ~is_outranked & has_successor).alias(SUCCESSOR),
    )
