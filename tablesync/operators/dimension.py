"""Load a target that has its own surrogate key and is matched on a natural key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablesync.conventions import ACTION, STATUS, SURROGATE_KEY
from tablesync.operators.keys import get_max_surrogate_key, require_unique_keys
from tablesync.operators.loads import BaseLoad, Scd1Load
from tablesync.operators.matching import (
    NEW,
    OUTRANKED,
    SOURCE_ID,
    SUCCESSOR,
    join_on_natural_key,
)
from tablesync.operators.outcome import (
    DISPOSITION,
    LOGGED_ACTION,
    Disposition,
    LoadResult,
)
from tablesync.operators.schemas import require_columns

# The cross-reference columns that follow the action column.
SOURCE_KEY = "src_sk"
TARGET_KEY = "tgt_sk"
CHANGED = "changed"


@dataclass(frozen=True, kw_only=True)
class NaturalKeyLoad(BaseLoad):
    """Base for dimension and history loads: deduplication, surrogate keys and the cross-reference.

    Among source rows with the same key, the one with the highest ``source_id`` is kept and the rest
    are quarantined. Target rows with the same key are all matched. New rows get consecutive
    surrogate keys in ``source_id`` order, so key assignment is deterministic across reruns.

    The result's ``changes`` is a cross-reference: the action, the source and target keys, and
    whether the change detector found a difference, treating a missing side as all null.

    Attributes:
        source_id: The source's unique row ID column. It is not copied to the target. If None, the
            natural key identifies a source row, and duplicate source keys raise an error.
    """

    source_id: str | None = SURROGATE_KEY

    def apply(
        self,
        source: DataFrame,
        target: DataFrame | None = None,
        last_key: int | None = None,
    ) -> LoadResult:
        require_columns(
            source, [self.source_id] if self.source_id else self.keys, "source"
        )
        if self.redelivered:
            return replace(self, redelivered=False).apply(
                source.distinct(), target, last_key
            )
        if self.source_id:
            return super().apply(source, target, last_key)
        require_unique_keys(source, self, "source")
        source_with_id = source.withColumn(SOURCE_KEY, F.struct(*self.keys))
        return replace(self, source_id=SOURCE_KEY).apply(
            source_with_id, target, last_key
        )

    def data_columns(self, source: DataFrame) -> list[str]:
        return [name for name in source.columns if name != self.source_id]

    def _target_schema(self, data_fields: Sequence[StructField]) -> StructType:
        return StructType([StructField(SURROGATE_KEY, LongType()), *data_fields]).add(
            STATUS, StringType()
        )

    def _changed(self, source: DataFrame) -> Column:
        return self.differs_in(
            source, [*self.keys, *self.compared(self.data_columns(source))]
        )

    def _verdict(self, disposition: Column, is_changed: Column) -> list[Column]:
        """Build the outcome's metadata columns for joined rows that already have ``LOGGED_ACTION``."""
        is_affected = F.col(LOGGED_ACTION).isNotNull() | F.col(OUTRANKED)
        return [
            F.when(F.col(OUTRANKED), Disposition.SET_ASIDE)
            .otherwise(disposition)
            .alias(DISPOSITION),
            F.when(~F.col(OUTRANKED) & ~F.col(SUCCESSOR), F.col(LOGGED_ACTION)).alias(
                LOGGED_ACTION
            ),
            F.when(is_affected, F.col(NEW)[SOURCE_ID]).alias(SOURCE_ID),
            F.when(is_affected, is_changed.cast("int")).alias("_changed"),
        ]

    def _result(
        self,
        outcome: DataFrame,
        source: DataFrame,
        target: DataFrame,
        last_key: int | None,
    ) -> LoadResult:
        is_successor = F.col(LOGGED_ACTION).isNull()
        return LoadResult(
            outcome,
            target.columns,
            change_columns=[
                F.col(LOGGED_ACTION).alias(ACTION),
                F.col(SOURCE_ID).alias(SOURCE_KEY),
                F.col(SURROGATE_KEY).alias(TARGET_KEY),
                F.col("_changed").alias(CHANGED),
            ],
            quarantine_columns=[
                F.col(SOURCE_ID).alias(self.source_id),
                *self.data_columns(source),
            ],
            key_order=[is_successor, SOURCE_ID],
            previous_last_key=get_max_surrogate_key(target, last_key),
        )


@dataclass(frozen=True, kw_only=True)
class DimensionLoad(NaturalKeyLoad, Scd1Load):
    """SCD Type 1 load: insert with new surrogate keys, overwrite changed rows, delete missing ones.

    A change to the natural key itself is treated as a delete and an insert.
    """

    def _decide(
        self, source: DataFrame, target: DataFrame, last_key: int | None
    ) -> LoadResult:
        is_changed = self._changed(source)
        joined_df = join_on_natural_key(source, target, self, self.source_id)
        new_values = {name: F.col(NEW)[name] for name in self.data_columns(source)}
        outcome = self._with_actions(joined_df, is_changed).select(
            *self._overwritten(target, new_values),
            *self._verdict(self._fate(Disposition.UNKEYED), is_changed),
        )
        return self._result(outcome, source, target, last_key)
