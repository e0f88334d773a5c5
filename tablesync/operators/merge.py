"""Merge a source snapshot into a target that has the same primary key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablesync.conventions import ACTION, STATUS, STORED_CHECKSUM, Action
from tablesync.functions.checksums import portable_checksum
from tablesync.functions.detectors import DETECTORS
from tablesync.operators.loads import Scd1Load
from tablesync.operators.matching import NEW, OLD, join_on_unique_key
from tablesync.operators.outcome import (
    DISPOSITION,
    LOGGED_ACTION,
    Disposition,
    LoadResult,
)


@dataclass(frozen=True, kw_only=True)
class MergeLoad(Scd1Load):
    """Upsert new and changed rows and delete missing ones, in one full outer join.

    The key must be unique on both sides. If an upstream constraint guarantees this, disable
    ``refuse_repeated_keys`` to skip the check and save a pass over the keys. Use
    ``DimensionLoad`` for keys that have duplicates or are often null.

    The ``stored_checksum`` detector ignores the target's values and compares against its
    ``stored_checksum`` column instead. Every merge keeps that column up to date if it exists.

    The change log contains the action and the source columns, which are null for deleted rows.
    A soft delete is logged once, as an ``UPDATE``.
    """

    detectors: ClassVar[Sequence[str]] = (*DETECTORS, STORED_CHECKSUM)

    refuse_repeated_keys: bool = True

    def _target_schema(self, data_fields: Sequence[StructField]) -> StructType:
        schema = StructType([*data_fields]).add(STATUS, StringType())
        if self.detector == STORED_CHECKSUM:
            schema.add(STORED_CHECKSUM, LongType())
        return schema

    def _decide(
        self, source: DataFrame, target: DataFrame, last_key: int | None
    ) -> LoadResult:
        compare_columns = self.compared(source.columns)
        new_values = {name: F.col(NEW)[name] for name in source.columns}
        if STORED_CHECKSUM in target.columns:
            checksum = portable_checksum(
                new_values[name] for name in [*self.keys, *compare_columns]
            )
            new_values.setdefault(STORED_CHECKSUM, checksum)
        if self.detector == STORED_CHECKSUM:
            is_changed = stored_checksum_differs(new_values[STORED_CHECKSUM])
        else:
            is_changed = self.differs_in(source, compare_columns)

        pairs = self._with_actions(join_on_unique_key(source, target, self), is_changed)
        outcome = pairs.select(
            *self._overwritten(target, new_values),
            self._fate(Disposition.WRITTEN).alias(DISPOSITION),
            LOGGED_ACTION
        )
        change_columns = change_log_columns(source.columns, self.soft_deletes)
        return LoadResult(outcome, target.columns, change_columns)


def stored_checksum_differs(checksum: Column) -> Column:
    """Return whether a pair's stored checksum is non-null and differs from ``checksum``."""
    return F.coalesce(F.col(OLD)[STORED_CHECKSUM] != checksum, F.lit(False))


def change_log_columns(
    source_columns: Sequence[str], soft_deletes: bool
) -> list[Column]:
    """Return the expressions that project a merge outcome to its change log."""
    in_source = F.col(LOGGED_ACTION) != Action.DELETE
    delete_action = Action.UPDATE if soft_deletes else Action.DELETE
    return [
        F.when(in_source, F.col(LOGGED_ACTION)).otherwise(delete_action).alias(ACTION),
        *[F.when(in_source, F.col(name)).alias(name) for name in source_columns],
    ]
