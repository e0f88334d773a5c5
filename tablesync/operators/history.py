"""Load slowly changing dimension (SCD) Type 2 tables, which keep one row per version of a key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tablesync.conventions import (
    ACTION,
    IS_CURRENT,
    STATUS,
    VALID_FROM,
    VALID_TO,
    Action,
)
from tablesync.functions.times import timestamp_ntz_literal, utc_now
from tablesync.functions.validity import (
    version_end_columns,
    is_current,
    is_not_current,
    open_version_columns,
)
from tablesync.operators.dimension import NaturalKeyLoad
from tablesync.operators.loads import BaseLoad
from tablesync.operators.matching import (
    NEW,
    OLD,
    SUCCESSOR,
    join_on_natural_key,
    join_on_unique_key,
    pending_action,
)
from tablesync.operators.outcome import (
    DISPOSITION,
    LOGGED_ACTION,
    Disposition,
    LoadResult,
)


@dataclass(frozen=True, kw_only=True)
class Scd2Load(BaseLoad):
    """Base SCD Type 2 load: insert new keys, supersede changed versions and close missing ones.

    Only current versions are matched, so closed versions are immutable and a key that reappears
    gets a new version. A version closes with status ``U`` if it changed and ``D`` if its key is
    missing from the source.

    Attributes:
        as_of: The effective timestamp of every version that the load opens or closes. Defaults to
            the UTC time at which the load is applied.
        refuse_backdating: Reject the load if the target has a version that starts at or after
            ``as_of``. Disable this if such versions are known to have incorrect dates.
    """

    as_of: datetime | None = None
    refuse_backdating: bool = True

    def matchable(self, target: DataFrame) -> DataFrame:
        return target.where(is_current())

    def _versions(self, source: DataFrame, target: DataFrame) -> list[Column]:
        effective_at = timestamp_ntz_literal(self.as_of or utc_now())
        old_values = {name: F.col(OLD)[name] for name in target.columns}
        new_values = {name: F.col(NEW)[name] for name in self.data_columns(source)}
        opened = (
            old_values
            | new_values
            | open_version_columns()
            | {VALID_FROM: effective_at}
        )
        closed = old_values | version_end_columns(
            effective_at, succeeded=F.col(NEW).isNotNull()
        )
        return [
            _value_by_event(opened[name], closed[name], old_values[name]).alias(name)
            for name in old_values
        ]


@dataclass(frozen=True, kw_only=True)
class HistoryLoad(NaturalKeyLoad, Scd2Load):
    """SCD Type 2 load that matches on the natural key and gives each version a surrogate key.

    A matched key gets one successor version, unless one of its current versions already has the
    source values. Surrogate keys are assigned to initial versions before successors.
    """

    def _target_schema(self, data_fields: Sequence[StructField]) -> StructType:
        return _with_validity_fields(super()._target_schema(data_fields))

    def _decide(
        self, source: DataFrame, target: DataFrame, last_key: int | None
    ) -> LoadResult:
        is_changed = self._changed(source)
        joined_df = join_on_natural_key(
            source, self.matchable(target), self, self.source_id, succeed_if=is_changed
        )
        disposition = _value_by_event(
            opened=Disposition.UNKEYED,
            closed=Disposition.CLOSED,
            untouched=Disposition.KEPT,
        )
        result_df = joined_df.withColumn(
            LOGGED_ACTION, pending_action(is_changed)
        ).select(
            *self._versions(source, target), *self._verdict(disposition, is_changed)
        )
        return self._result(
            append_closed_versions(result_df, target), source, target, last_key
        )


@dataclass(frozen=True, kw_only=True)
class SharedKeyHistoryLoad(Scd2Load):
    """SCD Type 2 load that matches on the source's unique key, shared by all versions of a row.

    The change log contains the action and the key columns.
    """

    refuse_repeated_keys: bool = True

    def _target_schema(self, data_fields: Sequence[StructField]) -> StructType:
        return _with_validity_fields(
            StructType([*data_fields]).add(STATUS, StringType())
        )

    def _decide(
        self, source: DataFrame, target: DataFrame, last_key: int | None
    ) -> LoadResult:
        action = pending_action(self.differs_in(source, self.compared(source.columns)))
        # Explode each update into two rows: the matched row, which closes the current version, and
        # a source-only row, which opens its successor.
        successor_flags = F.when(
            F.col(LOGGED_ACTION) == Action.UPDATE, F.lit([False, True])
        )
        events_df = (
            join_on_unique_key(source, self.matchable(target), self)
            .withColumn(LOGGED_ACTION, action)
            .withColumn(SUCCESSOR, F.explode(successor_flags.otherwise(F.lit([False]))))
            .withColumn(OLD, F.when(~F.col(SUCCESSOR), F.col(OLD)))
        )
        result_df = events_df.select(
            *self._versions(source, target),
            _value_by_event(
                opened=Disposition.WRITTEN,
                closed=Disposition.CLOSED,
                untouched=Disposition.KEPT,
            ).alias(DISPOSITION),
            F.when(~F.col(SUCCESSOR), F.col(LOGGED_ACTION)).alias(LOGGED_ACTION),
        )
        log_columns = [F.col(LOGGED_ACTION).alias(ACTION), *self.keys]
        return LoadResult(
            append_closed_versions(result_df, target), target.columns, log_columns
        )


def append_closed_versions(result_df: DataFrame, target: DataFrame) -> DataFrame:
    """Union a load's result with the non-current versions that were excluded from matching."""
    closed_df = target.where(is_not_current()).withColumn(
        DISPOSITION, F.lit(Disposition.CLOSED)
    )
    return result_df.unionByName(closed_df, allowMissingColumns=True)


def _with_validity_fields(schema: StructType) -> StructType:
    interval_schema = schema.add(VALID_FROM, TimestampNTZType()).add(
        VALID_TO, TimestampNTZType()
    )
    return interval_schema.add(IS_CURRENT, StringType())


def _value_by_event(
    opened: Column | str, closed: Column | str, untouched: Column | str
) -> Column:
    return (
        F.when(F.col(LOGGED_ACTION).isNull(), untouched)
        .when(F.col(OLD).isNull(), opened)
        .otherwise(closed)
    )
