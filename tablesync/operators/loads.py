"""Base classes for snapshot loads.

A load synchronizes a target with a full snapshot of its source, treating missing rows as deleted.
The three implementations are ``MergeLoad``, ``DimensionLoad`` and ``HistoryLoad``. A load object
holds only configuration; ``apply`` runs it on a source and a target DataFrame.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablesync.conventions import STATUS, Action, Status
from tablesync.errors import InvalidLoadError, SchemaError
from tablesync.operators.keys import require_unique_keys
from tablesync.operators.matching import NEW, OLD, Matching, pending_action
from tablesync.operators.outcome import LOGGED_ACTION, Disposition, LoadResult
from tablesync.operators.schemas import SchemaDrift, align_types, require_columns
from tablesync.operators.widths import require_max_widths
from tablesync.sources.literal import create_empty_df


@dataclass(frozen=True, kw_only=True)
class BaseLoad(Matching, ABC):
    """Base class for all loads, with the options they share in addition to those of ``Matching``.

    Attributes:
        refuse_repeated_keys: Check the source and target for duplicate keys before loading.
        evolve_schema: Add new source columns to the target instead of raising an error.
            Target-only columns are always kept, and are null in new rows.
        widths: Maximum length in characters, by string column. A longer value rejects the whole
            snapshot, because skipping its row would delete that row from the target.
    """

    refuse_repeated_keys: bool = False
    evolve_schema: bool = False
    widths: Mapping[str, int] | None = None

    def apply(
        self,
        source: DataFrame,
        target: DataFrame | None = None,
        last_key: int | None = None,
    ) -> LoadResult:
        """Load the ``source`` snapshot into ``target``, which is None for an initial load.

        New surrogate keys are greater than both ``last_key`` and the highest key in ``target``.
        """
        source, target, drift = self._prepared(source, target)
        require_max_widths(source, self.widths or {})
        if self.refuse_repeated_keys:
            require_unique_keys(
                source.distinct() if self.redelivered else source, self, "source"
            )
            require_unique_keys(self.matchable(target), self, "target")
        return replace(self._decide(source, target, last_key), drift=drift)

    def _prepared(
        self, source: DataFrame, target: DataFrame | None
    ) -> tuple[DataFrame, DataFrame, SchemaDrift]:
        """Validate and align the source and target schemas without reading any data."""
        data_columns = self.data_columns(source)
        require_columns(
            source.select(*data_columns),
            [*self.keys, *self.compared(data_columns)],
            "source",
        )
        metadata_columns = self._target_schema([]).names
        if reserved := [
            name for name in data_columns if name.lower() in metadata_columns
        ]:
            raise SchemaError(
                f"rename the source columns {reserved}: the target uses those names"
            )
        if target is None:
            return source, self.empty_target(source), SchemaDrift()

        require_columns(target, [*self.keys, *metadata_columns], "target")
        drift = SchemaDrift(
            added=tuple(name for name in data_columns if name not in target.columns),
            missing=tuple(
                name
                for name in target.columns
                if name not in data_columns + metadata_columns
            ),
        )
        if drift.added:
            if not self.evolve_schema:
                raise SchemaError(
                    f"the target lacks {list(drift.added)}; set evolve_schema"
                )
            target = target.withColumns(
                {
                    name: F.lit(None).cast(source.schema[name].dataType)
                    for name in drift.added
                }
            )
        return *align_types(source, target, data_columns), drift

    def empty_target(self, source: DataFrame) -> DataFrame:
        """Create an empty target with the source's data columns and the metadata columns."""
        fields = [source.schema[name] for name in self.data_columns(source)]
        return create_empty_df(source.sparkSession, self._target_schema(fields))

    def data_columns(self, source: DataFrame) -> list[str]:
        """Return the source columns that are copied to the target."""
        return source.columns

    def matchable(self, target: DataFrame) -> DataFrame:
        """Return the target rows that are eligible for matching."""
        return target

    @abstractmethod
    def _target_schema(self, data_fields: Sequence[StructField]) -> StructType:
        """Return the target schema for the given data fields."""

    @abstractmethod
    def _decide(
        self, source: DataFrame, target: DataFrame, last_key: int | None
    ) -> LoadResult:
        """Compute the load result from the validated and aligned source and target."""


@dataclass(frozen=True, kw_only=True)
class Scd1Load(BaseLoad):
    """Base class for SCD Type 1 loads, which overwrite rows and keep no history.

    Attributes:
        soft_deletes: Keep a missing row as a tombstone, with status ``D``, instead of removing it.
        revive: Restore a tombstone whenever its key reappears. By default, it is restored only if
            its values have also changed.
        actions: The change types to apply. Omit ``DELETE`` if the source may be partial.
    """

    soft_deletes: bool = False
    revive: bool = False
    actions: Sequence[str] = tuple(Action)

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.actions or not set(self.actions) <= set(Action):
            raise InvalidLoadError(
                f"actions must be a list of some of {', '.join(Action)}"
            )

    def _with_actions(self, pairs: DataFrame, is_changed: Column) -> DataFrame:
        """Add a ``LOGGED_ACTION`` column with the action to apply to each pair."""
        is_tombstone = F.col(OLD)[STATUS].eqNullSafe(Status.DELETED)
        action = pending_action(
            is_changed | is_tombstone if self.revive else is_changed
        )
        if self.soft_deletes:
            action = F.when(F.col(NEW).isNotNull() | ~is_tombstone, action)
        if set(self.actions) != set(Action):
            action = F.when(action.isin(*self.actions), action)
        return pairs.withColumn(LOGGED_ACTION, action)

    def _overwritten(
        self, target: DataFrame, new_values: Mapping[str, Column]
    ) -> list[Column]:
        """Return expressions for the target columns after each pair's action is applied."""
        status = (
            F.when(F.col(LOGGED_ACTION) == Action.INSERT, Status.INSERTED)
            .when(F.col(LOGGED_ACTION) == Action.UPDATE, Status.UPDATED)
            .when(F.col(LOGGED_ACTION) == Action.DELETE, Status.DELETED)
            .otherwise(F.col(OLD)[STATUS])
        )
        use_source = F.col(OLD).isNull() | (F.col(LOGGED_ACTION) == Action.UPDATE)
        values = {name: F.col(OLD)[name] for name in target.columns} | {STATUS: status}
        for name, value in new_values.items():
            values[name] = F.when(use_source, value).otherwise(values[name])
        return [value.alias(name) for name, value in values.items()]

    def _fate(self, insert_disposition: Disposition) -> Column:
        """Return an expression for the ``Disposition`` of each pair."""
        delete_disposition = (
            Disposition.WRITTEN if self.soft_deletes else Disposition.REMOVED
        )
        return (
            F.when(F.col(LOGGED_ACTION) == Action.INSERT, insert_disposition)
            .when(F.col(LOGGED_ACTION) == Action.UPDATE, Disposition.WRITTEN)
            .when(F.col(LOGGED_ACTION) == Action.DELETE, delete_disposition)
            .when(F.col(OLD).isNull(), Disposition.REMOVED)
            .otherwise(Disposition.KEPT)
        )
