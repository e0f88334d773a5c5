"""The per-row outcome of a load and the tables derived from it."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum, auto
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SURROGATE_KEY
from tablesync.operators.numbering import NumberedRows, assign_row_numbers
from tablesync.operators.schemas import SchemaDrift

# An outcome row has the target columns, plus its disposition and the action to log, if any.
DISPOSITION = "_fate"
LOGGED_ACTION = "_logged"


class Disposition(StrEnum):
    """How an outcome row is routed."""

    KEPT = auto()  # remains in the target unchanged
    WRITTEN = auto()  # written to the target with new values
    CLOSED = (
        auto()
    )  # stored in the target as an expired version, which no later load reads
    REMOVED = auto()  # removed from the target
    UNKEYED = auto()  # inserted into the target once it is assigned a surrogate key
    FLEETING = (
        auto()
    )  # inserted and deleted within one backfill; only consumes a surrogate key
    SET_ASIDE = auto()  # source row routed to quarantine


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. All its tables are projections of ``outcome``.

    Each table that is read recomputes ``outcome``; ``tablesync.plans.loads`` avoids this by
    materializing it once.
    """

    outcome: DataFrame
    target_columns: Sequence[str]
    change_columns: Sequence[Column | str] = ()
    quarantine_columns: Sequence[Column | str] = ()
    key_order: Sequence[Column | str] = ()
    previous_last_key: int = 0
    drift: SchemaDrift = SchemaDrift()

    @property
    def target(self) -> DataFrame:
        """The target after the load."""
        keyed_df = self._with_fate(
            Disposition.KEPT, Disposition.WRITTEN, Disposition.CLOSED
        ).select(*self.target_columns)
        return keyed_df.union(self.newly_keyed) if self.key_order else keyed_df

    @property
    def changes(self) -> DataFrame:
        """The change log of a merge, or the cross-reference of a natural-key load."""
        is_logged = (F.col(DISPOSITION) != Disposition.KEPT) & F.col(
            LOGGED_ACTION
        ).isNotNull()
        return self.outcome.where(is_logged).select(*self.change_columns)

    @property
    def quarantine(self) -> DataFrame:
        """The source rows rejected by a natural-key load."""
        return self._with_fate(Disposition.SET_ASIDE).select(*self.quarantine_columns)

    @property
    def reported(self) -> DataFrame:
        """The subset of ``outcome`` from which ``changes`` and ``quarantine`` are derived."""
        return self.outcome.where(
            F.col(LOGGED_ACTION).isNotNull()
            | (F.col(DISPOSITION) == Disposition.SET_ASIDE)
        )

    @property
    def newly_keyed(self) -> DataFrame:
        """The target rows that were assigned a surrogate key in this load."""
        return self._numbered.rows.where(
            F.col(DISPOSITION) == Disposition.UNKEYED
        ).select(*self.target_columns)

    @property
    def last_key(self) -> int:
        """The highest surrogate key ever assigned. Pass it to the next load to prevent reuse."""
        return self._numbered.last if self.key_order else self.previous_last_key

    @cached_property
    def _numbered(self) -> NumberedRows:
        unkeyed_df = self._with_fate(Disposition.UNKEYED, Disposition.FLEETING)
        return assign_row_numbers(
            unkeyed_df, self.key_order, SURROGATE_KEY, self.previous_last_key
        )

    def _with_fate(self, *dispositions: Disposition) -> DataFrame:
        return self.outcome.where(F.col(DISPOSITION).isin(*dispositions))
