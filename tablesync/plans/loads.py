"""Run snapshot loads against a versioned table."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.concurrency import run_concurrently
from tablesync.conventions import ACTION, VALID_FROM, Action
from tablesync.errors import InvalidLoadError
from tablesync.functions.times import utc_now
from tablesync.operators.history import Scd2Load
from tablesync.operators.loads import BaseLoad
from tablesync.operators.outcome import DISPOSITION, Disposition, LoadResult
from tablesync.sources.files import ParquetFiles
from tablesync.sources.table import (
    CHANGES,
    CLOSED_ROWS,
    QUARANTINE,
    ROWS,
    Draft,
    Table,
    TableVersion,
)

# Table version properties: the highest surrogate key ever assigned, the timestamp of the last
# SCD2 load, and the schema drift between the last source and the target.
LAST_KEY = "last_key"
LOADED_AT = "loaded_at"
SCHEMA_DRIFT = "schema_drift"


def create_target(table: Table, source: DataFrame, load: BaseLoad) -> TableVersion:
    """Publish an empty target and change log so readers can be set up before the first load."""
    draft = table.draft()
    if draft.base.number:
        return draft.base
    empty_result = load.apply(source.limit(0))
    draft.link(ROWS, ParquetFiles((), load.empty_target(source).schema))
    return draft.link(CHANGES, ParquetFiles((), empty_result.changes.schema)).commit()


def run_load(
    table: Table,
    source: DataFrame,
    load: BaseLoad,
    load_id: str | None = None,
    reload: bool = False,
) -> TableVersion:
    """Load a snapshot and atomically publish the target, change log and quarantine.

    This is a no-op if ``load_id`` is already committed. With ``reload``, the target starts
    empty and its surrogate keys restart at 1.
    """
    if table.holds(load_id):
        return table.latest()
    return stage_load(table, source, load, reload).commit(load_id)


def stage_load(
    table: Table, source: DataFrame, load: BaseLoad, reload: bool = False
) -> Draft:
    """Write a load's outputs without publishing them, so they can be validated first."""
    draft = table.draft(afresh=reload).carry(CLOSED_ROWS)
    target = draft.base.output_if_any(ROWS)
    if isinstance(load, Scd2Load):
        load = replace(load, as_of=load.as_of or utc_now())
        _advance_loaded_at(draft, load.as_of)
        if load.refuse_backdating:
            require_load_time_after_versions(draft.base, load.as_of)
    return store_load_result(
        draft, load.apply(source, target, draft.properties.get(LAST_KEY))
    )


def run_loads(
    source: DataFrame,
    loads: Sequence[tuple[Table, BaseLoad]],
    load_id: str | None = None,
) -> list[TableVersion]:
    """Load one snapshot into several tables concurrently, committing each independently.

    If one load fails, the others still finish. Retrying with the same ID completes the rest.
    """
    tasks = [partial(run_load, table, source, load, load_id) for table, load in loads]
    return run_concurrently(source.sparkSession, tasks)


def store_load_result(draft: Draft, result: LoadResult) -> Draft:
    """Write a load result once, partitioned by disposition, and build the draft's outputs from it.

    The large partitions are linked into the target without copying. Only changed rows are reread.
    """
    partitioned = draft.write_split(result.outcome, DISPOSITION)
    result = replace(result, outcome=partitioned.rows)
    draft.link(
        ROWS,
        partitioned.part(
            [Disposition.KEPT, Disposition.WRITTEN], result.target_columns
        ),
    )
    if Disposition.CLOSED in partitioned.folders:
        draft.link(
            CLOSED_ROWS, partitioned.part([Disposition.CLOSED], result.target_columns)
        )
    builders = _get_report_builders(result)
    if result.key_order:
        builders[ROWS] = lambda: result.newly_keyed
    draft.write_all(builders)
    if result.key_order:
        draft.properties[LAST_KEY] = result.last_key
    draft.properties[SCHEMA_DRIFT] = asdict(result.drift)
    return draft


def publish_pending_changes(table: Table, result: LoadResult) -> TableVersion:
    """Publish only a load's change log and quarantine, replacing the previous ones."""
    draft = table.draft()
    if result.quarantine_columns:
        result = replace(
            result, outcome=draft.write_split(result.reported, DISPOSITION).rows
        )
    return draft.write_all(_get_report_builders(result)).commit()


def publish_change_feeds(table: Table, changes: DataFrame) -> TableVersion:
    """Publish one output per action, named ``insert``, ``update`` and ``delete``."""
    draft = table.draft()
    partitioned = draft.write_split(changes, ACTION)
    for action in Action:
        draft.link(
            action.lower(), partitioned.part([action], changes.drop(ACTION).columns)
        )
    return draft.commit()


def read_change_feeds(version: TableVersion) -> DataFrame:
    """Union the feeds written by ``publish_change_feeds``, restoring the action column."""
    feeds = [
        version.output(action.lower()).withColumn(ACTION, F.lit(action))
        for action in Action
    ]
    return reduce(DataFrame.union, feeds)


def require_load_time_after_versions(version: TableVersion, as_of: datetime) -> None:
    """Reject a backdated SCD2 load, which could close a row version before it starts.

    This queries the data because an adopted or edited history table has no record of its last load.
    """
    if ROWS in version.outputs and VALID_FROM in version.files(ROWS).schema.names:
        max_valid_from = version.output(ROWS).agg(F.max(VALID_FROM)).first()[0]
        if max_valid_from is not None and as_of <= max_valid_from:
            raise InvalidLoadError(
                f"a version begins at {max_valid_from}; {as_of} is not later"
            )


def _get_report_builders(result: LoadResult) -> dict[str, Callable[[], DataFrame]]:
    builders = {}
    if result.change_columns:
        builders[CHANGES] = lambda: result.changes
    if result.quarantine_columns:
        builders[QUARANTINE] = lambda: result.quarantine
    return builders


def _advance_loaded_at(draft: Draft, as_of: datetime) -> None:
    previous = draft.properties.get(LOADED_AT)
    if previous and as_of <= datetime.fromisoformat(previous):
        raise InvalidLoadError(
            f"the history was last loaded at {previous}; {as_of} is not later"
        )
    draft.properties[LOADED_AT] = as_of.isoformat()
