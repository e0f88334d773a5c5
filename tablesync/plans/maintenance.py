"""Row-level DML and maintenance operations on versioned tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablesync.conventions import REASON, SNAPSHOT_AT, STATUS, SURROGATE_KEY, Status
from tablesync.functions.comparable import to_comparable
from tablesync.functions.times import timestamp_ntz_literal, utc_now
from tablesync.operators import upkeep
from tablesync.operators.edits import EditFeed, apply_edits
from tablesync.operators.keys import get_max_surrogate_key, find_new_keys
from tablesync.operators.numbering import assign_row_numbers
from tablesync.operators.rows import (
    parse_default_values,
    delete_rows,
    update_rows,
    with_defaults,
)
from tablesync.plans.loads import LAST_KEY, LOADED_AT
from tablesync.sources.table import (
    CLOSED_ROWS,
    DEFAULTS,
    QUARANTINE,
    ROWS,
    SNAPSHOTS,
    Draft,
    Table,
    TableVersion,
)
from tablesync.sources.workspace import staged

# Output names: the rows added by an append, and a compaction's dropped-to-surviving key mapping.
APPENDED = "appended"
KEY_MAP = "key_map"


def rewrite_table(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    load_id: str | None = None,
) -> TableVersion:
    """Rewrite the table by applying ``transform``, unless ``load_id`` is already committed."""
    if table.holds(load_id):
        return table.latest()
    draft = create_draft_with_last_key(table)
    return draft.write(ROWS, transform(draft.base.rows())).commit(load_id)


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> TableVersion:
    """Update the rows matching ``condition``. All assignments read the pre-update values."""
    return rewrite_table(table, lambda df: update_rows(df, condition, assignments))


def delete_where(table: Table, condition: Column) -> TableVersion:
    """Delete the rows matching ``condition``."""
    return rewrite_table(table, lambda df: delete_rows(df, condition))


def apply_edit_batch(
    table: Table,
    edits: DataFrame,
    feed: EditFeed,
    soft_deletes: bool = False,
    load_id: str | None = None,
) -> TableVersion:
    """Apply a batch of row-level inserts, updates and deletes."""
    return rewrite_table(
        table, lambda df: apply_edits(df, edits, feed, soft_deletes), load_id
    )


def append_rows(
    table: Table,
    batches: Sequence[DataFrame],
    defaults: Mapping[str, Column] | None = None,
    load_id: str | None = None,
    as_of: datetime | None = None,
) -> TableVersion:
    """Append rows without rewriting existing data. Each batch may omit different columns.

    A missing column is filled from ``defaults``, then the table's column defaults, and is
    otherwise null. ``as_of`` is the write timestamp and defaults to now. If the table has a
    surrogate key and a batch omits it, the batch's rows get the next keys in sequence.
    """
    if not batches or table.holds(load_id):
        return table.latest()
    draft = create_draft_with_last_key(table).carry(ROWS, CLOSED_ROWS)
    schema = draft.base.files(ROWS).schema
    table_defaults = parse_default_values(
        draft.properties.get(DEFAULTS, {}), as_of or utc_now()
    )
    for batch in batches:
        df = with_defaults(batch, schema, {**table_defaults, **(defaults or {})})
        if LAST_KEY in draft.properties and SURROGATE_KEY not in batch.columns:
            df = assign_surrogate_keys(draft, df, batch.columns)
        draft.write(APPENDED, df)
    return draft.link(ROWS, draft.files(APPENDED)).commit(load_id)


def add_inferred_members(
    table: Table, facts: DataFrame, keys: Sequence[str]
) -> TableVersion:
    """Insert a placeholder member for each key in ``facts`` that is missing from the dimension.

    Surrogate keys are assigned in business key order, so reruns are deterministic. Facts can
    reference the member immediately, and it is updated when the late-arriving row is loaded.
    """
    members = find_new_keys(facts, table.read(), keys)
    return append_rows(table, [members], {STATUS: F.lit(Status.INSERTED)})


def repair_history(table: Table, keys: Sequence[str]) -> TableVersion:
    """Fix overlaps and incorrect flags in an SCD2 table, quarantining any dropped row versions."""
    draft = create_draft_with_last_key(table)
    history = draft.base.rows()
    partition = F.when(F.col(REASON).isNull(), "sound").otherwise("dropped")
    partitioned = draft.write_split(
        upkeep.repaired(history, keys).withColumn("_part", partition), "_part"
    )
    draft.link(ROWS, partitioned.part(["sound"], history.columns))
    draft.link(QUARANTINE, partitioned.part(["dropped"], [*history.columns, REASON]))
    return draft.commit()


def compact_history(
    table: Table, keys: Sequence[str], values: Sequence[str]
) -> TableVersion:
    """Merge contiguous row versions with equal ``values``, counting them in ``version_count``.

    The ``key_map`` output maps each dropped surrogate key to its survivor, for rekeying facts.
    """
    draft = create_draft_with_last_key(table)
    history = draft.base.rows()
    existing_count_cols = (
        [upkeep.VERSION_COUNT] if upkeep.VERSION_COUNT in history.columns else []
    )
    version_count = F.coalesce(*existing_count_cols, F.lit(1).cast("long"))
    history = history.withColumn(upkeep.VERSION_COUNT, version_count)

    labelled_df = upkeep.with_survivor_keys(history, keys, values)
    partition = F.when(F.col(upkeep.SURVIVOR_KEY).isNull(), "alone").otherwise("in_run")
    partitioned = draft.write_split(labelled_df.withColumn("_part", partition), "_part")
    mergeable_df = partitioned.part(["in_run"], labelled_df.columns).read(table.spark)
    dropped_df = mergeable_df.where(F.col(SURROGATE_KEY) != F.col(upkeep.SURVIVOR_KEY))
    draft.link(ROWS, partitioned.part(["alone"], history.columns))
    draft.write(ROWS, upkeep.collapse_version_runs(mergeable_df))
    return draft.write(
        KEY_MAP, dropped_df.select(SURROGATE_KEY, upkeep.SURVIVOR_KEY)
    ).commit()


def roll_back_history(table: Table, cutoff: datetime) -> TableVersion:
    """Roll back every load after ``cutoff``.

    Their snapshots and load IDs can then be replayed, but their surrogate keys are never reused.
    """
    draft = create_draft_with_last_key(table)
    rolled_back_ids = set(_iter_load_ids_after(table, cutoff))
    draft.load_ids = [
        load_id for load_id in draft.load_ids if load_id not in rolled_back_ids
    ]
    if LOADED_AT in draft.properties:
        draft.properties[LOADED_AT] = min(
            _get_loaded_at(draft.base), cutoff
        ).isoformat()
    if SNAPSHOTS in draft.base.outputs:
        is_retained = F.col(SNAPSHOT_AT) <= timestamp_ntz_literal(cutoff)
        draft.write(SNAPSHOTS, draft.base.output(SNAPSHOTS).where(is_retained))
    return draft.write(ROWS, upkeep.rolled_back(draft.base.rows(), cutoff)).commit()


def purge_history(table: Table, keys: Sequence[str], cutoff: datetime) -> TableVersion:
    """Purge the history of every key that was deleted before ``cutoff`` and has not reappeared.

    Earlier table versions still contain those rows; see ``Table.superseded_folders``.
    """
    return rewrite_table(
        table, lambda history: upkeep.purge_expired_keys(history, keys, cutoff)
    )


def assign_surrogate_keys(
    draft: Draft, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Assign keys in ``columns`` order. Breaking ties by file position lets duplicates span tasks."""
    sort_keys = [
        to_comparable(F.col(name), df.schema[name].dataType) for name in columns
    ]
    sort_keys += ["_metadata.file_name", "_metadata.row_index"]
    numbered = assign_row_numbers(
        staged(df), sort_keys, SURROGATE_KEY, after=draft.properties[LAST_KEY]
    )
    draft.properties[LAST_KEY] = numbered.last
    return numbered.rows


def create_draft_with_last_key(table: Table) -> Draft:
    """Create a draft that records the highest surrogate key, in case its row is then deleted."""
    draft = table.draft()
    column_types = {
        field.name: field.dataType for field in draft.base.files(ROWS).schema
    }
    if isinstance(column_types.get(SURROGATE_KEY), IntegralType):
        draft.properties[LAST_KEY] = get_max_surrogate_key(
            draft.base.rows(), draft.properties.get(LAST_KEY)
        )
    return draft


def _get_loaded_at(version: TableVersion) -> datetime:
    return datetime.fromisoformat(
        version.properties.get(LOADED_AT, datetime.min.isoformat())
    )


def _iter_load_ids_after(table: Table, cutoff: datetime) -> Iterator[str]:
    """Yield the IDs of the loads that advanced ``loaded_at`` past ``cutoff``."""
    version = table.latest()
    while _get_loaded_at(version) > cutoff:
        previous = (
            table.version(version.number - 1)
            if version.number > 1
            else TableVersion(table.spark)
        )
        if _get_loaded_at(version) > _get_loaded_at(previous):
            yield from set(version.load_ids) - set(previous.load_ids)
        version = previous
