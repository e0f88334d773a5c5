"""Manual corrections to tables matched by natural key. Each job commits atomically."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import REASON, STATUS, SURROGATE_KEY, VALID_FROM, Status
from tablesync.errors import InvalidLoadError
from tablesync.functions.detectors import has_changed
from tablesync.operators import revisions
from tablesync.operators.edits import EditFeed, get_latest_cdc_events
from tablesync.operators.keys import find_unmatched_rows
from tablesync.operators.rows import delete_rows, update_rows, with_defaults
from tablesync.operators.schemas import align_types, require_columns
from tablesync.operators.skew import lookup
from tablesync.operators.widths import first_oversized_column
from tablesync.plans.maintenance import (
    create_draft_with_last_key,
    assign_surrogate_keys,
)
from tablesync.sources.table import QUARANTINE, ROWS, Draft, Table, TableVersion
from tablesync.sources.workspace import staged

# Quarantine column that names the column that failed validation.
COLUMN_NAME = "column_name"


def correct_dimension(
    table: Table,
    edits: DataFrame,
    feed: EditFeed,
    widths: Mapping[str, int] | None = None,
    load_id: str | None = None,
) -> TableVersion:
    """Apply the latest valid edit for each natural key to all rows with that key.

    A delete removes the rows. Any other edit is an upsert: it updates the rows that differ or
    inserts a row with the next surrogate key. Edits with a null key column, or a value that exceeds
    its limit in ``widths``, are quarantined and not applied.
    """
    if table.holds(load_id):
        return table.latest()
    draft = create_draft_with_last_key(table)
    edits, dimension = _quarantine_invalid_edits(draft, edits, feed, widths or {})
    latest_edits = staged(get_latest_cdc_events(edits, feed))

    edit_struct = F.struct(*feed.values, feed.deletes.alias("_deletes")).alias("_edit")
    joined = lookup(dimension, latest_edits.select(*feed.keys, edit_struct), feed.keys)
    fields = [dimension.schema[name] for name in feed.values]
    is_changed = F.col("_edit").isNotNull() & has_changed(
        F.col("_edit"), F.struct(*feed.values), fields
    )
    assignments = {name: F.col("_edit")[name] for name in feed.values} | {
        STATUS: F.lit(Status.UPDATED)
    }
    retained = update_rows(
        delete_rows(joined, F.col("_edit._deletes")), is_changed, assignments
    )
    draft.write(ROWS, retained.select(*dimension.columns))

    inserts = find_unmatched_rows(
        latest_edits.where(~feed.deletes), dimension, feed.keys
    )
    inserts = inserts.select(
        *feed.keys, *feed.values, F.lit(Status.INSERTED).alias(STATUS)
    )
    inserts = assign_surrogate_keys(
        draft, with_defaults(inserts, dimension.schema, {}), feed.keys
    )
    return draft.write(ROWS, inserts).commit(load_id)


def fit_late_edits(
    table: Table,
    edits: DataFrame,
    feed: EditFeed,
    widths: Mapping[str, int] | None = None,
    load_id: str | None = None,
) -> TableVersion:
    """Apply late-arriving edits to an SCD2 history, splitting the versions they fall within.

    Only the versions of edited keys are sorted and scanned. Invalid edits are quarantined as in
    ``correct_dimension``, and reapplying the same edits is idempotent.
    """
    if table.holds(load_id):
        return table.latest()
    draft = create_draft_with_last_key(table)
    edits, history = _quarantine_invalid_edits(draft, edits, feed, widths or {})
    edited_keys = staged(
        edits.select(*feed.keys, F.lit("edited").alias("_part")).distinct()
    )
    labeled = lookup(history, edited_keys, feed.keys).fillna("carried", "_part")
    partitions = draft.write_split(labeled, "_part")
    draft.link(ROWS, partitions.part(["carried"], history.columns))

    affected = partitions.part(["edited"], history.columns).read(table.spark)
    partition_label = F.when(F.col(SURROGATE_KEY).isNull(), "new").otherwise("stored")
    revised = revisions.apply_late_edits(affected, edits, feed).withColumn(
        "_part", partition_label
    )
    partitions = draft.write_split(revised, "_part")
    draft.link(ROWS, partitions.part(["stored"], history.columns))
    inserts = partitions.part(["new"], history.columns).read(table.spark)
    return draft.write(
        ROWS, assign_surrogate_keys(draft, inserts, [*feed.keys, VALID_FROM])
    ).commit(load_id)


def retract_load(
    table: Table,
    keys: Sequence[str],
    values: Sequence[str],
    bad_load_at: datetime,
    next_load_at: datetime,
) -> TableVersion:
    """Remove the load at ``bad_load_at`` from a history, keeping loads from ``next_load_at`` onward.

    The surrogate keys of removed versions are not reused.
    """
    if next_load_at <= bad_load_at:
        raise InvalidLoadError(
            f"the load at {next_load_at} does not follow the one at {bad_load_at}"
        )
    draft = create_draft_with_last_key(table)
    history = draft.base.rows()
    label = F.when(
        revisions.is_affected_by_retraction(bad_load_at, next_load_at), "touched"
    ).otherwise("carried")
    partitions = draft.write_split(history.withColumn("_part", label), "_part")
    draft.link(ROWS, partitions.part(["carried"], history.columns))
    affected = partitions.part(["touched"], history.columns).read(table.spark)
    return draft.write(
        ROWS, revisions.without_load(affected, keys, values, bad_load_at, next_load_at)
    ).commit()


def _quarantine_invalid_edits(
    draft: Draft, edits: DataFrame, feed: EditFeed, widths: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid edits, and return the valid edits and target rows with aligned types."""
    data_columns = [*feed.keys, *feed.values]
    require_columns(edits, [*feed.columns, *widths], "feed")
    require_columns(draft.base.rows(), [SURROGATE_KEY, *data_columns], "target")
    edits, target = align_types(
        edits.select(*feed.columns), draft.base.rows(), data_columns
    )

    oversized_column = first_oversized_column(widths)
    null_keys = [F.when(F.col(key).isNull(), key) for key in feed.keys]
    invalid_column = F.coalesce(oversized_column, *null_keys)
    reason = F.when(oversized_column.isNotNull(), "too_wide").otherwise(
        "incomplete_key"
    )
    rejected = edits.where(invalid_column.isNotNull()).withColumns(
        {COLUMN_NAME: invalid_column, REASON: reason}
    )
    draft.write(QUARANTINE, rejected)
    return edits.where(invalid_column.isNull()), target
