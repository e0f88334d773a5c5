"""Persist compact summaries of tables that are expensive to scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablesync.operators.archive import SnapshotFeed
from tablesync.operators.calendar import Calendar
from tablesync.operators.estimates import build_snapshot_sketches
from tablesync.operators.row_filter import RowFilter
from tablesync.sources.table import ROWS, Table, TableVersion


def summarise_new_snapshots(
    table: Table, snapshots: DataFrame, feed: SnapshotFeed
) -> TableVersion:
    """Append one row of sketches for each snapshot that has not been summarised yet."""
    draft = table.draft().carry(ROWS)
    if ROWS in draft.base.outputs:
        snapshots = (Calendar.of(snapshots) - Calendar(draft.base.rows())).select_from(
            snapshots
        )
    return draft.write(ROWS, build_snapshot_sketches(snapshots, feed)).commit()


def publish_row_filter(
    table: Table, df: DataFrame, columns: Sequence[str]
) -> TableVersion:
    """Build and publish a ``RowFilter`` for ``df``, using under two bytes per row."""
    row_filter = RowFilter.of(df, columns)
    draft = table.draft().write(ROWS, row_filter.blocks)
    draft.properties |= {
        "block_count": row_filter.block_count,
        "columns": list(columns),
    }
    return draft.commit()


def read_row_filter(table: Table) -> RowFilter:
    """Read the latest filter written by ``publish_row_filter``."""
    version = table.latest()
    return RowFilter(
        version.rows(), version.properties["block_count"], version.properties["columns"]
    )
