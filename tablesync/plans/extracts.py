"""Validate a text extract and merge it into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import REASON
from tablesync.operators.merge import MergeLoad
from tablesync.operators.skew import with_group_aggregates
from tablesync.plans.loads import store_load_result
from tablesync.sources.extracts import (
    ERROR_COLUMN,
    FILE_NAME,
    LINE_ID,
    LINE_TEXT,
    ExtractLayout,
    parse_lines,
)
from tablesync.sources.table import QUARANTINE, ROWS, Draft, Table, TableVersion

ACCEPTED = "accepted"


def validate_extract(
    table: Table, lines: DataFrame, layout: ExtractLayout
) -> TableVersion:
    """Commit the valid lines as a typed table and quarantine the rest with a ``reason``.

    Valid lines are deduplicated by key: the last is kept and the others are marked ``superseded``.
    """
    draft = table.draft()
    _split_and_store_lines(draft, lines, layout, ROWS)
    return draft.commit()


def load_extract(
    table: Table, lines: DataFrame, layout: ExtractLayout, load_id: str | None = None
) -> TableVersion:
    """Merge the valid lines of a full extract into the target and quarantine the rest.

    A key that appears only on invalid lines still exists in the source, so its target row is left
    unchanged.
    """
    if table.holds(load_id):
        return table.latest()
    draft = table.draft()
    rejected_keys = _split_and_store_lines(draft, lines, layout, ACCEPTED)
    source = draft.read(ACCEPTED)
    target = draft.base.output_if_any(ROWS)
    if target is not None:
        retained = target.join(rejected_keys, layout.key, "left_semi")
        source = source.union(retained.select(*source.columns))
    load = MergeLoad([layout.key], refuse_repeated_keys=False)
    return store_load_result(draft, load.apply(source, target)).commit(load_id)


def _split_and_store_lines(
    draft: Draft, lines: DataFrame, layout: ExtractLayout, output: str
) -> DataFrame:
    """Write accepted and rejected lines in one pass and return the keys with no accepted line."""
    keyed = parse_lines(lines, layout).select(
        LINE_ID, FILE_NAME, LINE_TEXT, layout.key, ERROR_COLUMN
    )
    last_valid_line_id = F.max(F.when(F.col(ERROR_COLUMN).isNull(), F.col(LINE_ID)))
    with_last_valid = with_group_aggregates(
        keyed, [layout.key], {"_last_good": last_valid_line_id}
    )
    superseded_reason = F.when(F.col(LINE_ID) < F.col("_last_good"), "superseded")
    # Shuffle the raw text without the parsed fields: reparsing is cheaper than shuffling both.
    validated = parse_lines(with_last_valid, layout).withColumn(
        REASON, F.coalesce(ERROR_COLUMN, superseded_reason)
    )

    is_accepted = F.col(REASON).isNull()
    quarantine_columns = [LINE_ID, FILE_NAME, LINE_TEXT, REASON]
    classified = validated.select(
        layout.key,
        *[F.when(is_accepted, F.col(name)).alias(name) for name in layout.widths],
        *[F.when(~is_accepted, F.col(name)).alias(name) for name in quarantine_columns],
        F.when(is_accepted, "accepted")
        .when(F.col("_last_good").isNotNull(), "replaced")
        .otherwise("unreadable")
        .alias("_verdict"),
    )
    partitions = draft.write_split(classified, "_verdict")
    draft.link(output, partitions.part(["accepted"], layout.columns))
    draft.link(
        QUARANTINE, partitions.part(["replaced", "unreadable"], quarantine_columns)
    )
    return (
        partitions.part(["unreadable"], [layout.key])
        .read(lines.sparkSession)
        .distinct()
    )
