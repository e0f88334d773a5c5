"""Streaming consumers for row-level CDC events that may be late, duplicated or out of order."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.times import truncate_to_hour
from tablesync.operators.edits import EditFeed, get_latest_cdc_events
from tablesync.sources.files import ParquetFiles, require_stored_columns
from tablesync.sources.table import ROWS, Draft, Table, TableVersion
from tablesync.sources.workspace import staged
from tablesync.streaming.batches import publish_batches, state_on_disk

# Auxiliary outputs: the same files as ROWS including each row's latest CDC event, and deleted keys.
LIVE, TOMBSTONES = "live", "tombstones"
LAST_EDITED_AT = "last_edited_at"
LAST_EDIT_ID = "last_edit_id"


def follow_edits(
    edits: DataFrame, table: Table, feed: EditFeed, every: str | None = None
) -> StreamingQuery:
    """Maintain a replica of a source by applying CDC events to the table's existing rows.

    Each micro-batch commits the replica as the table's content. Only files containing a changed
    key are rewritten, and the replica is not shuffled as long as Spark can broadcast the batch's
    keys. Deletes are stored separately as tombstones, so a late-arriving older event cannot restore
    a deleted row. A Parquet file missing a feed column fails the stream until the file is replaced.
    """
    keys = list(feed.keys)
    data_columns = [*feed.keys, *feed.values]
    stored_feed = replace(feed, time=LAST_EDITED_AT, edit_id=LAST_EDIT_ID)

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        require_stored_columns(batch_df)
        changes_df = staged(
            get_latest_cdc_events(batch_df, feed).toDF(*stored_feed.columns)
        )
        changed_keys = changes_df.select(*keys)
        files_to_rewrite = ()
        for name, base_name in ((LIVE, ROWS), (TOMBSTONES, TOMBSTONES)):
            folders = (
                draft.base.outputs[base_name].folders
                if base_name in draft.base.outputs
                else ()
            )
            matched, unmatched = _split_files_by_keys(
                ParquetFiles(folders, changes_df.schema), changed_keys
            )
            draft.link(name, ParquetFiles(unmatched, changes_df.schema))
            files_to_rewrite += matched

        existing_df = ParquetFiles(files_to_rewrite, changes_df.schema).read(
            table.spark
        )
        latest_df = get_latest_cdc_events(
            existing_df.join(changed_keys, keys, "left_semi").unionByName(changes_df),
            stored_feed,
        )
        merged_df = existing_df.join(changed_keys, keys, "left_anti").unionByName(
            latest_df
        )
        partition = F.when(feed.deletes, TOMBSTONES).otherwise(LIVE)
        written_files = draft.write_split(
            merged_df.withColumn("_part", partition), "_part"
        )
        for name in (LIVE, TOMBSTONES):
            draft.link(name, written_files.part([name], changes_df.columns))
        draft.link(
            ROWS,
            ParquetFiles(
                draft.files(LIVE).folders, changes_df.select(*data_columns).schema
            ),
        )

    return publish_batches(edits.select(*feed.columns), table, merge_batch, every)


def read_replica(version: TableVersion) -> DataFrame:
    """Read a table maintained by ``follow_edits``, with each row's latest CDC event ID, if any."""
    if LIVE not in version.outputs:
        return version.rows().withColumn(LAST_EDIT_ID, F.lit(None).cast("long"))
    return version.output(LIVE).select(*version.files(ROWS).schema.names, LAST_EDIT_ID)


def follow_edit_counts(
    edits: DataFrame,
    table: Table,
    feed: EditFeed,
    arrival: str,
    late_after: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain total and late CDC event counts per hour and action.

    Each event is counted once, regardless of when or how often it is delivered. This requires
    retaining event IDs indefinitely, so state is kept on disk rather than on the executor heap.
    """
    group_columns = ["hour_start", feed.action]
    count_columns = ["edit_count", "late_count"]
    deduplicated_df = _deduplicate_stream(
        edits, [feed.edit_id, feed.time, feed.action], arrival
    )
    increments_df = deduplicated_df.select(
        truncate_to_hour(F.col(feed.time)).alias("hour_start"),
        feed.action,
        F.lit(1).alias("edit_count"),
        (F.col(arrival) > F.col(feed.time) + late_after)
        .cast("int")
        .alias("late_count"),
    )

    def update_counts(draft: Draft, batch_df: DataFrame) -> None:
        if ROWS in draft.base.outputs:
            batch_df = batch_df.unionByName(draft.base.rows())
        draft.write(
            ROWS,
            batch_df.groupBy(*group_columns).agg(
                *[F.sum(name).alias(name) for name in count_columns]
            ),
        )

    with state_on_disk(edits.sparkSession):
        return publish_batches(increments_df, table, update_counts, every)


def _split_files_by_keys(
    files: ParquetFiles, keys_df: DataFrame
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return the paths of files containing any of the keys, and of files with only other rows."""
    if not files.folders:
        return (), ()
    file_keys_df = files.read(keys_df.sparkSession).select(
        *keys_df.columns, "_metadata.file_path"
    )
    joined_df = file_keys_df.join(
        keys_df.withColumn("_found", F.lit(True)), keys_df.columns, "left"
    )
    file_matches = joined_df.groupBy("file_path").agg(F.count("_found") > 0).collect()
    matched_paths = tuple(
        sorted(unquote(path) for path, has_match in file_matches if has_match)
    )
    return matched_paths, tuple(
        sorted(unquote(path) for path, has_match in file_matches if not has_match)
    )


def _deduplicate_stream(
    stream: DataFrame, dedup_keys: Sequence[str], arrival: str
) -> DataFrame:
    """Emit each record once, in the first micro-batch containing it, with its earliest arrival time.

    ``dropDuplicates`` would send all duplicates of a record to one task, whereas an aggregation
    combines them before the shuffle. ``current_timestamp`` is fixed per micro-batch, even on retry,
    so a record is new if all its occurrences so far share the same batch timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*dedup_keys)
        .agg(F.min(arrival).alias(arrival), is_new.alias("_is_new"))
        .where("_is_new")
    )
