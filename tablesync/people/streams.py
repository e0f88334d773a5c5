"""Structured Streaming jobs for the people tables.

Each job writes its input table to a new landing directory in arrival order. The stream stops after
processing the first half, then restarts from its checkpoint to process the rest.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.conventions import SNAPSHOT_AT
from tablesync.functions.cleansing import clean_text
from tablesync.functions.times import timestamp_ntz_literal
from tablesync.people import tables
from tablesync.people.tables import (
    ARRIVED_AT,
    EDIT_FEED,
    SNAPSHOT_FEED_BY_KEY,
    SNAPSHOT_FEED_BY_NAME,
)
from tablesync.sources.workspace import generate_unique_path, create_temp_dir
from tablesync.streaming.appends import append_exactly_once
from tablesync.streaming.batches import read_parquet_stream
from tablesync.streaming.edits import follow_edit_counts, follow_edits, read_replica
from tablesync.streaming.snapshots import (
    HistoryStreamConsumer,
    MirrorStreamConsumer,
    create_completion_marker,
)


def stream_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into the mirror with soft deletes. Late rows are not treated as deletes."""
    consumer = MirrorStreamConsumer(
        tables.get_or_clone_target(spark, data_dir, "person_mirror"),
        SNAPSHOT_FEED_BY_KEY,
    )
    _run_stream_in_batches(
        _read_snapshots_with_end_marker(spark, data_dir), ARRIVED_AT, consumer.follow
    )
    return consumer.table.read()


def stream_snapshot_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD2 history keyed by name as snapshots arrive."""
    consumer = HistoryStreamConsumer(tables.target(spark), SNAPSHOT_FEED_BY_NAME)
    _run_stream_in_batches(
        _read_snapshots_with_end_marker(spark, data_dir), ARRIVED_AT, consumer.follow
    )
    return tables.format_validity_timestamps(consumer.table.read())


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source from an initial snapshot and CDC events, which may be late or duplicated."""
    table = tables.get_or_clone_target(spark, data_dir, "person_source")
    start_query = partial(follow_edits, table=table, feed=EDIT_FEED)
    _run_stream_in_batches(
        tables.read(spark, data_dir, "person_edits"), ARRIVED_AT, start_query
    )
    return read_replica(table.latest())


def stream_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CDC events by hour and action, deduplicating redelivered events."""
    table = tables.target(spark)
    start_query = partial(
        follow_edit_counts, table=table, feed=EDIT_FEED, arrival=ARRIVED_AT
    )
    _run_stream_in_batches(
        tables.read(spark, data_dir, "person_edits"), ARRIVED_AT, start_query
    )
    return table.read()


def stream_clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean notes as they arrive and append each to the output table exactly once."""
    output_dir = generate_unique_path(spark, "people")
    notes = tables.read(spark, data_dir, "person_notes")
    _run_stream_in_batches(
        notes,
        "written_at",
        lambda stream: append_exactly_once(_clean_notes(stream), output_dir),
    )
    return spark.read.schema(_clean_notes(notes).schema).parquet(output_dir)


def _read_snapshots_with_end_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots and append the producer's completion marker for the latest one."""
    snapshots = tables.read(spark, data_dir, "person_snapshots")
    latest_snapshot_at = snapshots.agg(F.max(SNAPSHOT_AT)).first()[0]
    if latest_snapshot_at is None:
        return snapshots
    return snapshots.union(
        create_completion_marker(spark, snapshots.schema, latest_snapshot_at)
    )


def _clean_notes(notes: DataFrame) -> DataFrame:
    cleaned_text = clean_text("note_text", ":print:", "keep strip")
    return notes.select(
        "note_id",
        clean_text("phone", "0-9").alias("phone"),
        cleaned_text.alias("note_text"),
        (~cleaned_text.eqNullSafe(F.col("note_text"))).alias("was_dirty"),
    )


def _run_stream_in_batches(
    rows: DataFrame, arrival: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    spark = rows.sparkSession
    landing_dir = create_temp_dir(spark, "inbox")
    median = rows.agg(F.percentile_approx(arrival, 0.5)).first()[0]
    in_first_batch = (
        (F.col(arrival) <= timestamp_ntz_literal(median)).eqNullSafe(True)
        if median
        else F.lit(False)
    )
    for batch in (rows.where(in_first_batch), rows.where(~in_first_batch)):
        batch.write.mode("append").parquet(landing_dir)
        start_query(
            read_parquet_stream(spark, landing_dir, rows.schema)
        ).awaitTermination()
