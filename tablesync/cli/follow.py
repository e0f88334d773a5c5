"""Commands for streaming Parquet files from a landing directory."""

from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablesync.cli import options
from tablesync.errors import InvalidLoadError
from tablesync.operators.archive import SnapshotFeed
from tablesync.operators.cleansing import clean_columns
from tablesync.sources.table import Table
from tablesync.streaming.appends import append_exactly_once
from tablesync.streaming.batches import read_parquet_stream
from tablesync.streaming.edits import follow_edit_counts, follow_edits
from tablesync.streaming.snapshots import (
    HistoryStreamConsumer,
    MirrorStreamConsumer,
    create_completion_marker,
)

_FOLLOWERS = {"merge": MirrorStreamConsumer, "history": HistoryStreamConsumer}


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""

    def add_stream_command(
        name: str, handler: options.CommandHandler
    ) -> ArgumentParser:
        parser = options.add_command(subparsers, name, handler)
        parser.add_argument(
            "--inbox", required=True, help="the folder in which files land"
        )
        parser.add_argument(
            "--schema", required=True, help="the columns of those files"
        )
        parser.add_argument(
            "--every", help="such as '10 minutes'; by default, catch up and stop"
        )
        parser.add_argument("--max-batch-bytes", type=int)
        return parser

    snapshots_parser = add_stream_command("follow-snapshots", _stream_snapshots)
    snapshots_parser.add_argument("kind", choices=_FOLLOWERS)
    snapshots_parser.add_argument(
        "--source-id", help="for a natural key, the source's own row number"
    )
    snapshots_parser.add_argument(
        "--settle",
        action="store_true",
        help="once caught up, take the newest snapshot as complete",
    )
    options.add_key_args(snapshots_parser, values=True)

    complete_parser = options.add_command(
        subparsers, "mark-complete", _mark_complete, target=False
    )
    complete_parser.add_argument(
        "--inbox", required=True, help="the folder in which the snapshot landed"
    )
    complete_parser.add_argument(
        "--snapshot-at", required=True, type=datetime.fromisoformat
    )

    options.add_cdc_feed_args(add_stream_command("follow-edits", _stream_cdc_events))

    counts_parser = add_stream_command("follow-edit-counts", _stream_cdc_counts)
    options.add_cdc_feed_args(counts_parser)
    counts_parser.add_argument("--arrival-column", default="arrived_at")

    options.add_clean_rule_args(add_stream_command("follow-text", _stream_clean_text))


def _stream_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming snapshots into a soft-delete mirror or an SCD2 history table."""
    if args.settle and args.every:
        raise InvalidLoadError(
            "a stream with --every is never caught up; use mark-complete"
        )
    table = Table(spark, args.target)
    feed = SnapshotFeed(args.keys, args.values, args.source_id)
    consumer = _FOLLOWERS[args.kind](table, feed)
    consumer.follow(_read_inbox_stream(spark, args), args.every).awaitTermination()
    if args.settle:
        consumer.settle()


def _mark_complete(spark: SparkSession, args: Namespace) -> None:
    """Write a completion marker that tells stream consumers a snapshot has fully arrived."""
    marker_df = create_completion_marker(
        spark, spark.read.parquet(args.inbox).schema, args.snapshot_at
    )
    marker_df.write.mode("append").parquet(args.inbox)


def _stream_cdc_events(spark: SparkSession, args: Namespace) -> None:
    """Maintain a replica of a source table from a stream of CDC events."""
    table = Table(spark, args.target)
    feed = options.build_cdc_feed(args)
    follow_edits(
        _read_inbox_stream(spark, args), table, feed, args.every
    ).awaitTermination()


def _stream_cdc_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain CDC event counts by hour and action."""
    events_df = _read_inbox_stream(spark, args)
    table = Table(spark, args.target)
    feed = options.build_cdc_feed(args)
    follow_edit_counts(
        events_df, table, feed, args.arrival_column, every=args.every
    ).awaitTermination()


def _stream_clean_text(spark: SparkSession, args: Namespace) -> None:
    """Clean incoming rows and append them to an unversioned Parquet directory."""
    cleaned_df = clean_columns(
        _read_inbox_stream(spark, args), args.columns, args.char_class, args.action
    )
    append_exactly_once(cleaned_df, args.target, args.every).awaitTermination()


def _read_inbox_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(spark, args.inbox, args.schema, args.max_batch_bytes)
