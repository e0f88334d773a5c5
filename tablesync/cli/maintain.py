"""Commands for creating, correcting, cleaning and repairing tables."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablesync.cli import options
from tablesync.operators.cleansing import clean_columns
from tablesync.plans import corrections, maintenance
from tablesync.sources.table import Table, TableVersion

_CORRECTIONS = {
    "dimension": corrections.correct_dimension,
    "history": corrections.fit_late_edits,
}


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    assignment_kwargs = {
        "nargs": "+",
        "type": options.assignment,
        "metavar": "COLUMN=SQL",
    }

    adopt_parser = options.add_command(subparsers, "adopt", _convert_parquet)
    adopt_parser.add_argument("--files", required=True, help="a Parquet file or folder")

    clean_parser = options.add_command(subparsers, "clean", _clean)
    options.add_source_args(clean_parser)
    options.add_clean_rule_args(clean_parser)

    append_parser = options.add_command(subparsers, "append", _append)
    options.add_source_args(append_parser)
    options.add_load_id_arg(append_parser)
    append_parser.add_argument("--defaults", default=[], **assignment_kwargs)

    update_parser = options.add_command(subparsers, "update", _update)
    update_parser.add_argument("--set", required=True, **assignment_kwargs)
    delete_parser = options.add_command(subparsers, "delete", _delete)
    for parser in (update_parser, delete_parser):
        parser.add_argument("--where", required=True, help="a SQL condition")

    options.add_key_args(options.add_command(subparsers, "repair", _repair))
    options.add_key_args(
        options.add_command(subparsers, "compact", _compact), values=True
    )

    rollback_parser = options.add_command(subparsers, "roll-back", _rollback)
    rollback_parser.add_argument("--to", required=True, type=datetime.fromisoformat)

    retract_parser = options.add_command(subparsers, "retract", _revert_load)
    options.add_key_args(retract_parser, values=True)
    retract_parser.add_argument("--load-at", required=True, type=datetime.fromisoformat)
    retract_parser.add_argument(
        "--next-load-at", required=True, type=datetime.fromisoformat
    )

    correct_parser = options.add_command(subparsers, "correct", _apply_corrections)
    correct_parser.add_argument("kind", choices=_CORRECTIONS)
    options.add_source_args(correct_parser)
    options.add_cdc_feed_args(correct_parser)
    options.add_load_id_arg(correct_parser)
    correct_parser.add_argument(
        "--widths", default=[], **assignment_kwargs | {"metavar": "COLUMN=WIDTH"}
    )

    purge_parser = options.add_command(subparsers, "purge", _purge)
    options.add_key_args(purge_parser)
    purge_parser.add_argument(
        "--gone-before", required=True, type=datetime.fromisoformat
    )


def _convert_parquet(spark: SparkSession, args: Namespace) -> TableVersion:
    """Create a versioned table from existing Parquet files without copying them."""
    return Table(spark, args.target).adopt(args.files)


def _clean(spark: SparkSession, args: Namespace) -> TableVersion:
    """Clean the source's string columns and overwrite the target with the result."""
    source_df = options.read_source(spark, args)
    cleaned_df = clean_columns(source_df, args.columns, args.char_class, args.action)
    return Table(spark, args.target).replace(cleaned_df)


def _append(spark: SparkSession, args: Namespace) -> TableVersion:
    """Append rows, filling omitted columns with defaults and generated surrogate keys."""
    defaults = {name: F.expr(sql) for name, sql in args.defaults}
    source_df = options.read_source(spark, args)
    return maintenance.append_rows(
        Table(spark, args.target), [source_df], defaults, args.load_id
    )


def _update(spark: SparkSession, args: Namespace) -> TableVersion:
    """Update the rows that match a condition."""
    assignments = {name: F.expr(sql) for name, sql in args.set}
    return maintenance.update_where(
        Table(spark, args.target), F.expr(args.where), assignments
    )


def _delete(spark: SparkSession, args: Namespace) -> TableVersion:
    """Delete the rows that match a condition."""
    return maintenance.delete_where(Table(spark, args.target), F.expr(args.where))


def _repair(spark: SparkSession, args: Namespace) -> TableVersion:
    """Repair overlapping intervals, empty intervals and incorrect flags in a history table."""
    return maintenance.repair_history(Table(spark, args.target), args.keys)


def _compact(spark: SparkSession, args: Namespace) -> TableVersion:
    """Merge contiguous versions with identical values in a history table."""
    return maintenance.compact_history(
        Table(spark, args.target), args.keys, args.values
    )


def _rollback(spark: SparkSession, args: Namespace) -> TableVersion:
    """Roll back a history table to a timestamp, undoing all later loads."""
    return maintenance.roll_back_history(Table(spark, args.target), args.to)


def _revert_load(spark: SparkSession, args: Namespace) -> TableVersion:
    """Revert a single load in a history table, preserving all later loads."""
    table = Table(spark, args.target)
    return corrections.retract_load(
        table, args.keys, args.values, args.load_at, args.next_load_at
    )


def _apply_corrections(spark: SparkSession, args: Namespace) -> TableVersion:
    """Apply CDC events to a dimension by natural key, or to a history table by event time."""
    table = Table(spark, args.target)
    events_df = options.read_source(spark, args)
    widths = {name: int(width) for name, width in args.widths}
    return _CORRECTIONS[args.kind](
        table, events_df, options.build_cdc_feed(args), widths, args.load_id
    )


def _purge(spark: SparkSession, args: Namespace) -> TableVersion:
    """Purge the history of keys that were deleted before a cutoff and have not reappeared."""
    return maintenance.purge_history(
        Table(spark, args.target), args.keys, args.gone_before
    )
