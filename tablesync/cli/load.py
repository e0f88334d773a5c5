"""Commands for loading snapshots, archives, extracts and CDC events."""

import json
from argparse import SUPPRESS, BooleanOptionalAction, Namespace
from collections.abc import Mapping
from dataclasses import fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tablesync.cli import options
from tablesync.conventions import SURROGATE_KEY, Action
from tablesync.errors import InvalidLoadError
from tablesync.operators import replay
from tablesync.operators.archive import Archive, SnapshotFeed
from tablesync.operators.dimension import DimensionLoad
from tablesync.operators.history import HistoryLoad, SharedKeyHistoryLoad
from tablesync.operators.loads import BaseLoad
from tablesync.operators.merge import MergeLoad
from tablesync.plans import backfills, extracts, loads, maintenance
from tablesync.sources.extracts import ExtractLayout, read_extract_folder
from tablesync.sources.table import Table, TableVersion

_LOADS = {
    "merge": MergeLoad,
    "dimension": DimensionLoad,
    "history": HistoryLoad,
    "shared-key-history": SharedKeyHistoryLoad,
}
_REPLAYS = {
    "merge": replay.replay_merges,
    "dimension": replay.replay_dimension_loads,
    "history": replay.replay_history_loads,
}
_SWITCHES = {
    "--soft-deletes": "keep missing rows as tombstones",
    "--revive": "update a tombstone whenever its key returns",
    "--ignore-case": "ignore case and trailing spaces",
    "--null-safe-keys": "let null key fields match each other",
    "--refuse-repeated-keys": "check both sides for repeated keys first",
    "--evolve-schema": "add new source columns to the target",
    "--redelivered": "count a source row once however often it is there",
    "--refuse-backdating": "refuse a history load that is not later than all versions",
}


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    load_parser = options.add_command(subparsers, "load", _load)
    load_parser.add_argument("kind", choices=_LOADS)
    options.add_source_args(load_parser)
    options.add_key_args(load_parser)
    load_parser.add_argument(
        "--reload", action="store_true", help="start from an empty target"
    )
    load_options = load_parser.add_argument_group(
        "options of the load", argument_default=SUPPRESS
    )
    load_options.add_argument(
        "--compare", nargs="+", help="by default, all other source columns"
    )
    load_options.add_argument("--detector", choices=MergeLoad.detectors)
    load_options.add_argument(
        "--actions", nargs="+", choices=[action.value for action in Action]
    )
    load_options.add_argument("--source-id", help="the source's own row number")
    load_options.add_argument(
        "--no-source-id",
        dest="source_id",
        action="store_const",
        help="the key itself is unique",
    )
    load_options.add_argument(
        "--as-of", help="the instant of a history load, in ISO format"
    )
    load_options.add_argument(
        "--widths", nargs="+", type=options.assignment, metavar="COLUMN=WIDTH"
    )
    for flag, help_text in _SWITCHES.items():
        load_options.add_argument(flag, action=BooleanOptionalAction, help=help_text)

    load_all_parser = options.add_command(
        subparsers, "load-all", _load_all, target=False
    )
    options.add_source_args(load_all_parser)
    load_all_parser.add_argument(
        "--loads", required=True, type=Path, help="the JSON file"
    )

    backfill_parser = options.add_command(subparsers, "backfill", _backfill)
    backfill_parser.add_argument("kind", choices=_REPLAYS)
    backfill_parser.add_argument(
        "--source-id", default=SURROGATE_KEY, help="the source's own row number"
    )
    backfill_parser.add_argument(
        "--max-delete-share", type=float, help="refuse merges that delete more"
    )
    absorb_parser = options.add_command(subparsers, "absorb", _merge_snapshots)
    for parser in (backfill_parser, absorb_parser):
        options.add_source_args(parser)
        options.add_key_args(parser, values=True)

    extract_parser = options.add_command(subparsers, "load-extract", _load_extract)
    extract_parser.add_argument(
        "--folder", required=True, help="the folder of text files"
    )
    extract_parser.add_argument(
        "--key", default=SURROGATE_KEY, help="the name of the first field"
    )
    extract_parser.add_argument(
        "--fields",
        nargs="+",
        required=True,
        type=options.assignment,
        metavar="NAME=WIDTH",
    )
    extract_parser.add_argument("--separator", default=ExtractLayout.separator)

    cdc_parser = options.add_command(subparsers, "apply-edits", _apply_cdc_events)
    options.add_source_args(cdc_parser)
    options.add_cdc_feed_args(cdc_parser)
    cdc_parser.add_argument(
        "--soft-deletes", action="store_true", help=_SWITCHES["--soft-deletes"]
    )

    for parser in (load_parser, load_all_parser, extract_parser, cdc_parser):
        options.add_load_id_arg(parser)


def build_load(kind: str, settings: Mapping) -> BaseLoad:
    """Build a load from raw command-line or JSON settings."""
    if kind not in _LOADS:
        raise InvalidLoadError(f"kind {kind!r} is not one of {list(_LOADS)}")
    if unknown_options := set(settings) - {
        field.name for field in fields(_LOADS[kind])
    }:
        raise InvalidLoadError(
            f"a {kind} load has no options {sorted(unknown_options)}"
        )
    if "as_of" in settings:
        settings = {**settings, "as_of": datetime.fromisoformat(settings["as_of"])}
    if "widths" in settings:
        widths = {name: int(width) for name, width in dict(settings["widths"]).items()}
        settings = {**settings, "widths": widths}
    return _LOADS[kind](**settings)


def _load(spark: SparkSession, args: Namespace) -> TableVersion:
    """Load a full snapshot into a mirror, dimension or SCD2 history table."""
    option_names = {
        field.name for load_cls in _LOADS.values() for field in fields(load_cls)
    }
    load = build_load(
        args.kind, {name: v for name, v in vars(args).items() if name in option_names}
    )
    source_df = options.read_source(spark, args)
    return loads.run_load(
        Table(spark, args.target), source_df, load, args.load_id, args.reload
    )


def _load_all(spark: SparkSession, args: Namespace) -> None:
    """Load a full snapshot into multiple tables.

    The JSON file is a list of objects, each with "target", "kind", "keys" and any other options.
    """
    table_loads = [
        (Table(spark, config.pop("target")), build_load(config.pop("kind"), config))
        for config in json.loads(args.loads.read_text())
    ]
    versions = loads.run_loads(
        options.read_source(spark, args), table_loads, args.load_id
    )
    for (table, _), version in zip(table_loads, versions):
        print(f"{table.root} is at version {version.number}")


def _backfill(spark: SparkSession, args: Namespace) -> TableVersion:
    """Backfill a table with archived snapshots that have not been loaded yet."""
    if args.max_delete_share is not None and args.kind != "merge":
        raise InvalidLoadError("only a merge backfill can be guarded")
    feed = SnapshotFeed(
        args.keys, args.values, None if args.kind == "merge" else args.source_id
    )
    table = Table(spark, args.target)
    archive = Archive.of(options.read_source(spark, args), feed)
    if args.max_delete_share is not None:
        return backfills.guarded_backfill(table, archive, args.max_delete_share)
    return backfills.backfill(table, archive, _REPLAYS[args.kind])


def _merge_snapshots(spark: SparkSession, args: Namespace) -> TableVersion:
    """Merge snapshots, including backdated ones, into a shared-key history table."""
    archive = Archive.of(
        options.read_source(spark, args), SnapshotFeed(args.keys, args.values)
    )
    return backfills.merge_snapshots_into_history(Table(spark, args.target), archive)


def _load_extract(spark: SparkSession, args: Namespace) -> TableVersion:
    """Merge a directory of delimited text files into a table, quarantining invalid lines."""
    widths = {name: int(width) for name, width in args.fields}
    layout = ExtractLayout(args.key, widths, args.separator)
    lines_df = read_extract_folder(spark, args.folder)
    return extracts.load_extract(
        Table(spark, args.target), lines_df, layout, args.load_id
    )


def _apply_cdc_events(spark: SparkSession, args: Namespace) -> TableVersion:
    """Apply a batch of CDC events (row-level inserts, updates and deletes)."""
    table = Table(spark, args.target)
    events_df = options.read_source(spark, args)
    feed = options.build_cdc_feed(args)
    return maintenance.apply_edit_batch(
        table, events_df, feed, args.soft_deletes, args.load_id
    )
