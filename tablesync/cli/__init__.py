"""Synchronize warehouse tables with full source snapshots."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablesync.cli import browse, follow, load, maintain
from tablesync.errors import TablesyncError
from tablesync.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tablesync", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (load, follow, maintain, browse):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 1 on ``TablesyncError``, in which case nothing is published."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablesync").setLevel(logging.INFO)
    try:
        version = args.run(spark or build_session(), args)
    except TablesyncError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    if version is not None:
        print(f"{args.target} is at version {version.number}")
    return 0
