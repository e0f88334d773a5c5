"""Command-line arguments shared by multiple commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.cleansing import DEFAULT_ACTION, DEFAULT_CLASS
from tablesync.operators.edits import EditFeed
from tablesync.sources.files import read_with_schema
from tablesync.sources.table import Table, TableVersion

CommandHandler = Callable[[SparkSession, Namespace], TableVersion | None]


def add_command(
    subparsers, name: str, handler: CommandHandler, target: bool = True
) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    if target:
        parser.add_argument(
            "--target", required=True, help="the folder of the versioned table"
        )
    return parser


def add_source_args(parser: ArgumentParser) -> None:
    """Add the arguments used by ``read_source``."""
    parser.add_argument(
        "--source", required=True, help="files, or the folder of a versioned table"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    parser.add_argument(
        "--schema", help="the declared columns, such as 'sk bigint, name string'"
    )


def read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the source: a versioned table, or files that must match their declared schema."""
    table = Table(spark, args.source)
    if table.latest_number():
        return table.read()
    return read_with_schema(spark, args.source, args.schema, args.format)


def add_load_id_arg(parser: ArgumentParser) -> None:
    """Add the load ID argument, which makes a command idempotent."""
    parser.add_argument("--load-id", help="a table takes a load with this id only once")


def add_key_args(parser: ArgumentParser, values: bool = False) -> None:
    """Add arguments for the key columns and, optionally, the value columns."""
    parser.add_argument(
        "--keys", nargs="+", required=True, help="the columns to match on"
    )
    if values:
        parser.add_argument(
            "--values", nargs="+", required=True, help="the other columns"
        )


def add_cdc_feed_args(parser: ArgumentParser) -> None:
    """Add the arguments used by ``build_cdc_feed``."""
    add_key_args(parser, values=True)
    parser.add_argument("--action-column", default=EditFeed.action)
    parser.add_argument("--time-column", default=EditFeed.time)
    parser.add_argument("--id-column", default=EditFeed.edit_id)


def build_cdc_feed(args: Namespace) -> EditFeed:
    """Build the column mapping of a CDC feed from parsed arguments."""
    return EditFeed(
        args.keys, args.values, args.action_column, args.time_column, args.id_column
    )


def add_clean_rule_args(parser: ArgumentParser) -> None:
    """Add arguments for the cleansing rule and the columns it applies to."""
    parser.add_argument("--columns", nargs="+", help="by default, every text column")
    parser.add_argument(
        "--char-class", default=DEFAULT_CLASS, help="such as :alpha: or 0-9+-"
    )
    parser.add_argument(
        "--action", default=DEFAULT_ACTION, help="such as 'keep strip upper'"
    )


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE``."""
    name, value = text.split("=", 1)
    return name.strip(), value
