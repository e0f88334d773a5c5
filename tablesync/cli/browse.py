"""Commands for inspecting tables and running person registry jobs."""

import inspect
import json
from argparse import Namespace

from pyspark.sql import SparkSession

from tablesync.cli import options
from tablesync.people.catalog import discover_jobs
from tablesync.sources.table import Table


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    options.add_command(subparsers, "status", _status)

    show_parser = options.add_command(subparsers, "show", _show)
    show_parser.add_argument(
        "--output", help="such as changes or quarantine; by default, the content"
    )
    show_parser.add_argument("--version", type=int, help="by default, the latest")
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    people_parser = options.add_command(
        subparsers, "people", _run_person_registry_job, target=False
    )
    job_subparsers = people_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        parser = job_subparsers.add_parser(name, help=summary, description=job.__doc__)
        parser.set_defaults(job=job)
        parser.add_argument(
            "--data-dir", required=True, help="the folder of the register's tables"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        if "target_dir" in inspect.signature(job).parameters:
            parser.add_argument(
                "--target-dir", help="where to publish; by default, a new folder"
            )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Describe a table's latest version and list its superseded directories."""
    table = Table(spark, args.target)
    latest = table.latest()
    status = {
        "version": latest.number,
        "outputs": {
            name: files.schema.simpleString() for name, files in latest.outputs.items()
        },
        "loads": latest.load_ids,
        "properties": latest.properties,
        "superseded_folders": table.superseded_folders(),
    }
    print(json.dumps(status, indent=2))


def _show(spark: SparkSession, args: Namespace) -> None:
    """Preview a table or one of its side outputs, optionally at an earlier version."""
    table = Table(spark, args.target)
    version = table.latest() if args.version is None else table.version(args.version)
    df = version.rows() if args.output is None else version.output(args.output)
    df.show(args.rows, truncate=50)


def _run_person_registry_job(spark: SparkSession, args: Namespace) -> None:
    """Run a person registry job and preview its result."""
    job_kwargs = {"target_dir": args.target_dir} if "target_dir" in args else {}
    args.job(spark, args.data_dir, **job_kwargs).show(args.rows, truncate=50)
