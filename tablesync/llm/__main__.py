"""Command-line entry point for corpus reports. See ``python -m tablesync.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tablesync.llm import queries
from tablesync.session import build_session

_REPORTS = (
    queries.language_id,
    queries.quality_rules,
    queries.quality_classifier,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.line_dedup,
    queries.pii_spans,
    queries.bpe_round_trip,
    queries.sequence_packing,
    queries.byte_balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and write it as Parquet."""
    parser = ArgumentParser("tablesync.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in _REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--corpus", required=True, help="the folder of documents and labels"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
