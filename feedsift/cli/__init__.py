"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

import feedsift
from feedsift.cli import analysis, maintenance, routing, streams, word_counts
from feedsift.cli.options import Command
from feedsift.cli.reports import REPORTS
from feedsift.operators.filters import InvalidPattern
from feedsift.operators.reconcile import RowMismatch
from feedsift.scratch import temporary_results
from feedsift.session import get_session
from feedsift.sinks.manifest import InputFileChanged
from feedsift.sinks.tables import SchemaMismatch
from feedsift.sources.messages import NoReceiptTimes

logger = logging.getLogger("feedsift")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedsift", description=feedsift.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (routing, word_counts, streams, maintenance, analysis):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.add_to(subparsers)
    summary = "Compute one of the reports on the feed, the routing, the authors and their words."
    report_parser = subparsers.add_parser("report", help=summary, description=summary)
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        report.command.add_to(report_subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on invalid input or a failed check; other errors propagate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with temporary_results():
            args.run(get_session(f"feedsift {args.command}"), args)
    except (
        InputFileChanged,
        InvalidPattern,
        NoReceiptTimes,
        RowMismatch,
        SchemaMismatch,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
