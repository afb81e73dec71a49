"""Command-line interface: `python -m adlantern.llm <report> --corpus <folder> --out <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from adlantern.llm.frames import SESSION_SETTINGS
from adlantern.llm.jobs import REPORTS
from adlantern.session import build_session
from adlantern.sources.scratch import scratch_scope
from adlantern.sources.tables import publish_report


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per report."""
    parser = argparse.ArgumentParser(
        "adlantern.llm", description="Publish one report on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="report", required=True)
    for report in REPORTS:
        summary = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=summary, description=summary
        )
        subparser.add_argument(
            "--corpus", required=True, help="the folder that holds the corpus tables"
        )
        subparser.add_argument("--out", required=True, help="the folder to publish to")
        subparser.set_defaults(report=report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Publish a report under its name and show its first rows. A failed run keeps the previous version."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"adlantern {args.name}", SESSION_SETTINGS)
    with scratch_scope():
        published = publish_report(
            args.report(spark, args.corpus), f"{args.out}/{args.name}"
        )
    published.show(truncate=40)


if __name__ == "__main__":
    main()
