"""Command-line interface: `python -m adlantern <job> --exports <folder> --out <folder> ...`."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Sequence
from datetime import date

from adlantern.jobs import Job, all_jobs
from adlantern.period import Period
from adlantern.session import build_session
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.tables import publish_report

# argparse settings for job-specific flags, keyed by the job's parameter name.
_OPTIONS = {
    "client": {
        "type": pkgutil.resolve_name,
        "required": True,
        "help": "the service, as module:function",
    },
    "max_per_sec": {"type": float, "help": "the service's limit on calls per second"},
    "files_per_batch": {
        "type": int,
        "help": "the most files that one micro-batch takes",
    },
    "dataset": {
        "help": "the catalog schema for the extracts, and the stem of the other two"
    },
    "export": {"choices": list(EXPORTS), "help": "the export that the files belong to"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and flags derived from the job's signature."""
    parser = argparse.ArgumentParser(
        "adlantern", description="Run one campaign reporting job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in all_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_flags(
            subparsers.add_parser(name, help=summary, description=inspect.getdoc(job)),
            job,
        )
    return parser


def _add_flags(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    subparser.add_argument(
        "--exports", required=True, help="the folder that holds the exports"
    )
    subparser.add_argument("--out", required=True, help="the folder to publish to")
    if "period" in parameters:
        subparser.add_argument("--run-date", type=date.fromisoformat, required=True)
        subparser.add_argument(
            "--start", type=date.fromisoformat, help="default: 90 days before the run"
        )
        subparser.add_argument(
            "--end", type=date.fromisoformat, help="default: the day before the run"
        )
    for name, option in _OPTIONS.items():
        if name in parameters:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **option
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows.

    If the job doesn't write its own output, the result is published to `analyses/<job>`.
    """
    parser = build_parser()
    args = parser.parse_args(argv)
    job = all_jobs()[args.job]
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "run_date" in args:
        try:
            options["period"] = Period.for_run(args.run_date, args.start, args.end)
        except ValueError as error:
            parser.error(str(error))

    spark = build_session(f"adlantern {args.job}")
    parameters = inspect.signature(job).parameters
    if "published_dir" in parameters:
        options["published_dir"] = args.out
    if "out_dir" in parameters:
        result = job(spark, args.exports, out_dir=args.out, **options)
    else:
        result = publish_report(
            job(spark, args.exports, **options), f"{args.out}/analyses/{args.job}"
        )
    result.show(truncate=40)
