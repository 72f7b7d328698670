"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from voltlake.cli import analysis, batch, streams
from voltlake.session import build_session
from voltlake.sources.releases import RunInProgress

COMMANDS = (*streams.COMMANDS, *batch.COMMANDS, *analysis.COMMANDS)

# EX_TEMPFAIL from sysexits.h: a temporary failure that the caller can retry later.
EXIT_TEMPORARY_FAILURE = 75


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="voltlake", description="Fleet telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        for add_option in command.options:
            add_option(subparser)
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("voltlake")
    log.setLevel(logging.INFO)
    try:
        return (
            args.command.run(build_session(f"voltlake {args.command.name}"), args) or 0
        )
    except RunInProgress as exc:
        log.error("%s", exc)
        return EXIT_TEMPORARY_FAILURE
