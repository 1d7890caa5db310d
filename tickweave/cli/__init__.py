"""Command-line interface. Every option has an environment variable, e.g. ``TICKWEAVE_LAKE`` for ``--lake``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tickweave.cli import publishing, queries, streams, tables
from tickweave.cli.options import add_session, session_from
from tickweave.settings import SettingsError

# Maps each command name to (handler, option groups). The handler validates the options and returns the job.
COMMANDS = {
    **publishing.COMMANDS,
    **streams.COMMANDS,
    **tables.COMMANDS,
    **queries.COMMANDS,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tickweave", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_groups, add_session):
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, validating its settings before starting Spark."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        job = options.command(options)
    except SettingsError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickweave").setLevel(logging.INFO)
    job(session_from(options))
    return 0
