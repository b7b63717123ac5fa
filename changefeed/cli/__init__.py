"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from changefeed.cli.commands import COMMANDS
from changefeed.session import build_session
from changefeed.sources.scratch import release_scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="changefeed",
        description="Analytics for wiki change feeds on Apache Spark.",
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, or this machine",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--log-level",
        default="INFO",
        choices=["INFO", "WARNING"],
        help="for the jobs' own log",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for add_options in command.options:
            add_options(subparser)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own SparkSession, then clean up its scratch space."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changefeed").setLevel(options.log_level)
    with build_session(options.master, dict(options.conf)) as spark:
        try:
            options.run(spark, options)
        except FileNotFoundError as error:
            raise SystemExit(f"changefeed: {error}") from error
        finally:
            release_scratch(spark)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
