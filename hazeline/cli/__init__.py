"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from hazeline.cli import batch, streaming
from hazeline.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected handler as ``run(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Weather and air-quality analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command in (*batch.COMMANDS, *streaming.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    args.run(build_session(f"hazeline {args.command}"), args)
