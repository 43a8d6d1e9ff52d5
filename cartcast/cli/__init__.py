"""Command-line interface with one subcommand per job. Exits with usage on missing arguments."""

import argparse
import logging
import sys
from collections.abc import Sequence

import cartcast
from cartcast.cli.commands import COMMANDS
from cartcast.cli.options import OPTIONS, Inputs
from cartcast.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartcast", description=cartcast.__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (job, options) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser
