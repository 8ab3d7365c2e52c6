"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any, Literal, get_args, get_origin

from arenalake.commands import COMMANDS
from arenalake.session import start_session
from arenalake.sources.topic import open_topic, get_session_config

_CONVERTERS = {int: int, date: date.fromisoformat}


def _option_settings(parameter: inspect.Parameter) -> dict[str, Any]:
    is_required = parameter.default is parameter.empty
    settings = {"required": True} if is_required else {"default": parameter.default}
    type_args = get_args(parameter.annotation) or (parameter.annotation,)
    choice_settings = {**settings, "metavar": parameter.name.upper()}
    if get_origin(parameter.annotation) is Literal:
        return {**choice_settings, "choices": type_args, "help": "one of: %(choices)s"}
    if get_origin(parameter.annotation) is Sequence:
        return {
            **choice_settings,
            "nargs": "+",
            "choices": get_args(type_args[0]),
            "help": "any of: %(choices)s",
        }
    return {**settings, "type": _CONVERTERS.get(type_args[0], str)}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="arenalake",
        epilog="A topic is kafka://host:port/name, or a folder that stands in.",
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subcommand = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subcommand.add_argument(flag, **_option_settings(parameter))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session. Invalid arguments are rejected before Spark starts."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("arenalake").setLevel(logging.INFO)
    topic_address = arguments.get("topic") or ""
    spark = start_session(f"arenalake {command}", get_session_config(topic_address))
    if topic_address:
        arguments["topic"] = open_topic(spark, topic_address)
        arguments["topic"].check_usable()
    COMMANDS[command](spark, **arguments)
