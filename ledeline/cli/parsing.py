"""Argument parsing. Each command is a function whose keyword-only parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from ledeline.session import build_session


class CommandLineApp(NamedTuple):
    """A CLI defined by its ``commands`` and the ``argparse`` settings for their ``options``."""

    name: str
    description: str
    commands: Sequence[Callable]
    options: Mapping[str, dict]

    def run(self, argv: Sequence[str] | None, spark: SparkSession | None) -> None:
        """Parse ``argv`` and run the selected command, building a Spark session only if needed."""
        parser = argparse.ArgumentParser(self.name, description=self.description)
        subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
        for command in self.commands:
            self._add_command(subparsers, command)
        options = vars(parser.parse_args(argv))
        command = options.pop("command")
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("ledeline").setLevel(logging.INFO)
        if "spark" in inspect.signature(command).parameters:
            options["spark"] = spark or build_session(f"{self.name} {command.__name__}")
        command(**options)

    def _add_command(self, subparsers: argparse.Action, command: Callable) -> None:
        doc = inspect.getdoc(command)
        command_name = command.__name__.replace("_", "-")
        parser = subparsers.add_parser(
            command_name, help=doc.splitlines()[0], description=doc
        )
        parser.set_defaults(command=command)
        for name, param in inspect.signature(command).parameters.items():
            if param.kind is param.KEYWORD_ONLY:
                kwargs = {
                    "required": param.default is param.empty,
                    "default": param.default,
                }
                parser.add_argument(
                    f"--{name.replace('_', '-')}", **kwargs, **self.options[name]
                )
            elif name != "spark":
                parser.add_argument(name, **self.options[name])
