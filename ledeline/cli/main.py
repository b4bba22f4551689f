"""Command-line interface for headline analytics."""

import argparse
import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from ledeline.cli import collect, models, reports, streams, tables
from ledeline.cli.parsing import CommandLineApp
from ledeline.operators.words import STOP_LISTS
from ledeline.plans.catalog import QUERIES

COMMANDS = [
    command
    for group in (collect, streams, reports, tables, models)
    for command in group.COMMANDS
]

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration like ``45s``, ``2m``, ``6h`` or ``1d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 45s, 2m, 6h or 1d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_OPTIONS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name that `queries` lists",
    },
    "job": {"choices": streams.STREAM_JOBS, "help": "the streaming job"},
    "name": {"help": "name of the topic"},
    "brokers": {"help": "Kafka brokers as host:port, separated by commas"},
    "data": {"help": "folder of the input tables"},
    "landing": {"help": "landing folder of JSON-lines files"},
    "files": {"help": "folder of fetched *.xml, *.rss and *.atom files"},
    "output": {"help": "folder for the result"},
    "table": {"help": "folder of a table that a job has written"},
    "live": {"help": "output folder of the live job"},
    "model": {"help": "folder of the model"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "day": {"type": date.fromisoformat, "help": "a finished UTC date, like 2025-03-05"},
    "every": {
        "type": duration,
        "help": "keep running at this interval, instead of stopping",
    },
    "keep": {"type": duration, "help": "how long files stay in the landing folder"},
    "period": {
        "type": duration,
        "help": "the span of landing time that is grouped at once",
    },
    "window": {"type": duration, "help": "width of an event-time window"},
    "lateness": {
        "type": duration,
        "help": "how far behind the newest event a row may be",
    },
    "max_files": {"type": int, "help": "most files in one micro-batch"},
    "stop_list": {
        "choices": STOP_LISTS,
        "help": "which of the stop words to leave out",
    },
    "rows": {"type": int, "help": "how many rows to print"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or in one built from the spark-submit config."""
    CommandLineApp("ledeline", "Analytics for news headlines.", COMMANDS, _OPTIONS).run(
        argv, spark
    )
