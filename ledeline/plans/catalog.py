"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledeline.plans import (
    counts,
    digests,
    estimates,
    feeds,
    graphs,
    landing,
    maintenance,
    sources,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feeds,
    landing,
    counts,
    digests,
    streams,
    maintenance,
    trends,
    sources,
    graphs,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(member).parameters
}
