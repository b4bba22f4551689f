"""Helpers for building column expressions over arrays."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    greatest,
    lit,
    size,
    zip_with,
)

# The six ASCII whitespace characters, for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so it would recompute the value
    for every reference and array element. Aggregating an empty array passes the initial value
    directly to the finish function.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimiser constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements."""
    n_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)
