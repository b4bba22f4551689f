"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a column that blocks predicate pushdown.

    When pushing a filter down, the optimiser inlines the expressions it depends on, possibly
    below an aggregate, where there are many more rows. It never does so for exploded columns.
    """
    return explode(array(value))
