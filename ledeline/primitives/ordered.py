"""Window functions over ordered groups of any size.

A standard window processes each group in a single task. This module splits a group into contiguous
slices and evaluates a window per slice. Only the first row of each slice (its head) is shuffled to
a group-level window, where it exchanges partial results with the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding or following rows; null if there are none."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b), asc)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over the following rows."""
    return RunningAggregate(value, F.min, least, desc)


class Ordering:
    """An ascending sort by ``order`` within ``group_cols``. Sort keys must be unique per group.

    ``slices`` must be non-decreasing in sort order, such as a timestamp truncated to the hour. If
    omitted, rows are range-partitioned into similarly sized slices, which requires sampling and
    an extra shuffle.
    """

    def __init__(
        self,
        group_cols: Sequence[str],
        order: Sequence[str],
        slices: Column | None = None,
    ):
        self._group = list(group_cols)
        self._order = list(order)
        self._slices = slices

    def accumulate(self, df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over the preceding or following rows in each group."""
        slice_totals, carry_ins, results = {}, {}, {}
        for name, (value, aggregate, combine, direction) in columns.items():
            slice_window = self._in_slice(direction)
            head_window = self._among_heads(direction)
            slice_totals[name] = aggregate(value).over(
                self._in_slice().rowsBetween(*_UNBOUNDED_FRAME)
            )
            carry_ins[name] = aggregate(col(name)).over(
                head_window.rowsBetween(*_PRECEDING_FRAME)
            )
            results[name] = combine(
                F.max(when(col("_is_head"), col(name))).over(
                    slice_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
                aggregate(value).over(slice_window.rowsBetween(*_PRECEDING_FRAME)),
            )
        carry_in_df = self._sliced(df, slice_totals).withColumns(carry_ins)
        return carry_in_df.withColumns(results).drop("_slice", "_is_head")

    def changes(self, df: DataFrame, value_col: str, previous: str) -> DataFrame:
        """Return rows whose ``value_col`` differs from the preceding row's.

        ``value_col`` must not contain nulls. The preceding value is added as column ``previous``.
        """
        slice_window = self._in_slice()
        is_head = col("_is_head")
        window_cols = {
            previous: lag(value_col).over(slice_window),
            "_last": when(
                is_head,
                last(value_col).over(slice_window.rowsBetween(*_UNBOUNDED_FRAME)),
            ),
        }
        has_changed = ~col(value_col).eqNullSafe(col(previous))
        return (
            self._sliced(df, window_cols)
            .filter(has_changed)
            .withColumn(
                previous, coalesce(previous, lag("_last").over(self._among_heads()))
            )
            .filter(has_changed)
            .drop("_slice", "_is_head", "_last")
        )

    def _sliced(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        if self._slices is None:
            partitioned_df = df.repartitionByRange(*self._group, *self._order)
            sliced_df = partitioned_df.withColumn("_slice", spark_partition_id())
        else:
            sliced_df = df.withColumn("_slice", self._slices)
        is_head = row_number().over(self._in_slice()) == 1
        return sliced_df.withColumn("_is_head", is_head).withColumns(dict(columns))

    def _in_slice(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        return Window.partitionBy("_slice", *self._group).orderBy(
            *map(direction, self._order)
        )

    def _among_heads(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        """Return a window that partitions head rows by group and other rows by group and slice."""
        non_head_slice = when(~col("_is_head"), col("_slice"))
        return Window.partitionBy(*self._group, non_head_slice).orderBy(
            direction("_slice")
        )


def with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a global 1-based row number as ``position``, avoiding a single-partition sort."""
    counted_df = Ordering([], order).accumulate(df, position=sum_before(lit(1)))
    return counted_df.withColumn("position", coalesce("position", lit(0)) + 1)
