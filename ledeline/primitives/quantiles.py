"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ledeline.sources.scratch import with_ids


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    **count_conditions: Column,
) -> DataFrame:
    """Return each group's row ``count`` and its value at rank ``ceil(q * count)`` per quantile q.

    Each entry in ``count_conditions`` adds a count of the group's rows that match the condition.

    Spark's exact percentiles buffer an entire group in memory. This function instead runs a
    distributed sort, assigns row IDs, and uses each group's per-partition row counts to find the
    IDs to look up. Any remaining columns act as tiebreakers, which also spreads a skewed value
    across partitions.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in (*group_cols, value_col)
    ]
    sorted_df = df.orderBy(*group_cols, value_col, *tiebreak_cols).withColumn(
        "stretch", spark_partition_id()
    )
    indexed_df = with_ids(sorted_df.select(*group_cols, value_col, "stretch"))

    conditions = {"count": lit(True), **count_conditions}
    group_window = Window.partitionBy(*group_cols)
    partition_stats_df = (
        indexed_df.groupBy(*group_cols, "stretch")
        .agg(
            F.max("id").alias("last_id"),
            *[count_if(conditions[c]).alias(c) for c in conditions],
        )
        .withColumn("size", col("count"))
        .withColumn("reached", F.sum("size").over(group_window.orderBy("stretch")))
        .withColumns({name: F.sum(name).over(group_window) for name in conditions})
    )
    quantile_ranks = [
        struct(lit(name).alias("name"), _quantile_rank(quantile).alias("place"))
        for name, quantile in quantiles.items()
    ]
    offset_from_end = col("reached") - col("place")
    target_ids_df = (
        partition_stats_df.select("*", inline(array(*quantile_ranks)))
        .filter((offset_from_end >= 0) & (offset_from_end < col("size")))
        .withColumn("id", col("last_id") - offset_from_end)
    )
    return (
        target_ids_df.join(indexed_df.select("id", value_col), "id")
        .groupBy(*group_cols, *conditions)
        .agg(
            *[
                F.max(when(col("name") == name, col(value_col))).alias(name)
                for name in quantiles
            ]
        )
    )


def _quantile_rank(quantile: Fraction) -> Column:
    return expr(
        f"(count * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}"
    )
