"""Global and per-group top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank`` column.

    With or without ``per``, each task keeps only ``k`` rows per group before the shuffle, so no
    task sorts an entire group.
    """
    if not per:
        df = df.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
