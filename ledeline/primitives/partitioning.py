"""Partitioning helpers for tuning parallelism and handling join skew."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from ledeline.session import SHUFFLE_PARTITIONS, session_settings

SCAN_TASKS = "spark.ledeline.scanTasks"

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_fanout_partitions(df: DataFrame) -> int:
    """Estimate the partition count for a fan-out: one per core, or more for large inputs.

    Adaptive query execution (AQE) would only consider the size before the fan-out. The result is
    capped at the session's shuffle partition count.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        _estimate_size_bytes(df) // _MIN_SPLIT_BYTES,
    )
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def limit_scan_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each scan task to 8 MB of input, or one row group if that is larger.

    Use this for tasks that sort or fan out rows. Duplicate headlines compress so well that a
    default-sized split would expand to gigabytes. For a streaming query, keep the context open
    while it runs.
    """
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    configured_bytes = java_utils.byteStringAsBytes(
        spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    )
    return session_settings(
        spark,
        {_MAX_PARTITION_BYTES_KEY: str(min(configured_bytes, 2 * _MIN_SPLIT_BYTES))},
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the task count in the session's ``SCAN_TASKS`` setting, if it is set.

    Use this for expensive per-row work on unsplittable files, such as those with one row group.
    """
    num_tasks = df.sparkSession.conf.get(SCAN_TASKS, None)
    # Hash partitioning on all columns avoids the sort that round-robin partitioning requires.
    return df.repartition(int(num_tasks), *df.columns) if num_tasks else df


def look_up(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with a few rows per key.

    AQE broadcasts ``lookup_df`` if its runtime size allows, and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle, which holds
    for a materialized table but not for an aggregate on the join key. The rebalance hint ensures
    that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size: str,
    rows_per_salt: int = 64,
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    Such keys have small inputs but large outputs, so AQE cannot detect the skew. Both sides must
    therefore carry the same per-key row count estimate in the column ``size``. Left rows are hashed
    into salt buckets of about ``rows_per_salt`` rows, and right rows are replicated to each bucket.
    Keys that fit in one bucket are not replicated.
    """
    num_salts = ceil(col(size) / rows_per_salt)
    join_keys = [*on, "_salt"]
    num_partitions = estimate_fanout_partitions(left)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.withColumn("_salt", salt).drop(size)
        return salted_df.repartition(num_partitions, *join_keys)

    salted_left = salt_and_repartition(left, pmod(xxhash64(*left.columns), num_salts))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right.hint("merge"), join_keys).drop("_salt")
