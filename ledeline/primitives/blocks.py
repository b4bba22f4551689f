"""Block-partitioned fan-out joins that avoid shuffling their output.

Rows are hash-partitioned into blocks by their downstream aggregation key. Each block receives one
copy of the lookup rows it needs, so the join and any aggregate or window that includes ``BLOCK`` in
its keys run within the block's task. No broadcast is required, and a hot join key costs no more
than any other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

BLOCK = "_block"

# Maximum number of smaller blocks a full block may be split into to use all cores.
_MAX_SPLITS = 32


@dataclass(frozen=True)
class Blocks:
    """A partitioning scheme with ``count`` blocks, one per partition."""

    count: int

    @classmethod
    def sized(
        cls, spark: SparkSession, total_size: int, target_block_size: int
    ) -> Blocks:
        """Split ``total_size`` into enough blocks that none far exceeds ``target_block_size``."""
        blocks_for_size = total_size / target_block_size
        blocks_for_cores = min(
            spark.sparkContext.defaultParallelism, blocks_for_size * _MAX_SPLITS
        )
        return cls(math.ceil(max(blocks_for_size, blocks_for_cores, 1)))

    def label(self, df: DataFrame, *key: str) -> DataFrame:
        """Add a ``BLOCK`` column by hashing each row's ``key``."""
        return df.withColumn(BLOCK, pmod(xxhash64(*key), lit(self.count)).cast("int"))

    def place(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition rows by their ``BLOCK`` column."""
        return labelled_df.repartitionById(self.count, BLOCK)

    def join(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        *on: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join block-partitioned rows to ``lookup_df``.

        ``lookup_df`` must hold one labelled copy of each row for every block that needs it.
        """
        return partitioned_df.join(
            self.place(lookup_df).hint("shuffle_hash"), [BLOCK, *on], how
        )

    def look_up(
        self, df: DataFrame, key: str, lookup_df: DataFrame, on: str
    ) -> DataFrame:
        """Inner join to ``lookup_df``, block-partitioned by ``key``. Reads ``df`` twice."""
        labelled_df = self.label(df, key)
        block_keys_df = labelled_df.select(BLOCK, on).distinct()
        return self.join(self.place(labelled_df), block_keys_df.join(lookup_df, on), on)
