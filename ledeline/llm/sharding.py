"""Two-pass shuffle of a corpus into shards, using only built-in Spark functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniform
permutation of the corpus (Rao 1961, Sandelius 1962), which is split into shards of equal length.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledeline.llm.expressions import let
from ledeline.llm.rows import id_sort_key, add_copy_index, store, text_size
from ledeline.primitives.ordered import Ordering, sum_before
from ledeline.session import SHUFFLE_PARTITIONS

BUCKET_BYTES = 8 << 20

# Estimated memory overhead per record, excluding its text.
_RECORD_BYTES = 256

# One task per bucket would create too many shuffle partitions for a large corpus.
_BUCKETS_PER_TASK = 8

_BUCKETS_PER_SLICE = 4096


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle ``docs``, write them to a new ``path`` partitioned by shard, and read them back."""
    shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. The order depends on the rows and the parameters, but
    not on partitioning or the cluster. Rows are assigned independently, so identical texts, null
    ids and duplicate rows are distributed like any others and cannot cause bucket skew.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_rows, total_bytes = docs.agg(
        count("*"), F.sum(text_size() + _RECORD_BYTES)
    ).first()
    n_buckets = max(n_shards, math.ceil((total_bytes or 0) / bucket_bytes))
    shuffle_partitions = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_tasks = max(
        min(n_buckets, shuffle_partitions), math.ceil(n_buckets / _BUCKETS_PER_TASK)
    )
    bucketed = add_copy_index(docs).select(
        pmod(xxhash64(lit(seed), id_sort_key(), "copy"), lit(n_buckets)).alias(
            "bucket"
        ),
        struct(id_sort_key().alias("rank"), "copy", "record").alias("member"),
    )
    buckets = (
        bucketed.repartition(n_tasks, "bucket")
        .join(
            _bucket_offsets(bucketed).repartition(n_tasks, "bucket").hint("merge"),
            "bucket",
        )
        .groupBy("bucket", "start")
        .agg(collect_list("member").alias("members"))
    )
    shuffled = _shuffle_bucket(col("members"), xxhash64(lit(seed), "bucket"))
    exploded = buckets.select("start", inline(shuffled))

    position = col("start") + col("place")
    total_rows = lit(max(n_rows, 1))
    shard = _integer_divide(position * n_shards, total_rows)
    slot = position - _integer_divide(shard * total_rows + n_shards - 1, lit(n_shards))
    input_cols = [
        col("record")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return exploded.select(
        *input_cols, slot.alias("slot"), shard.cast("int").alias("shard")
    )


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return each element's final position after a Fisher-Yates shuffle. Requires ``size >= 1``.

    Step ``i`` swaps positions ``i`` and ``xxhash64(seed, i) mod (i + 1)``. Spark arrays are
    immutable, so the swaps are traced rather than applied (Shun et al., SODA 2015): an element
    keeps its position until a later step ``j`` selects it as the swap target, then moves to
    position ``j``. Pointer jumping resolves all these chains in ``size * log(size)`` operations.
    """
    steps = sequence(lit(0), size - 1)
    n_nodes = 2 * size.cast("bigint")

    # Node 2i is the element that step i writes to the swap target, and node 2i + 1 the one it writes
    # to position i. Each write packs (position, node) into an integer to sort by position and step.
    def encode_writes(step: Column) -> Column:
        swap_target = pmod(xxhash64(seed, step), step + 1)
        return array(swap_target * n_nodes + 2 * step, step * n_nodes + 2 * step + 1)

    # Each node points to its element's next node or, as a negative number, to its final position.
    def build_pointers(writes: Column) -> Column:
        def to_pointer(write: Column, index: Column) -> Column:
            position = _integer_divide(write, n_nodes)
            next_write = get(writes, index + 1)
            next_node = when(
                _integer_divide(next_write, n_nodes) == position,
                (next_write % n_nodes).bitwiseOR(1),
            )
            return struct(
                write % n_nodes, next_node.otherwise(-1 - position).alias("target")
            )

        return sort_array(transform(writes, to_pointer))["target"]

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return transform(
            pointers, lambda ptr: when(ptr < 0, ptr).otherwise(pointers[ptr])
        )

    pointers = let(sort_array(flatten(transform(steps, encode_writes))), build_pointers)
    resolved = aggregate(sequence(lit(0), ceil(log2(size))), pointers, jump_pointers)
    return transform(
        F.filter(resolved, lambda _, node: node % 2 == 0), lambda ptr: -1 - ptr
    )


def _shuffle_bucket(members: Column, seed: Column) -> Column:
    """Pair each record with its shuffled position, sorting by key first for determinism."""
    keys = transform(members, lambda x, i: struct(x["rank"], x["copy"], i.alias("at")))
    return zip_with(
        sort_array(keys)["at"],
        fisher_yates(F.size(members), seed),
        lambda i, position: struct(
            members[i]["record"].alias("record"), position.alias("place")
        ),
    )


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    bucket_order = Ordering(
        [], ["bucket"], slices=floor(col("bucket") / _BUCKETS_PER_SLICE)
    )
    sizes = bucketed.groupBy("bucket").count()
    offsets = bucket_order.accumulate(sizes, start=sum_before(col("count")))
    return store(offsets.select("bucket", "start").fillna(0))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
