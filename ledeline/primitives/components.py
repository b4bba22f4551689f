"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledeline.sources.scratch import materialize, scratch_path, scratch_scope

# Contracting a hub reattaches its leaves to the leaf with the smallest hash, and they merge into it
# only if that hash is still the smallest in the next pass, so each seed is reused for a few passes.
# Periodic reseeding preserves the logarithmic bound.
_PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (``id``, ``component``) row per node in ``edges`` (bigint ``a``, ``b``).

    Each component is labelled with one of its node IDs. Every pass merges each node into the
    neighbour with the smallest hash, until no edges remain. This shrinks the graph by a constant
    fraction on average, so the number of passes is logarithmic in its size, regardless of diameter.
    High-degree nodes are safe: passes use only partial aggregates and joins to materialized tables.
    """
    spark = edges.sparkSession
    output_path = scratch_path(spark, "components")
    with scratch_scope(spark):
        graph = materialize(edges.select("a", "b"))
        merges = []
        while not merges or not graph.isEmpty():
            seed = len(merges) // _PASSES_PER_SEED
            merges.append(materialize(_pick_neighbours(graph, seed)))
            graph = materialize(_contract(graph, merges[-1]))
        labels = merges.pop()
        for merge in reversed(merges):
            final_labels = labels.toDF("component", "final")
            labels = merge.join(final_labels, "component", "left").select(
                "id", coalesce("final", "component").alias("component")
            )
        return materialize(labels, output_path)


def _pick_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    return (
        graph.select(
            explode(array("a", "b")).alias("id"),
            when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("pick"),
            least(hash_a, hash_b).alias("draw"),
        )
        .groupBy("id")
        .agg(min_by("pick", "draw").alias("component"))
    )


def _contract(graph: DataFrame, merge: DataFrame) -> DataFrame:
    return (
        graph.join(merge.toDF("a", "new_a"), "a")
        .join(merge.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
