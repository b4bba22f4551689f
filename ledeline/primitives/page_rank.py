"""PageRank on a weighted, undirected graph.

Edges are partitioned once and cached, so only scores move between iterations. For small graphs the
scores are broadcast. Otherwise they are shuffled to their node's edges, and the edges of a
high-degree node are salted, with its score replicated to each salt bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledeline.primitives.partitioning import estimate_fanout_partitions
from ledeline.sources.scratch import materialize, scratch_path, scratch_scope, with_ids

# Every broadcast is collected on the driver first, so cap the number of node scores (16 bytes each)
# that are broadcast, summed over all iterations.
MAX_BROADCAST_NODES = 2_000_000
EDGES_PER_PARTITION = 100_000

_CHECKPOINT_INTERVAL = 5


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
    edges_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return each ``node`` with its weighted degree (``strength``) and PageRank ``score``.

    ``edges`` must have ``node``, ``neighbour`` and ``weight`` columns and contain every edge once
    in each direction. It is read twice.
    """
    spark = edges.sparkSession
    output_path = scratch_path(spark, "page-rank")
    # Edges are symmetric, so counting a node's incoming edges also gives its out-degree.
    num_salts = ceil(count("*") / edges_per_part).alias("parts")
    with scratch_scope(spark):
        nodes = with_ids(
            edges.groupBy("node").agg(F.sum("weight").alias("strength"), num_salts)
        )
        num_nodes = max(nodes.count(), 1)
        use_broadcast = num_nodes * iterations <= broadcast_nodes
        links = materialize(_build_transition_edges(edges, nodes))
        partition_cols = ["id"] if use_broadcast else ["giver", "part"]
        links = links.repartition(
            estimate_fanout_partitions(links), *partition_cols
        ).sortWithinPartitions(*partition_cols)

        def join_scores_to_links(scores: DataFrame) -> DataFrame:
            source_scores = scores.withColumnRenamed("id", "giver")
            if use_broadcast:
                return links.join(broadcast(source_scores.drop("parts")), "giver")
            exploded_salts = explode(sequence(lit(0), col("parts") - 1))
            return links.join(
                source_scores.withColumn("part", exploded_salts).hint("merge"),
                partition_cols,
            )

        updated_score = (1 - damping) / num_nodes + damping * F.sum(
            col("score") * col("share")
        )
        scores = nodes.select("id", lit(1 / num_nodes).alias("score"), "parts")
        try:
            # The planner only uses a cache's partitioning once the cache is materialized.
            links.persist().count()
            for iteration in range(iterations):
                if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                    scores = materialize(scores)
                scores = (
                    join_scores_to_links(scores)
                    .groupBy("id")
                    .agg(updated_score.alias("score"), num_salts)
                )
            return materialize(
                nodes.join(scores, "id").select("node", "strength", "score"),
                output_path,
            )
        finally:
            links.unpersist()


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from source ``giver`` to target ``id``."""
    return (
        edges.join(nodes.withColumnRenamed("id", "giver"), "node")
        .join(nodes.select(col("node").alias("neighbour"), "id"), "neighbour")
        .select(
            "giver",
            pmod(xxhash64("id"), col("parts")).alias("part"),
            "id",
            (col("weight") / col("strength")).alias("share"),
        )
    )
