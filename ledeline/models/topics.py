"""Cluster titles into broad topics using spherical k-means (Dhillon and Modha, 2001).

MLlib's k-means is seeded with individual titles, which share no word with most others, so nearly
all titles end up in one cluster. Here each topic is seeded with one of the most frequent words and
expands to titles that share words with it. Centroids are stored as a table over the whole
vocabulary, and titles are assigned by joining with it. Titles stay in their blocks across
iterations; only word weights are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from ledeline.functions.digests import DIGEST_KEYWORDS, format_top_keywords
from ledeline.operators.keywords import build_keyword_lists
from ledeline.operators.word_graph import compute_document_frequency
from ledeline.operators.words import StopList, leading
from ledeline.primitives.blocks import BLOCK, Blocks
from ledeline.sources.scratch import materialize

TOPICS = 12
TITLES_PER_BLOCK = 250_000

# Weights are fixed-point integers with this scale, so sums do not depend on summation order.
_FIXED_POINT_SCALE = 10**6


def build_title_word_sets(headlines: DataFrame, stop: StopList) -> DataFrame:
    """Return each distinct ``title`` that has any words, with its sorted distinct ``words``."""
    tokenized = stop.with_words(headlines.select("title").distinct()).where(
        size("words") > 0
    )
    return materialize(
        tokenized.withColumn("words", sort_array(array_distinct("words")))
    )


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids, as one (``topic``, ``word``, ``weight``) row per word used in a topic."""

    centres: DataFrame

    @classmethod
    def train(
        cls,
        titles: DataFrame,
        topics: int = TOPICS,
        tolerance: float = 0.03,
        iterations: int = 10,
    ) -> TopicModel:
        """Train on the output of ``build_title_word_sets``.

        Training stops early once the relative gain in cohesion is at most ``tolerance``. Titles
        still unassigned are merged into the smallest topic, adding their words to its centroid.
        """
        seeds = leading(compute_document_frequency(titles), topics)
        initial_centroids = seeds.select(
            (col("rank") - 1).alias("topic"), "word", lit(1).alias("weight")
        )
        blocks = Blocks.sized(titles.sparkSession, titles.count(), TITLES_PER_BLOCK)
        block_titles = blocks.label(titles, "title").select(BLOCK, "words")
        block_vocab = materialize(_get_block_vocabulary(block_titles))
        partitioned = blocks.place(block_titles)

        def assign_and_aggregate(centroids: DataFrame) -> DataFrame:
            return _sum_topic_word_weights(
                _assign_nearest_topic(
                    blocks, partitioned, block_vocab, centroids, range(topics)
                )
            )

        try:
            # The planner uses a cached DataFrame's partitioning only after it is materialized.
            partitioned.persist().count()
            sums, best_cohesion = (
                assign_and_aggregate(materialize(initial_centroids)),
                0.0,
            )
            for _ in range(iterations):
                centroids, cohesion = _compute_centroids(sums.dropna(subset="topic"))
                sums = assign_and_aggregate(centroids)
                if cohesion <= best_cohesion * (1 + tolerance):
                    break
                best_cohesion = cohesion
        finally:
            partitioned.unpersist()
        sum_exprs = [F.sum(name).alias(name) for name in ("mass", "titles")]
        topic_sizes = sums.dropna(subset="topic").groupBy("topic").agg(*sum_exprs)
        smallest_topic = (
            topic_sizes.agg(F.min(struct("titles", "topic"))["topic"]).head()[0] or 0
        )
        merged = (
            sums.fillna({"topic": smallest_topic})
            .groupBy("topic", "word")
            .agg(*sum_exprs)
        )
        return cls(_compute_centroids(materialize(merged))[0])

    def save(self, path: str) -> None:
        """Write the model to the new directory ``path``."""
        self.centres.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a saved model from ``path``."""
        return cls(spark.read.parquet(path))

    def assign(self, titles: DataFrame) -> DataFrame:
        """Add the nearest ``topic`` to the output of ``build_title_word_sets``.

        The topic is null if all of a title's words are out of vocabulary.
        """
        topics = sorted(
            row.topic for row in self.centres.select("topic").distinct().collect()
        )
        blocks = Blocks.sized(titles.sparkSession, titles.count(), TITLES_PER_BLOCK)
        block_titles = blocks.label(titles, "title")
        partitioned = blocks.place(block_titles)
        block_vocab = _get_block_vocabulary(block_titles)
        return materialize(
            _assign_nearest_topic(
                blocks, partitioned, block_vocab, self.centres, topics or [0]
            )
        )


def _get_block_vocabulary(block_titles: DataFrame) -> DataFrame:
    return block_titles.select(BLOCK, explode("words").alias("word")).distinct()


def _assign_nearest_topic(
    blocks: Blocks,
    partitioned: DataFrame,
    block_vocab: DataFrame,
    centroids: DataFrame,
    topics: Sequence[int],
) -> DataFrame:
    """Add ``topic`` to block-partitioned titles, pivoting topic weights to one row per word."""
    weight_cols = {f"_weight_{topic}": topic for topic in topics}
    weights = centroids.groupBy("word").agg(
        *[
            F.sum(when(col("topic") == topic, col("weight"))).alias(name)
            for name, topic in weight_cols.items()
        ]
    )
    indexed = partitioned.withColumn("_row", monotonically_increasing_id())
    title_words = indexed.withColumn("word", explode_outer("words"))
    distances = [
        when(
            col(name).isNotNull(),
            struct((-col(name)).alias("distance"), lit(topic).alias("topic")),
        )
        for name, topic in weight_cols.items()
    ]
    # Use a sort-merge join: a broadcast would collect the vocabulary on the driver every iteration.
    block_weights = block_vocab.join(weights.hint("merge"), "word")
    return (
        blocks.join(title_words, block_weights, "word", how="left")
        .groupBy(*indexed.columns)
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .withColumn("topic", array_min(array(*distances))["topic"])
        .drop(BLOCK, "_row", *weight_cols)
    )


def _sum_topic_word_weights(assignments: DataFrame) -> DataFrame:
    """Sum normalized word weights per topic and word as ``mass``.

    ``titles`` counts each title once, under its first word.
    """
    return materialize(
        assignments.select("topic", size("words").alias("n_words"), posexplode("words"))
        .groupBy("topic", col("col").alias("word"))
        .agg(
            F.sum(ceil(_FIXED_POINT_SCALE / sqrt("n_words"))).alias("mass"),
            count_if(col("pos") == 0).alias("titles"),
        )
    )


def _compute_centroids(sums: DataFrame) -> tuple[DataFrame, float]:
    """Return the centroids and cohesion (the sum of their norms before normalization).

    Centroids are L2-normalized, then scaled down to penalize large topics.
    """
    mass = col("mass").cast("double")
    totals = sums.groupBy("topic").agg(sqrt(F.sum(mass * mass)), F.sum("titles"))
    stats = totals.toDF("topic", "length", "titles").toPandas()
    scales = (1 - (stats.titles / stats.titles.sum()) ** 2) / stats.length
    scale = lit(0.0)
    for topic, factor in zip(stats.topic.tolist(), scales.tolist()):
        scale = when(col("topic") == topic, factor).otherwise(scale)
    weight = ceil(_FIXED_POINT_SCALE * mass * scale).alias("weight")
    return sums.select("topic", "word", weight), stats.length.sum() / _FIXED_POINT_SCALE


def describe_topics(assignments: DataFrame) -> DataFrame:
    """Return each title with its ``topic`` and the topic's ``keywords`` by document frequency."""
    keyword_lists = build_keyword_lists(
        compute_document_frequency(assignments, ["topic"]), ["topic"], DIGEST_KEYWORDS
    )
    topic_keywords = keyword_lists.withColumn(
        "keywords", format_top_keywords(col("keywords"))
    )
    return assignments.join(broadcast(topic_keywords), "topic", "left").drop("words")
