"""Build word vectors and find each keyword's nearest neighbours.

A word's vector holds its positive pointwise mutual information (PPMI) with its context words, which
measures similarity about as well as skip-gram vectors do (Levy, Goldberg and Dagan, 2015).
The vectors are a sparse table built from counts, so training is distributed and reproducible.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    get,
    log,
    posexplode,
    rint,
    sqrt,
    struct,
)

from ledeline.operators.sightings import deduplicate_titles
from ledeline.operators.word_graph import count_cooccurrences
from ledeline.operators.words import StopList, explode_distinct_words, leading
from ledeline.primitives.blocks import BLOCK, Blocks
from ledeline.primitives.partitioning import limit_scan_size, spread
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize, with_ids

ENTRIES_PER_BLOCK = 4_000_000

# Smoothing exponent for context frequencies, which keeps rare contexts from dominating.
_CONTEXT_SMOOTHING = 0.75


def word_vectors(titles: DataFrame, stop: StopList, window_size: int = 5) -> DataFrame:
    """Return L2-normalized PPMI vectors as rows of ``word``, ``context`` and ``value``.

    A context is any word at most ``window_size`` positions away. Rare co-occurrences are mostly
    noise, so the PMI of a pair seen ``n`` times is discounted by ``n / (n + 1)``.
    """
    cooccurrences = count_cooccurrences(titles, stop, window_size)
    with limit_scan_size(titles.sparkSession):
        counts = materialize(cooccurrences.withColumnRenamed("neighbour", "context"))
    totals = materialize(counts.groupBy("word").agg(F.sum("weight").alias("total")))
    smoothed = F.pow("total", _CONTEXT_SMOOTHING)
    context_probs = totals.select(
        "word", smoothed / totals.agg(F.sum(smoothed)).scalar()
    )
    blocks = Blocks.sized(titles.sparkSession, counts.count(), ENTRIES_PER_BLOCK)
    value = col("value")
    word_window = Window.partitionBy("word", BLOCK)
    return (
        blocks.look_up(
            counts, "word", context_probs.toDF("context", "chance"), "context"
        )
        .withColumn("total", F.sum("weight").over(word_window))
        .withColumn("value", log(col("weight") / col("total") / col("chance")))
        .filter(value > 0)
        .withColumn("value", value * col("weight") / (col("weight") + 1))
        .withColumn("value", value / sqrt(F.sum(value * value).over(word_window)))
        .select("word", "context", "value")
    )


def find_nearest_words(vectors: DataFrame, keywords: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words by exact cosine similarity for each of a small set of keywords.

    Similarities are aggregated and ranked within each block, so only top candidates are shuffled.
    """
    keyword_ids = broadcast(with_ids(keywords.select("word").distinct()))
    queries = (
        vectors.join(keyword_ids, "word")
        .groupBy("context")
        .agg(collect_list(struct("id", "value")).alias("entries"))
        .select("context", "entries.id", "entries.value")
        .toDF("context", "ids", "queries")
    )
    blocks = Blocks.sized(vectors.sparkSession, vectors.count(), ENTRIES_PER_BLOCK)
    # Round to nine decimals so that tie-breaking is deterministic regardless of summation order.
    cosine = rint(F.sum(col("value") * get("queries", "pos")) * 1e9) / 1e9
    similarities = (
        blocks.look_up(vectors, "word", materialize(queries), "context")
        .select("*", posexplode("ids").alias("pos", "id"))
        .groupBy(BLOCK, "word", "id")
        .agg(cosine.alias("similarity"))
        .join(keyword_ids.withColumnRenamed("word", "keyword"), "id")
        .filter(col("word") != col("keyword"))
        .select("keyword", "word", "similarity")
    )
    return top_k(similarities, k, [desc("similarity"), "word"], ["keyword"])


def related_words(
    headlines: DataFrame,
    stop: StopList,
    vectors_path: str,
    n_keywords: int = 50,
    k: int = 10,
) -> DataFrame:
    """Train vectors on all distinct titles, save them, and return the top keywords' neighbours."""
    titles = spread(materialize(deduplicate_titles(headlines).select("title")))
    vectors = materialize(word_vectors(titles, stop), vectors_path)
    top_keywords = leading(
        explode_distinct_words(titles, stop).groupBy("word").count(), n_keywords
    )
    return find_nearest_words(vectors, top_keywords, k)
