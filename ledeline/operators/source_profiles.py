"""Per-source word profiles: distinctive keywords, keyword coverage and source similarity."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
    sequence,
    sqrt,
    xxhash64,
)

from ledeline.functions.digests import TOP_KEYWORDS
from ledeline.operators.sightings import deduplicate_headlines
from ledeline.operators.trends import get_headlines_by_day
from ledeline.operators.words import StopList, explode_distinct_words, leading
from ledeline.primitives.partitioning import estimate_fanout_partitions
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize


def _build_profiles(headlines: DataFrame, stop: StopList) -> DataFrame:
    """Count the distinct headlines containing each word, per source."""
    words = explode_distinct_words(deduplicate_headlines(headlines), stop)
    return materialize(
        words.groupBy("source", "word").agg(count("*").alias("headline_count"))
    )


def source_keywords(
    headlines: DataFrame, stop: StopList, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Return each source's top ``k`` words by TF-IDF, treating each source as a document."""
    profiles = _build_profiles(headlines, stop)
    document_frequency = col("count")
    source_count = col("sources")
    idf = materialize(
        profiles.groupBy("word")
        .count()
        .withColumn("sources", profiles.agg(count_distinct("source")).scalar())
        .where(document_frequency < source_count)
        .select("word", log(source_count / document_frequency).alias("rarity"))
    )
    score = col("headline_count") * col("rarity")
    scored = profiles.join(idf, "word").select(
        "source", "word", "headline_count", score.alias("score")
    )
    return top_k(scored, k, [rint(col("score") * 1e9).desc(), "word"], ["source"])


def keyword_coverage(
    headlines: DataFrame, feeds: DataFrame, stop: StopList, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Compute the fraction of each registered feed's headlines containing each daily top word."""
    daily_headlines = materialize(get_headlines_by_day(headlines))
    mentions = materialize(
        explode_distinct_words(daily_headlines, stop)
        .groupBy("day", "word", "source")
        .count()
    )
    totals = mentions.groupBy("day", "word").agg(F.sum("count").alias("count"))
    keywords = materialize(leading(totals, k, ["day"]).select("day", "word"))
    return (
        daily_headlines.groupBy("day", "source")
        .agg(count("*").alias("source_headlines"))
        .join(feeds, "source", "left_semi")
        .join(keywords, "day")
        .join(
            mentions.join(keywords, ["day", "word"]), ["day", "word", "source"], "left"
        )
        .fillna({"count": 0})
        .select(
            "day",
            "word",
            "source",
            col("count").alias("headline_count"),
            "source_headlines",
        )
        .withColumn("share", col("headline_count") / col("source_headlines"))
    )


def source_similarity(
    headlines: DataFrame,
    stop: StopList,
    block_sources: int = 256,
    block_words: int = 4096,
) -> DataFrame:
    """Compute word-profile cosine similarity for every pair of sources that share a word."""
    profiles = _build_profiles(headlines, stop)
    norms = profiles.groupBy("source").agg(sqrt(F.sum(F.pow("headline_count", 2))))
    norms = materialize(norms.toDF("source", "length"))
    cosine = col("product") / (col("length_a") * col("length_b"))
    return (
        _compute_block_dot_products(profiles, block_sources, block_words)
        .groupBy(
            least("x", "y").alias("source_a"), greatest("x", "y").alias("source_b")
        )
        .agg(F.sum("shared").alias("shared_words"), F.sum("product").alias("product"))
        .join(norms.toDF("source_a", "length_a"), "source_a")
        .join(norms.toDF("source_b", "length_b"), "source_b")
        .select("source_a", "source_b", "shared_words", cosine.alias("cosine"))
    )


def _compute_block_dot_products(
    profiles: DataFrame, block_sources: int, block_words: int
) -> DataFrame:
    """Compute partial dot products between the profiles of sources ``x`` and ``y``.

    A self-join on the word would produce a row for every pair of sources that use it. Instead,
    this uses block matrix multiplication on bounded-size blocks of the word-by-source matrix.
    """
    num_sources, num_words = profiles.agg(
        *map(approx_count_distinct, ["source", "word"])
    ).head()
    num_source_blocks = max(math.ceil(num_sources / block_sources), 1)
    num_word_blocks = max(math.ceil(num_words / block_words), 1)

    def multiply_blocks(key: tuple, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        row_indices, words = pd.factorize(tile_pdf["word"])
        col_indices, sources = pd.factorize(tile_pdf["source"])
        counts = np.zeros((len(words), len(sources)))
        counts[row_indices, col_indices] = tile_pdf["headline_count"]
        block_ids = np.zeros(len(sources), dtype=np.int64)
        block_ids[col_indices] = tile_pdf["block"]
        incidence = np.sign(counts)
        shared_counts = incidence.T @ incidence
        pair_mask = (block_ids[:, None] != block_ids[None, :]) | (key[0] == key[1])
        x, y = np.nonzero(np.triu(shared_counts * pair_mask, 1))
        return pd.DataFrame(
            {
                "x": sources[x],
                "y": sources[y],
                "shared": shared_counts[x, y].astype(np.int64),
                "product": (counts.T @ counts)[x, y],
            }
        )

    tile_keys = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
        "word_block": pmod(xxhash64("word"), lit(num_word_blocks)),
    }
    return (
        profiles.withColumn("block", pmod(xxhash64("source"), lit(num_source_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_source_blocks - 1))))
        .withColumns(tile_keys)
        .repartition(estimate_fanout_partitions(profiles), *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(
            multiply_blocks, "x string, y string, shared bigint, product double"
        )
    )
