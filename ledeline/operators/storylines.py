"""Cluster titles and keywords into storylines."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    desc,
    get,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from ledeline.functions.digests import DIGEST_KEYWORDS, format_top_keywords
from ledeline.functions.times import HOUR, floor_time, add_duration
from ledeline.operators.keywords import build_keyword_lists
from ledeline.operators.sightings import deduplicate_titles
from ledeline.operators.trends import get_headlines_by_day
from ledeline.operators.word_graph import (
    compute_document_frequency,
    find_frequent_pairs,
    build_word_sets,
)
from ledeline.operators.words import StopList
from ledeline.primitives.components import connected_components
from ledeline.primitives.partitioning import look_up
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize, with_ids


def cluster_storylines(
    headlines: DataFrame,
    stop: StopList,
    max_gap: timedelta = 6 * HOUR,
    ngram_size: int = 3,
) -> DataFrame:
    """Assign each title to a storyline.

    A storyline is a connected component of titles that share a phrase within ``max_gap``.
    """
    titles = with_ids(deduplicate_titles(headlines))
    members = connected_components(
        _build_phrase_edges(titles, stop, max_gap, ngram_size)
    )
    storylines = (
        titles.join(members, "id")
        .groupBy("component")
        .agg(F.min(struct("first_at", "title")).alias("lead"), count("*").alias("size"))
    )
    return titles.join(
        look_up(members, storylines, ["component"]), "id", "left"
    ).select(
        "title",
        coalesce("lead.title", "title").alias("lead_title"),
        coalesce("lead.first_at", "first_at").alias("started_at"),
        coalesce("size", lit(1)).alias("title_count"),
    )


def _build_phrase_edges(
    titles: DataFrame, stop: StopList, max_gap: timedelta, ngram_size: int
) -> DataFrame:
    """Build a sparse edge list connecting titles that share a phrase within ``max_gap``.

    It gives the same components as linking every such pair, with at most one edge per phrase
    occurrence. Time is bucketed by ``max_gap``, so all occurrences of a phrase in a bucket are
    close enough to link to one of them, the hub. Two buckets' hubs are linked if their nearest
    occurrences are within ``max_gap``.
    """
    last_word = get("words", col("pos") + ngram_size - 1)
    ngrams = (
        stop.with_words(titles)
        .select("id", "first_at", "words", posexplode("words"))
        .filter(last_word.isNotNull())
        .withColumn(
            "phrase", array_join(F.slice("words", col("pos") + 1, ngram_size), " ")
        )
        .withColumn("slot", floor_time("first_at", max_gap))
    )
    phrase_window = Window.partitionBy("phrase").orderBy("slot")
    is_within_gap = col("start") <= add_duration(
        lag("end").over(phrase_window), max_gap
    )
    buckets = materialize(
        ngrams.groupBy("phrase", "slot")
        .agg(
            F.min("id").alias("hub"),
            F.min("first_at").alias("start"),
            F.max("first_at").alias("end"),
            (F.min("id") != F.max("id")).alias("is_shared"),
        )
        .withColumn("earlier_hub", when(is_within_gap, lag("hub").over(phrase_window)))
        .filter(col("is_shared") | col("earlier_hub").isNotNull())
        .drop("start", "end")
    )
    member_edges = ngrams.join(buckets.filter("is_shared"), ["phrase", "slot"]).select(
        "id", "hub"
    )
    hub_edges = buckets.select("earlier_hub", "hub")
    return (
        member_edges.union(hub_edges)
        .toDF("a", "b")
        .filter(col("a") != col("b"))
        .distinct()
    )


def cluster_keywords(
    word_sets: DataFrame, period: str, min_count: int, min_overlap: Fraction
) -> DataFrame:
    """Cluster each period's words by co-occurrence.

    Two words are linked if at least ``min_count`` word sets contain both and their Jaccard
    similarity is at least ``min_overlap``. Returns one row per linked word: ``period``, ``word``,
    its document frequency (``count``) and its ``component``.
    """
    words = with_ids(
        compute_document_frequency(word_sets, [period]).filter(
            col("count") >= min_count
        )
    )
    intersection_size = col("pair_count")
    union_size = col("count_a") + col("count_b") - intersection_size
    edges = (
        find_frequent_pairs(word_sets, words, min_count, [period])
        .join(words.toDF(period, "word_a", "count_a", "a"), [period, "word_a"])
        .join(words.toDF(period, "word_b", "count_b", "b"), [period, "word_b"])
        .filter(
            intersection_size * min_overlap.denominator
            >= union_size * min_overlap.numerator
        )
    )
    return words.join(connected_components(edges), "id").drop("id")


def storyline_candidates(
    headlines: DataFrame,
    stop: StopList,
    k: int = 3,
    min_headlines: int = 3,
    min_overlap: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Return each day's top ``k`` co-occurring keyword clusters by total document frequency."""
    word_sets = build_word_sets(get_headlines_by_day(headlines), stop, ["day"])
    members = cluster_keywords(word_sets, "day", min_headlines, min_overlap)
    clusters = (
        members.groupBy("day", "component")
        .agg(count("*").alias("word_count"), F.sum("count").alias("weight"))
        .join(build_keyword_lists(members, ["component"], DIGEST_KEYWORDS), "component")
        .withColumn("keywords", format_top_keywords(col("keywords")))
    )
    ranked = top_k(clusters, k, [desc("weight"), "keywords"], ["day"])
    return ranked.select("day", "rank", "keywords", "word_count", "weight")
