"""Build keyword lists and the prompts, digests and rankings derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    lit,
    posexplode,
    size,
    unix_micros,
    when,
)

from ledeline.functions.digests import (
    DIGEST_KEYWORDS,
    TOP_KEYWORDS,
    keyword_block,
    keyword_digest,
    collect_keywords,
    summary_prompt,
)
from ledeline.functions.evaluation import pushdown_barrier
from ledeline.functions.text import tokens
from ledeline.functions.times import HOUR, floor_time
from ledeline.operators.words import StopList, count_words, leading, sum_word_counts
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize


def build_keyword_lists(
    word_counts: DataFrame, per: Sequence[str] = (), k: int = TOP_KEYWORDS
) -> DataFrame:
    """Collect each group's top ``k`` words as ``keywords``; return exactly one row if ungrouped."""
    return (
        leading(word_counts, k, per)
        .groupBy(*per)
        .agg(collect_keywords().alias("keywords"))
    )


def count_hourly_titles(headlines: DataFrame) -> DataFrame:
    """Return the row ``count`` per event-time hour and title."""
    timestamped = headlines.filter(col("ts").isNotNull())
    return timestamped.groupBy(
        floor_time("ts", HOUR).alias("hour_start"), "title"
    ).count()


def get_hourly_keywords(title_counts: DataFrame, stop: StopList) -> DataFrame:
    """Build each hour's keyword list from the output of ``count_hourly_titles``."""
    return build_keyword_lists(
        sum_word_counts(title_counts, stop, ["hour_start"]), ["hour_start"]
    )


def with_prompts(keyword_lists: DataFrame) -> DataFrame:
    """Add the keyword count, formatted keyword block and summary prompt for each keyword list."""
    return keyword_lists.withColumns(
        {
            "keyword_count": size("keywords"),
            "keyword_block": keyword_block(col("keywords")),
        }
    ).withColumn("prompt", summary_prompt(col("keyword_block")))


def source_digests(feeds: DataFrame, headlines: DataFrame, stop: StopList) -> DataFrame:
    """Build a keyword-only digest for every registered feed."""
    keyword_lists = build_keyword_lists(
        count_words(headlines, stop, ["source"]), ["source"], DIGEST_KEYWORDS
    )
    return feeds.join(keyword_lists, "source", "left").select(
        "source",
        coalesce(array_size("keywords"), lit(0)).alias("keyword_count"),
        keyword_digest(col("keywords")).alias("digest"),
    )


def score_titles(title_counts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Score the output of ``count_hourly_titles`` against each hour's keywords.

    ``held`` lists the matched keywords and ``score`` sums their counts. Titles with no match are
    dropped.
    """
    matches = F.filter(
        "keywords", lambda keyword: array_contains("tokens", keyword["word"])
    )
    score = aggregate(
        col("held.count"), lit(0).cast("long"), lambda total, n: total + n
    )
    # Joining on a derived key keeps later per-hour steps from relying on this join's partitioning,
    # which lets adaptive query execution split a skewed hour.
    hour = unix_micros("hour_start")
    return (
        title_counts.join(
            keywords.select(hour.alias("hour"), "keywords"), hour == col("hour")
        )
        .withColumn("tokens", pushdown_barrier(tokens("title")))
        .withColumn("held", pushdown_barrier(matches))
        .filter(size("held") > 0)
        .select("hour_start", "title", "count", "held", score.alias("score"))
    )


def keyword_headlines(headlines: DataFrame, stop: StopList, k: int = 3) -> DataFrame:
    """Return each hour's top ``k`` titles, scored against that hour's keywords."""
    title_counts = materialize(count_hourly_titles(headlines))
    scored = score_titles(
        title_counts, materialize(get_hourly_keywords(title_counts, stop))
    )
    ranked = top_k(scored, k, [desc("score"), "title"], ["hour_start"])
    return ranked.select(
        "hour_start", "rank", "title", size("held").alias("matched"), "score"
    )


def distinct_top_words(
    headlines: DataFrame, stop: StopList, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Rank words by distinct headline count, alongside raw counts that include duplicate rows."""
    # Explode each title's distinct words (for headline_count), then all its tokens (for raw_count).
    exploded_words = (
        headlines.groupBy("source", "title")
        .count()
        .withColumn("tokens", pushdown_barrier(tokens("title")))
        .withColumn("distinct", array_distinct("tokens"))
        .select("*", posexplode(concat("distinct", "tokens")).alias("pos", "word"))
    )
    is_distinct = col("pos") < size("distinct")
    counts = stop.exclude(
        exploded_words.groupBy("word").agg(
            count_if(col("source").isNotNull() & is_distinct).alias("headline_count"),
            F.sum(when(~is_distinct, col("count"))).alias("raw_count"),
        )
    )
    return leading(counts.filter(col("headline_count") > 0), k, by="headline_count")
