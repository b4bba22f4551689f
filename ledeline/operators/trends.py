"""Keyword and volume trends. Each headline is counted once, at its first landing time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    date_add,
    desc,
    explode,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ledeline.functions.digests import TOP_KEYWORDS
from ledeline.functions.text import ngrams
from ledeline.functions.times import HOUR, floor_time, to_micros, utc_date
from ledeline.operators.sightings import deduplicate_headlines
from ledeline.operators.words import StopList, explode_distinct_words, leading
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize

# Length of the trailing window that each hour is compared against.
BASELINE_HOURS = 24


def _get_headlines_by_hour(headlines: DataFrame) -> DataFrame:
    return deduplicate_headlines(headlines).withColumn(
        "hour_start", floor_time("first_at", HOUR)
    )


def get_headlines_by_day(headlines: DataFrame) -> DataFrame:
    """Return deduplicated headlines with the ``day`` they first landed."""
    day = utc_date("first_at").alias("day")
    return deduplicate_headlines(headlines).select(day, "source", "title")


def trending_words(
    headlines: DataFrame, stop: StopList, k: int = TOP_KEYWORDS, min_headlines: int = 3
) -> DataFrame:
    """Return each hour's top ``k`` words by count relative to a smoothed trailing 24-hour mean."""
    # There is at most one row per word and hour, so even the most frequent word fits in one task.
    baseline_window = (
        Window.partitionBy("word")
        .orderBy(unix_micros("hour_start"))
        .rangeBetween(-BASELINE_HOURS * to_micros(HOUR), -1)
    )
    count = col("headline_count")
    prior_count = col("prior_count")
    scored_words = (
        explode_distinct_words(_get_headlines_by_hour(headlines), stop)
        .groupBy("hour_start", "word")
        .agg(F.count("*").alias("headline_count"))
        .withColumn("prior_count", coalesce(F.sum(count).over(baseline_window), lit(0)))
        .filter(count >= min_headlines)
        .withColumn("score", BASELINE_HOURS * count / (prior_count + BASELINE_HOURS))
    )
    return leading(scored_words, k, ["hour_start"], by="score")


def keyword_movers(
    headlines: DataFrame, stop: StopList, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Compare each day's top ``k`` words with the previous day's, including entries and exits."""
    daily_headlines = materialize(get_headlines_by_day(headlines))
    word_counts = materialize(
        explode_distinct_words(daily_headlines, stop).groupBy("day", "word").count()
    )
    current_ranks = leading(word_counts, k, ["day"]).drop("count")
    previous_ranks = current_ranks.select(
        date_add("day", 1).alias("day"), "word", col("rank").alias("previous_rank")
    ).join(daily_headlines.select("day").distinct(), "day", "left_semi")
    return (
        current_ranks.join(previous_ranks, ["day", "word"], "full")
        .join(word_counts, ["day", "word"], "left")
        .fillna({"count": 0})
        .withColumnRenamed("count", "headline_count")
    )


def word_lifecycle(headlines: DataFrame, stop: StopList) -> DataFrame:
    """Return each word's first source, peak hour, and first and last use in a new headline."""
    hourly_stats = (
        explode_distinct_words(_get_headlines_by_hour(headlines), stop)
        .groupBy("word", "hour_start")
        .agg(
            F.count("*").alias("count"),
            F.min(struct("first_at", "source")).alias("debut"),
            F.max("first_at").alias("last_at"),
        )
    )
    return hourly_stats.groupBy("word").agg(
        F.sum("count").alias("headline_count"),
        F.min("debut")["first_at"].alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("debut")["source"].alias("first_source"),
        F.count("*").alias("active_hours"),
        min_by("hour_start", struct(-col("count"), "hour_start")).alias("peak_hour"),
        F.max("count").alias("peak_count"),
    )


def top_phrases(
    headlines: DataFrame, stop: StopList, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Return each day's top ``k`` bigrams and top ``k`` trigrams after stop word removal."""
    phrases = concat(ngrams(col("words"), 2), ngrams(col("words"), 3))
    phrase_counts = (
        stop.with_words(get_headlines_by_day(headlines))
        .select("day", explode(array_distinct(phrases)).alias("phrase"))
        .groupBy("day", "phrase")
        .agg(F.count("*").alias("headline_count"))
        .withColumn("phrase_length", size(split("phrase", " ")))
        .select("day", "phrase_length", "phrase", "headline_count")
    )
    return top_k(
        phrase_counts, k, [desc("headline_count"), "phrase"], ["day", "phrase_length"]
    )


def stop_word_candidates(
    headlines: DataFrame, stop: StopList, k: int = 50
) -> DataFrame:
    """Return the ``k`` words that appear across the most hours and sources.

    Such words are unlikely to be specific to one story. A slot is a (source, hour) pair.
    """
    hourly_headlines = materialize(_get_headlines_by_hour(headlines).drop("first_at"))
    slot_count = count_distinct("source", "hour_start")
    return (
        explode_distinct_words(hourly_headlines, stop)
        .groupBy("word")
        .agg(
            slot_count.alias("slot_count"),
            count_distinct("hour_start").alias("hour_count"),
            count_distinct("source").alias("source_count"),
        )
        .orderBy(desc("hour_count"), desc("slot_count"), "word")
        .limit(k)
        .withColumn(
            "slot_share", col("slot_count") / hourly_headlines.agg(slot_count).scalar()
        )
    )


def compute_hourly_volume(headlines: DataFrame) -> DataFrame:
    """Return the ``count`` of new headlines per source and hour, omitting empty hours."""
    return _get_headlines_by_hour(headlines).groupBy("source", "hour_start").count()


def volume_spikes(
    headlines: DataFrame, min_headlines: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Each source's gap-free hourly series of new headlines, with surges flagged."""
    # There is at most one row per source and hour, so even the largest source fits in one task.
    source_window = Window.partitionBy("source").orderBy("hour_start")
    start_micros = unix_micros("hour_start")
    step_micros = to_micros(HOUR)
    hourly_series = (
        compute_hourly_volume(headlines)
        .withColumn(
            "until",
            coalesce(
                lead(start_micros).over(source_window) - step_micros, start_micros
            ),
        )
        .select(
            "source",
            "count",
            posexplode(sequence(start_micros, "until", lit(step_micros))),
        )
        .select(
            "source",
            timestamp_micros("col").alias("hour_start"),
            when(col("pos") == 0, col("count")).otherwise(0).alias("headline_count"),
        )
    )
    # Use integer arithmetic scaled by the window length so rounding cannot flip borderline cases.
    baseline_window = source_window.rowsBetween(-BASELINE_HOURS, -1)
    count = col("headline_count").cast("decimal(13, 0)")
    prior_sum = when(
        F.count("*").over(baseline_window) == BASELINE_HOURS,
        F.sum(count).over(baseline_window),
    )
    scaled_variance = (
        BASELINE_HOURS * F.sum(count * count).over(baseline_window)
        - prior_sum * prior_sum
    )
    scaled_diff = BASELINE_HOURS * count - prior_sum
    is_spike = (
        (count >= min_headlines)
        & (scaled_diff > 0)
        & (scaled_diff * scaled_diff > z_threshold**2 * scaled_variance)
    )
    return hourly_series.withColumns(
        {
            "prior_mean": prior_sum.cast("double") / BASELINE_HOURS,
            "prior_stddev": sqrt(scaled_variance) / BASELINE_HOURS,
            "spike": coalesce(is_spike, lit(False)),
        }
    )
