"""Queries for word trends and headline volume over time."""

from pyspark.sql import DataFrame, SparkSession

from ledeline.operators import keywords, trends
from ledeline.plans.common import (
    DISTINCT_HEADLINES_SQL,
    HEADLINE_WORDS_SQL,
    explode_words_sql,
    rank_sql,
    read_headlines,
    read_stop_list,
    with_words_sql,
)


def distinct_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 words by distinct headline count, with their raw counts over all rows.

    The difference between the two shows how much duplicate rows inflate a word's count.
    """
    stop_words = read_stop_list(spark, data_dir)
    return keywords.distinct_top_words(read_headlines(spark, data_dir), stop_words)


DISTINCT_TOP_WORDS_SQL = f"""
WITH {HEADLINE_WORDS_SQL},
raw AS (SELECT word, count(*) AS raw_count FROM {explode_words_sql("landed")} GROUP BY word)
SELECT word, count(*) AS headline_count, raw_count, {rank_sql("count(*) DESC, word")}
FROM headline_words JOIN raw USING (word) GROUP BY word, raw_count QUALIFY rank <= 15
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 words per hour by growth over their trailing 24-hour baseline.

    This surfaces emerging words, whereas raw counts favour consistently common ones. A word must
    appear in at least three headlines in the hour.
    """
    return trends.trending_words(
        read_headlines(spark, data_dir), read_stop_list(spark, data_dir)
    )


TRENDING_WORDS_SQL = f"""
WITH {HEADLINE_WORDS_SQL},
hours AS (SELECT hour_start, word, count(*) AS n FROM headline_words GROUP BY ALL),
scored AS (
    SELECT now.hour_start, now.word, now.n AS headline_count,
           coalesce(sum(earlier.n), 0)::BIGINT AS prior_count,
           24 * now.n / (prior_count + 24) AS score
    FROM hours now LEFT JOIN hours earlier
      ON earlier.word = now.word AND earlier.hour_start < now.hour_start
     AND earlier.hour_start >= now.hour_start - INTERVAL 24 HOUR
    WHERE now.n >= 3 GROUP BY now.hour_start, now.word, now.n)
SELECT *, {rank_sql("score DESC, word", "hour_start")} FROM scored QUALIFY rank <= 15
"""


def keyword_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 words per day by headline count, with their previous day's rank.

    A null ``previous_rank`` means the word entered the top 15; a null ``rank`` means it left.
    """
    return trends.keyword_movers(
        read_headlines(spark, data_dir), read_stop_list(spark, data_dir)
    )


KEYWORD_MOVERS_SQL = f"""
WITH {HEADLINE_WORDS_SQL},
counts AS (SELECT day, word, count(*) AS n FROM headline_words GROUP BY ALL),
today AS (SELECT day, word, {rank_sql("n DESC, word", "day")} FROM counts QUALIFY rank <= 15),
yesterday AS (SELECT day + 1 AS day, word, rank AS previous_rank FROM today),
moves AS (SELECT * FROM today FULL JOIN yesterday USING (day, word))
SELECT day, word, rank, previous_rank, coalesce(n, 0) AS headline_count
FROM moves LEFT JOIN counts USING (day, word) WHERE day IN (SELECT day FROM distinct_headlines)
"""


def word_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's first source, peak hour, and first and last use in a new headline.

    Few active hours suggest a story-specific word; many suggest general vocabulary.
    """
    return trends.word_lifecycle(
        read_headlines(spark, data_dir), read_stop_list(spark, data_dir)
    )


WORD_LIFECYCLE_SQL = f"""
WITH {HEADLINE_WORDS_SQL}
SELECT word, count(*) AS headline_count, min(timed_at) AS first_at, max(timed_at) AS last_at,
       first(source ORDER BY timed_at, source) AS first_source,
       count(DISTINCT hour_start) AS active_hours,
       first(hour_start ORDER BY in_hour DESC, hour_start) AS peak_hour, max(in_hour) AS peak_count
FROM (SELECT word, source, hour_start, first_at AS timed_at,
             count(*) OVER (PARTITION BY word, hour_start) AS in_hour
      FROM headline_words)
GROUP BY word
"""


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 bigrams and top 15 trigrams per day by headline count.

    N-grams preserve multi-word names and fixed expressions. Stop words are removed first.
    """
    return trends.top_phrases(
        read_headlines(spark, data_dir), read_stop_list(spark, data_dir)
    )


TOP_PHRASES_SQL = f"""
WITH {DISTINCT_HEADLINES_SQL},
sized AS (SELECT *, unnest([2, 3]) AS phrase_length FROM {with_words_sql("distinct_headlines")}),
placed AS (SELECT *, unnest(range(1, len(words) - phrase_length + 2)) AS place FROM sized),
phrases AS (
    SELECT DISTINCT day, source, title, phrase_length,
           array_to_string(words[place:place + phrase_length - 1], ' ') AS phrase
    FROM placed)
SELECT day, phrase_length, phrase, count(*) AS headline_count,
       {rank_sql("count(*) DESC, phrase", "day, phrase_length")}
FROM phrases GROUP BY day, phrase_length, phrase QUALIFY rank <= 15
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 words that occur across the most hours and sources as stop word candidates.

    A word that occurs constantly across sources is not specific to any story.
    """
    stop_words = read_stop_list(spark, data_dir)
    return trends.stop_word_candidates(read_headlines(spark, data_dir), stop_words)


STOP_WORD_CANDIDATES_SQL = f"""
WITH {HEADLINE_WORDS_SQL}
SELECT word, count(*) AS slot_count, count(DISTINCT hour_start) AS hour_count,
       count(DISTINCT source) AS source_count,
       count(*) / (SELECT count(DISTINCT (source, hour_start)) FROM distinct_headlines)
           AS slot_share
FROM (SELECT DISTINCT word, source, hour_start FROM headline_words)
GROUP BY word ORDER BY hour_count DESC, slot_count DESC, word LIMIT 50
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's gap-free hourly series of new headlines, with unusual surges flagged.

    A spike has five or more headlines and lies over three standard deviations above the mean of
    the 24 hours before.
    """
    return trends.volume_spikes(read_headlines(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {DISTINCT_HEADLINES_SQL},
hours AS (
    SELECT source,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM distinct_headlines GROUP BY source),
series AS (
    SELECT source, hour_start, count(title) AS n
    FROM hours LEFT JOIN distinct_headlines USING (source, hour_start) GROUP BY ALL),
baselines AS (
    SELECT *, CASE WHEN count(*) OVER prior = 24 THEN sum(n) OVER prior END AS total,
           24 * sum(n * n) OVER prior - total * total AS scatter
    FROM series WINDOW prior AS (
        PARTITION BY source ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT source, hour_start, n AS headline_count, total / 24 AS prior_mean,
       sqrt(scatter) / 24 AS prior_stddev,
       coalesce(n >= 5 AND 24 * n > total + 3 * sqrt(scatter), false) AS spike
FROM baselines
"""
