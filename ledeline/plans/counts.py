"""Counts of the stored headlines by source, time and word."""

from pyspark.sql import DataFrame, SparkSession

from ledeline.functions.digests import TOP_KEYWORDS
from ledeline.operators import counts, words
from ledeline.plans.common import (
    LANDED_SQL,
    explode_words_sql,
    rank_sql,
    read_headlines,
    read_stop_list,
    strip_sql,
    with_words_sql,
)
from ledeline.sources.inputs import read_input


def headline_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and a display label with thousands separators."""
    return counts.compute_grand_total(read_headlines(spark, data_dir).groupBy().count())


HEADLINE_TOTAL_SQL = (
    "SELECT count(*) AS count, format('{:,}', count(*)) AS label FROM headlines"
)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows by event time as a data preview."""
    return counts.sample_rows(read_headlines(spark, data_dir))


SAMPLE_ROWS_SQL = f"""
WITH {LANDED_SQL}
SELECT source, title, url, ts FROM landed ORDER BY ts DESC NULLS LAST, source, title, url LIMIT 5
"""


def by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by row count.

    Duplicates and the null source are included, so the counts sum to the table's row count.
    """
    return counts.rank_sources(counts.count_by_source(read_headlines(spark, data_dir)))


BY_SOURCE_SQL = f"""
SELECT source, count(*) AS count, {rank_sql("count(*) DESC, source NULLS LAST")}
FROM headlines GROUP BY source
"""


def by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per one-minute event-time window, omitting empty windows.

    Unlike the streaming count, this includes late rows and windows that are still open.
    """
    return counts.count_by_window(read_headlines(spark, data_dir))


BY_WINDOW_SQL = f"""
WITH {LANDED_SQL}
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS count
FROM landed WHERE ts IS NOT NULL GROUP BY ALL
"""


def top_words(
    spark: SparkSession, data_dir: str, stop_list: str = "long", k: int = TOP_KEYWORDS
) -> DataFrame:
    """Rank the most frequent title words.

    Every occurrence in every row is counted. ``stop_list`` is ``long``, ``short`` or ``none``, and
    ``k`` is the number of words to return.
    """
    stop = read_stop_list(spark, data_dir, stop_list)
    return words.top_words(read_headlines(spark, data_dir), stop, k)


def _top_words_sql(stop_list: str) -> str:
    return f"""
SELECT word, count(*) AS count, {rank_sql("count(*) DESC, word")}
FROM {explode_words_sql("headlines", stop_list)} GROUP BY word QUALIFY rank <= 15
"""


TOP_WORDS_SQL = _top_words_sql("long")


def words_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequent unfiltered tokens to show what a stop list needs to cover."""
    return top_words(spark, data_dir, stop_list="none")


WORDS_RAW_SQL = _top_words_sql("none")


def stop_filtered_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all words not in the short stop list (batch equivalent of the streaming count)."""
    stop = read_stop_list(spark, data_dir, "short")
    return words.count_words(read_headlines(spark, data_dir), stop)


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM {explode_words_sql("headlines", "short")} GROUP BY word
"""


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each distinct title and count its tokens before and after each stop list.

    Useful for debugging why a title does or does not contribute to a word count.
    """
    short_stop_list, long_stop_list = (
        read_stop_list(spark, data_dir, name) for name in ("short", "long")
    )
    return words.title_tokens(
        read_headlines(spark, data_dir), short_stop_list, long_stop_list
    )


TITLE_TOKENS_SQL = f"""
WITH titles AS (SELECT DISTINCT title FROM headlines WHERE title IS NOT NULL)
SELECT title, coalesce(array_to_string(every.words, ' '), '') AS tokens,
       len(every.words) AS token_count, len(short.words) AS short_kept, len(long.words) AS long_kept
FROM {with_words_sql("titles", "none")} every
JOIN {with_words_sql("titles", "short")} short USING (title)
JOIN {with_words_sql("titles", "long")} long USING (title)
"""


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest landing time for every registered feed.

    Feeds with no rows, which a plain count by source would omit, are reported with a count of 0.
    """
    feeds = read_input(spark, data_dir, "feeds")
    return counts.feed_coverage(feeds, read_headlines(spark, data_dir))


FEED_COVERAGE_SQL = f"""
WITH {LANDED_SQL}
SELECT source, feeds.url, count(landed_at) AS count, max(landed_at) AS last_landed_at
FROM feeds LEFT JOIN landed USING (source) GROUP BY ALL
"""


def unregistered_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that have landed rows but no match in the feed registry.

    Their rows are missing from every per-feed report. If a registered name differs only in case
    or surrounding whitespace, it is returned in ``registered_as``.
    """
    feeds = read_input(spark, data_dir, "feeds")
    return counts.unregistered_sources(feeds, read_headlines(spark, data_dir))


UNREGISTERED_SOURCES_SQL = f"""
WITH strays AS (
    SELECT source AS stray, count(*) AS count FROM headlines ANTI JOIN feeds USING (source)
    WHERE source IS NOT NULL GROUP BY source)
SELECT stray AS source, count, min(feeds.source) AS registered_as
FROM strays LEFT JOIN feeds ON lower({strip_sql("stray")}) = lower({strip_sql("feeds.source")})
GROUP BY stray, count
"""


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row and exact distinct title counts overall, by event day and by event hour.

    Each level is also broken down by source. ``level`` identifies the grouping set, so one table
    supports a full drill-down. Rows with a null source or event time are excluded.
    """
    return counts.volume_rollup(read_headlines(spark, data_dir))


VOLUME_ROLLUP_SQL = f"""
WITH {LANDED_SQL},
timed AS (
    SELECT source, ts::DATE AS day, date_trunc('hour', ts) AS hour_start, title
    FROM landed WHERE source IS NOT NULL AND ts IS NOT NULL)
SELECT CASE grouping(source, day, hour_start)
           WHEN 7 THEN 'all' WHEN 5 THEN 'day' WHEN 4 THEN 'hour'
           WHEN 3 THEN 'source' WHEN 1 THEN 'source_day' ELSE 'source_hour' END AS level,
       source, day, hour_start, count(*) AS row_count, count(DISTINCT title) AS distinct_titles
FROM timed GROUP BY ROLLUP (source), ROLLUP (day, hour_start) HAVING count(*) > 0
"""
