"""Streaming queries that run over the stored headlines until all input is processed.

Each replay stops and restarts its job halfway through, and selects only the columns the job reads.
Each query returns the job's persisted output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledeline.plans.common import (
    LANDED_SQL,
    explode_words_sql,
    rank_sql,
    read_headlines,
    read_stop_list,
)
from ledeline.plans.maintenance import TITLE_CHANGES_SQL, horizons_sql
from ledeline.primitives.partitioning import limit_scan_size, spread
from ledeline.sources.inputs import read_input, stream_input
from ledeline.sources.scratch import scratch_path, scratch_scope
from ledeline.streaming import alerts, arrivals, heavy_words, totals, windows
from ledeline.streaming.replay import StartJob, replay_by_day, replay_in_parts
from ledeline.streaming.runner import RunConfig, await_all


def _landings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_headlines(spark, data_dir).select("landed_at", *columns)


def _catch_up_at_once(spark: SparkSession, data_dir: str, start: StartJob) -> None:
    """Stream the headline files directly in a single micro-batch, so no row arrives late."""
    stream_df = stream_input(spark, data_dir, "headlines", ["batch_id", "title", "ts"])
    with scratch_scope(spark) as scratch_dir, limit_scan_size(spark):
        await_all([start(spread(stream_df), RunConfig(f"{scratch_dir}/checkpoint"))])


def stream_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running row count per source, including the null source.

    The table exposes the complete totals after every micro-batch.
    """
    table = totals.source_count_table(spark, scratch_path(spark, "by-source"))
    job = partial(totals.start_source_counts, table=table)
    replay_in_parts(_landings(spark, data_dir, "source"), job)
    return table.read()


SOURCE_COUNTS_SQL = "SELECT source, count(*) AS count FROM headlines GROUP BY source"


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of every word not in the short stop list.

    Each micro-batch writes only the updated counts, but reading the table always returns the
    complete totals.
    """
    table = totals.word_count_table(spark, scratch_path(spark, "by-word"))
    stop_words = read_stop_list(spark, data_dir, "short")
    job = partial(totals.start_word_counts, table=table, stop=stop_words)
    replay_in_parts(_landings(spark, data_dir, "title"), job)
    return table.read()


def stream_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per closed one-minute event-time window, with one micro-batch per landing day.

    Each window is appended once, when the two-minute watermark passes its end. Rows arriving
    after that are dropped, and open windows are not emitted.
    """
    table = windows.window_count_table(spark, scratch_path(spark, "by-window"))
    job = partial(windows.start_window_counts, table=table)
    replay_by_day(_landings(spark, data_dir, "ts"), job)
    return table.read()


CLOSED_MINUTES_SQL = f"""
WITH {horizons_sql("landed_at::DATE")}
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, count(*) AS count
FROM judged WHERE NOT late AND minute + INTERVAL 3 MINUTE <= newest GROUP BY minute
"""


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the all-time top 15 words as of each landing day.

    The result holds the current leaderboard and its history, filtered by the short stop list.
    """
    table = totals.word_board_table(spark, scratch_path(spark, "word-boards"))
    stop_words = read_stop_list(spark, data_dir, "short")
    job = partial(totals.start_word_board, table=table, stop=stop_words)
    replay_by_day(_landings(spark, data_dir, "title"), job)
    return table.read().drop("board")


WORD_BOARDS_SQL = f"""
WITH {LANDED_SQL},
days AS (SELECT DISTINCT landed_at::DATE AS as_of FROM landed),
daily AS (
    SELECT landed_at::DATE AS day, word, count(*) AS n
    FROM {explode_words_sql("landed", "short")} GROUP BY ALL)
SELECT as_of, word, sum(n)::BIGINT AS count, {rank_sql("sum(n) DESC, word", "as_of")}
FROM days JOIN daily ON day <= as_of GROUP BY as_of, word QUALIFY rank <= 15
"""


def stream_source_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source and event-time hour, enriched with the feed's registered URL.

    There is no watermark, so arbitrarily late rows still update their hour in the serving table.
    """
    table = totals.source_hour_table(spark, scratch_path(spark, "source-hours"))
    feeds = read_input(spark, data_dir, "feeds")
    job = partial(totals.start_source_hours, table=table, feeds=feeds)
    replay_in_parts(_landings(spark, data_dir, "source", "ts"), job)
    return table.read()


SOURCE_HOURS_SQL = f"""
WITH {LANDED_SQL}
SELECT source, date_trunc('hour', ts) AS hour_start, feeds.url AS feed_url, count(*) AS count,
       max(landed_at) AS last_landed_at
FROM landed LEFT JOIN feeds USING (source) WHERE ts IS NOT NULL GROUP BY ALL
"""


def stream_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words with at least 1/500 of all occurrences) using fixed-size state.

    Words in the short stop list are excluded. Estimates undercount by at most 1/2000 of ``total``,
    so a few words just below the threshold may also be returned.
    """
    table = heavy_words.word_summary_table(spark, scratch_path(spark, "heavy-words"))
    stop_words = read_stop_list(spark, data_dir, "short")
    job = partial(heavy_words.start_word_summary, table=table, stop=stop_words)
    replay_in_parts(_landings(spark, data_dir, "title"), job)
    return heavy_words.find_heavy_hitters(table.read())


def stream_windowed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per closed ten-minute window, excluding those in the short stop list.

    Closed windows are evicted, so state stays bounded, unlike that of the all-time count.
    """
    table = windows.window_word_table(spark, scratch_path(spark, "window-words"))
    stop_words = read_stop_list(spark, data_dir, "short")
    _catch_up_at_once(
        spark,
        data_dir,
        partial(windows.start_window_words, table=table, stop=stop_words),
    )
    return table.read()


_WATERMARK_SQL = (
    "(SELECT date_trunc('millisecond', max(ts)) - INTERVAL 2 MINUTE FROM landed)"
)

WINDOWED_WORDS_SQL = f"""
WITH {LANDED_SQL},
windowed AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end, title
    FROM landed)
SELECT window_start, window_end, word, count(*) AS count
FROM {explode_words_sql("windowed", "short")} WHERE window_end <= {_WATERMARK_SQL} GROUP BY ALL
"""


def stream_last_hour_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 words per one-hour event-time window, sliding every 15 minutes.

    These keywords are used to summarise current news, since all-time counts barely change.
    """
    table = windows.recent_keyword_table(spark, scratch_path(spark, "recent-keywords"))
    job = partial(
        windows.start_recent_keywords, table=table, stop=read_stop_list(spark, data_dir)
    )
    _catch_up_at_once(spark, data_dir, job)
    return table.read()


LAST_HOUR_KEYWORDS_SQL = f"""
WITH {LANDED_SQL},
windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts)
           - to_minutes(unnest([0, 15, 30, 45])) AS window_start, title
    FROM landed)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count(*) AS count,
       {rank_sql("count(*) DESC, word", "window_start")}
FROM {explode_words_sql("windowed")} WHERE window_start + INTERVAL 1 HOUR <= {_WATERMARK_SQL}
GROUP BY window_start, word QUALIFY rank <= 15
"""


def stream_word_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's closed session windows, with their first and last event times.

    A session ends when the word is not seen for more than 30 minutes.
    """
    table = windows.word_burst_table(spark, scratch_path(spark, "word-bursts"))
    job = partial(
        windows.start_word_bursts, table=table, stop=read_stop_list(spark, data_dir)
    )
    _catch_up_at_once(spark, data_dir, job)
    return table.read()


WORD_BURSTS_SQL = f"""
WITH {LANDED_SQL},
moments AS (
    SELECT word, ts, count(*) AS n,
           ts > lag(ts) OVER (PARTITION BY word ORDER BY ts) + INTERVAL 30 MINUTE AS starts_anew
    FROM {explode_words_sql("landed")} WHERE ts IS NOT NULL GROUP BY word, ts),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY word ORDER BY ts) AS burst
    FROM moments)
SELECT word, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS count
FROM numbered GROUP BY word, burst HAVING max(ts) + INTERVAL 30 MINUTE <= {_WATERMARK_SQL}
"""


def stream_new_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first landed row of each headline.

    Duplicates are dropped no matter how much later a title reappears.
    """
    table = arrivals.new_headline_table(spark, scratch_path(spark, "new-headlines"))
    job = partial(arrivals.start_new_headlines, table=table)
    replay_in_parts(_landings(spark, data_dir, "source", "title", "url", "ts"), job)
    return table.read()


NEW_HEADLINES_SQL = f"""
WITH {LANDED_SQL}
SELECT source, title, url, ts, landed_at FROM landed WHERE source IS NOT NULL AND title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, title ORDER BY landed_at, ts NULLS LAST, url NULLS LAST) = 1
"""


def stream_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that first landed from one source within an hour after landing from another.

    Matches are appended as they occur, including those that span micro-batches.
    """
    table = arrivals.pickup_table(spark, scratch_path(spark, "pickups"))
    job = partial(arrivals.start_pickups, table=table)
    replay_in_parts(_landings(spark, data_dir, "source", "title"), job)
    return table.read()


PICKUPS_SQL = f"""
WITH {LANDED_SQL},
arrivals AS (
    SELECT title, source, min(landed_at) AS arrived_at
    FROM landed WHERE source IS NOT NULL AND trim(title, ' ') <> '' GROUP BY ALL)
SELECT a.title, a.source AS leader, b.source AS follower,
       a.arrived_at AS led_at, b.arrived_at AS followed_at
FROM arrivals a JOIN arrivals b ON a.title = b.title
WHERE b.arrived_at > a.arrived_at AND b.arrived_at <= a.arrived_at + INTERVAL 1 HOUR
"""


def stream_breaking_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that appeared in three sources within an hour of their first occurrence.

    Each alert is appended once, when the third source arrives, as an early signal of a new story.
    """
    table = arrivals.breaking_word_table(spark, scratch_path(spark, "breaking-words"))
    job = partial(
        arrivals.start_breaking_words, table=table, stop=read_stop_list(spark, data_dir)
    )
    replay_in_parts(_landings(spark, data_dir, "source", "title"), job)
    return table.read()


BREAKING_WORDS_SQL = f"""
WITH {LANDED_SQL},
arrivals AS (
    SELECT word, source, min(landed_at) AS arrived_at
    FROM {explode_words_sql("landed")} WHERE source IS NOT NULL GROUP BY ALL)
SELECT word, first(source ORDER BY arrived_at, source) AS first_source, min(arrived_at) AS first_at,
       list(arrived_at ORDER BY arrived_at)[3] AS confirmed_at
FROM arrivals GROUP BY word HAVING confirmed_at <= first_at + INTERVAL 1 HOUR
"""


def stream_title_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a published article's title, with the old and new values.

    An article's first occurrence does not count as an edit; reverting to an earlier title does.
    """
    table = alerts.title_edit_table(spark, scratch_path(spark, "title-edits"))
    job = partial(alerts.start_title_edits, table=table)
    replay_in_parts(_landings(spark, data_dir, "source", "title", "url"), job)
    return table.read()


TITLE_EDITS_SQL = f"""
WITH {TITLE_CHANGES_SQL}
SELECT source, url, landed_at AS changed_at, old_title, new_title
FROM title_changes WHERE old_title IS NOT NULL
"""


def stream_silent_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than six hours in the data from a previously active source.

    The alert is written while the source is still inactive, and its ``resumed_at`` is set when
    the source resumes.
    """
    table = alerts.silence_table(spark, scratch_path(spark, "silences"))
    job = partial(alerts.start_silent_feeds, table=table)
    replay_in_parts(_landings(spark, data_dir, "source"), job)
    return table.read()


SILENT_FEEDS_SQL = f"""
WITH {LANDED_SQL}
SELECT source, landed_at AS silent_since,
       lead(landed_at) OVER (PARTITION BY source ORDER BY landed_at) AS resumed_at
FROM (SELECT DISTINCT source, landed_at FROM landed WHERE source IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM landed)) > silent_since + INTERVAL 6 HOUR
"""
