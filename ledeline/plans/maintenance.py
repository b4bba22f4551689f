"""Incremental table maintenance and the effect of late data on per-minute counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledeline.jobs import merges
from ledeline.jobs.backfill import repair_windows
from ledeline.operators import lateness
from ledeline.plans.common import (
    ARTICLE_ROWS_SQL,
    LANDED_SQL,
    explode_words_sql,
    read_headlines,
    read_stop_list,
)
from ledeline.sources.loads import split_by_time
from ledeline.sources.scratch import scratch_path, scratch_scope
from ledeline.streaming.replay import replay_by_day
from ledeline.streaming.windows import start_window_counts, window_count_table


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per article: latest title, first and last landing time, and occurrence count.

    One load is merged per landing day. The first load is then replayed, which must be a no-op
    because the merge is idempotent.
    """
    table = merges.article_table(spark, scratch_path(spark, "articles"))
    with scratch_scope(spark):
        loads = merges.build_article_loads(read_headlines(spark, data_dir))
        for articles, load in loads + loads[:1]:
            merges.merge_articles(table, articles, load)
    return table.read()


CURRENT_ARTICLES_SQL = f"""
WITH {ARTICLE_ROWS_SQL}
SELECT source, url, last(title ORDER BY landed_at, title) AS title,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       min(ts) AS first_ts, count(*) AS sightings
FROM article_rows GROUP BY source, url
"""


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of article titles, with version numbers and validity intervals.

    Reverting to an earlier title creates a new version. The table is built from an initial load
    and an incremental load, which closes the versions that it supersedes.
    """
    table = merges.title_history_table(spark, scratch_path(spark, "title-history"))
    for batch_df in split_by_time(read_headlines(spark, data_dir), "landed_at", 2):
        merges.update_title_history(table, batch_df)
    return table.read().drop("is_current")


TITLE_CHANGES_SQL = f"""{ARTICLE_ROWS_SQL},
title_changes AS (
    SELECT source, url, landed_at, max(title) AS new_title,
           lag(max(title)) OVER (PARTITION BY source, url ORDER BY landed_at) AS old_title
    FROM article_rows GROUP BY source, url, landed_at
    QUALIFY new_title IS DISTINCT FROM old_title)"""

TITLE_HISTORY_SQL = f"""
WITH {TITLE_CHANGES_SQL}
SELECT source, url, (row_number() OVER in_order)::INTEGER AS version_no, new_title AS title,
       landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to
FROM title_changes WINDOW in_order AS (PARTITION BY source, url ORDER BY landed_at)
"""


def merge_daily_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts per event day from newly landed rows.

    One load is merged per landing day, so late rows update earlier days. The first load is then
    replayed, which must be a no-op because the merge is idempotent.
    """
    table = merges.daily_word_table(spark, scratch_path(spark, "daily-words"))
    stop_words = read_stop_list(spark, data_dir)
    with scratch_scope(spark):
        loads = merges.build_daily_word_loads(
            read_headlines(spark, data_dir), stop_words
        )
        for counts, load in loads + loads[:1]:
            merges.merge_daily_words(table, counts, load)
    return table.read().drop("month")


DAILY_WORDS_SQL = f"""
WITH {LANDED_SQL}
SELECT ts::DATE AS day, word, count(*) AS count, max(landed_at)::DATE AS last_load
FROM {explode_words_sql("landed")} WHERE ts IS NOT NULL GROUP BY ALL
"""


def horizons_sql(batch_key: str) -> str:
    """Build CTEs ending in ``judged``, which adds a ``late`` flag to rows with an event time.

    The flag is based on ``horizon``, the maximum event time seen two or more batches earlier.
    """
    return f"""{LANDED_SQL},
horizons AS (
    SELECT {batch_key} AS batch, max(max(ts)) OVER () AS newest, max(max(ts)) OVER (
        ORDER BY {batch_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS horizon
    FROM landed GROUP BY {batch_key}),
judged AS (
    SELECT *, date_trunc('minute', ts) AS minute,
           coalesce(minute + INTERVAL 3 MINUTE <= horizon, false) AS late
    FROM landed JOIN horizons ON batch = {batch_key} WHERE ts IS NOT NULL)"""


def window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill minute windows whose late rows were dropped and return their old and new counts.

    The window count table is streamed one day at a time. A batch recount then inserts missing
    windows, updates undercounted ones and verifies the result.
    """
    headlines = read_headlines(spark, data_dir)
    table = window_count_table(spark, scratch_path(spark, "minutes"))
    replay_by_day(
        headlines.select("landed_at", "ts"), partial(start_window_counts, table=table)
    )
    return repair_windows(table, headlines)


WINDOW_REPAIRS_SQL = f"""
WITH {horizons_sql("landed_at::DATE")}
SELECT minute AS window_start, count(*) FILTER (NOT late) AS streamed_count,
       count(*) AS repaired_count, if(streamed_count = 0, 'insert', 'update') AS action
FROM judged WHERE minute + INTERVAL 3 MINUTE <= newest GROUP BY minute HAVING bool_or(late)
"""


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped by the watermark per source, assuming one micro-batch per landed batch.

    Most dropped rows are duplicates; ``lost_titles`` counts titles whose rows are all dropped.
    """
    return lateness.late_row_audit(read_headlines(spark, data_dir))


LATE_ROW_AUDIT_SQL = f"""
WITH {horizons_sql("batch_id")}
SELECT source, count(*) AS timed_rows, count(*) FILTER (late) AS dropped_rows,
       count(DISTINCT title) - count(DISTINCT title) FILTER (NOT late) AS lost_titles
FROM judged GROUP BY source
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, emitted and pending rows for eight window size and watermark delay settings.

    This evaluates each setting on historical data before it is used in a stream.
    """
    return lateness.lateness_tradeoff(read_headlines(spark, data_dir))


LATENESS_TRADEOFF_SQL = f"""
WITH {horizons_sql("batch_id")},
settings AS (
    SELECT window_minutes, unnest([2, 10, 120, 1440]) AS delay_minutes
    FROM (SELECT unnest([1, 60]) AS window_minutes)),
fates AS (
    SELECT settings.*, time_bucket(to_minutes(window_minutes), ts)
                       + to_minutes(window_minutes + delay_minutes) AS closes_at,
           CASE WHEN closes_at <= horizon THEN 'dropped' WHEN closes_at <= newest THEN 'emitted'
                WHEN ts IS NOT NULL THEN 'pending' END AS fate
    FROM settings LEFT JOIN judged ON true)
SELECT window_minutes, delay_minutes, count(*) FILTER (fate = 'dropped') AS dropped_rows,
       count(*) FILTER (fate = 'emitted') AS emitted_rows,
       count(*) FILTER (fate = 'pending') AS pending_rows,
       count(DISTINCT closes_at) FILTER (fate = 'emitted') AS emitted_windows
FROM fates GROUP BY ALL
"""


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources whose event times are ahead of landing time (clock skew), per landing day.

    A single skewed source advances the watermark into the future and makes on-time rows from all
    other sources late, so these feeds should be fixed first.
    """
    return lateness.fast_clocks(read_headlines(spark, data_dir))


FAST_CLOCKS_SQL = f"""
WITH {LANDED_SQL}
SELECT source, landed_at::DATE AS day, count(*) AS rows_ahead, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       max(epoch_us(ts) - epoch_us(landed_at)) / 1e6 AS max_lead_seconds
FROM landed WHERE ts > landed_at + INTERVAL 2 MINUTE GROUP BY ALL
"""
