"""Feed ingestion and feed health monitoring."""

from pyspark.sql import DataFrame, SparkSession

from ledeline.functions.times import ZONE_OFFSETS
from ledeline.jobs.ingest import ingest_polls
from ledeline.jobs.reporting import run_feed_report
from ledeline.operators import entries, feed_monitoring
from ledeline.plans.common import (
    LANDED_SQL,
    iso_time_sql,
    read_headlines,
    read_stop_list,
    strip_sql,
)
from ledeline.primitives.partitioning import spread
from ledeline.sources.inputs import read_input
from ledeline.sources.landing import read_landing
from ledeline.sources.scratch import scratch_path


def feed_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fetched RSS and Atom documents into raw entries.

    Both formats produce the same schema, with dates left unparsed. A truncated document yields its
    complete entries, and a document that is not a feed yields none.
    """
    return entries.parse_entries(spread(read_input(spark, data_dir, "feed_polls")))


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert parsed feed entries into cleaned headline records.

    Text is trimmed and untitled entries are dropped. The event time is the published date if it
    can be parsed, falling back to the updated date and then to the fetch time.
    """
    return entries.clean_entries(spread(read_input(spark, data_dir, "feed_entries")))


def _feed_time_sql(text: str) -> str:
    zone_cases = " ".join(
        f"WHEN '{name}' THEN '{offset}'" for name, offset in ZONE_OFFSETS.items()
    )
    zone = f"split_part({text}, ' ', -1)"
    local_datetime = rf"regexp_extract({text}, '^(?:\w{{3}}, )?(.* )\S+$', 1)"
    return f"""date_trunc('second', coalesce({iso_time_sql(text)},
        try_strptime({local_datetime} || CASE {zone} {zone_cases} ELSE {zone} END,
                     ['%d %b %Y %H:%M:%S %z', '%d %b %Y %H:%M %z']) AT TIME ZONE 'UTC'))"""


_DATED_SQL = f"""stripped AS (
    SELECT fetch_id, entry_no, source, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           {strip_sql("title")} AS title, coalesce({strip_sql("link")}, '') AS url,
           {strip_sql("published")} AS published, {strip_sql("updated")} AS updated
    FROM feed_entries),
dated AS (
    SELECT *, {_feed_time_sql("published")} AS published_at,
           {_feed_time_sql("updated")} AS updated_at
    FROM stripped WHERE title <> '')"""

CLEAN_ENTRIES_SQL = f"""
WITH {_DATED_SQL}
SELECT fetch_id, entry_no, source, title, url,
       coalesce(published_at, updated_at, fetched_at) AS ts,
       replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ts_text,
       CASE WHEN published_at IS NOT NULL THEN 'published'
            WHEN updated_at IS NOT NULL THEN 'updated' ELSE 'fetched' END AS time_origin
FROM dated
"""


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entries of all polls to the landing directory as JSON Lines and read them back.

    Unreachable or malformed feeds are recorded in the poll log and never fail the job. Files are
    written atomically, and a restart does not ingest any poll twice.
    """
    landing_dir = scratch_path(spark, "landing")
    ingest_polls(read_input(spark, data_dir, "feed_polls"), landing_dir)
    return read_landing(spark, landing_dir)


def feeds_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest polls, compute streaming counts and publish the report.

    The report combines the count for every known feed, the top 15 words and their digest. A rerun
    on the same location processes only new polls.
    """
    polls, feeds = (
        read_input(spark, data_dir, name) for name in ("feed_polls", "feeds")
    )
    stop_words = read_stop_list(spark, data_dir)
    base_dir = scratch_path(spark, "feed-report")
    return run_feed_report(polls, feeds, stop_words, base_dir)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's poll counts by status, entry count and last successful poll.

    Polls are classified as failed, empty, truncated or complete. The result includes registered
    feeds that were never polled and polled feeds that are not registered.
    """
    polls, feeds = (
        read_input(spark, data_dir, name) for name in ("feed_polls", "feeds")
    )
    return feed_monitoring.feed_health(spread(polls), feeds)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: runs of consecutive polls in which a feed returned no entries.

    ``recovered_at`` is the time of the next poll with an entry, or null if the outage is ongoing.
    """
    return feed_monitoring.feed_outages(
        spread(read_input(spark, data_dir, "feed_polls"))
    )


def feed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added, kept and removed in each fetch relative to the feed's previous fetch.

    Fetches with no new links are redundant, and fetches with no overlap may have missed entries.
    """
    return feed_monitoring.feed_churn(read_input(spark, data_dir, "feed_entries"))


FEED_CHURN_SQL = f"""
WITH fetches AS (
    SELECT source, fetch_id, min(fetched_at) AT TIME ZONE 'UTC' AS fetched_at,
           list_distinct(list(nullif({strip_sql("link")}, ''))) AS links
    FROM feed_entries GROUP BY source, fetch_id),
compared AS (
    SELECT *, lag(links, 1, []) OVER (PARTITION BY source ORDER BY fetched_at, fetch_id) AS earlier
    FROM fetches)
SELECT source, fetch_id, fetched_at, len(links) - len(list_intersect(links, earlier)) AS added,
       len(list_intersect(links, earlier)) AS kept, len(earlier) - kept AS removed
FROM compared
"""


def poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual and suggested polling interval for each feed.

    The suggested interval is the time it takes for half of the feed's links to be replaced. The
    idle and overrun fetch counts show the cost of the current interval.
    """
    return feed_monitoring.poll_intervals(read_input(spark, data_dir, "feed_entries"))


POLL_INTERVALS_SQL = f"""
WITH totals AS (
    SELECT source, count(*) AS fetches, count(*) FILTER (added = 0 AND removed = 0) AS idle,
           count(*) FILTER (added > 0 AND removed > 0 AND kept = 0) AS overrun,
           (max(epoch_us(fetched_at)) - min(epoch_us(fetched_at))) / 1e6 AS seconds,
           avg(added + kept) AS listed, sum(removed) AS gone
    FROM ({FEED_CHURN_SQL}) GROUP BY source)
SELECT source, fetches, idle AS idle_fetches, overrun AS overrun_fetches,
       seconds / nullif(fetches - 1, 0) AS mean_seconds,
       listed / 2 * seconds / nullif(gone, 0) AS suggested_seconds
FROM totals
"""


def feed_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's entries by event time origin: published date, updated date or fetch time.

    An entry that falls back to the fetch time moves to a new minute window on every poll. A high
    ``unreadable`` count suggests a date format that the parser needs to support.
    """
    return feed_monitoring.feed_date_quality(
        spread(read_input(spark, data_dir, "feed_entries"))
    )


FEED_DATE_QUALITY_SQL = f"""
WITH {_DATED_SQL}
SELECT source, count(*) AS entries, count(published_at) AS by_published,
       count(updated_at) FILTER (published_at IS NULL) AS by_updated,
       entries - by_published - by_updated AS by_fetched,
       count(*) FILTER (coalesce(published_at, updated_at) IS NULL
                        AND concat(published, updated) <> '') AS unreadable
FROM dated GROUP BY source
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's duplicate rate and the time of its latest new headline.

    A source is ``stale`` if its rows have kept landing for more than a day since then, which the
    poll log alone would not show.
    """
    return feed_monitoring.feed_freshness(read_headlines(spark, data_dir))


FEED_FRESHNESS_SQL = f"""
WITH {LANDED_SQL},
seen AS (
    SELECT *, min(landed_at) OVER (PARTITION BY source, title) AS first_at
    FROM landed WHERE source IS NOT NULL AND title IS NOT NULL)
SELECT source, count(*) AS sightings, count(DISTINCT title) AS headline_count,
       (sightings - headline_count) / sightings AS repeat_share,
       max(first_at) AS last_new_at, max(landed_at) AS last_landed_at,
       last_landed_at > last_new_at + INTERVAL 24 HOUR AS stale
FROM seen GROUP BY source
"""


def pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's latency from headline publication to first landing.

    The median, p90 and maximum are exact observed values, not approximations.
    """
    return feed_monitoring.pickup_delay(read_headlines(spark, data_dir))


PICKUP_DELAY_SQL = """
WITH delays AS (
    SELECT source, (epoch_us(min(landed_at)) - epoch_us(min(ts))) / 1e6 AS delay
    FROM headlines WHERE source IS NOT NULL AND title IS NOT NULL
    GROUP BY source, title HAVING count(ts) > 0),
sorted AS (
    SELECT source, count(*) AS n, list(delay ORDER BY delay) AS delays FROM delays GROUP BY source)
SELECT source, n AS headline_count, delays[(n + 1) // 2] AS median_seconds,
       delays[(9 * n + 9) // 10] AS p90_seconds, delays[n] AS max_seconds
FROM sorted
"""
