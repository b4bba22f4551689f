"""Parse fetched feed documents into entries and clean them into headline records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from ledeline.functions.evaluation import pushdown_barrier
from ledeline.functions.feed_xml import (
    extract_entry_elements,
    entry_fields,
    detect_feed_format,
    parse_entry,
)
from ledeline.functions.text import is_blank, strip
from ledeline.functions.times import format_iso8601, parse_feed_time

TIME_ORIGINS = ("published", "updated", "fetched")


def explode_polls(polls: DataFrame) -> DataFrame:
    """Explode each poll's ``payload`` into one row per entry, with a 1-based ``entry_no``.

    A poll without entries yields one row, as does an unrecoverable entry, which is flagged
    ``is_lost``. Both have a null ``entry_no`` and null fields. Bad payloads never fail the job.
    """
    poll_cols = [name for name in polls.columns if name != "payload"]
    payload, entry = col("payload"), col("entry")
    return (
        polls.withColumn("feed_format", detect_feed_format(payload))
        .select(
            *poll_cols, "feed_format", posexplode_outer(extract_entry_elements(payload))
        )
        .withColumn("entry", pushdown_barrier(parse_entry(col("col"))))
        .select(
            *poll_cols,
            when(entry.isNotNull(), col("pos") + 1).alias("entry_no"),
            (entry.isNull() & col("pos").isNotNull()).alias("is_lost"),
            "feed_format",
            *entry_fields(entry, col("feed_format") == "rss"),
        )
    )


def summarize_polls(exploded: DataFrame, poll_cols: list[str]) -> DataFrame:
    """Summarize the output of ``explode_polls``, grouped by ``poll_cols``.

    Each poll gets its ``entries`` and ``lost_entries`` counts and a ``problem`` code, if any.
    """
    problem = (
        when(col("feed_format").isNull(), "not_a_feed")
        .when(col("lost_entries") > 0, "lost_entries")
        .when(col("entries") == 0, "no_entries")
    )
    return (
        exploded.groupBy(*poll_cols, "feed_format")
        .agg(
            count("entry_no").alias("entries"),
            count_if("is_lost").alias("lost_entries"),
        )
        .select(*poll_cols, "entries", "lost_entries", problem.alias("problem"))
    )


def parse_entries(polls: DataFrame) -> DataFrame:
    """Return one row per complete entry in each payload, leaving dates as raw strings."""
    entries = explode_polls(polls).filter(col("entry_no").isNotNull())
    return entries.select(
        "poll_id",
        "entry_no",
        "source",
        "feed_format",
        "title",
        "link",
        "published",
        "updated",
    )


def clean_entries(entries: DataFrame) -> DataFrame:
    """Build headline records: trim whitespace, drop untitled entries and derive the event time.

    ``ts`` is the first parseable value of ``published`` and ``updated``, falling back to
    ``fetched_at``. ``time_origin`` records which was used. Other columns pass through unchanged.
    """
    raw_cols = {"title", "link", "published", "updated", "fetched_at"}
    ts = coalesce("published", "updated", "fetched_at")
    time_origin = (
        when(col("published").isNotNull(), "published")
        .when(col("updated").isNotNull(), "updated")
        .otherwise("fetched")
    )
    return (
        entries.filter(~is_blank("title"))
        .withColumn("published", parse_feed_time("published"))
        .withColumn(
            "updated", when(col("published").isNull(), parse_feed_time("updated"))
        )
        .select(
            *[name for name in entries.columns if name not in raw_cols],
            strip("title").alias("title"),
            coalesce(strip("link"), lit("")).alias("url"),
            ts.alias("ts"),
            format_iso8601(ts).alias("ts_text"),
            time_origin.alias("time_origin"),
        )
    )
