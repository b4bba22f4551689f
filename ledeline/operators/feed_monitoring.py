"""Feed monitoring metrics: availability, churn, date quality and freshness."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from ledeline.functions.feed_xml import (
    extract_entry_elements,
    is_readable,
    is_well_formed,
)
from ledeline.functions.text import is_blank, strip
from ledeline.functions.times import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    add_duration,
)
from ledeline.operators.entries import TIME_ORIGINS, clean_entries
from ledeline.primitives.ordered import Ordering, min_after
from ledeline.primitives.quantiles import exact_quantiles
from ledeline.sources.scratch import materialize

POLL_OUTCOMES = ("failed", "empty", "partial", "whole")


def _with_entry_counts(polls: DataFrame) -> DataFrame:
    entries = F.filter(extract_entry_elements(col("payload")), is_readable)
    return polls.withColumn("entries", size(entries))


def _order_by_fetch_time(tiebreaker_col: str) -> Ordering:
    """Order each source's fetches by time, limiting each task to one hour of fetches."""
    return Ordering(
        ["source"], ["fetched_at", tiebreaker_col], floor_time("fetched_at", HOUR)
    )


def feed_health(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return outcome counts, entry count and last good poll per registered or polled source."""
    payload = col("payload")
    entry_count = col("entries")
    outcome = (
        when(payload.isNull(), "failed")
        .when(entry_count == 0, "empty")
        .when(is_well_formed(payload), "whole")
        .otherwise("partial")
    )
    poll_outcomes = _with_entry_counts(polls).select(
        "source", "fetched_at", "entries", outcome.alias("outcome")
    )
    registry = feeds.select(
        "source", lit(0).alias("entries"), lit(True).alias("listed")
    )
    return (
        poll_outcomes.unionByName(registry, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            (count("listed") > 0).alias("registered"),
            *[count_if(col("outcome") == o).alias(f"{o}_polls") for o in POLL_OUTCOMES],
            F.sum(entry_count).alias("entries"),
            F.max(when(entry_count > 0, col("fetched_at"))).alias("last_good_at"),
        )
    )


def feed_outages(polls: DataFrame) -> DataFrame:
    """Return each source's outages (consecutive polls with no entries) and their recovery times.

    Polls with no entries belong to the same outage if they share the same next successful poll.
    """
    has_entry = exists(extract_entry_elements(col("payload")), is_readable)
    poll_statuses = polls.select(
        "source", "fetched_at", "poll_id", has_entry.alias("alive")
    )
    poll_key = struct("fetched_at", "poll_id")
    is_successful = col("alive")
    return (
        _order_by_fetch_time("poll_id")
        .accumulate(poll_statuses, recovery=min_after(when(is_successful, poll_key)))
        .filter(~is_successful)
        .groupBy("source", "recovery")
        .agg(F.min(poll_key).alias("first"), count("*").alias("dead_polls"))
        .select(
            col("first.poll_id").alias("first_poll_id"),
            "source",
            col("first.fetched_at").alias("started_at"),
            "dead_polls",
            col("recovery.fetched_at").alias("recovered_at"),
        )
    )


def feed_churn(entries: DataFrame) -> DataFrame:
    """Count the links added, kept and removed in each fetch since the source's previous fetch.

    Each link is counted once in its own fetch and once in the next, which avoids collecting a
    fetch's links into an array.
    """
    fetch_keys = ["source", "fetch_id"]
    fetch_times = entries.groupBy(*fetch_keys).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    fetches = materialize(
        _order_by_fetch_time("fetch_id")
        .accumulate(fetch_times, following=min_after(struct("fetched_at", "fetch_id")))
        .select(*fetch_keys, "fetched_at", col("following.fetch_id").alias("next_id"))
    )
    current_and_next_fetch = array(
        struct(col("fetch_id"), lit(True).alias("own")),
        struct(col("next_id").alias("fetch_id"), lit(False).alias("own")),
    )
    in_current = col("now")
    in_previous = col("before")
    changes = (
        entries.select(*fetch_keys, strip("link").alias("link"))
        .filter(col("link") != "")
        .join(fetches, fetch_keys)
        .select("source", "link", inline(current_and_next_fetch))
        .groupBy(*fetch_keys, "link")
        .agg(bool_or("own").alias("now"), bool_or(~col("own")).alias("before"))
        .groupBy(*fetch_keys)
        .agg(
            count_if(in_current & ~in_previous).alias("added"),
            count_if(in_current & in_previous).alias("kept"),
            count_if(~in_current & in_previous).alias("removed"),
        )
    )
    report = fetches.drop("next_id").join(changes, fetch_keys, "left")
    return report.fillna(0, ["added", "kept", "removed"])


def poll_intervals(entries: DataFrame) -> DataFrame:
    """Return fetch counts and the mean and suggested polling intervals per source.

    An idle fetch has no link changes. In an overrun fetch all previous links were replaced, so
    entries may have been missed. ``suggested_seconds`` is the time it takes for half of the
    feed's links to be replaced; it is null if no link was ever removed.
    """
    added, kept, removed = map(col, ["added", "kept", "removed"])
    span = seconds_between(F.min("fetched_at"), F.max("fetched_at"))
    return (
        feed_churn(entries)
        .groupBy("source")
        .agg(
            count("*").alias("fetches"),
            count_if(added + removed == 0).alias("idle_fetches"),
            count_if((kept == 0) & (added > 0) & (removed > 0)).alias(
                "overrun_fetches"
            ),
            try_divide(span, count("*") - 1).alias("mean_seconds"),
            try_divide(span * avg(added + kept), 2 * F.sum(removed)).alias(
                "suggested_seconds"
            ),
        )
    )


def feed_date_quality(entries: DataFrame) -> DataFrame:
    """Count each source's titled entries by the origin of their event time.

    ``unreadable`` counts entries that have a date string but fall back to the fetch time.
    """
    origin = col("time_origin")
    return (
        clean_entries(
            entries.withColumn("undated", is_blank("published") & is_blank("updated"))
        )
        .groupBy("source")
        .agg(
            count("*").alias("entries"),
            *[count_if(origin == name).alias(f"by_{name}") for name in TIME_ORIGINS],
            count_if((origin == "fetched") & ~col("undated")).alias("unreadable"),
        )
    )


def _aggregate_by_headline(headlines: DataFrame) -> DataFrame:
    valid_headlines = headlines.filter(
        col("source").isNotNull() & col("title").isNotNull()
    )
    return valid_headlines.groupBy("source", "title").agg(
        count("*").alias("sightings"),
        F.min("landed_at").alias("first_at"),
        F.max("landed_at").alias("last_at"),
        F.min("ts").alias("published_at"),
    )


def feed_freshness(headlines: DataFrame, stale_after: timedelta = DAY) -> DataFrame:
    """Compute each source's duplicate rate and flag it as stale if new headlines have stopped."""
    totals = (
        _aggregate_by_headline(headlines)
        .groupBy("source")
        .agg(
            F.sum("sightings").alias("sightings"),
            count("*").alias("headline_count"),
            F.max("first_at").alias("last_new_at"),
            F.max("last_at").alias("last_landed_at"),
        )
    )
    duplicate_count = col("sightings") - col("headline_count")
    return totals.select(
        "source",
        "sightings",
        "headline_count",
        (duplicate_count / col("sightings")).alias("repeat_share"),
        "last_new_at",
        "last_landed_at",
        (col("last_landed_at") > add_duration("last_new_at", stale_after)).alias(
            "stale"
        ),
    )


def pickup_delay(headlines: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum publication-to-landing delay per source."""
    delay = seconds_between("published_at", "first_at").alias("delay")
    delays = (
        _aggregate_by_headline(headlines)
        .filter(col("published_at").isNotNull())
        .select("source", delay, F.hash("title").alias("tie_break"))
    )
    probabilities = {
        "median_seconds": Fraction(1, 2),
        "p90_seconds": Fraction(9, 10),
        "max_seconds": Fraction(1),
    }
    quantiles = exact_quantiles(delays, ["source"], "delay", probabilities)
    return quantiles.withColumnRenamed("count", "headline_count")
