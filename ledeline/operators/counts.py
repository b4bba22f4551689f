"""Headline counts: overall, per source and over time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc_nulls_last,
    format_number,
    isnull,
    lit,
    lower,
    when,
)

from ledeline.functions.json_lines import HEADLINE_COLUMNS
from ledeline.functions.text import strip
from ledeline.functions.times import HOUR, MINUTE, floor_time, add_duration, utc_date
from ledeline.primitives.ordered import with_position

SAMPLE_ROWS = 5


def count_by_source(headlines: DataFrame) -> DataFrame:
    """Count rows per exact source value, including null, in a batch or streaming DataFrame."""
    return headlines.groupBy("source").count()


def rank_sources(source_counts: DataFrame) -> DataFrame:
    """Add ``rank`` by count descending, then by source, with the null source last."""
    keyed = source_counts.withColumns(
        {"fewer": -col("count"), "unnamed": isnull("source")}
    )
    ranked = with_position(keyed, ["fewer", "unnamed", "source"])
    return ranked.select("source", "count", col("position").cast("int").alias("rank"))


def compute_grand_total(counts: DataFrame) -> DataFrame:
    """Return one row with the total ``count`` and a ``label`` with thousands separators."""
    total = counts.agg(coalesce(F.sum("count"), lit(0)).alias("count"))
    return total.withColumn("label", format_number("count", 0))


def sample_rows(headlines: DataFrame, n_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the latest ``n_rows`` records by event time as a preview."""
    sort_cols = [
        desc_nulls_last("ts"),
        *map(asc_nulls_last, ["source", "title", "url"]),
    ]
    return headlines.select(*HEADLINE_COLUMNS).orderBy(*sort_cols).limit(n_rows)


def count_by_window(headlines: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Count rows per event-time window, including the late rows and open windows a stream omits."""
    return (
        headlines.filter(col("ts").isNotNull())
        .groupBy(floor_time("ts", width).alias("window_start"))
        .count()
        .select(
            "window_start",
            add_duration("window_start", width).alias("window_end"),
            "count",
        )
    )


def feed_coverage(feeds: DataFrame, headlines: DataFrame) -> DataFrame:
    """Return each registered feed's row count (0 if it has no rows) and latest landing time."""
    source_stats = headlines.groupBy("source").agg(
        count("*").alias("count"), F.max("landed_at").alias("last_landed_at")
    )
    return (
        feeds.select("source", "url")
        .join(source_stats, "source", "left")
        .fillna({"count": 0})
    )


def unregistered_sources(feeds: DataFrame, headlines: DataFrame) -> DataFrame:
    """Return the sources that have headlines but no registered feed, with their row ``count``.

    ``registered_as`` is the feed whose name differs only in case or surrounding whitespace.
    """
    normalized_source = lower(strip("source"))
    registered = feeds.groupBy(normalized_source.alias("spelling")).agg(
        F.min("source").alias("registered_as")
    )
    return (
        count_by_source(headlines.filter(col("source").isNotNull()))
        .join(feeds, "source", "left_anti")
        .withColumn("spelling", normalized_source)
        .join(registered, "spelling", "left")
        .drop("spelling")
    )


def volume_rollup(headlines: DataFrame) -> DataFrame:
    """Count rows and distinct titles overall, by day and by hour, both in total and per source."""
    title_counts = (
        headlines.filter(col("source").isNotNull() & col("ts").isNotNull())
        .groupBy("source", floor_time("ts", HOUR).alias("hour_start"), "title")
        .count()
        .withColumn("day", utc_date("hour_start"))
    )
    time_grains = [[], ["day"], ["day", "hour_start"]]
    grouping_sets = time_grains + [["source", *grain] for grain in time_grains]
    totals = title_counts.groupingSets(
        grouping_sets, "source", "day", "hour_start"
    ).agg(
        F.sum("count").alias("row_count"),
        count_distinct("title").alias("distinct_titles"),
    )
    level = concat_ws(
        "_",
        when(col("source").isNotNull(), "source"),
        when(col("hour_start").isNotNull(), "hour").when(col("day").isNotNull(), "day"),
    )
    return totals.select(when(level == "", "all").otherwise(level).alias("level"), "*")
