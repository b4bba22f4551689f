"""Incrementally update tables from newly landed rows.

Rows are first aggregated to one row per key and landing date. Each daily load is then merged
and recorded in a single atomic write, making the merge idempotent. Replaying a date with a
different row count is rejected, because it indicates that an incomplete day was merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
)

from ledeline.functions.times import utc_date
from ledeline.operators.articles import (
    order_by_landing,
    filter_changed_titles,
    count_landings,
    deduplicate_landings,
)
from ledeline.operators.sightings import ARTICLE_KEY, filter_article_rows
from ledeline.operators.words import StopList, count_words
from ledeline.primitives.ordered import min_after, sum_before
from ledeline.sources.loads import split_into_daily_loads
from ledeline.sources.scratch import materialize
from ledeline.sources.table import LoadId, Table

_LANDING_WATERMARK = "landed_until_micros"


def article_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding each article's current state, keyed by source and URL."""
    schema = """source string, url string, title string, first_landed_at timestamp,
                last_landed_at timestamp, first_ts timestamp, sightings bigint"""
    return Table(spark, path, schema, key=ARTICLE_KEY)


def build_article_loads(headlines: DataFrame) -> list[tuple[DataFrame, LoadId]]:
    """Build one load per UTC landing date, with one row per article that landed on that date."""
    aggregations = [
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.min("first_ts").alias("first_ts"),
        F.sum("sightings").alias("sightings"),
    ]
    initial_columns = {
        "landing_date": utc_date("landed_at"),
        "first_landed_at": col("landed_at"),
        "last_landed_at": col("landed_at"),
        "first_ts": col("ts"),
        "sightings": lit(1),
    }
    # Selecting the latest title requires a sort, so pre-aggregate duplicate titles first.
    articles = (
        filter_article_rows(headlines)
        .withColumns(initial_columns)
        .groupBy(*ARTICLE_KEY, "landing_date", "title")
        .agg(*aggregations)
        .groupBy(*ARTICLE_KEY, "landing_date")
        .agg(
            F.max(struct("last_landed_at", "title"))["title"].alias("title"),
            *aggregations,
        )
    )
    return split_into_daily_loads(articles, "landing_date", "sightings")


def merge_articles(table: Table, articles: DataFrame, load_id: LoadId) -> bool:
    """Upsert one load from ``build_article_loads`` into the article table.

    Loads may arrive in any order. Return False if this load was already applied.
    """
    old, new = (
        struct(f"{alias}.last_landed_at", f"{alias}.title") for alias in ("old", "new")
    )
    updates = {
        "title": greatest(old, new)["title"],
        "first_landed_at": least("old.first_landed_at", "new.first_landed_at"),
        "last_landed_at": greatest("old.last_landed_at", "new.last_landed_at"),
        "first_ts": least("old.first_ts", "new.first_ts"),
        "sightings": col("old.sightings") + col("new.sightings"),
    }
    return _merge_daily_load(table, articles, load_id, updates)


def daily_word_table(spark: SparkSession, path: str) -> Table:
    """Return the table of word counts per event date. Loads read only affected month partitions."""
    schema = "month date, day date, word string, count bigint, last_load date"
    return Table(
        spark, path, schema, key=["month", "day", "word"], partition_by=["month"]
    )


def build_daily_word_loads(
    headlines: DataFrame, stop: StopList
) -> list[tuple[DataFrame, LoadId]]:
    """Build one load per UTC landing date, with count increments per event date and word."""
    date_columns = {"day": utc_date("ts"), "last_load": utc_date("landed_at")}
    with_dates = headlines.filter(col("ts").isNotNull()).withColumns(date_columns)
    counts = count_words(with_dates, stop, list(date_columns)).withColumn(
        "month", trunc("day", "month")
    )
    return split_into_daily_loads(counts, "last_load", "count")


def merge_daily_words(table: Table, counts: DataFrame, load_id: LoadId) -> bool:
    """Add one load from ``build_daily_word_loads`` to the daily counts, with no lateness cutoff.

    Loads may arrive in any order. Return False if this load was already applied.
    """
    updates = {
        "count": col("old.count") + col("new.count"),
        "last_load": greatest("old.last_load", "new.last_load"),
    }
    return _merge_daily_load(table, counts, load_id, updates)


def title_history_table(spark: SparkSession, path: str) -> Table:
    """Return the SCD Type 2 title history table. ``is_current`` rows have a null ``valid_to``.

    Current versions have their own partition, with one row per article, and are all that a later
    load reads. Closed versions are append-only.
    """
    schema = """source string, url string, version_no int, title string,
                valid_from timestamp, valid_to timestamp, is_current boolean"""
    key = [*ARTICLE_KEY, "is_current", "valid_to"]
    return Table(spark, path, schema, key, partition_by=["is_current"])


def update_title_history(table: Table, headlines: DataFrame) -> bool:
    """Close versions whose title has changed and insert the new versions.

    Loads must arrive in landing order and may overlap. Rows at or before the landing watermark
    must match the stored versions, or the load is rejected. Return False if there are no rows
    after the watermark.
    """
    landed_at = col("landed_at")
    titles = filter_article_rows(headlines).select(*ARTICLE_KEY, "landed_at", "title")
    watermark = table.loads().get(_LANDING_WATERMARK)
    if watermark is not None:
        is_new = landed_at > timestamp_micros(lit(watermark))
        _require_covered_by_history(
            table, materialize(deduplicate_landings(titles.filter(~is_new)))
        )
        titles = titles.filter(is_new)
    new_watermark = titles.agg(unix_micros(F.max(landed_at))).head()[0]
    if new_watermark is None:
        return False
    landing_counts = count_landings(titles)
    current_versions = (
        table.matching(landing_counts, ARTICLE_KEY)
        .filter("is_current")
        .select(
            *ARTICLE_KEY, col("valid_from").alias("landed_at"), "title", "version_no"
        )
    )
    changes = filter_changed_titles(
        titles.unionByName(current_versions, allowMissingColumns=True), landing_counts
    )
    # A stored version seeds the running total with its version number; each new version adds 1.
    increment = coalesce("version_no", lit(1))
    versions = (
        order_by_landing()
        .accumulate(
            changes, earlier=sum_before(increment), valid_to=min_after(landed_at)
        )
        .filter(col("version_no").isNull() | col("valid_to").isNotNull())
        .withColumns(
            {
                "version_no": coalesce("earlier", lit(0)) + increment,
                "valid_from": landed_at,
            }
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
    return table.add(versions, LoadId(_LANDING_WATERMARK, new_watermark))


def _require_covered_by_history(table: Table, titles: DataFrame) -> None:
    if titles.isEmpty():
        return
    landed_at = col("landed_at")
    valid_to = col("valid_to")
    matched = titles.join(
        table.matching(titles, ARTICLE_KEY), [*ARTICLE_KEY, "title"]
    ).filter(
        (col("valid_from") <= landed_at) & (valid_to.isNull() | (landed_at < valid_to))
    )
    if unmatched_count := titles.count() - matched.count():
        raise ValueError(
            f"{unmatched_count} landings are too early for {table.path}; build it anew"
        )


def _merge_daily_load(
    table: Table, df: DataFrame, load_id: LoadId, updates: dict[str, Column]
) -> bool:
    if table.loads().get(load_id.name, load_id.number) != load_id.number:
        raise ValueError(f"{load_id.name} was merged into {table.path} with other rows")
    return table.merge(df, load_id, when_matched=updates)
