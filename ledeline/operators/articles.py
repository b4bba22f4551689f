"""Track articles across title edits and URL changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    struct,
    xxhash64,
)

from ledeline.functions.times import HOUR, floor_time, utc_date
from ledeline.operators.sightings import ARTICLE_KEY, filter_article_rows
from ledeline.primitives.blocks import Blocks
from ledeline.primitives.components import connected_components
from ledeline.primitives.ordered import Ordering
from ledeline.primitives.partitioning import look_up, limit_scan_size
from ledeline.sources.scratch import materialize, with_ids

LANDINGS_PER_TASK = 500_000


def order_by_landing() -> Ordering:
    """Order each article's landings by time, with at most one hour of them per task."""
    return Ordering(ARTICLE_KEY, ["landed_at"], floor_time("landed_at", HOUR))


def deduplicate_landings(headlines: DataFrame) -> DataFrame:
    """Return one row per article and ``landed_at``, keeping the maximum title among duplicates."""
    landings = filter_article_rows(headlines).groupBy("landed_at", *ARTICLE_KEY)
    return landings.agg(F.max("title").alias("title"))


def detect_title_changes(landings: DataFrame) -> DataFrame:
    """Return the ``deduplicate_landings`` rows whose title differs from the article's previous one.

    ``old_title`` holds the previous title, or null for an article's first landing.
    """
    return order_by_landing().changes(landings, "title", previous="old_title")


def count_landings(landings: DataFrame) -> DataFrame:
    """Return the ``count`` of rows per article in the output of ``filter_article_rows``."""
    return materialize(landings.groupBy(*ARTICLE_KEY).count())


def filter_changed_titles(
    landings: DataFrame, counts: DataFrame, rows_per_task: int = LANDINGS_PER_TASK
) -> DataFrame:
    """Return the ``filter_article_rows`` rows whose title differs from the article's previous one.

    ``old_title`` holds the previous title, or null for an article's first landing. Rows that differ
    only in title are deduplicated to the maximum title. Rows are shuffled once, with an article's
    duplicates adjacent so that they compress well. Skewed articles, with more than
    ``rows_per_task`` rows in ``counts`` (from ``count_landings``), are partitioned by hour instead.
    """
    spark = landings.sparkSession
    key_cols = list(ARTICLE_KEY)
    order_cols = ["landed_at", *landings.drop(*key_cols, "landed_at", "title").columns]
    total_rows, max_rows = (
        stat or 0 for stat in counts.agg(F.sum("count"), F.max("count")).head()
    )
    skewed_keys = broadcast(
        counts.filter(col("count") > rows_per_task).select(*key_cols)
    )
    landing_key = struct(*order_cols)
    # URLs share long prefixes, so a leading hash column speeds up the sort.
    article_window = Window.partitionBy("_hash", *key_cols).orderBy(
        *order_cols, desc("title")
    )
    changes = (
        landings.join(skewed_keys, key_cols, "left_anti")
        .sortWithinPartitions(xxhash64(*key_cols))
        .repartition(Blocks.sized(spark, total_rows, rows_per_task).count, *key_cols)
        .withColumn("_hash", xxhash64(*key_cols))
        .withColumn(
            "_is_repeat", landing_key.eqNullSafe(lag(landing_key).over(article_window))
        )
        .filter(~col("_is_repeat"))
        .withColumn("old_title", lag("title").over(article_window))
        .filter(~col("title").eqNullSafe(col("old_title")))
        .select(*landings.columns, "old_title")
    )
    if max_rows > rows_per_task:
        skewed_groups = landings.join(skewed_keys, key_cols, "left_semi").groupBy(
            *order_cols, *key_cols
        )
        titles = skewed_groups.agg(F.max("title").alias("title"))
        changes = changes.unionByName(detect_title_changes(titles))
    with limit_scan_size(spark):
        return materialize(changes)


def article_identity(headlines: DataFrame) -> DataFrame:
    """Group a source's URLs into one article when they had the same title on the same day."""
    daily_titles = materialize(
        filter_article_rows(headlines)
        .groupBy(*ARTICLE_KEY, "title", utc_date("landed_at").alias("day"))
        .agg(F.min("landed_at").alias("first_at"))
    )
    url_ids = with_ids(daily_titles.select(*ARTICLE_KEY).distinct())
    indexed = materialize(daily_titles.join(url_ids, list(ARTICLE_KEY)))
    join_keys = ["source", "title", "day"]
    duplicate_groups = (
        indexed.groupBy(*join_keys)
        .agg(F.min("id").alias("b"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    edges = look_up(indexed, duplicate_groups, join_keys).withColumnRenamed("id", "a")
    components = connected_components(edges.filter(col("a") != col("b")))

    def with_article_id(df: DataFrame) -> DataFrame:
        joined = df.join(components, "id", "left")
        return joined.withColumn("article", coalesce("component", "id"))

    # Pre-aggregate by title so that the string-valued minimum runs over few rows per key.
    articles = (
        with_article_id(indexed)
        .groupBy("article", "title")
        .agg(F.min(struct("first_at", "url")).alias("first"))
        .groupBy("article")
        .agg(F.min("first")["url"].alias("first_url"), count("*").alias("title_count"))
        .join(
            components.groupBy(col("component").alias("article")).count(),
            "article",
            "left",
        )
    )
    return look_up(with_article_id(url_ids), articles, ["article"]).select(
        *ARTICLE_KEY,
        "first_url",
        coalesce("count", lit(1)).alias("url_count"),
        "title_count",
    )
