"""Detect headlines syndicated across sources and which source had them first.

Titles are matched on a normalized ``wording``: their words in order, ignoring case and stop words.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    lit,
    log1p,
    signum,
    size,
    struct,
)

from ledeline.functions.times import seconds_between
from ledeline.operators.sightings import deduplicate_headlines
from ledeline.operators.words import StopList
from ledeline.primitives.ordered import Ordering, sum_before
from ledeline.primitives.partitioning import salted_join
from ledeline.sources.scratch import materialize


def get_first_wording_arrivals(headlines: DataFrame, stop: StopList) -> DataFrame:
    """Return the first landing time (``arrived_at``) per wording and source."""
    return (
        stop.with_words(deduplicate_headlines(headlines))
        .filter(size("words") > 0)
        .groupBy(array_join("words", " ").alias("wording"), "source")
        .agg(F.min("first_at").alias("arrived_at"))
    )


def shared_headlines(headlines: DataFrame, stop: StopList) -> DataFrame:
    """Return wordings shared by multiple sources, with the first source and arrival time range."""
    return (
        get_first_wording_arrivals(headlines, stop)
        .groupBy("wording")
        .agg(
            F.count("*").alias("source_count"),
            F.min(struct("arrived_at", "source"))["source"].alias("first_source"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
        .filter(col("source_count") > 1)
    )


def source_lead_lag(headlines: DataFrame, stop: StopList) -> DataFrame:
    """Compute how often each source is first, and the median lead time, per pair sharing wordings.

    Duplicates and unshared wordings are removed before computing lead times, and a salted join
    splits a wording with many sources across tasks. The full set of lead times is never
    materialized: the first pass counts them in logarithmic buckets, and the second sorts only
    the bucket containing the exact median.
    """
    # After deduplication, each wording has at most one row per source.
    shared = materialize(
        get_first_wording_arrivals(headlines, stop)
        .withColumn("carriers", F.count("*").over(Window.partitionBy("wording")))
        .filter(col("carriers") > 1)
    )
    side_a, side_b = (
        shared.toDF("wording", f"source_{s}", f"at_{s}", "carriers") for s in "ab"
    )
    pair_keys = ["source_a", "source_b"]
    lead = col("lead")
    lead_times = (
        salted_join(side_a, side_b, ["wording"], size="carriers")
        .filter(col("source_a") < col("source_b"))
        .select(*pair_keys, seconds_between("at_a", "at_b").alias("lead"))
        .withColumn("bucket", signum(lead).cast("int") * ceil(4 * log1p(F.abs(lead))))
    )
    count = col("count")
    bucket = col("bucket")
    pair_window = Window.partitionBy(*pair_keys)
    conditions = {"shared": lit(True), "a_first": bucket > 0, "b_first": bucket < 0}
    totals = {
        name: F.sum(count * cond.cast("int")).over(pair_window)
        for name, cond in conditions.items()
    }
    preceding_count = F.sum(count).over(pair_window.orderBy(bucket)) - count
    median_buckets = materialize(
        lead_times.groupBy(*pair_keys, bucket)
        .count()
        .withColumns(totals)
        .withColumn("place", ceil(col("shared") / 2) - preceding_count)
        .filter(col("place").between(1, count))
        .drop("count")
    )
    candidates = (
        lead_times.join(median_buckets, [*pair_keys, "bucket"])
        .groupBy(*pair_keys, *conditions, "place", lead)
        .count()
    )
    ranked = Ordering(pair_keys, ["lead"]).accumulate(
        materialize(candidates), below=sum_before(count)
    )
    is_median = (col("place") - coalesce("below", lit(0))).between(1, count)
    return ranked.filter(is_median).select(
        *pair_keys, *conditions, lead.alias("median_lead_seconds")
    )
