"""Approximate aggregations that use small mergeable sketches to avoid large shuffles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from ledeline.functions.times import HOUR, floor_time, seconds_between, utc_date
from ledeline.operators.words import StopList, explode_words
from ledeline.sources.table import Table

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def url_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of ``build_url_sketches``."""
    return Table(
        spark, path, "source string, day date, row_count bigint, sketch binary"
    )


def build_url_sketches(headlines: DataFrame) -> DataFrame:
    """Count rows with a URL and build an HLL sketch of the URLs, per source and landing day."""
    return (
        headlines.filter(col("source").isNotNull() & (col("url") != ""))
        .groupBy("source", utc_date("landed_at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("url", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_url_sketches`` output by source and day, by each alone, and overall.

    A null ``source`` or ``day`` marks a total over all values of that column.
    """
    agg_exprs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("url_estimate"),
    ]
    groups = sketches.groupingSets(
        [["source", "day"], ["source"], ["day"]], "source", "day"
    )
    # Aggregate the grand total separately, since a grouping set returns no row for empty input.
    return groups.agg(*agg_exprs).unionByName(
        sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def estimate_vocabulary_growth(headlines: DataFrame, stop: StopList) -> DataFrame:
    """Count word occurrences and estimate hourly and cumulative distinct words by landing hour."""
    titles = headlines.groupBy(
        floor_time("landed_at", HOUR).alias("hour_start"), "title"
    ).count()
    hourly_sketches = (
        explode_words(titles, stop)
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("occurrences"),
            hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )
    # This unpartitioned window holds one sketch per hour: 70 MB per year regardless of volume.
    running_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    estimates = hourly_sketches.select(
        "hour_start",
        "occurrences",
        hll_sketch_estimate("sketch").alias("hour_words"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "total_words"
        ),
    )
    # Estimates can fluctuate but vocabulary size never decreases, so take the running maximum.
    return estimates.withColumn(
        "total_words", F.max("total_words").over(running_window)
    )


def estimate_row_age_quantiles(headlines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of row age at landing time, per source."""
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    age = seconds_between("ts", "landed_at")
    quantiles = percentile_approx(age, list(probabilities.values()), QUANTILE_ACCURACY)
    return (
        headlines.filter(col("ts").isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
