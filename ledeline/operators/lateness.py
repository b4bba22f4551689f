"""Measure the impact of watermarks using stored headlines and their landing batches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from ledeline.functions.times import (
    MINUTE,
    floor_time,
    to_micros,
    seconds_between,
    add_duration,
    utc_date,
)
from ledeline.primitives.ordered import Ordering, max_before
from ledeline.sources.scratch import materialize

# Watermark delay: how far behind the maximum event time the windowed counts still accept rows.
ALLOWED_LATENESS = 2 * MINUTE


def _compute_batch_horizons(df: DataFrame) -> DataFrame:
    """Return the max event time of each batch N (``newest``) and through batch N-2 (``horizon``).

    A stream filters late rows using the previous micro-batch's watermark, which is itself
    computed from the batches before that one.
    """
    batches = df.groupBy("batch_id").agg(F.max("ts").alias("newest"))
    batch_order = Ordering([], ["batch_id"])
    prior_max = batch_order.accumulate(batches, seen=max_before(col("newest")))
    horizons = batch_order.accumulate(prior_max, horizon=max_before(col("seen")))
    return materialize(horizons.select("batch_id", "newest", "horizon"))


def _flag_late_rows(
    headlines: DataFrame, width: timedelta, lateness: timedelta
) -> DataFrame:
    """Return rows with an event time, adding the batch's ``watermark`` and an ``is_late`` flag."""
    return (
        headlines.filter(col("ts").isNotNull())
        .join(_compute_batch_horizons(headlines), "batch_id")
        .withColumn("watermark", add_duration("horizon", -lateness))
        .withColumn(
            "is_late", add_duration(floor_time("ts", width), width) <= col("watermark")
        )
    )


def late_row_audit(
    headlines: DataFrame,
    width: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count, per source, the rows a windowed count would drop and the titles it would never see."""
    all_dropped = col("title").isNotNull() & (col("dropped") == col("timed"))
    return (
        _flag_late_rows(headlines, width, lateness)
        .groupBy("source", "title")
        .agg(count("*").alias("timed"), count_if("is_late").alias("dropped"))
        .groupBy("source")
        .agg(
            F.sum("timed").alias("timed_rows"),
            F.sum("dropped").alias("dropped_rows"),
            count_if(all_dropped).alias("lost_titles"),
        )
    )


def lateness_tradeoff(
    headlines: DataFrame,
    window_minutes: Sequence[int] = (1, 60),
    delay_minutes: Sequence[int] = (2, 10, 120, 1440),
) -> DataFrame:
    """Count dropped, emitted and pending rows for each window duration and watermark delay."""
    setting_cols = ["window_minutes", "delay_minutes"]

    def explode_settings(df: DataFrame) -> DataFrame:
        with_widths = df.withColumn(
            "window_minutes", explode(lit(list(window_minutes)))
        )
        return with_widths.withColumn(
            "delay_minutes", explode(lit(list(delay_minutes)))
        )

    minute_counts = materialize(
        headlines.groupBy("batch_id", floor_time("ts", MINUTE).alias("minute"))
        .agg(count("*").alias("count"), F.max("ts").alias("ts"))
        .drop("minute")
    )
    horizons = _compute_batch_horizons(minute_counts)
    width, delay = (col(name).cast("long") * to_micros(MINUTE) for name in setting_cols)
    event_micros = unix_micros("ts")
    closes_at = timestamp_micros(
        event_micros - pmod(event_micros, width) + width + delay
    )
    is_late = col("closes_at") <= col("horizon")
    windows = (
        explode_settings(
            minute_counts.filter(col("ts").isNotNull()).join(horizons, "batch_id")
        )
        .withColumn("closes_at", closes_at)
        .groupBy(*setting_cols, "closes_at")
        .agg(
            F.sum(when(is_late, col("count"))).alias("dropped"),
            F.sum(when(is_late, 0).otherwise(col("count"))).alias("kept"),
        )
        .withColumn(
            "closed", col("closes_at") <= horizons.agg(F.max("newest")).scalar()
        )
    )
    is_closed = col("closed")
    accepted_count = col("kept")
    totals = windows.groupBy(*setting_cols).agg(
        F.sum("dropped").alias("dropped_rows"),
        F.sum(when(is_closed, accepted_count)).alias("emitted_rows"),
        F.sum(when(~is_closed, accepted_count)).alias("pending_rows"),
        count_if(is_closed & (accepted_count > 0)).alias("emitted_windows"),
    )
    settings = explode_settings(headlines.sparkSession.range(1)).drop("id")
    return settings.join(totals, setting_cols, "left").fillna(0)


def fast_clocks(
    headlines: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Summarize rows dated more than ``lateness`` after they landed, per source and landing day.

    These rows advance the watermark into the future, so on-time rows are treated as late.
    """
    return (
        headlines.filter(col("ts") > add_duration("landed_at", lateness))
        .groupBy("source", utc_date("landed_at").alias("day"))
        .agg(
            count("*").alias("rows_ahead"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(seconds_between("landed_at", "ts")).alias("max_lead_seconds"),
        )
    )
