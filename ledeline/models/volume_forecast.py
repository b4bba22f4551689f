"""Forecasting each source's new headlines per hour of the next day.

A source's mean for each hour of the day is split into its overall level, a slow daily swing and
the hour's own detail. Swing and detail are each kept only as far as they stand out from the
day-to-day noise (James-Stein shrinkage). So a quiet source gets a flat forecast, and a busy one
its full daily rhythm.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
)

from ledeline.functions.times import DAY, HOUR, floor_time, to_micros, seconds_between
from ledeline.operators.trends import compute_hourly_volume
from ledeline.sources.scratch import materialize

_HOURS_PER_DAY = 24

# Width in hours of the centred moving average used for the seasonal component.
_SWING_HOURS = 5


def forecast_day(history: DataFrame, days: Column) -> DataFrame:
    """Return a ``forecast`` per source and ``hour`` of the day.

    ``history`` is the output of ``compute_hourly_volume`` over ``days`` days.
    """
    hour = pmod(
        floor(unix_micros("hour_start") / to_micros(HOUR)), lit(_HOURS_PER_DAY)
    ).cast("int")
    profiles = (
        history.groupBy("source", hour.alias("hour"))
        .agg(F.sum("count").alias("total"), F.sum(F.pow("count", 2)).alias("squares"))
        .groupBy("source")
        .agg(
            map_from_entries(collect_list(struct("hour", "total"))).alias("totals"),
            F.sum("squares").alias("squares"),
        )
        .withColumn("days", days)
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
    )

    def mean_at(offset: int) -> Column:
        total = try_element_at(
            "totals", pmod(col("hour") + offset, lit(_HOURS_PER_DAY))
        )
        return coalesce(total, lit(0)) / col("days")

    source_window = Window.partitionBy("source")
    mean, moving_avg, level, n = map(col, ["mean", "smooth", "level", "days"])
    offsets = range(-(_SWING_HOURS // 2), _SWING_HOURS // 2 + 1)
    sum_sq_dev = col("squares") / _HOURS_PER_DAY - n * avg(mean * mean).over(
        source_window
    )
    # Sample variance is undefined for a single day, so assume it equals the level (Poisson).
    noise_var = coalesce(try_divide(greatest(sum_sq_dev, lit(0)), n - 1), level) / n

    def shrink(component: Column, noise_share: float) -> Column:
        shrinkage = try_divide(
            noise_var * noise_share, avg(component * component).over(source_window)
        )
        return component * greatest(1 - shrinkage, lit(0))

    seasonal = shrink(moving_avg - level, 1 / _SWING_HOURS - 1 / _HOURS_PER_DAY)
    residual = shrink(mean - moving_avg, 1 - 1 / _SWING_HOURS)
    return (
        profiles.withColumn("mean", mean_at(0))
        .withColumn("smooth", sum(map(mean_at, offsets)) / len(offsets))
        .withColumn("level", avg(mean).over(source_window))
        .select(
            "source",
            "hour",
            greatest(level + seasonal + residual, lit(0)).alias("forecast"),
        )
    )


def backtest(headlines: DataFrame) -> DataFrame:
    """Hold out the last landing day and return its forecast alongside the ``actual`` counts."""
    first_day, last_day = (
        floor_time(agg_func("landed_at"), DAY) for agg_func in (F.min, F.max)
    )
    span = headlines.agg(
        unix_micros(last_day), seconds_between(first_day, last_day)
    ).head()
    cutoff_micros = lit(span[0]).cast("long")
    volume = materialize(compute_hourly_volume(headlines))
    history = volume.filter(col("hour_start") < timestamp_micros(cutoff_micros))
    hour_start = timestamp_micros(
        cutoff_micros + col("hour").cast("long") * to_micros(HOUR)
    )
    return (
        forecast_day(history, lit(span[1]) / DAY.total_seconds())
        .withColumn("hour_start", hour_start)
        .join(volume, ["source", "hour_start"], "left")
        .select(
            "source",
            "hour_start",
            coalesce("count", lit(0)).alias("actual"),
            "forecast",
        )
    )
