"""Backfill streaming window counts that dropped late rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledeline.functions.times import MINUTE, add_duration
from ledeline.operators.counts import count_by_window
from ledeline.operators.lateness import ALLOWED_LATENESS
from ledeline.sources.scratch import materialize
from ledeline.sources.table import Table


def repair_windows(
    table: Table,
    headlines: DataFrame,
    width: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Recount closed windows, upsert the corrections into the table and return them.

    Open windows are left to the stream, which must be stopped during the backfill. Counts are
    never decreased. Raises ``RuntimeError`` if the table still differs from the recount, which
    means rows are missing from ``headlines`` or were double-counted.
    """
    is_closed = (
        add_duration("window_end", lateness) <= headlines.agg(F.max("ts")).scalar()
    )
    batch_counts = materialize(count_by_window(headlines, width).filter(is_closed))
    streamed_counts = table.read().select(
        "window_start", col("count").alias("streamed_count")
    )
    action = when(col("streamed_count").isNull(), "insert").otherwise("update")
    repairs = materialize(
        batch_counts.join(streamed_counts, "window_start", "left")
        .withColumn("action", action)
        .fillna({"streamed_count": 0})
        .filter(col("streamed_count") < col("count"))
    )
    if not repairs.isEmpty():
        table.add(repairs)
    reconciliation = (
        batch_counts.unionByName(table.read())
        .groupBy(*batch_counts.columns)
        .agg(count("*").alias("n"))
    )
    if not reconciliation.filter(col("n") != 2).isEmpty():
        raise RuntimeError(
            f"{table.path} differs from the recount even after the repair"
        )
    return repairs.select(
        "window_start", "streamed_count", col("count").alias("repaired_count"), "action"
    )
