"""Watermarked event-time windows. Each closed window is appended once and its state is evicted."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    sequence,
    session_window,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.digests import TOP_KEYWORDS
from ledeline.functions.times import HOUR, MINUTE, floor_time, to_micros, add_duration
from ledeline.operators.lateness import ALLOWED_LATENESS
from ledeline.operators.words import StopList, explode_words, leading
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.runner import (
    RunConfig,
    read_batch_watermark,
    interval_text,
    write_stream_to_table,
)

# Spark's watermark starts at the Unix epoch, so events before 1970 would always be late.
# These queries shift event time forward by 2,000 years, which also shows in their progress reports.
_EVENT_TIME_OFFSET = timedelta(days=5 * 146_097)


def _with_watermark(headlines: DataFrame, lateness: timedelta) -> DataFrame:
    shifted_df = headlines.withColumn("ts", add_duration("ts", _EVENT_TIME_OFFSET))
    return shifted_df.withWatermark("ts", interval_text(lateness))


def _restore_event_time(time_column: Column | str) -> Column:
    return add_duration(time_column, -_EVENT_TIME_OFFSET)


def _window(time_column: str, width: timedelta) -> Column:
    return window(
        time_column, *map(interval_text, [width, width, _EVENT_TIME_OFFSET % width])
    )


def _count_per_window(df: DataFrame, width: timedelta, *keys: str) -> DataFrame:
    counts = df.groupBy(_window("ts", width), *keys).count()
    return counts.select(
        _restore_event_time("window.start").alias("window_start"),
        _restore_event_time("window.end").alias("window_end"),
        *keys,
        "count",
    )


def window_count_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_window_counts``, keyed so that backfills can upsert."""
    schema = "window_start timestamp, window_end timestamp, count bigint"
    return Table(spark, path, schema, key=["window_start"])


def start_window_counts(
    headlines: DataFrame,
    run: RunConfig,
    table: Table,
    width: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Count rows per tumbling window, dropping late rows whose window has closed."""
    counts = _count_per_window(_with_watermark(headlines, lateness), width)
    return write_stream_to_table(counts, table, run.for_few_keys(table.spark))


def window_word_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_window_words``."""
    schema = "window_start timestamp, window_end timestamp, word string, count bigint"
    return Table(spark, path, schema)


def start_window_words(
    headlines: DataFrame,
    run: RunConfig,
    table: Table,
    stop: StopList,
    width: timedelta = 10 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Count words per tumbling window. State is retained only for open windows."""
    words = explode_words(_with_watermark(headlines, lateness), stop)
    return write_stream_to_table(_count_per_window(words, width, "word"), table, run)


class _SlidingWordCounter:
    """Aggregates word counts from non-overlapping panes into sliding windows.

    The stream emits each pane once, when it closes. The pane is then buffered in a table in the
    checkpoint directory until every window that contains it has closed.
    """

    def __init__(
        self, spark: SparkSession, run: RunConfig, width: timedelta, slide: timedelta
    ):
        if not timedelta(0) < slide <= width:
            raise ValueError(f"windows of {width} cannot slide by {slide}")
        self.pane = timedelta(microseconds=math.gcd(to_micros(width), to_micros(slide)))
        self._spark = spark
        self._run = run
        self._width = width
        self._slide = slide
        self._held = window_word_table(spark, f"{run.checkpoint}/panes")

    @contextmanager
    def closing(self, batch_df: DataFrame, load_id: LoadId) -> Iterator[DataFrame]:
        """Yield word counts for the windows closed by this micro-batch of panes."""
        previous_cutoff = self._closed_until(load_id.number - 1)
        cutoff = self._closed_until(load_id.number)
        if previous_cutoff == cutoff or self.pane == self._width:
            # Either no pane has closed, or each pane is already a full window.
            yield batch_df
            return
        # Persist because the panes feed two tables and the stateful aggregation must run only once.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            panes = batch_df.unionByName(self._held.read())
            window_end = unix_micros("window_end")
            yield self._add_up(panes).filter(
                (window_end > previous_cutoff) & (window_end <= cutoff)
            )
            last_window_end = add_duration(
                floor_time("window_start", self._slide), self._width
            )
            self._held.replace(
                panes.filter(unix_micros(last_window_end) > cutoff), load_id
            )
        finally:
            batch_df.unpersist()

    def _closed_until(self, batch_id: int) -> int:
        """Return the end time of the latest closed pane after a micro-batch, in microseconds."""
        watermark = read_batch_watermark(self._spark, self._run, batch_id) - to_micros(
            _EVENT_TIME_OFFSET
        )
        return watermark - watermark % to_micros(self.pane)

    def _add_up(self, panes: DataFrame) -> DataFrame:
        """Sum pane counts per window, repartitioning before the explode to shuffle each count once.

        Frequent words do not cause skew, because each word has at most one row per pane.
        """
        first_start = floor_time(
            add_duration("window_start", self._slide - self._width), self._slide
        )
        step = lit(to_micros(self._slide))
        window_starts = sequence(
            unix_micros(first_start), unix_micros("window_start"), step
        )
        return (
            panes.repartition(self._run.partitions(self._spark), "word")
            .select(explode(window_starts).alias("start"), "word", "count")
            .groupBy(timestamp_micros("start").alias("window_start"), "word")
            .agg(F.sum("count").alias("count"))
            .withColumn("window_end", add_duration("window_start", self._width))
        )


def recent_keyword_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_recent_keywords``."""
    schema = "window_start timestamp, window_end timestamp, word string, count bigint, rank int"
    return Table(spark, path, schema)


def start_recent_keywords(
    headlines: DataFrame,
    run: RunConfig,
    table: Table,
    stop: StopList,
    width: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    k: int = TOP_KEYWORDS,
) -> StreamingQuery:
    """Append the top ``k`` words for each window of length ``width``, sliding by ``slide``.

    All counts for a window are emitted in the same micro-batch, so per-batch ranking is exact.
    """
    words = explode_words(_with_watermark(headlines, lateness), stop)
    counter = _SlidingWordCounter(table.spark, run, width, slide)
    panes = _count_per_window(words, counter.pane, "word")
    select_top_k = partial(leading, k=k, per=["window_start"])
    return write_stream_to_table(
        panes, table, run, finish=select_top_k, carry=counter.closing
    )


def word_burst_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_word_bursts``."""
    return Table(
        spark, path, "word string, first_ts timestamp, last_ts timestamp, count bigint"
    )


def start_word_bursts(
    headlines: DataFrame,
    run: RunConfig,
    table: Table,
    stop: StopList,
    quiet: timedelta = 30 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Group each word's occurrences into session windows (bursts) with gap duration ``quiet``."""
    bursts = (
        explode_words(_with_watermark(headlines, lateness), stop)
        .groupBy("word", session_window("ts", interval_text(quiet)))
        .agg(
            _restore_event_time(F.min("ts")).alias("first_ts"),
            _restore_event_time(F.max("ts")).alias("last_ts"),
            count("*").alias("count"),
        )
    )
    return write_stream_to_table(bursts, table, run)
