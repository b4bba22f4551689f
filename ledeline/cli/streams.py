"""Commands that run streaming jobs. Without ``--every`` they catch up and stop."""

import inspect
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from ledeline.cli.common import stop_words
from ledeline.functions.times import MINUTE
from ledeline.operators.lateness import ALLOWED_LATENESS
from ledeline.primitives.partitioning import limit_scan_size
from ledeline.sources.inputs import input_path, read_input, stream_input
from ledeline.sources.landing import many_small_files, stream_landing
from ledeline.sources.text_service import call_service, get_configured_service
from ledeline.streaming import alerts, arrivals, heavy_words, topic, totals, windows
from ledeline.streaming.dashboard import LiveDashboard
from ledeline.streaming.live import LiveCounts
from ledeline.streaming.runner import RunConfig, await_all, write_stream_to_files

# Each job's table, the function that starts it, and the stop list that it takes, if any.
STREAM_JOBS = {
    "source-counts": (totals.source_count_table, totals.start_source_counts, None),
    "source-hours": (totals.source_hour_table, totals.start_source_hours, None),
    "word-counts": (totals.word_count_table, totals.start_word_counts, "short"),
    "word-board": (totals.word_board_table, totals.start_word_board, "short"),
    "word-summary": (
        heavy_words.word_summary_table,
        heavy_words.start_word_summary,
        "short",
    ),
    "window-counts": (windows.window_count_table, windows.start_window_counts, None),
    "window-words": (windows.window_word_table, windows.start_window_words, "short"),
    "recent-keywords": (
        windows.recent_keyword_table,
        windows.start_recent_keywords,
        "long",
    ),
    "word-bursts": (windows.word_burst_table, windows.start_word_bursts, "long"),
    "new-headlines": (arrivals.new_headline_table, arrivals.start_new_headlines, None),
    "pickups": (arrivals.pickup_table, arrivals.start_pickups, None),
    "breaking-words": (
        arrivals.breaking_word_table,
        arrivals.start_breaking_words,
        "long",
    ),
    "title-edits": (alerts.title_edit_table, alerts.start_title_edits, None),
    "silent-feeds": (alerts.silence_table, alerts.start_silent_feeds, None),
}


def live(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    checkpoint: str,
    data: str | None = None,
    stop_list: str = "short",
    window: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    max_files: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Keep the tables by_source, by_window and top_words up to date with the landing folder."""
    stop = stop_words(spark, data, stop_list)
    run = RunConfig(checkpoint, every)
    with many_small_files(spark, landing):
        LiveCounts(spark, output).run(landing, run, stop, window, lateness, max_files)


def store(
    spark: SparkSession,
    *,
    landing: str,
    data: str,
    checkpoint: str,
    max_files: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Stream the landed files into the headlines table, each file exactly once."""
    landed = stream_landing(spark, landing, max_files)
    with many_small_files(spark, landing):
        await_all(
            [
                write_stream_to_files(
                    landed, input_path(data, "headlines"), RunConfig(checkpoint, every)
                )
            ]
        )


def stream(
    spark: SparkSession,
    job: str,
    *,
    data: str,
    output: str,
    checkpoint: str,
    window: timedelta | None = None,
    lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> None:
    """Run one streaming job over the headlines table as it grows."""
    open_table, start, stop_list = STREAM_JOBS[job]
    accepted = inspect.signature(start).parameters
    given = {"width": window, "lateness": lateness}
    settings = {name: value for name, value in given.items() if value is not None}
    if not settings.keys() <= accepted.keys():
        raise SystemExit(f"{job} has no such window or lateness to set")
    if stop_list:
        settings["stop"] = stop_words(spark, data, stop_list)
    if "feeds" in accepted:
        settings["feeds"] = read_input(spark, data, "feeds")
    headlines = stream_input(spark, data, "headlines")
    table = open_table(spark, output)
    with limit_scan_size(spark):
        await_all([start(headlines, RunConfig(checkpoint, every), table, **settings)])


def serve(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    checkpoint: str,
    data: str | None = None,
    stop_list: str = "long",
    every: timedelta | None = None,
) -> None:
    """Count the landing folder, and publish panels and a summary after every micro-batch."""
    ask = partial(call_service, service=get_configured_service(spark), parallel_calls=1)
    job = LiveDashboard(spark, output)
    stop = stop_words(spark, data, stop_list)
    with many_small_files(spark, landing):
        await_all(
            [
                job.start(
                    stream_landing(spark, landing),
                    RunConfig(checkpoint, every),
                    stop,
                    ask,
                )
            ]
        )


def consume(
    spark: SparkSession,
    name: str,
    *,
    brokers: str,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> None:
    """Store the headlines of a Kafka topic. Needs Spark's Kafka connector on the class path."""
    messages = topic.read_topic(spark, brokers, name)
    table = topic.headline_table(spark, output)
    await_all([topic.start_topic_ingest(messages, RunConfig(checkpoint, every), table)])


COMMANDS = (live, serve, store, stream, consume)
