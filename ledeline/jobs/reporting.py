"""Batch checks, dashboard refreshes and the end-to-end feed reporting pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledeline.jobs.ingest import ingest_polls
from ledeline.jobs.summaries import with_summary_panel
from ledeline.operators.counts import SAMPLE_ROWS
from ledeline.operators.reports import (
    build_batch_report,
    build_dashboard_panels,
    build_feed_report,
    panels,
)
from ledeline.operators.words import StopList
from ledeline.sources.landing import (
    read_landing,
    read_landing_tolerantly,
    stream_landing,
)
from ledeline.sources.scratch import scratch_scope
from ledeline.sources.table import Table
from ledeline.sources.text_service import RequestHandler
from ledeline.streaming import totals
from ledeline.streaming.live import LiveCounts
from ledeline.streaming.runner import RunConfig, await_all, for_each_batch

logger = logging.getLogger(__name__)


def check_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory as the stream would, log a sample, and return the batch report."""
    records = read_landing(spark, landing_dir)
    for record in records.take(SAMPLE_ROWS):
        logger.info("sample: %s", record.asDict())
    return build_batch_report(records)


def panel_table(spark: SparkSession, path: str) -> Table:
    """Return the dashboard table. Each ``panel=`` partition is a standalone Parquet table."""
    schema = (
        "panel string, label string, window_start timestamp, count bigint, rank int"
    )
    return Table(spark, path, schema, partition_by=["panel"])


def refresh_dashboard(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    stop: StopList,
    ask: RequestHandler | None = None,
) -> DataFrame:
    """Rebuild all panels from the same files and atomically replace the previous panels.

    If the text service handler ``ask`` is provided, include a summary panel.
    """
    table = panel_table(spark, output_path)
    with scratch_scope(spark):
        panel_rows = build_dashboard_panels(
            read_landing_tolerantly(spark, landing_dir), stop
        )
        table.replace(with_summary_panel(panel_rows, ask) if ask else panel_rows)
    return table.read()


def refresh_live_dashboard(
    spark: SparkSession,
    live_dir: str,
    output_path: str,
    stop: StopList,
    ask: RequestHandler | None = None,
) -> None:
    """Rebuild the panels from the streaming job's counts, without reading landing files.

    The panels follow streaming semantics: malformed lines count toward the total, and only
    closed one-minute windows are shown.
    """
    live_counts = LiveCounts(spark, live_dir)
    table = panel_table(spark, output_path)
    with scratch_scope(spark):
        words = stop.exclude(live_counts.top_words.read())
        panel_rows = panels(
            live_counts.by_source.read(), live_counts.by_window.read(), words
        )
        table.replace(with_summary_panel(panel_rows, ask) if ask else panel_rows)


def report_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``run_feed_report``."""
    return Table(spark, path, "section string, label string, count bigint, rank int")


def run_feed_report(
    polls: DataFrame, feeds: DataFrame, stop: StopList, base_dir: str
) -> DataFrame:
    """Ingest new polls, stream the new files into the running counts, and publish the report.

    All state is stored under ``base_dir``, so later runs are incremental. If ``polls`` is a
    stream, the IDs of previously processed polls are not rescanned either.
    """
    spark = polls.sparkSession
    landing_dir = f"{base_dir}/landing"
    run_config = RunConfig(f"{base_dir}/checkpoints")
    polled_sources = Table(spark, f"{base_dir}/polled_sources", "source string")
    by_source = totals.source_count_table(spark, f"{base_dir}/by_source")
    by_word = totals.word_count_table(spark, f"{base_dir}/by_word")
    report = report_table(spark, f"{base_dir}/report")

    def ingest_batch(new_polls: DataFrame) -> None:
        polled_sources.replace(
            new_polls.select("source").union(polled_sources.read()).distinct()
        )
        ingest_polls(new_polls, landing_dir)

    if polls.isStreaming:
        await_all(
            [
                for_each_batch(
                    polls,
                    lambda batch, _: ingest_batch(batch),
                    RunConfig(f"{base_dir}/polls_read"),
                )
            ]
        )
    else:
        ingest_batch(polls)
    headlines = stream_landing(spark, landing_dir)
    await_all(
        [
            totals.start_source_and_word_counts(
                headlines, run_config, by_source, by_word, stop
            )
        ]
    )
    sources = feeds.select("source").union(polled_sources.read())
    with scratch_scope(spark):
        report.replace(build_feed_report(sources, by_source.read(), by_word.read()))
    return report.read()
