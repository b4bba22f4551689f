"""Commands that ingest headlines into a landing folder."""

import logging
from datetime import timedelta

from pyspark.sql import SparkSession

from ledeline.cli.common import run_periodically
from ledeline.jobs.ingest import ingest_polls, start_ingest
from ledeline.sources.inputs import append_input, read_input, stream_input
from ledeline.sources.landing import land_headlines
from ledeline.sources.polls import poll_feeds, read_feed_files
from ledeline.streaming.runner import RunConfig, await_all

logger = logging.getLogger(__name__)


def poll(
    spark: SparkSession, *, data: str, landing: str, every: timedelta | None = None
) -> None:
    """Fetch every registered feed, append the responses to feed_polls and ingest their entries."""
    caught_up = False

    # Rescan earlier polls only on startup and after a failure.
    def poll_and_ingest() -> None:
        nonlocal caught_up
        incremental, caught_up = caught_up, False
        polls = poll_feeds(read_input(spark, data, "feeds"))
        append_input(polls, data, "feed_polls")
        pending_polls = polls if incremental else read_input(spark, data, "feed_polls")
        logger.info("landed %d polls", ingest_polls(pending_polls, landing))
        caught_up = True

    run_periodically(spark, every, poll_and_ingest)


def ingest(
    spark: SparkSession, *, data: str, landing: str, checkpoint: str | None = None
) -> None:
    """Ingest entries from unprocessed polls into the landing folder.

    Reads only the files added to feed_polls since the last run. The default checkpoint is in the
    landing folder, so a second data folder ingested into it needs its own --checkpoint.
    """
    run_config = RunConfig(checkpoint or f"{landing}/_polls_read")
    await_all(
        [start_ingest(stream_input(spark, data, "feed_polls"), run_config, landing)]
    )


def ingest_files(spark: SparkSession, *, files: str, landing: str) -> None:
    """Ingest entries from feed documents fetched by another tool."""
    logger.info("landed %d files", ingest_polls(read_feed_files(spark, files), landing))


def export(spark: SparkSession, *, data: str, landing: str) -> None:
    """Export all stored headlines to a landing folder for replay or data exchange."""
    land_headlines(read_input(spark, data, "headlines"), landing)


COMMANDS = (poll, ingest, ingest_files, export)
