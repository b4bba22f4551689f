"""Table maintenance commands. All are idempotent."""

import logging
import math
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from ledeline.functions.times import DAY, HOUR, MINUTE
from ledeline.jobs import merges
from ledeline.jobs.backfill import repair_windows
from ledeline.jobs.compaction import CompactedLanding
from ledeline.jobs.quarantine import LoadedLines, ValidatedHeadlines
from ledeline.jobs.retirement import retire_files, stream_checkpoints
from ledeline.jobs.storyline_tracking import StorylineTracker
from ledeline.jobs.summaries import PublishedSummaries
from ledeline.operators.lateness import ALLOWED_LATENESS
from ledeline.plans.common import read_headlines, read_stop_list
from ledeline.sources.inputs import append_input, has_input, read_input
from ledeline.sources.landing import read_landing_files
from ledeline.sources.loads import filter_by_completed_day, find_unprocessed_rows
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.windows import window_count_table

logger = logging.getLogger(__name__)


def archive(spark: SparkSession, *, landing: str, data: str) -> None:
    """Append new and overwritten files from a landing folder to the landing_files table."""
    files = read_landing_files(spark, landing)
    if has_input(spark, data, "landing_files"):
        files = find_unprocessed_rows(
            files, read_input(spark, data, "landing_files"), "file_id", "written_at"
        )
    if files is not None:
        append_input(files, data, "landing_files")


def compact(spark: SparkSession, *, data: str, output: str) -> None:
    """Incrementally compact archived landing files into large Parquet files."""
    _log_update_status(
        CompactedLanding(spark, output).compact(
            read_input(spark, data, "landing_files")
        )
    )


def load(spark: SparkSession, *, data: str, day: date, output: str) -> None:
    """Load one day's archived landing files, quarantining invalid lines."""
    files = filter_by_completed_day(
        read_input(spark, data, "landing_files"), "written_at", day
    )
    _log_update_status(LoadedLines(spark, output).load(files, LoadId(str(day))))


def validate(spark: SparkSession, *, data: str, day: date, output: str) -> None:
    """Validate one landing day's headlines, quarantining invalid rows."""
    headlines = filter_by_completed_day(read_headlines(spark, data), "landed_at", day)
    _log_update_status(
        ValidatedHeadlines(spark, output).load(headlines, LoadId(str(day)))
    )


def merge_articles(spark: SparkSession, *, data: str, day: date, output: str) -> None:
    """Upsert one landing day's headlines into the current articles table."""
    headlines = filter_by_completed_day(read_headlines(spark, data), "landed_at", day)
    for articles, load_id in merges.build_article_loads(headlines):
        _log_update_status(
            merges.merge_articles(
                merges.article_table(spark, output), articles, load_id
            )
        )


def merge_words(spark: SparkSession, *, data: str, day: date, output: str) -> None:
    """Merge one landing day's headlines into the table of word counts per event day."""
    headlines = filter_by_completed_day(read_headlines(spark, data), "landed_at", day)
    for counts, load_id in merges.build_daily_word_loads(
        headlines, read_stop_list(spark, data)
    ):
        _log_update_status(
            merges.merge_daily_words(
                merges.daily_word_table(spark, output), counts, load_id
            )
        )


def merge_titles(spark: SparkSession, *, data: str, day: date, output: str) -> None:
    """Merge one landing day into the article title history. Days must be processed in order."""
    headlines = filter_by_completed_day(read_headlines(spark, data), "landed_at", day)
    _log_update_status(
        merges.update_title_history(
            merges.title_history_table(spark, output), headlines
        )
    )


def retire(
    spark: SparkSession,
    *,
    landing: str,
    checkpoint: str,
    output: str,
    keep: timedelta = DAY,
) -> None:
    """Clean up old landing files: archive consumed files and quarantine unexpected ones.

    A file is consumed once every stream checkpointed at or below --checkpoint has processed it.
    """
    checkpoints = stream_checkpoints(spark, checkpoint)
    retire_files(spark, landing, checkpoints, output, before=datetime.now(UTC) - keep)


def fold(spark: SparkSession, table: str) -> None:
    """Compact a table with no active writers into one folder, dropping superseded rows."""
    _log_update_status(
        Table.open(spark, table).compact(fold_at=2, small_bytes=math.inf)
    )


def backfill(
    spark: SparkSession,
    table: str,
    *,
    data: str,
    window: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Backfill the windows that dropped late rows in a stopped stream's output table."""
    counts_table = window_count_table(spark, table)
    repaired_windows = repair_windows(
        counts_table, read_headlines(spark, data), window, lateness
    )
    logger.info("repaired %d windows", repaired_windows.count())


def publish(spark: SparkSession, *, data: str, output: str) -> None:
    """Publish the summary of each recorded call to the text service."""
    PublishedSummaries(spark, output).publish(read_input(spark, data, "summary_calls"))


def track(
    spark: SparkSession, *, data: str, output: str, period: timedelta = HOUR
) -> None:
    """Assign new titles to storylines and track the storylines across completed landing periods."""
    tracker = StorylineTracker(spark, output, period)
    _log_update_status(
        tracker.advance(read_headlines(spark, data), read_stop_list(spark, data))
    )


def _log_update_status(changed: bool) -> None:
    logger.info("the table is updated" if changed else "there was nothing new")


COMMANDS = (
    archive,
    compact,
    load,
    validate,
    merge_articles,
    merge_words,
    merge_titles,
    retire,
    fold,
    backfill,
    publish,
    track,
)
