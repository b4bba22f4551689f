"""Streaming job that computes source, minute and word counts from one landing folder."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.times import MINUTE
from ledeline.operators.lateness import ALLOWED_LATENESS
from ledeline.operators.words import StopList
from ledeline.sources.landing import stream_landing
from ledeline.streaming import totals, windows
from ledeline.streaming.runner import RunConfig, await_all

TABLES = ("by_source", "by_window", "top_words")


class LiveCounts:
    """Maintains the ``by_source``, ``by_window`` and ``top_words`` tables in one output folder.

    Any session can open the folder and read the tables while the job runs.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.by_source = totals.source_count_table(spark, f"{output}/by_source")
        self.by_window = windows.window_count_table(spark, f"{output}/by_window")
        self.top_words = totals.word_count_table(spark, f"{output}/top_words")

    def run(
        self,
        landing_path: str,
        run: RunConfig,
        stop: StopList,
        width: timedelta = MINUTE,
        lateness: timedelta = ALLOWED_LATENESS,
        max_files: int | None = None,
    ) -> None:
        """Update the counts from unprocessed landing files. The job fails if any query fails.

        While it runs, temp views named after the tables expose the latest totals in this session.
        """
        headlines = stream_landing(self._spark, landing_path, max_files)
        totals_config = self._refreshing(run.part("totals"), "by_source", "top_words")
        windows_config = self._refreshing(run.part("by_window"), "by_window")
        self.create_views()

        def start_queries() -> Iterator[StreamingQuery]:
            yield windows.start_window_counts(
                headlines, windows_config, self.by_window, width, lateness
            )
            yield totals.start_source_and_word_counts(
                headlines, totals_config, self.by_source, self.top_words, stop
            )

        await_all(start_queries())

    def create_views(self, table_names: Sequence[str] = TABLES) -> None:
        """Register each table's current snapshot as a temp view with the same name."""
        for name in table_names:
            getattr(self, name).read().createOrReplaceTempView(name)

    def _refreshing(self, run: RunConfig, *table_names: str) -> RunConfig:
        def refresh_views() -> None:
            self.create_views(table_names)
            if run.after_batch:
                run.after_batch()

        return replace(run, after_batch=refresh_views)
