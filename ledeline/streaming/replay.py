"""Replay stored rows through a streaming job in their original arrival order.

Use this to backfill a streaming table or see how a job would have processed historical data.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.times import utc_date
from ledeline.primitives.partitioning import limit_scan_size, spread
from ledeline.sources.files import SharedPath
from ledeline.sources.loads import stage_loads, time_range_index
from ledeline.sources.scratch import scratch_scope
from ledeline.streaming.runner import RunConfig

StartJob = Callable[[DataFrame, RunConfig], StreamingQuery]


def replay(df: DataFrame, batch_number: Column, start_job: StartJob) -> None:
    """Run a job with one micro-batch per ``batch_number`` value, in ascending order.

    No empty micro-batches run in between. The job is stopped halfway through and resumed from
    its checkpoint, so a replay also verifies that its state survives a restart.
    """
    spark = df.sparkSession
    with scratch_scope(spark) as folder, limit_scan_size(spark):
        input_folder = folder / "inbox"
        input_folder.make_folder()
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        stream_df = reader.parquet(str(input_folder))
        run = RunConfig(f"{folder}/checkpoint", timedelta(0))

        def process_loads(
            pending_loads: list[tuple[int, SharedPath]], flush: bool
        ) -> None:
            # Move files only while the job is not listing its input, so it never sees a partial load.
            def publish_next_load() -> None:
                if pending_loads:
                    load_number, staged_folder = pending_loads.pop(0)
                    staged_folder.rename(input_folder / f"load_{load_number}")

            publish_next_load()
            query = start_job(
                stream_df, replace(run, flush=flush, after_batch=publish_next_load)
            )
            try:
                query.processAllAvailable()
            finally:
                query.stop()

        loads = stage_loads(df, batch_number)
        midpoint = len(loads) // 2
        process_loads(loads[:midpoint], flush=False)
        process_loads(loads[midpoint:], flush=True)


def _repartition_titles(headlines: DataFrame) -> DataFrame:
    """Repartition input that has a ``title`` column, so each micro-batch has several files."""
    return spread(headlines) if "title" in headlines.columns else headlines


def replay_by_day(headlines: DataFrame, start_job: StartJob) -> None:
    """Run a job with one micro-batch per UTC landing date."""
    replay(_repartition_titles(headlines), unix_date(utc_date("landed_at")), start_job)


def replay_in_parts(
    headlines: DataFrame, start_job: StartJob, num_batches: int = 3
) -> None:
    """Run a job in landing order, with micro-batches covering equal ranges of landing time."""
    replay(
        _repartition_titles(headlines),
        time_range_index(headlines, "landed_at", num_batches),
        start_job,
    )
