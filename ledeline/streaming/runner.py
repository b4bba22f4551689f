"""Helpers to start streaming queries, write them to sinks and await their termination."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass, replace
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledeline.functions.times import to_micros
from ledeline.session import SHUFFLE_PARTITIONS, is_local, session_settings
from ledeline.sources.files import SharedPath
from ledeline.sources.scratch import scratch_scope
from ledeline.sources.table import LoadId, Table

STATE_PARTITIONS = "spark.ledeline.statePartitions"

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Defaults that the session config can override. RocksDB keeps state off-heap and uploads only
# changelogs. Session windows are merged before the shuffle to pre-aggregate hot keys.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = Lock()


@dataclass(frozen=True)
class RunConfig:
    """Runtime configuration for a streaming job.

    ``interval`` is the trigger interval. If unset, the job processes the available data and stops.
    ``state_partitions`` is fixed by a checkpoint's first run; see ``partitions`` for its default.
    ``flush`` enables no-data micro-batches, which close windows that the watermark has passed.
    ``after_batch`` is called after each micro-batch's table writes.
    """

    checkpoint: str
    interval: timedelta | None = None
    state_partitions: int | None = None
    flush: bool = True
    after_batch: Callable[[], None] | None = None

    def part(self, name: str) -> RunConfig:
        """Return a copy with a checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def partitions(self, spark: SparkSession) -> int:
        """Return ``state_partitions``, falling back to the session's ``STATE_PARTITIONS``.

        If neither is set, use the shuffle partition count, capped at one per core in local mode.
        """
        default_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        if is_local(spark):
            default_partitions = min(
                default_partitions, spark.sparkContext.defaultParallelism
            )
        return self.state_partitions or int(
            spark.conf.get(STATE_PARTITIONS, str(default_partitions))
        )

    def for_few_keys(self, spark: SparkSession) -> RunConfig:
        """Return a copy with a quarter of the state partitions, to write fewer files per batch."""
        return replace(self, state_partitions=math.ceil(self.partitions(spark) / 4))


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def _build_settings(spark: SparkSession, run: RunConfig) -> Mapping[str, str]:
    defaults = dict(_DEFAULTS)
    if SharedPath(spark, run.checkpoint).is_local():
        # On a local file system, the default manager spawns a process for every rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(run.flush).lower()
    settings[SHUFFLE_PARTITIONS] = str(run.partitions(spark))
    return settings


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: RunConfig
) -> StreamingQuery:
    if run.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval_text(run.interval))
    with _START_LOCK, session_settings(spark, _build_settings(spark, run)):
        return writer.option("checkpointLocation", run.checkpoint).start()


def write_stream_to_files(df: DataFrame, path: str, run: RunConfig) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    if run.after_batch:
        raise ValueError(
            "a file sink cannot call back after a micro-batch; write to a table"
        )
    return _start_query(
        df.sparkSession, df.writeStream.format("parquet").option("path", path), run
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, LoadId], None],
    run: RunConfig,
    output_mode: str = "append",
    adds_to: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and the load ID that its table writes must use.

    A failed micro-batch is replayed with the same load ID. In a stateful query, ``handler`` must
    consume the whole batch even on replay, because that commits the state. Small directories that
    accumulate in the ``adds_to`` tables are compacted between micro-batches.
    """
    # Streaming pins the shuffle partition count and disables AQE; restore both for batch steps.
    overridden_keys = (SHUFFLE_PARTITIONS, "spark.sql.adaptive.enabled")
    batch_settings = {name: df.sparkSession.conf.get(name) for name in overridden_keys}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        load_id = LoadId(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with session_settings(spark, batch_settings), scratch_scope(spark):
            handler(batch_df, load_id)
        for table in adds_to:
            table.compact()
        if run.after_batch:
            run.after_batch()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, run)


def read_batch_watermark(spark: SparkSession, run: RunConfig, batch_id: int) -> int:
    """Return a micro-batch's watermark in microseconds, or 0 before the first batch.

    Spark does not expose it to sinks, but writes it to the offset log before the batch starts.
    """
    if batch_id < 0:
        return 0
    log_entry = SharedPath(spark, f"{run.checkpoint}/offsets/{batch_id}").read_text()
    return json.loads(log_entry.splitlines()[1])["batchWatermarkMs"] * 1000


def drain(batch_df: DataFrame) -> None:
    """Consume a replayed micro-batch to commit its state without writing any output."""
    batch_df.write.format("noop").mode("append").save()


def write_stream_to_table(
    df: DataFrame,
    table: Table,
    run: RunConfig,
    output_mode: str = "append",
    finish: Callable[[DataFrame], DataFrame] | None = None,
    carry: (
        Callable[[DataFrame, LoadId], AbstractContextManager[DataFrame]] | None
    ) = None,
) -> StreamingQuery:
    """Write each micro-batch to a table exactly once, after the optional ``finish`` transform.

    Use ``carry`` to buffer rows for later micro-batches. It returns a context manager that yields
    the rows ready for output and exits after they are written.
    """

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with carry(batch_df, load_id) if carry else nullcontext(batch_df) as ready_df:
            if not table.add(finish(ready_df) if finish else ready_df, load_id):
                drain(batch_df)

    return for_each_batch(df, write_batch, run, output_mode, [table])


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise.

    If ``queries`` starts them lazily, a startup failure also stops those already started.
    """
    with ExitStack() as cleanup:
        active_queries = []
        for query in queries:
            cleanup.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.2)
            ]
