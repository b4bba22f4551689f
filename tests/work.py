"""Test helpers for collecting task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class TaskMetricsSummary:
    """Metric totals across all tasks, plus the peak memory and input rows of any single task."""

    tasks: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    result_bytes: int = 0
    most_memory: int = 0
    most_rows_read: int = 0

    def add(self, task_metrics: dict) -> None:
        self.tasks += 1
        self.shuffled_rows += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        self.written_rows += task_metrics["Output Metrics"]["Records Written"]
        self.result_bytes += task_metrics["Result Size"]
        self.most_memory = max(self.most_memory, task_metrics["Peak Execution Memory"])
        self.most_rows_read = max(
            self.most_rows_read, task_metrics["Input Metrics"]["Records Read"]
        )


def create_large_input_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and full-size file splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetricsSummary]:
    """Collect task metrics for the enclosed block. The yielded summary is populated on exit."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    metrics = TaskMetricsSummary()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "work").open() as event_log:
            for event in map(json.loads, event_log):
                if event.get("Task Metrics"):
                    metrics.add(event["Task Metrics"])
