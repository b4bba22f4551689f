"""Compact small landing files into a few large Parquet files per landing date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ledeline.functions.json_lines import HEADLINE_SCHEMA
from ledeline.functions.times import utc_date
from ledeline.operators.landing_archive import RECORD, parse_file_lines, is_batch_file
from ledeline.primitives.partitioning import spread
from ledeline.sources.loads import find_unprocessed_rows
from ledeline.sources.scratch import scratch_scope
from ledeline.sources.table import Table

_COMPACTED_FILE = "done_file"


class CompactedLanding:
    """Compacted records from archived batch files, with a manifest of their source files.

    Both are stored as partitions of one table, so each run commits them atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"kind string, landing_date date, file_id bigint, {HEADLINE_SCHEMA}"
        self._table = Table(spark, path, schema, partition_by=["kind", "landing_date"])

    def compact(self, files: DataFrame) -> bool:
        """Append records from files not yet compacted. Return False if there are no new files."""
        batch_files = files.filter(is_batch_file())
        with scratch_scope(files.sparkSession):
            new_files = find_unprocessed_rows(
                batch_files, self.done_files(), "file_id", "written_at"
            )
            if new_files is None:
                return False
            pending = new_files.withColumn("landing_date", utc_date("written_at"))
            records = parse_file_lines(spread(pending)).filter(col("kind") == RECORD)
            manifest = pending.withColumns(
                {"kind": lit(_COMPACTED_FILE), "ts": col("written_at")}
            )
            rows = records.unionByName(manifest, allowMissingColumns=True)
            # Rebalance so small date partitions get one file and large ones are split evenly.
            return self._table.add(rows.hint("rebalance", "kind", "landing_date"))

    def done_files(self) -> DataFrame:
        """Return the ``file_id`` and ``written_at`` of every compacted file."""
        manifest = self._table.read().filter(col("kind") == _COMPACTED_FILE)
        return manifest.select("file_id", col("ts").alias("written_at"))

    def records(self) -> DataFrame:
        """Return the headline records with their ``landing_date`` and ``file_id``."""
        return self._table.read().filter(col("kind") == RECORD).drop("kind")

    def inventory(self) -> DataFrame:
        """Return record, file and title counts and the time range per landing date and source."""
        by_date_and_source = self.records().groupBy("landing_date", "source")
        return by_date_and_source.agg(
            count("*").alias("records"),
            count_distinct("file_id").alias("input_files"),
            count("title").alias("titled"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
