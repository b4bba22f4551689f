"""Load valid records and quarantine invalid ones with their origin or rejection reasons.

Each job reads its input once and commits valid and invalid rows atomically, as partitions of
one table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from ledeline.functions.json_lines import HEADLINE_COLUMNS, HEADLINE_SCHEMA
from ledeline.functions.text import is_blank
from ledeline.functions.times import MINUTE, add_duration
from ledeline.operators import landing_archive as archive
from ledeline.sources.inputs import SCHEMAS
from ledeline.sources.table import LoadId, Table


class LoadedLines:
    """Lines from archived batch files, parsed with the dashboard's permissive rules."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"kind string, file_id bigint, line_no int, line string, {HEADLINE_SCHEMA}"
        )
        self._table = Table(spark, path, schema, partition_by=["kind"])

    def load(self, files: DataFrame, load_id: LoadId | None = None) -> bool:
        """Append lines from the batch files in ``files``. Return False for a repeated load."""
        kind = col("kind")
        lines = archive.parse_file_lines(files.filter(archive.is_batch_file()))
        malformed_text = when(kind == archive.BAD_LINE, col("line"))
        non_blank_lines = lines.filter(kind != archive.BLANK).withColumn(
            "line", malformed_text
        )
        return self._table.add(non_blank_lines, load_id)

    def records(self) -> DataFrame:
        """Return the records parsed from lines containing a single JSON object."""
        return self._of_kind(archive.RECORD).select(
            "file_id", "line_no", *HEADLINE_COLUMNS
        )

    def bad_lines(self) -> DataFrame:
        """Return the raw text of quarantined lines: non-blank lines that failed to parse."""
        return self._of_kind(archive.BAD_LINE).select("file_id", "line_no", "line")

    def unreadable_files(self) -> DataFrame:
        """Return the IDs of files whose text could not be read."""
        return self._of_kind(archive.UNREADABLE).select("file_id")

    def _of_kind(self, kind: str) -> DataFrame:
        return self._table.read().filter(col("kind") == kind)


class ValidatedHeadlines:
    """Headlines validated against the poller's data contract."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"verdict string, {SCHEMAS['headlines']}, reasons array<string>"
        self._table = Table(spark, path, schema, partition_by=["verdict"])

    def load(
        self,
        headlines: DataFrame,
        load_id: LoadId | None = None,
        clock_skew: timedelta = 2 * MINUTE,
    ) -> bool:
        """Validate rows and append them with their ``verdict``. Return False for a repeated load.

        A row is rejected if its source, title or timestamp is missing, or if its event time is
        more than ``clock_skew`` after its landing time.
        """
        rejection_rules = {
            "no_source": col("source").isNull(),
            "no_title": is_blank("title"),
            "no_ts": col("ts").isNull(),
            "future_ts": col("ts") > add_duration("landed_at", clock_skew),
        }
        reasons = array_compact(
            array(*[when(rejection_rules[name], name) for name in rejection_rules])
        )
        verdict = when(size("reasons") == 0, "accepted").otherwise("rejected")
        validated = headlines.withColumn("reasons", reasons).withColumn(
            "verdict", verdict
        )
        return self._table.add(validated, load_id)

    def accepted(self) -> DataFrame:
        """Return the valid rows, using the ``headlines`` table schema."""
        return (
            self._table.read()
            .filter(col("verdict") == "accepted")
            .drop("verdict", "reasons")
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined rows with all their rejection ``reasons``."""
        return self._table.read().filter(col("verdict") == "rejected").drop("verdict")

    def report(self) -> DataFrame:
        """Count rows per source by failed check and verdict. A missing URL alone is allowed."""
        conditions = {
            "no_title": array_contains("reasons", "no_title"),
            "no_url": coalesce("url", lit("")) == "",
            "no_ts": array_contains("reasons", "no_ts"),
            "future_ts": array_contains("reasons", "future_ts"),
            "rejected": col("verdict") == "rejected",
            "accepted": col("verdict") == "accepted",
        }
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return (
            self._table.read()
            .groupBy("source")
            .agg(count("*").alias("row_count"), *counts)
        )
