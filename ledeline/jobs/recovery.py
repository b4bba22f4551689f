"""Recover entries from raw binary feed documents that may be slightly malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledeline.functions.encodings import detect_encoding, decode_document
from ledeline.functions.evaluation import pushdown_barrier
from ledeline.operators.entries import summarize_polls, explode_polls
from ledeline.sources.table import LoadId, Table


class RecoveredFeeds:
    """Recovered feed entries and a log of recovery failures, stored in a single write."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """poll_id bigint, entry_no int, encoding string, title string, link string,
                    published string, updated string, feed_format string, is_lost boolean"""
        self._table = Table(spark, path, schema)

    def recover(self, documents: DataFrame, load_id: LoadId | None = None) -> bool:
        """Parse and store entries from rows of ``poll_id`` and binary ``content``.

        Return False if this load was already applied.
        """
        content = col("content")
        polls = documents.select(
            "poll_id",
            detect_encoding(content).alias("encoding"),
            pushdown_barrier(decode_document(content)).alias("payload"),
        )
        return self._table.add(explode_polls(polls), load_id)

    def entries(self) -> DataFrame:
        """Return every fully parsed entry with its document's ``encoding``."""
        parsed_entries = self._table.read().filter(col("entry_no").isNotNull())
        return parsed_entries.drop("feed_format", "is_lost")

    def problems(self) -> DataFrame:
        """Return polls that produced no entries or contained unrecoverable ones."""
        return summarize_polls(self._table.read(), ["poll_id"]).filter(
            col("problem").isNotNull()
        )
