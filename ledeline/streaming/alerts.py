"""Streaming alerts for title edits and silent feeds. Input must arrive in landing order.

Both jobs store state in a table, because a per-key stateful function would send all rows of a
hot key to one task. State and alert writes are ordered so that retries are idempotent: a
micro-batch rerun after a failure produces the same alerts and writes no duplicates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.times import HOUR, floor_time, add_duration
from ledeline.operators.articles import filter_changed_titles, count_landings
from ledeline.operators.sightings import ARTICLE_KEY, filter_article_rows
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.runner import RunConfig, for_each_batch


def title_edit_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_title_edits``."""
    schema = "source string, url string, changed_at timestamp, old_title string, new_title string"
    return Table(spark, path, schema)


def start_title_edits(
    headlines: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Append an event whenever an article lands with a changed title.

    The state table holds one row per article with its current title.
    """
    schema = "source string, url string, landed_at timestamp, title string"
    state_table = Table(
        headlines.sparkSession, f"{run.checkpoint}/titles", schema, key=ARTICLE_KEY
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if state_table.has(load_id):
            return
        incoming_df = filter_article_rows(batch_df).select(
            *state_table.schema.names, lit(True).alias("is_new")
        )
        counts_df = count_landings(incoming_df)
        existing_df = state_table.matching(counts_df).withColumn("is_new", lit(False))
        changes_df = filter_changed_titles(
            incoming_df.unionByName(existing_df), counts_df
        ).filter("is_new")
        edits_df = changes_df.filter(col("old_title").isNotNull())
        table.add(
            edits_df.withColumnsRenamed(
                {"landed_at": "changed_at", "title": "new_title"}
            ),
            load_id,
        )
        latest = F.max(struct("landed_at", "title")).alias("latest")
        state_table.add(
            changes_df.groupBy(*ARTICLE_KEY).agg(latest).select("*", "latest.*"),
            load_id,
        )

    return for_each_batch(headlines, process_batch, run, adds_to=[table, state_table])


def silence_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_silent_feeds``."""
    schema = "source string, silent_since timestamp, resumed_at timestamp"
    return Table(spark, path, schema, key=["source", "silent_since"])


def start_silent_feeds(
    headlines: DataFrame, run: RunConfig, table: Table, silence: timedelta = 6 * HOUR
) -> StreamingQuery:
    """Upsert an alert when a source has been inactive for longer than ``silence``.

    ``resumed_at`` is null until the source resumes. Inactivity is measured against the latest
    landing time across all sources, so a replay produces the same alerts as the live run.
    """
    state_table = silence_table(headlines.sparkSession, f"{run.checkpoint}/pauses")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        last_seen_df = (
            state_table.read().filter(col("resumed_at").isNull()).drop("resumed_at")
        )
        # Gaps within a ``silence``-wide bucket cannot exceed the threshold, so only each
        # bucket's first and last timestamps matter.
        buckets_df = (
            batch_df.select("source", "landed_at")
            .union(last_seen_df)
            .groupBy("source", floor_time("landed_at", silence).alias("slot"))
            .agg(
                F.min("landed_at").alias("first_at"),
                F.max("landed_at").alias("silent_since"),
            )
        )
        resumed_at = lead("first_at").over(Window.partitionBy("source").orderBy("slot"))
        state_table.replace(buckets_df.withColumn("resumed_at", resumed_at), load_id)

        gaps_df = state_table.read()
        gap_end = coalesce("resumed_at", gaps_df.agg(F.max("silent_since")).scalar())
        exceeds_threshold = gap_end > add_duration("silent_since", silence)
        table.add(
            gaps_df.filter(col("source").isNotNull() & exceeds_threshold), load_id
        )

    return for_each_batch(headlines, process_batch, run, adds_to=[table])
