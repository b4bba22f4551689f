"""Running totals without a watermark, so late rows are never dropped.

The queries run in update mode and upsert into keyed tables. Each micro-batch writes only the
changed keys, while reading the table always returns the full totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.digests import TOP_KEYWORDS
from ledeline.functions.text import tokens
from ledeline.functions.times import HOUR, floor_time, utc_date
from ledeline.operators.counts import count_by_source
from ledeline.operators.words import StopList, count_words, leading
from ledeline.sources.scratch import materialize
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.runner import (
    RunConfig,
    drain,
    for_each_batch,
    write_stream_to_table,
)


def source_count_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_source_counts``."""
    return Table(spark, path, "source string, count bigint", key=["source"])


def start_source_counts(
    headlines: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Maintain a running row count per source."""
    return write_stream_to_table(
        count_by_source(headlines), table, run.for_few_keys(table.spark), "update"
    )


def word_count_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_word_counts``."""
    return Table(spark, path, "word string, count bigint", key=["word"])


def start_word_counts(
    headlines: DataFrame, run: RunConfig, table: Table, stop: StopList
) -> StreamingQuery:
    """Maintain a running occurrence count per title word."""
    return write_stream_to_table(count_words(headlines, stop), table, run, "update")


def explode_subjects(
    headlines: DataFrame, stop: StopList, **dimensions: Column
) -> DataFrame:
    """Explode each headline into a row per dimension and word, so one aggregation can count all.

    ``kind`` names the populated column: ``word`` or one of ``dimensions``. The others are null.
    """
    placeholders = array_repeat(lit(None).cast("string"), len(dimensions))
    padded_tokens = concat(placeholders, coalesce(tokens("title"), array()))
    exploded_df = headlines.select("*", posexplode(padded_tokens).alias("slot", "word"))
    kind = coalesce(get(lit(list(dimensions)), "slot"), lit("word"))
    dimension_columns = {
        name: when(col("kind") == name, value) for name, value in dimensions.items()
    }
    return (
        stop.exclude(exploded_df)
        .withColumn("kind", kind)
        .withColumns(dimension_columns)
    )


def start_source_and_word_counts(
    headlines: DataFrame,
    run: RunConfig,
    source_table: Table,
    word_table: Table,
    stop: StopList,
) -> StreamingQuery:
    """Maintain the ``start_source_counts`` and ``start_word_counts`` tables in a single pass."""
    exploded_df = explode_subjects(headlines, stop, source=col("source"))

    def upsert_counts(batch_df: DataFrame, load_id: LoadId) -> None:
        updated_counts = materialize(batch_df)
        source_table.add(updated_counts.filter("kind = 'source'"), load_id)
        word_table.add(updated_counts.filter("kind = 'word'"), load_id)

    counts = exploded_df.groupBy("kind", "source", "word").count()
    return for_each_batch(
        counts, upsert_counts, run, "update", [source_table, word_table]
    )


def source_hour_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_source_hours``."""
    schema = """source string, hour_start timestamp, feed_url string, count bigint,
                last_landed_at timestamp"""
    return Table(spark, path, schema, key=["source", "hour_start"])


def start_source_hours(
    headlines: DataFrame, run: RunConfig, table: Table, feeds: DataFrame
) -> StreamingQuery:
    """Maintain row counts per source and event-time hour, enriched with the registered feed URL."""
    hourly_counts = (
        headlines.filter(col("ts").isNotNull())
        .groupBy("source", floor_time("ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("count"), F.max("landed_at").alias("last_landed_at"))
    )

    def with_feed_url(updated_counts: DataFrame) -> DataFrame:
        return updated_counts.join(
            feeds.withColumnRenamed("url", "feed_url"), "source", "left"
        )

    return write_stream_to_table(
        hourly_counts, table, run.for_few_keys(table.spark), "update", with_feed_url
    )


def word_board_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_word_board``; ``board`` is the snapshot number."""
    return Table(
        spark, path, "board bigint, as_of date, word string, count bigint, rank int"
    )


def get_latest_board(snapshots: DataFrame) -> DataFrame:
    """Return the latest leaderboard snapshot in a ``word_board_table``."""
    return snapshots.filter(col("board") == snapshots.agg(F.max("board")).scalar())


def start_word_board(
    headlines: DataFrame,
    run: RunConfig,
    table: Table,
    stop: StopList,
    k: int = TOP_KEYWORDS,
) -> StreamingQuery:
    """After each micro-batch, append the all-time top ``k`` words as of its latest landing date.

    Counts only increase, so the only candidates are the previous leaderboard and the top words
    updated in this batch. This avoids ranking the whole vocabulary.
    """
    # Add an empty-string sentinel to every row so that batches without words still get a date.
    words = array_append(coalesce(tokens("title"), array()), "")
    is_word = col("word") != ""
    counts = (
        stop.exclude(headlines.select("landed_at", explode(words).alias("word")))
        .groupBy("word")
        .agg(count("*").alias("count"), utc_date(F.max("landed_at")).alias("as_of"))
    )

    def write_leaderboard(updated_counts: DataFrame, load_id: LoadId) -> None:
        previous_leaderboard = table.read().filter(col("board") == load_id.number - 1)
        candidates = (
            updated_counts.orderBy(is_word, desc("count"), "word")
            .limit(k + 1)
            .unionByName(previous_leaderboard.select(*updated_counts.columns))
            .withColumn("as_of", F.max("as_of").over(Window.partitionBy()))
            .groupBy("as_of", "word")
            .agg(F.max("count").alias("count"))
        )
        leaderboard = leading(candidates.filter(is_word), k).withColumn(
            "board", lit(load_id.number)
        )
        if not table.add(leaderboard, load_id):
            drain(updated_counts)

    return for_each_batch(counts, write_leaderboard, run, "update", [table])
