"""Ingest headlines from a topic keyed by source, as an alternative to the landing directory.

Messages have the columns of Spark's Kafka source and sink: ``key``, ``value``, ``partition``
and ``offset``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    inline,
)
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.json_lines import (
    HEADLINE_SCHEMA,
    LINE_SCHEMA,
    STRICT_JSON,
    headline_to_json,
    typed_headline_columns,
)
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.runner import RunConfig, for_each_batch


def read_topic(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from the earliest offset. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    # Setting minPartitions splits a high-volume source's partition across several tasks.
    min_partitions = spark.sparkContext.defaultParallelism
    return (
        spark.readStream.format("kafka")
        .options(minPartitions=min_partitions, **options)
        .load()
    )


def with_message(headlines: DataFrame) -> DataFrame:
    """Add the Kafka ``key`` and ``value`` columns used to publish each headline."""
    return headlines.withColumns(
        {
            "key": col("source").cast("binary"),
            "value": headline_to_json().cast("binary"),
        }
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a headline record. A malformed value yields an all-null row."""
    record = from_json(col("value").cast("string"), LINE_SCHEMA, STRICT_JSON)
    return messages.select(inline(array(record))).select(*typed_headline_columns())


def headline_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_topic_ingest``."""
    return Table(spark, path, HEADLINE_SCHEMA)


def _compute_offset_progress(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return each partition's maximum offset before and after the batch, and a duplicate flag.

    Offsets are dense, so each task shuffles a few bitmaps instead of every offset.
    """
    distinct_count = bitmap_count(bitmap_construct_agg(bitmap_bit_position("offset")))
    bucket_stats = messages.groupBy(
        bitmap_bucket_number("offset").alias("block"), "partition"
    ).agg(
        F.max("offset").alias("offset"),
        (count("offset") > distinct_count).alias("repeats"),
    )
    offsets = bucket_stats.unionByName(committed_offsets, allowMissingColumns=True)
    return offsets.groupBy("partition").agg(
        F.max("done_offset").alias("done_offset"),
        F.max(coalesce("offset", "done_offset")).alias("last_offset"),
        (count_if("repeats") > 0).alias("has_repeats"),
    )


def start_topic_ingest(
    messages: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Append each message's headline exactly once, even if the message is redelivered.

    Each partition delivers in offset order, so only its maximum offset needs to be tracked.
    """
    schema = (
        "partition int, done_offset bigint, last_offset bigint, has_repeats boolean"
    )
    progress_table = Table(messages.sparkSession, f"{run.checkpoint}/progress", schema)

    def ingest_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        committed_offsets = progress_table.read().select(
            "partition", col("last_offset").alias("done_offset")
        )
        progress_table.replace(
            _compute_offset_progress(batch_df, committed_offsets), load_id
        )

        # Safe to broadcast: there is one row per topic partition, regardless of message volume.
        offsets = progress_table.read()
        new_messages = batch_df.join(broadcast(offsets), "partition").filter(
            col("done_offset").isNull() | (col("offset") > col("done_offset"))
        )
        # Deduplication shuffles the payloads, so skip it unless this micro-batch has duplicates.
        if not offsets.filter("has_repeats").isEmpty():
            new_messages = new_messages.dropDuplicates(["offset", "partition"])
        table.add(decode_messages(new_messages), load_id)

    return for_each_batch(messages, ingest_batch, run, adds_to=[table])


def build_delivery_report(headlines: DataFrame) -> DataFrame:
    """Return the ingested message count, distinct title count and latest event time per source."""
    return headlines.groupBy("source").agg(
        count("*").alias("messages"),
        count_distinct("title").alias("distinct_titles"),
        F.max("ts").alias("max_ts"),
    )
