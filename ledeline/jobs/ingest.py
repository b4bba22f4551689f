"""Ingest entries from fetched feed documents into the landing directory as JSON Lines."""

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.json_lines import headline_to_json
from ledeline.operators.entries import clean_entries, summarize_polls, explode_polls
from ledeline.primitives.partitioning import spread
from ledeline.sources.files import SharedPath
from ledeline.sources.landing import Delivery
from ledeline.sources.loads import find_unprocessed_rows
from ledeline.sources.scratch import materialize, scratch_scope
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.runner import RunConfig, for_each_batch

logger = logging.getLogger(__name__)

_DELIVERY = "delivery"


def poll_log_table(spark: SparkSession, landing_dir: str) -> Table:
    """Return a landing directory's poll log. ``problem`` explains empty or incomplete polls."""
    schema = """poll_id bigint, round_id bigint, source string, fetched_at timestamp,
                entries bigint, lost_entries bigint, problem string"""
    return Table(spark, f"{landing_dir}/_poll_log", schema)


def ingest_polls(polls: DataFrame, landing_dir: str) -> int:
    """Ingest polls that are not yet in the poll log and return their count.

    Files are staged, their polls are committed to the log, and then the files are published.
    Each run first publishes the last committed delivery, so the job can be interrupted at any
    point without losing or duplicating a poll.
    """
    spark = polls.sparkSession
    SharedPath(spark, landing_dir).make_folder()
    poll_log = poll_log_table(spark, landing_dir)
    last_delivery_id = poll_log.loads().get(_DELIVERY, 0)
    Delivery(spark, landing_dir, last_delivery_id).publish()

    delivery = Delivery(spark, landing_dir, max(time.time_ns(), last_delivery_id + 1))
    observation = Observation()
    with scratch_scope(spark):
        pending = find_unprocessed_rows(polls, poll_log.read(), "poll_id", "fetched_at")
        if pending is None:
            return 0
        entries = materialize(explode_polls(spread(pending)))
        delivery.write(clean_entries(entries).select(headline_to_json()))
        metrics = count("*").alias("polls"), count("problem").alias("dead")
        poll_log.add(
            _build_poll_log_rows(entries).observe(observation, *metrics),
            LoadId(_DELIVERY, delivery.number),
        )
    delivery.publish()
    poll_log.compact()
    if observation.get["dead"]:
        logger.warning(
            "%(dead)d of %(polls)d polls had a problem; see the poll log",
            observation.get,
        )
    return observation.get["polls"]


def start_ingest(
    polls: DataFrame, run_config: RunConfig, landing_dir: str
) -> StreamingQuery:
    """Run ``ingest_polls`` on each micro-batch. The checkpoint avoids rereading earlier polls."""
    return for_each_batch(
        polls, lambda batch, _: ingest_polls(batch, landing_dir), run_config
    )


def _build_poll_log_rows(entries: DataFrame) -> DataFrame:
    polls = summarize_polls(
        entries, ["poll_id", "round_id", "source", "fetched_at", "failure"]
    )
    return polls.withColumn("problem", coalesce("failure", "problem"))
