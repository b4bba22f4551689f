"""Request keyword summaries from the text service and publish them."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, size, unix_micros

from ledeline.operators.keywords import build_keyword_lists, with_prompts
from ledeline.operators.summaries import finish_summaries
from ledeline.operators.themes import build_thematic_summaries
from ledeline.operators.words import StopList
from ledeline.sources.scratch import materialize
from ledeline.sources.table import Table
from ledeline.sources.text_service import RequestHandler, TextService, call_service

logger = logging.getLogger(__name__)


def request_summary(word_counts: DataFrame, service: TextService | None) -> DataFrame:
    """Request a summary of the top words and return the call as a ``summary_calls`` row.

    If there is no service or there are no words, the request is skipped and the row has no reply.
    """
    now = current_timestamp()
    request = materialize(
        build_keyword_lists(word_counts).withColumns(
            {"call_id": unix_micros(now), "called_at": now}
        )
    )
    has_words = not request.filter(size("keywords") > 0).isEmpty()
    response = call_service(
        with_prompts(request), service if has_words else None, parallel_calls=1
    )
    return response.select(
        "call_id", "called_at", "keywords", "reply_shape", "failure", "reply"
    )


def with_summary_panel(panels: DataFrame, ask: RequestHandler) -> DataFrame:
    """Append a ``summary`` panel generated from the ``word`` panel with a single request.

    The request is skipped if there are no words. Failed calls are logged and fall back to the
    keyword digest.
    """
    words = panels.filter(col("panel") == "word").withColumnRenamed("label", "word")
    request = materialize(with_prompts(build_keyword_lists(words)))
    response = ask(request) if request.head().keywords else call_service(request, None)
    result = finish_summaries(response).head()
    if result.problem:
        logger.warning("the text service gave no summary: %s", result.problem)
    summary = request.select(
        lit("summary").alias("panel"), lit(result.summary).alias("label")
    )
    return panels.unionByName(summary, allowMissingColumns=True)


def summarise_hours(
    headlines: DataFrame, stop: StopList, service: TextService | None, output_path: str
) -> None:
    """Upsert one summary for each event-time hour in ``headlines``."""
    schema = "hour_start timestamp, keywords string, summary string, origin string, problem string"
    table = Table(headlines.sparkSession, output_path, schema, key=["hour_start"])
    table.add(build_thematic_summaries(headlines, stop, service))


class PublishedSummaries:
    """One summary per text service call, with a log of failed calls."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """call_id bigint, called_at timestamp, origin string, summary string,
                    problem string"""
        self._table = Table(spark, path, schema, key=["call_id"])

    def publish(self, calls: DataFrame) -> None:
        """Upsert each call's summary by ``call_id``."""
        observation = Observation()
        metrics = count("*").alias("calls"), count("problem").alias("failed")
        self._table.add(finish_summaries(calls).observe(observation, *metrics))
        self._table.compact()
        if observation.get["failed"]:
            logger.warning(
                "%(failed)d of %(calls)d calls failed; see the failure log",
                observation.get,
            )

    def summaries(self) -> DataFrame:
        """Return each call's summary and its origin: ``reply``, ``fallback`` or ``empty``."""
        return self._table.read().select("call_id", "origin", "summary")

    def failure_log(self) -> DataFrame:
        """Return each failed call with its failure reason."""
        failed_calls = self._table.read().filter(col("problem").isNotNull())
        return failed_calls.select("call_id", "called_at", "problem")
