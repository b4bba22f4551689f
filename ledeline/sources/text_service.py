"""Request summaries from a hosted language model within Spark tasks."""

import json
import os
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from ledeline.functions.times import utc_date
from ledeline.primitives.ranking import top_k
from ledeline.sources.remote import call_per_row
from ledeline.sources.scratch import materialize

# Adds ``reply_shape``, ``reply`` and ``failure`` to rows with a ``prompt``, like ``call_service``.
RequestHandler = Callable[[DataFrame], DataFrame]


class TextService(Protocol):
    """A service that responds to a prompt with JSON in a known format."""

    reply_shape: Literal["blocks", "choices"]

    def ask(self, prompt: str) -> str:
        """Send a prompt and return the raw response. Raise ``OSError`` on failure."""


@dataclass(frozen=True)
class HttpTextService:
    """Client for a chat endpoint that accepts a model name and a list of messages.

    ``$NAME`` in a header value is expanded from the executor's environment at call time, so
    API keys never appear in query plans or event logs.
    """

    url: str
    model: str
    reply_shape: Literal["blocks", "choices"]
    headers: Mapping[str, str] = field(default_factory=dict)
    max_tokens: int = 300
    timeout_seconds: float = 20

    def request(self, prompt: str) -> urllib.request.Request:
        """Build the HTTP request for a prompt."""
        message = {"role": "user", "content": prompt}
        body = {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "messages": [message],
        }
        headers = {
            name: os.path.expandvars(value) for name, value in self.headers.items()
        }
        headers["Content-Type"] = "application/json"
        return urllib.request.Request(self.url, json.dumps(body).encode(), headers)

    def ask(self, prompt: str) -> str:
        """Send a prompt and return the raw response. Raise ``OSError`` on failure."""
        with urllib.request.urlopen(
            self.request(prompt), timeout=self.timeout_seconds
        ) as response:
            return response.read().decode(errors="replace")


def get_configured_service(spark: SparkSession) -> HttpTextService | None:
    """The service whose fields the session setting ``spark.ledeline.textService`` gives as JSON."""
    config_json = spark.conf.get("spark.ledeline.textService", None)
    return HttpTextService(**json.loads(config_json)) if config_json else None


def call_service(
    prompts: DataFrame, service: TextService | None, parallel_calls: int = 8
) -> DataFrame:
    """Send each row's ``prompt`` and add ``reply_shape``, ``reply`` and ``failure``.

    All three columns are null if ``service`` is None.
    """
    if service is None:
        null_string = lit(None).cast("string")
        return prompts.withColumns(
            dict.fromkeys(["reply", "failure", "reply_shape"], null_string)
        )
    replies_df = call_per_row(prompts, "prompt", service.ask, "string", parallel_calls)
    return replies_df.withColumn("reply_shape", lit(service.reply_shape))


def make_replay_handler(calls_df: DataFrame) -> RequestHandler:
    """Build a handler that replays the latest ``summary_calls`` result for each ``as_of`` date."""
    dated_calls_df = calls_df.withColumn("as_of", utc_date("called_at"))
    latest_calls_df = top_k(dated_calls_df, 1, [desc("call_id")], ["as_of"])
    replies_df = materialize(
        latest_calls_df.select("as_of", "reply_shape", "reply", "failure")
    )
    return lambda prompts: prompts.join(replies_df, "as_of", "left")
