"""Build ``feed_polls`` rows by fetching feeds or reading previously downloaded files."""

import time
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    regexp_extract,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from ledeline.functions.encodings import decode_document
from ledeline.primitives.ordered import with_position
from ledeline.sources.remote import call_per_row

FETCH_TIMEOUT_SECONDS = 8

# A poll ID is the round ID followed by six digits for the poll's position in the round.
_POLLS_PER_ROUND = 1_000_000


def download(url: str) -> bytes:
    """Download the document at an HTTP or HTTPS URL."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {url}")
    request = urllib.request.Request(url, headers={"User-Agent": "ledeline"})
    with urllib.request.urlopen(request, timeout=FETCH_TIMEOUT_SECONDS) as response:
        return response.read()


def poll_feeds(
    feeds: DataFrame,
    fetch: Callable[[str], bytes] = download,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Fetch every registered feed once, in a polling round identified by its start time.

    A failed request produces a row with a ``failure`` and a null ``payload``.
    """
    round_id = lit(time.time_ns() // 1_000_000)
    position = col("position")
    poll_id = when(
        position < _POLLS_PER_ROUND, round_id * _POLLS_PER_ROUND + position
    ).otherwise(raise_error("too many feeds for one polling round"))
    requests_df = with_position(feeds, ["source"]).select(
        poll_id.alias("poll_id"), "source", "url"
    )
    num_tasks = parallel_calls or feeds.sparkSession.sparkContext.defaultParallelism
    return call_per_row(requests_df, "url", fetch, "binary", num_tasks).select(
        "poll_id",
        round_id.alias("round_id"),
        "source",
        timestamp_millis(round_id).alias("fetched_at"),
        "failure",
        decode_document(col("reply")).alias("payload"),
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``*.xml``, ``*.rss`` and ``*.atom`` files as polls.

    The source is the file name without its extension, and the fetch time is the modification
    time. This lets any feed downloader supply the ingest job. An overwritten file counts as a
    new poll.
    """
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{xml,rss,atom}",
    )
    return files_df.select(
        xxhash64("path", "modificationTime").alias("poll_id"),
        unix_millis("modificationTime").alias("round_id"),
        regexp_extract("path", r"([^/]+)\.\w+\z", 1).alias("source"),
        col("modificationTime").alias("fetched_at"),
        lit(None).cast("string").alias("failure"),
        decode_document(col("content")).alias("payload"),
    )
