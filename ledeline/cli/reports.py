"""Commands that report on what has landed."""

import inspect
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from ledeline.cli.common import PRINTED_ROWS, run_periodically, stop_words
from ledeline.jobs import reporting
from ledeline.jobs.summaries import PublishedSummaries, request_summary, summarise_hours
from ledeline.plans.catalog import QUERIES
from ledeline.sources.inputs import append_input, read_input, stream_input
from ledeline.sources.loads import filter_by_day
from ledeline.sources.table import Table
from ledeline.sources.text_service import (
    RequestHandler,
    call_service,
    get_configured_service,
)


def _get_text_service(spark: SparkSession) -> RequestHandler | None:
    service = get_configured_service(spark)
    return service and partial(call_service, service=service, parallel_calls=1)


def check(spark: SparkSession, *, landing: str, rows: int = PRINTED_ROWS) -> None:
    """Read the landing folder once, to tell bad data from a broken stream."""
    reporting.check_landing(spark, landing).orderBy("rank", "section").show(
        rows, truncate=False
    )


def dashboard(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    data: str | None = None,
    stop_list: str = "long",
    every: timedelta | None = None,
) -> None:
    """Rebuild the dashboard's panels from the landed files.

    If the session names a text service, its summary is one of the panels.
    """
    stop = stop_words(spark, data, stop_list)
    ask = _get_text_service(spark)
    run_periodically(
        spark,
        every,
        lambda: reporting.refresh_dashboard(spark, landing, output, stop, ask),
    )


def live_dashboard(
    spark: SparkSession,
    *,
    live: str,
    output: str,
    data: str | None = None,
    stop_list: str = "long",
    every: timedelta | None = None,
) -> None:
    """Rebuild the dashboard's panels from the live job's tables, however many files have landed."""
    stop = stop_words(spark, data, stop_list)
    ask = _get_text_service(spark)
    run_periodically(
        spark,
        every,
        lambda: reporting.refresh_live_dashboard(spark, live, output, stop, ask),
    )


def summarise(
    spark: SparkSession,
    table: str,
    *,
    output: str,
    data: str | None = None,
    stop_list: str = "long",
    every: timedelta | None = None,
) -> None:
    """Publish a summary of the leading words in a table of word counts, such as top_words.

    With --data, the call to the text service is also recorded in the summary_calls table.
    """
    stop = stop_words(spark, data, stop_list)
    published = PublishedSummaries(spark, output)

    def ask_and_publish() -> None:
        word_counts = stop.exclude(Table.open(spark, table).read())
        call = request_summary(word_counts, get_configured_service(spark))
        if data:
            append_input(call, data, "summary_calls")
        published.publish(call)

    run_periodically(spark, every, ask_and_publish)


def themes(
    spark: SparkSession, *, data: str, day: date, output: str, stop_list: str = "long"
) -> None:
    """Store a paragraph on the storylines of each hour of one event day."""
    headlines = filter_by_day(read_input(spark, data, "headlines"), "ts", day)
    stop = stop_words(spark, data, stop_list)
    summarise_hours(headlines, stop, get_configured_service(spark), output)


def report(
    spark: SparkSession, *, data: str, output: str, stop_list: str = "long"
) -> None:
    """Land new polls, count them and publish the source and keyword report."""
    polls = stream_input(spark, data, "feed_polls")
    feeds = read_input(spark, data, "feeds")
    reporting.run_feed_report(polls, feeds, stop_words(spark, data, stop_list), output)


def run(
    spark: SparkSession,
    query: str,
    *,
    data: str,
    output: str | None = None,
    rows: int = PRINTED_ROWS,
) -> None:
    """Run a ready-made query, and print its result or write it to a new Parquet folder."""
    result = QUERIES[query](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)


def queries() -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def describe(query: str) -> None:
    """Tell what a ready-made query returns and what it is for."""
    print(inspect.getdoc(QUERIES[query]))


def show(spark: SparkSession, table: str, *, rows: int = PRINTED_ROWS) -> None:
    """Print rows of a table that a job has written, by time and rank if it has them."""
    stored = Table.open(spark, table).read()
    order = [
        name for name in ("window_start", "panel", "rank") if name in stored.columns
    ]
    (stored.orderBy(order) if order else stored).show(rows, truncate=False)


COMMANDS = (
    check,
    dashboard,
    live_dashboard,
    summarise,
    themes,
    report,
    run,
    queries,
    describe,
    show,
)
