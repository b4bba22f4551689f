"""Streaming jobs that detect first occurrences. Input must arrive in landing order."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    explode,
    get,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.times import HOUR, floor_time, add_duration
from ledeline.operators.sightings import deduplicate_headlines, has_source_and_title
from ledeline.operators.words import StopList, explode_words
from ledeline.primitives.partitioning import salted_join
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.runner import (
    RunConfig,
    drain,
    for_each_batch,
    write_stream_to_table,
)


def deduplicate_stream(
    df: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Return an update-mode stream that emits each key once, in its first micro-batch.

    ``agg_expr`` aggregates each key's rows. Unlike ``dropDuplicates``, this controls which row
    is emitted and pre-aggregates hot keys before the shuffle. Update mode emits every key that a
    micro-batch updates; a key is new if all its rows have the same micro-batch timestamp.
    """
    return (
        df.withColumn("_batch_at", current_timestamp())
        .groupBy(*key)
        .agg(agg_expr, (F.min("_batch_at") == F.max("_batch_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def new_headline_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_new_headlines``."""
    schema = (
        "source string, title string, url string, ts timestamp, landed_at timestamp"
    )
    return Table(spark, path, schema)


def start_new_headlines(
    headlines: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Append the earliest row per source and title, dropping duplicates regardless of lateness."""
    sort_key = struct("landed_at", isnull("ts"), "ts", isnull("url"), "url")
    valid_df = headlines.filter(col("source").isNotNull() & col("title").isNotNull())
    deduplicated_df = deduplicate_stream(
        valid_df, ["source", "title"], F.min(sort_key).alias("first")
    )
    return write_stream_to_table(
        deduplicated_df.select("source", "title", "first.*"), table, run, "update"
    )


def _start_matching(
    df: DataFrame,
    key_col: str,
    lookback: timedelta,
    match_fn: Callable[[DataFrame], DataFrame],
    table: Table,
    run: RunConfig,
) -> StreamingQuery:
    """Apply ``match_fn`` to the first arrivals per ``key_col`` and source, and append the result.

    ``match_fn`` receives the micro-batch's arrivals (``is_new``) and those from the preceding
    ``lookback`` period, which are kept in a small state table in the checkpoint folder.
    """
    arrivals_df = deduplicate_stream(
        df, [key_col, "source"], F.min("landed_at").alias("at")
    )
    schema = f"{key_col} string, source string, at timestamp, is_new boolean"
    state_table = Table(df.sparkSession, f"{run.checkpoint}/recent_arrivals", schema)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        previous_df = state_table.read().withColumn("is_new", lit(False))
        recent_df = previous_df.filter(
            add_duration("at", lookback) >= previous_df.agg(F.max("at")).scalar()
        )
        if not state_table.replace(
            batch_df.withColumn("is_new", lit(True)).unionByName(recent_df), load_id
        ):
            drain(batch_df)
        table.add(match_fn(state_table.read()), load_id)

    return for_each_batch(arrivals_df, process_batch, run, "update", [table])


def pickup_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_pickups``."""
    schema = "title string, leader string, follower string, led_at timestamp, followed_at timestamp"
    return Table(spark, path, schema)


def start_pickups(
    headlines: DataFrame, run: RunConfig, table: Table, within: timedelta = HOUR
) -> StreamingQuery:
    """Append a match when a title first lands from one source at most ``within`` after another."""

    def find_pickups(recent_df: DataFrame) -> DataFrame:
        # The input is deduplicated, so each title has at most one row per source.
        shared_titles_df = recent_df.withColumn(
            "carriers", count("*").over(Window.partitionBy("title"))
        )
        shared_titles_df = shared_titles_df.filter(col("carriers") > 1)
        # A follower falls in its leader's time bucket or the next, so join only those buckets.
        bucket = floor_time("at", within)
        followers_df = shared_titles_df.withColumn("slot", bucket).filter("is_new")
        leaders_df = shared_titles_df.withColumn(
            "slot", explode(array(bucket, add_duration(bucket, within)))
        )
        candidates_df = salted_join(
            followers_df.withColumnsRenamed(
                {"source": "follower", "at": "followed_at"}
            ),
            leaders_df.withColumnsRenamed({"source": "leader", "at": "led_at"}),
            ["title", "slot"],
            size="carriers",
        )
        followed_at = col("followed_at")
        return candidates_df.filter(
            (followed_at > col("led_at"))
            & (followed_at <= add_duration("led_at", within))
        )

    valid_df = headlines.filter(has_source_and_title())
    return _start_matching(valid_df, "title", within, find_pickups, table, run)


def breaking_word_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_breaking_words``."""
    schema = (
        "word string, first_source string, first_at timestamp, confirmed_at timestamp"
    )
    return Table(spark, path, schema)


def start_breaking_words(
    headlines: DataFrame,
    run: RunConfig,
    table: Table,
    stop: StopList,
    sources: int = 3,
    within: timedelta = HOUR,
) -> StreamingQuery:
    """Append an alert when ``sources`` sources use a word at most ``within`` after its first use.

    The state table holds one row per word, with its first arrival at up to that many sources.
    """
    schema = "word string, arrivals array<struct<first_at: timestamp, source: string>>"
    state_table = Table(
        headlines.sparkSession, f"{run.checkpoint}/words", schema, key=["word"]
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if state_table.has(load_id):
            return
        by_word_and_source = explode_words(
            deduplicate_headlines(batch_df), stop
        ).groupBy("word", "source")
        sort_cols = ["first_at", "source"]
        incoming_df = materialize(
            top_k(
                by_word_and_source.agg(F.min("first_at").alias("first_at")),
                sources,
                sort_cols,
                ["word"],
            )
            .groupBy("word")
            .agg(sort_array(collect_list(struct(*sort_cols))).alias("landed"))
        )
        known_arrivals = coalesce("arrivals", F.slice("landed", 1, 0))
        new_arrivals = F.filter(
            "landed", lambda x: ~array_contains(known_arrivals["source"], x["source"])
        )
        updates_df = materialize(
            incoming_df.join(state_table.matching(incoming_df), "word", "left")
            .filter((size(known_arrivals) < sources) & (size(new_arrivals) > 0))
            .select(
                "word",
                F.slice(concat(known_arrivals, new_arrivals), 1, sources).alias(
                    "arrivals"
                ),
            )
        )
        first_arrival = get("arrivals", 0)
        confirming_arrival = get("arrivals", sources - 1)
        alerts_df = updates_df.select(
            "word",
            first_arrival["source"].alias("first_source"),
            first_arrival["first_at"].alias("first_at"),
            confirming_arrival["first_at"].alias("confirmed_at"),
        )
        table.add(
            alerts_df.filter(col("confirmed_at") <= add_duration("first_at", within)),
            load_id,
        )
        state_table.add(updates_df, load_id)

    return for_each_batch(headlines, process_batch, run, adds_to=[table, state_table])
