"""Track storylines across periods and assign incoming titles to them.

Within a period, a storyline is a cluster of frequently co-occurring words. A title is assigned to
the storyline whose vocabulary it overlaps most, so two titles can share a storyline without
sharing a word. Each title gets a provisional assignment on arrival, using the previous period's
vocabularies, and a final assignment when its own period closes, using those of both periods.
Clusters are matched across periods by their shared words, as in
"Tracking the Evolution of Communities in Dynamic Social Networks" (Greene, Doyle and
Cunningham, 2010):

* two clusters that are mutual best matches form one storyline, which is ``continued``;
* any other new cluster is ``split`` from its best match, or ``born`` if it has none;
* any other old cluster is ``merged`` into its best match, or ``faded`` if it has none.

There is no lookahead, so a period's stored results never change, regardless of how the input is
split into loads.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from ledeline.functions.digests import DIGEST_KEYWORDS, format_top_keywords
from ledeline.functions.text import tokens
from ledeline.functions.times import (
    HOUR,
    floor_time,
    format_iso8601,
    to_micros,
    add_duration,
)
from ledeline.operators.keywords import build_keyword_lists
from ledeline.operators.storylines import cluster_keywords
from ledeline.operators.word_graph import build_word_sets
from ledeline.operators.words import StopList, leading
from ledeline.primitives.blocks import BLOCK, Blocks
from ledeline.primitives.components import connected_components
from ledeline.primitives.partitioning import look_up
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize, scratch_scope, with_ids
from ledeline.sources.table import LoadId, Table

_PERIOD = "period_start"
_LAST_PERIOD = "last_period_micros"

# Minimum shared words to join or continue a storyline, since unrelated stories often share one.
MIN_COMMON_WORDS = 2

TITLES_PER_PART = 100_000


class StorylineTracker:
    """Maintains storyline ``words`` and ``events``, and title ``arrivals`` and ``assignments``.

    A storyline ID combines its first period with its most frequent word in that period. A shorter
    ``period`` detects new stories sooner, while a longer one detects slower-moving stories. Do not
    change ``period`` between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: timedelta = HOUR,
        min_titles: int = 3,
        min_overlap: Fraction = Fraction(1, 4),
    ):
        self._spark = spark
        self._period = period
        self._min_titles = min_titles
        self._min_overlap = min_overlap
        base_schema = f"{_PERIOD} timestamp, storyline_id string"
        self.words = Table(
            spark, f"{path}/words", f"{base_schema}, word string, count bigint"
        )
        self.events = Table(
            spark,
            f"{path}/events",
            f"{base_schema}, event string, related_id string, keywords string",
            key=[_PERIOD, "storyline_id"],
        )
        title_schema = f"title string, first_at timestamp, {base_schema}"
        self.arrivals = Table(spark, f"{path}/arrivals", title_schema)
        self.assignments = Table(spark, f"{path}/assignments", title_schema)

    def advance(
        self, headlines: DataFrame, stop: StopList, close_last: bool = False
    ) -> bool:
        """Assign new titles and close completed periods. Return False if there are neither.

        ``headlines`` must contain every row landed since the last closed period; older rows are
        skipped. The latest period may be incomplete, so it stays open unless ``close_last`` is set.
        """
        period = col(_PERIOD)
        watermark = self.words.loads().get(_LAST_PERIOD)
        if watermark is not None:
            first_open_period = _timestamp_from_micros(
                watermark + to_micros(self._period)
            )
            headlines = headlines.filter(col("landed_at") >= first_open_period)
        with scratch_scope(self._spark):
            period_titles = materialize(
                headlines.withColumn(_PERIOD, floor_time("landed_at", self._period))
                .groupBy(_PERIOD, "title")
                .agg(F.min("landed_at").alias("first_at"))
            )
            latest_period = period_titles.agg(unix_micros(F.max(period))).head()[0]
            if latest_period is None:
                return False
            new_watermark = (
                latest_period if close_last else latest_period - to_micros(self._period)
            )
            should_close = (
                period <= _timestamp_from_micros(new_watermark)
            ) & ~period.eqNullSafe(_timestamp_from_micros(watermark))
            titles = period_titles.filter(col("title").isNotNull())
            previous_words = self.words.read().filter(
                period == _timestamp_from_micros(watermark)
            )
            if titles.filter(should_close).isEmpty():
                return self._admit(titles, previous_words)

            clusters = materialize(
                self._groups(titles.filter(should_close), stop).union(previous_words)
            )
            matches = materialize(self._matches(clusters))
            ids = materialize(_resolve_storyline_ids(clusters, matches))
            words = materialize(clusters.join(ids, "group"))
            # Write the words last: until they are committed, a rerun reprocesses these periods.
            self._admit(titles, words)
            self._settle(titles.filter(should_close), words)
            self.events.add(self._events(clusters, matches, ids).filter(should_close))
            return self.words.add(
                words.filter(should_close), LoadId(_LAST_PERIOD, new_watermark)
            )

    def report(self) -> DataFrame:
        """Return each title with its provisional storyline, if any, in ``on_arrival``.

        Titles in closed periods also include their final storyline and its event for that period.
        """
        with_events = look_up(
            self.assignments.read(), self.events.read(), self.events.key, "left"
        )
        final_assignments = with_events.select(
            "title", "storyline_id", "event", "related_id", "keywords"
        )
        arrivals = self.arrivals.read().withColumnRenamed("storyline_id", "on_arrival")
        return arrivals.drop(_PERIOD).join(final_assignments, "title", "left")

    def _groups(self, titles: DataFrame, stop: StopList) -> DataFrame:
        word_sets = build_word_sets(titles, stop, [_PERIOD])
        members = cluster_keywords(
            word_sets, _PERIOD, self._min_titles, self._min_overlap
        )
        cluster_names = leading(members, 1, ["component"]).select(
            "component", concat_ws("/", format_iso8601(_PERIOD), "word").alias("group")
        )
        return look_up(members, cluster_names, ["component"]).select(
            _PERIOD, "group", "word", "count"
        )

    def _matches(self, clusters: DataFrame) -> DataFrame:
        """Return ``old``/``new`` cluster pairs where at least one is the other's best match."""
        previous_clusters = clusters.withColumn(
            _PERIOD, add_duration(_PERIOD, self._period)
        )
        overlaps = (
            clusters.toDF(_PERIOD, "new", "word", "new_count")
            .join(
                previous_clusters.toDF(_PERIOD, "old", "word", "old_count"),
                [_PERIOD, "word"],
            )
            .groupBy("old", "new")
            .agg(
                F.sum(least("old_count", "new_count")).alias("overlap"),
                F.min("word").alias("first_word"),
                count("*").alias("shared"),
            )
            .filter(col("shared") >= MIN_COMMON_WORDS)
        )

        def find_best_matches(side: str) -> DataFrame:
            top_matches = top_k(overlaps, 1, [desc("overlap"), "first_word"], [side])
            return top_matches.select("old", "new", lit(True).alias(f"best_for_{side}"))

        return (
            find_best_matches("old")
            .join(find_best_matches("new"), ["old", "new"], "full")
            .fillna(False)
        )

    def _events(
        self, clusters: DataFrame, matches: DataFrame, ids: DataFrame
    ) -> DataFrame:
        keyword_lists = build_keyword_lists(
            clusters, [_PERIOD, "group"], DIGEST_KEYWORDS
        ).join(ids, "group")
        keyword_lists = keyword_lists.withColumn(
            "keywords", format_top_keywords(col("keywords"))
        )
        related_id = col("related_id")
        is_continued = col("related_id") == col("storyline_id")

        def classify_events(
            side: str, other_side: str, unmatched_event: str, matched_event: str
        ) -> DataFrame:
            best_matches = matches.filter(f"best_for_{side}").join(
                ids.toDF(other_side, "related_id"), other_side
            )
            event = (
                when(related_id.isNull(), unmatched_event)
                .when(is_continued, "continued")
                .otherwise(matched_event)
            )
            return keyword_lists.join(
                best_matches.select(col(side).alias("group"), related_id),
                "group",
                "left",
            ).withColumns(
                {"event": event, "related_id": when(~is_continued, related_id)}
            )

        end_events = classify_events("old", "new", "faded", "merged").filter(
            col("event") != "continued"
        )
        return classify_events("new", "old", "born", "split").unionByName(
            end_events.withColumn(_PERIOD, add_duration(_PERIOD, self._period))
        )

    def _admit(self, titles: DataFrame, words: DataFrame) -> bool:
        """Provisionally assign new titles using the previous period's vocabulary.

        Return False if there are no new titles.
        """
        new_titles = materialize(_find_new_titles(titles, self.arrivals))
        previous_words = words.withColumn(_PERIOD, add_duration(_PERIOD, self._period))
        return not new_titles.isEmpty() and self.arrivals.add(
            _assign_storylines(new_titles, previous_words)
        )

    def _settle(self, titles: DataFrame, words: DataFrame) -> None:
        previous_words = words.withColumns(
            {_PERIOD: add_duration(_PERIOD, self._period), "count": lit(0)}
        )
        vocabulary = (
            words.unionByName(previous_words)
            .groupBy(_PERIOD, "storyline_id", "word")
            .agg(F.max("count").alias("count"))
        )
        new_titles = materialize(_find_new_titles(titles, self.assignments))
        self.assignments.add(_assign_storylines(new_titles, vocabulary))


def _find_new_titles(titles: DataFrame, seen: Table) -> DataFrame:
    return (
        titles.groupBy("title")
        .agg(F.min(_PERIOD).alias(_PERIOD), F.min("first_at").alias("first_at"))
        .join(seen.read(), "title", "left_anti")
    )


def _assign_storylines(titles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each title's ``storyline_id`` without shuffling its tokens or match scores.

    Each period's titles are salted by hash, and its vocabulary is replicated for each salt value.
    """
    num_parts_expr = ceil(count("*") / TITLES_PER_PART).alias("parts")
    parts_per_period = broadcast(titles.groupBy(_PERIOD).agg(num_parts_expr))
    num_parts = col("parts")
    blocks = Blocks.sized(titles.sparkSession, titles.count(), TITLES_PER_PART)

    def assign_blocks(df: DataFrame, salt: Column) -> DataFrame:
        return blocks.label(
            df.join(parts_per_period, _PERIOD).withColumn("part", salt), _PERIOD, "part"
        )

    partitioned_titles = blocks.place(
        assign_blocks(titles, pmod(xxhash64("title"), num_parts))
    )
    title_words = partitioned_titles.withColumn(
        "word", explode_outer(array_distinct(tokens("title")))
    )
    replicated_vocabulary = assign_blocks(
        vocabulary, explode(sequence(lit(0), num_parts - 1))
    )
    scores = (
        blocks.join(
            title_words, replicated_vocabulary, _PERIOD, "part", "word", how="left"
        )
        .groupBy(BLOCK, *titles.columns, "storyline_id")
        .agg(count("storyline_id").alias("shared"), F.sum("count").alias("weight"))
    )
    order_by = [desc("shared"), desc("weight"), "storyline_id"]
    assigned_id = when(col("shared") >= MIN_COMMON_WORDS, col("storyline_id"))
    return top_k(scores, 1, order_by, ["title", BLOCK]).withColumn(
        "storyline_id", assigned_id
    )


def _timestamp_from_micros(epoch_micros: int | None) -> Column:
    return timestamp_micros(lit(epoch_micros).cast("long"))


def _resolve_storyline_ids(clusters: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each cluster to a ``storyline_id``.

    The ID is the name of the earliest cluster in its chain of mutual best matches.
    """
    vertices = with_ids(clusters.select("group").distinct())
    edges = (
        matches.filter(col("best_for_old") & col("best_for_new"))
        .join(vertices.toDF("old", "a"), "old")
        .join(vertices.toDF("new", "b"), "new")
    )
    chains = vertices.join(connected_components(edges), "id", "left").select(
        "group", coalesce("component", "id").alias("chain")
    )
    storyline_ids = chains.groupBy("chain").agg(F.min("group").alias("storyline_id"))
    return chains.join(storyline_ids, "chain").select("group", "storyline_id")
