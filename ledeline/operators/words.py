"""Title tokenization, stop word removal and word counts."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    size,
)

from ledeline.functions.digests import TOP_KEYWORDS
from ledeline.functions.english import LONG_STOP_WORDS, SHORT_STOP_WORDS
from ledeline.functions.evaluation import pushdown_barrier
from ledeline.functions.text import tokens
from ledeline.primitives.partitioning import look_up
from ledeline.primitives.ranking import top_k

STOP_LISTS = ("long", "short", "none")

# Stop lists of up to this many words are inlined in the query as a literal set.
MAX_INLINE_WORDS = 2_000


class StopList:
    """Stop word filter backed by an inlined collection or a join on a table's ``word`` column."""

    def __init__(self, words: Collection[str] | DataFrame = ()):
        self._table = words.select("word") if isinstance(words, DataFrame) else None
        self._inline = [] if isinstance(words, DataFrame) else sorted(words)

    @classmethod
    def english(cls, name: str = "long") -> StopList:
        """Return the built-in ``long`` or ``short`` stop list, or an empty one for ``none``."""
        return cls(
            {"long": LONG_STOP_WORDS, "short": SHORT_STOP_WORDS, "none": ()}[name]
        )

    @classmethod
    def from_table(
        cls,
        stop_words: DataFrame,
        name: str = "long",
        max_inline: int = MAX_INLINE_WORDS,
    ) -> StopList:
        """Build the ``long`` (all rows), ``short`` (``in_short`` rows) or ``none`` (empty) list."""
        if name not in STOP_LISTS:
            raise ValueError(f"stop list must be one of {STOP_LISTS}, not {name!r}")
        if name == "none":
            return cls()
        selected_words = (
            stop_words.filter("in_short") if name == "short" else stop_words
        )
        head_rows = selected_words.select("word").take(max_inline + 1)
        return cls(
            [row.word for row in head_rows]
            if len(head_rows) <= max_inline
            else selected_words
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        """Drop rows whose ``word`` is a stop word from a batch or streaming DataFrame."""
        if self._table is not None:
            return df.join(self._table, "word", "left_anti")
        return df.filter(col("word").isNull() | ~col("word").isin(self._inline))

    def with_words(self, df: DataFrame, output_col: str = "words") -> DataFrame:
        """Add an array column of the ``title`` tokens, in order, with stop words removed."""
        if self._table is None:
            filtered_tokens = F.filter(
                tokens("title"), lambda word: ~word.isin(self._inline)
            )
            return df.withColumn(output_col, pushdown_barrier(filtered_tokens))
        stop_words_by_title = (
            df.select("title")
            .distinct()
            .withColumn("word", explode(array_distinct(tokens("title"))))
            .join(self._table, "word", "left_semi")
            .groupBy("title")
            .agg(collect_list("word").alias("_listed"))
        )
        matched_stop_words = coalesce("_listed", array())
        filtered_tokens = F.filter(
            tokens("title"), lambda word: ~array_contains(matched_stop_words, word)
        )
        return (
            look_up(df, stop_words_by_title, ["title"], "left")
            .withColumn(output_col, pushdown_barrier(filtered_tokens))
            .drop("_listed")
        )


def explode_words(df: DataFrame, stop: StopList) -> DataFrame:
    """Explode ``title`` into one row per ``word`` occurrence."""
    return _explode(df, tokens("title"), stop)


def explode_distinct_words(df: DataFrame, stop: StopList) -> DataFrame:
    """Explode ``title`` into one row per distinct ``word`` in the title."""
    return _explode(df, array_distinct(tokens("title")), stop)


def _explode(df: DataFrame, words: Column, stop: StopList) -> DataFrame:
    return stop.exclude(df.withColumn("word", explode(words)).drop("title"))


def sum_word_counts(
    title_counts: DataFrame, stop: StopList, per: Sequence[str] = ()
) -> DataFrame:
    """Count word occurrences in pre-aggregated titles, weighting each title by its ``count``."""
    occurrences = title_counts.withColumn("word", explode(tokens("title")))
    return stop.exclude(
        occurrences.groupBy(*per, "word").agg(F.sum("count").alias("count"))
    )


def count_words(
    headlines: DataFrame, stop: StopList, per: Sequence[str] = ()
) -> DataFrame:
    """Return each word's occurrence ``count`` over all rows of a batch or streaming DataFrame.

    Every poll ingests the same titles again, so the batch path pre-aggregates by title and
    tokenizes each only once. The streaming path is limited to a single aggregation.
    """
    if headlines.isStreaming:
        return explode_words(headlines, stop).groupBy(*per, "word").count()
    return sum_word_counts(headlines.groupBy(*per, "title").count(), stop, per)


def leading(
    word_counts: DataFrame,
    k: int = TOP_KEYWORDS,
    per: Sequence[str] = (),
    by: str = "count",
) -> DataFrame:
    """Return the top ``k`` words by column ``by`` with a ``rank``, breaking ties alphabetically."""
    return top_k(word_counts, k, [desc(by), "word"], per)


def top_words(headlines: DataFrame, stop: StopList, k: int = TOP_KEYWORDS) -> DataFrame:
    """Return the ``k`` most frequent title words."""
    return leading(count_words(headlines, stop), k)


def title_tokens(
    headlines: DataFrame, short_stop_list: StopList, long_stop_list: StopList
) -> DataFrame:
    """Tokenize each distinct title and count its tokens before and after each stop list."""
    titles = headlines.select("title").dropna().distinct()
    tokenized = long_stop_list.with_words(
        short_stop_list.with_words(titles, "short"), "long"
    )
    return tokenized.withColumn("all", tokens("title")).select(
        "title",
        array_join("all", " ").alias("tokens"),
        size("all").cast("long").alias("token_count"),
        size("short").cast("long").alias("short_kept"),
        size("long").cast("long").alias("long_kept"),
    )
