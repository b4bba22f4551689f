"""Deduplicate and filter landed rows to identify headlines, titles and articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

ARTICLE_KEY = ("source", "url")


def deduplicate_headlines(headlines: DataFrame) -> DataFrame:
    """Deduplicate on non-null ``source`` and ``title``; ``first_at`` is the first landing time."""
    valid_headlines = headlines.filter(
        col("source").isNotNull() & col("title").isNotNull()
    )
    return valid_headlines.groupBy("source", "title").agg(
        F.min("landed_at").alias("first_at")
    )


def deduplicate_titles(headlines: DataFrame) -> DataFrame:
    """Deduplicate on non-null ``title`` across sources; ``first_at`` is the first landing time."""
    valid_headlines = headlines.filter(col("title").isNotNull())
    return valid_headlines.groupBy("title").agg(F.min("landed_at").alias("first_at"))


def has_source_and_title() -> Column:
    """Check whether a row has a source and a title that is non-empty after trimming spaces."""
    return col("source").isNotNull() & (trim("title") != "")


def filter_article_rows(headlines: DataFrame) -> DataFrame:
    """Keep the rows that identify an article: those with a source, a URL and a title."""
    return headlines.filter(has_source_and_title() & (col("url") != ""))
