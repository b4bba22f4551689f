"""Source profiling and syndication analysis."""

from pyspark.sql import DataFrame, SparkSession

from ledeline.operators import source_profiles, syndication
from ledeline.plans.common import (
    HEADLINE_WORDS_SQL,
    LANDED_SQL,
    rank_sql,
    read_headlines,
    read_stop_list,
    with_words_sql,
)
from ledeline.sources.inputs import read_input

_PROFILES_SQL = f"""{HEADLINE_WORDS_SQL},
profiles AS (SELECT source, word, count(*) AS n FROM headline_words GROUP BY ALL)"""

ARRIVALS_SQL = f"""{LANDED_SQL},
arrivals AS (
    SELECT array_to_string(words, ' ') AS wording, source, min(landed_at) AS arrived_at
    FROM {with_words_sql("landed")} WHERE source IS NOT NULL AND len(words) > 0 GROUP BY ALL)"""


def source_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 keywords for each source by TF-IDF.

    Term frequency is the number of the source's headlines containing the word, and document
    frequency is the number of sources using it. Words used by every source are excluded.
    """
    stop_words = read_stop_list(spark, data_dir)
    return source_profiles.source_keywords(read_headlines(spark, data_dir), stop_words)


SOURCE_KEYWORDS_SQL = f"""
WITH {_PROFILES_SQL},
usage AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS users, count(DISTINCT source) OVER () AS sources
    FROM profiles),
scored AS (
    SELECT source, word, n AS headline_count, n * ln(sources / users) AS score
    FROM usage WHERE users < sources)
SELECT *, {rank_sql("round(score, 9) DESC, word", "source")} FROM scored QUALIFY rank <= 15
"""


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of headlines containing each of the day's top 15 words per registered feed.

    A feed that was active that day but did not use a word has a share of 0, exposing coverage gaps.
    """
    feeds = read_input(spark, data_dir, "feeds")
    stop_words = read_stop_list(spark, data_dir)
    return source_profiles.keyword_coverage(
        read_headlines(spark, data_dir), feeds, stop_words
    )


KEYWORD_COVERAGE_SQL = f"""
WITH {HEADLINE_WORDS_SQL},
keywords AS (
    SELECT day, word, {rank_sql("count(*) DESC, word", "day")}
    FROM headline_words GROUP BY day, word QUALIFY rank <= 15),
active AS (
    SELECT day, source, count(*) AS source_headlines
    FROM distinct_headlines SEMI JOIN feeds USING (source) GROUP BY ALL)
SELECT day, word, source, count(title) AS headline_count, source_headlines,
       headline_count / source_headlines AS share
FROM active JOIN keywords USING (day) LEFT JOIN headline_words USING (day, word, source)
GROUP BY day, word, source, source_headlines
"""


def source_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between sources.

    Each source is represented by a vector of headline counts per word. Pairs with no words in
    common are omitted.
    """
    stop_words = read_stop_list(spark, data_dir)
    return source_profiles.source_similarity(
        read_headlines(spark, data_dir), stop_words
    )


SOURCE_SIMILARITY_SQL = f"""
WITH {_PROFILES_SQL},
units AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY source)) AS unit FROM profiles)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_words,
       sum(a.unit * b.unit) AS cosine
FROM units a JOIN units b ON a.word = b.word AND a.source < b.source GROUP BY ALL
"""


def shared_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized titles published by multiple sources.

    Each row includes the first source and the first and last arrival times. This identifies
    syndicated content, which would otherwise look like independent coverage.
    """
    stop_words = read_stop_list(spark, data_dir)
    return syndication.shared_headlines(read_headlines(spark, data_dir), stop_words)


SHARED_HEADLINES_SQL = f"""
WITH {ARRIVALS_SQL}
SELECT wording, count(*) AS source_count, first(source ORDER BY arrived_at, source) AS first_source,
       min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM arrivals GROUP BY wording HAVING count(*) > 1
"""


def source_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute which source in each pair usually has a shared headline first, and its lead time.

    The median lead time is exact, and positive when ``source_a`` is earlier.
    """
    stop_words = read_stop_list(spark, data_dir)
    return syndication.source_lead_lag(read_headlines(spark, data_dir), stop_words)


SOURCE_LEAD_LAG_SQL = f"""
WITH {ARRIVALS_SQL},
leads AS (
    SELECT a.source AS source_a, b.source AS source_b,
           (epoch_us(b.arrived_at) - epoch_us(a.arrived_at)) / 1e6 AS lead
    FROM arrivals a JOIN arrivals b ON a.wording = b.wording AND a.source < b.source)
SELECT source_a, source_b, count(*) AS shared, count(*) FILTER (lead > 0) AS a_first,
       count(*) FILTER (lead < 0) AS b_first,
       list(lead ORDER BY lead)[(count(*) + 1) // 2] AS median_lead_seconds
FROM leads GROUP BY source_a, source_b
"""
