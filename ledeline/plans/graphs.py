"""Graph analysis of words, titles and URLs: co-occurrence, ranking and clustering."""

from pyspark.sql import DataFrame, SparkSession

from ledeline.jobs.storyline_tracking import StorylineTracker
from ledeline.operators import articles, word_graph
from ledeline.operators import storylines as stories
from ledeline.plans.common import (
    ARTICLE_ROWS_SQL,
    HEADLINE_WORDS_SQL,
    LANDED_SQL,
    components_sql,
    explode_words_sql,
    rank_sql,
    read_headlines,
    read_stop_list,
    with_words_sql,
)
from ledeline.sources.loads import split_by_time
from ledeline.sources.scratch import scratch_path

_TITLES_SQL = f"""{LANDED_SQL},
titles AS (
    SELECT title, min(landed_at) AS first_at,
           row_number() OVER (ORDER BY min(landed_at), title) AS id
    FROM landed WHERE title IS NOT NULL GROUP BY title)"""


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that co-occur in at least five distinct titles.

    ``lift`` is the ratio of observed to expected co-occurrence, which distinguishes names and
    collocations from words that are merely frequent.
    """
    return word_graph.word_pairs(
        read_headlines(spark, data_dir), read_stop_list(spark, data_dir)
    )


WORD_PAIRS_SQL = f"""
WITH {_TITLES_SQL},
held AS (
    SELECT id, word, count(*) OVER (PARTITION BY word) AS n
    FROM {explode_words_sql("titles", distinct=True)})
SELECT a.word AS word_a, b.word AS word_b, count(*) AS pair_count,
       count(*) * (SELECT count(DISTINCT id) FROM held) / (a.n * b.n) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.word < b.word
GROUP BY a.word, b.word, a.n, b.n HAVING count(*) >= 5
"""


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words with TextRank over the word adjacency graph of distinct titles.

    Scores come from 20 PageRank iterations and sum to 1. Unlike raw counts, they are not inflated
    by duplicate titles.
    """
    return word_graph.keyword_rank(
        read_headlines(spark, data_dir), read_stop_list(spark, data_dir)
    )


KEYWORD_RANK_SQL = f"""
WITH RECURSIVE {_TITLES_SQL},
neighbours AS (
    SELECT *
    FROM (SELECT unnest(words) AS a, unnest(words[2:]) AS b FROM {with_words_sql("titles")})
    WHERE a <> b),
edges AS MATERIALIZED (
    SELECT a, b, count(*) AS weight
    FROM (SELECT a, b FROM neighbours UNION ALL SELECT b, a FROM neighbours) GROUP BY ALL),
scores(step, word, strength, n, score) AS (
    SELECT 0, a, sum(weight)::BIGINT, count(*) OVER (), 1 / count(*) OVER () FROM edges GROUP BY a
    UNION ALL
    SELECT step + 1, b, sum(weight)::BIGINT, n, 0.15 / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN edges ON a = word WHERE step < 20 GROUP BY step, b, n)
SELECT word, strength, score FROM scores WHERE step = 20
"""


def storylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct titles into storylines.

    Titles are linked if they share a word trigram and first landed within six hours of each other.
    Each connected component is a storyline, labelled with its earliest title.
    """
    return stories.cluster_storylines(
        read_headlines(spark, data_dir), read_stop_list(spark, data_dir)
    )


STORYLINES_SQL = f"""
WITH RECURSIVE {_TITLES_SQL},
uses AS (
    SELECT DISTINCT id, first_at, words[place:place + 2] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - 1)) AS place FROM {with_words_sql("titles")})),
links AS (
    SELECT id AS a, lag(id) OVER in_order AS b FROM uses
    WINDOW in_order AS (PARTITION BY phrase ORDER BY id)
    QUALIFY first_at <= lag(first_at) OVER in_order + INTERVAL 6 HOUR),
{components_sql("links")}
SELECT titles.title, lead.title AS lead_title, lead.first_at AS started_at,
       count(*) OVER (PARTITION BY lead.id) AS title_count
FROM titles LEFT JOIN components USING (id)
JOIN titles lead ON lead.id = coalesce(component, titles.id)
"""


def storyline_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three storyline candidates per day as clusters of co-occurring keywords.

    Two words are linked if they co-occur in at least three of the day's headlines and their
    headline sets have a Jaccard similarity of at least 0.25. No language model is required.
    """
    stop_words = read_stop_list(spark, data_dir)
    return stories.storyline_candidates(read_headlines(spark, data_dir), stop_words)


STORYLINE_CANDIDATES_SQL = f"""
WITH RECURSIVE {HEADLINE_WORDS_SQL},
nodes AS (
    SELECT day, word, count(*) AS n, row_number() OVER (ORDER BY day, word) AS id
    FROM headline_words GROUP BY day, word),
held AS (SELECT * FROM headline_words JOIN nodes USING (day, word)),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM held x JOIN held y ON x.source = y.source AND x.title = y.title AND x.id < y.id
    GROUP BY x.id, y.id, x.n, y.n HAVING count(*) >= 3 AND 4 * count(*) >= x.n + y.n - count(*)),
{components_sql("links")},
word_groups AS (
    SELECT day, array_to_string(list(word ORDER BY n DESC, word)[:8], ', ') AS keywords,
           count(*) AS word_count, sum(n)::BIGINT AS weight
    FROM nodes JOIN components USING (id) GROUP BY day, component)
SELECT day, {rank_sql("weight DESC, keywords", "day")}, keywords, word_count, weight
FROM word_groups QUALIFY rank <= 3
"""


def storyline_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's initial and final storyline assignments, if any.

    ``on_arrival`` uses only earlier landing hours; ``storyline_id`` also uses the title's own hour.
    Storyline IDs are stable across hours even as the vocabulary drifts. ``event`` indicates whether
    the storyline started, continued or split off in the title's hour; merge and fade events are
    also stored. The tracker runs halfway through the history and again at the end. The result does
    not depend on how the input is split into loads.
    """
    tracker = StorylineTracker(spark, scratch_path(spark, "storylines"))
    headlines = read_headlines(spark, data_dir)
    stop_words = read_stop_list(spark, data_dir)
    tracker.advance(split_by_time(headlines, "landed_at", 2)[0], stop_words)
    tracker.advance(headlines, stop_words, close_last=True)
    return tracker.report()


def article_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each URL to a canonical article across title edits and URL changes.

    URLs from the same source are linked, transitively, if they had the same title on the same
    landing day. Grouping by ``first_url`` then counts each article once.
    """
    return articles.article_identity(read_headlines(spark, data_dir))


ARTICLE_IDENTITY_SQL = f"""
WITH RECURSIVE {ARTICLE_ROWS_SQL},
addresses AS (
    SELECT source, url, row_number() OVER (ORDER BY min(landed_at), url, source) AS id
    FROM article_rows GROUP BY source, url),
numbered AS (SELECT * FROM article_rows JOIN addresses USING (source, url)),
links AS (
    SELECT id AS a, min(id) OVER (PARTITION BY source, title, landed_at::DATE) AS b FROM numbered),
{components_sql("links")},
totals AS (
    SELECT component, arg_min(url, id) AS first_url, count(DISTINCT url) AS url_count,
           count(DISTINCT title) AS title_count
    FROM numbered JOIN components USING (id) GROUP BY component)
SELECT source, url, first_url, url_count, title_count
FROM addresses JOIN components USING (id) JOIN totals USING (component)
"""
