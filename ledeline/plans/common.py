"""Input readers and DuckDB SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from ledeline.operators.words import StopList
from ledeline.sources.inputs import read_input


def read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed rows from the ``headlines`` table."""
    return read_input(spark, data_dir, "headlines")


def read_stop_list(spark: SparkSession, data_dir: str, name: str = "long") -> StopList:
    """Read the named stop list (``long``, ``short`` or ``none``) from the ``stop_words`` table."""
    return StopList.from_table(read_input(spark, data_dir, "stop_words"), name)


SPACE_SQL = r"\t-\r\x{85}\p{Z}"

# Convert headline timestamps to naive UTC so that no query depends on DuckDB's session time zone.
LANDED_SQL = """landed AS (
    SELECT batch_id, landed_at AT TIME ZONE 'UTC' AS landed_at, source, title, url,
           ts AT TIME ZONE 'UTC' AS ts
    FROM headlines)"""

DISTINCT_HEADLINES_SQL = f"""{LANDED_SQL},
distinct_headlines AS (
    SELECT source, title, min(landed_at) AS first_at, min(landed_at)::DATE AS day,
           date_trunc('hour', min(landed_at)) AS hour_start
    FROM landed WHERE source IS NOT NULL AND title IS NOT NULL GROUP BY source, title)"""

ARTICLE_ROWS_SQL = f"""{LANDED_SQL},
article_rows AS (
    SELECT * FROM landed WHERE source IS NOT NULL AND url <> '' AND trim(title, ' ') <> '')"""


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{SPACE_SQL}]+|[{SPACE_SQL}]+$', '', 'g')"


def split_whitespace_sql(expr: str) -> str:
    """Return SQL that splits ``expr`` on whitespace into a list of non-empty tokens."""
    return f"regexp_extract_all({expr}, '[^{SPACE_SQL}]+')"


def with_words_sql(table: str, stop_list: str = "long") -> str:
    """Return a subquery that adds a ``words`` list of title tokens with stop words removed."""
    stop_word_filter = {"long": "true", "short": "in_short", "none": "false"}[stop_list]
    return f"""(
        SELECT {table}.*, list_filter(regexp_extract_all(lower(title), '[a-z]{{3,}}'),
                                      lambda token: NOT list_contains(listed, token)) AS words
        FROM {table}, (SELECT coalesce(list(word), []) AS listed FROM stop_words WHERE {stop_word_filter}))"""


def explode_words_sql(
    table: str, stop_list: str = "long", distinct: bool = False
) -> str:
    """Return a subquery that explodes each title into one row per ``word``."""
    words_expr = "list_distinct(words)" if distinct else "words"
    subquery = with_words_sql(table, stop_list)
    return f"(SELECT * EXCLUDE words, unnest({words_expr}) AS word FROM {subquery})"


def rank_sql(order_by: str, per: str = "") -> str:
    """Return SQL for a ``rank`` column that numbers each group's rows from 1."""
    partition_clause = f"PARTITION BY {per} " if per else ""
    return (
        f"(row_number() OVER ({partition_clause}ORDER BY {order_by}))::INTEGER AS rank"
    )


DIGEST_SQL = """coalesce('Leading keywords: '
    || string_agg(word, ', ' ORDER BY rank) FILTER (rank <= 8) || '.', 'No keywords yet.')"""


def iso_time_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a naive UTC timestamp, or null if invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)')
        THEN try_cast({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""


def components_sql(edges: str) -> str:
    """Return recursive CTEs that find the connected components of an ``(a, b)`` edge table.

    The final CTE is ``components(id, component)``.
    """
    return f"""
both_ways AS (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}),
components(id, component) USING KEY (id) AS (
    SELECT DISTINCT a, a FROM both_ways
    UNION ALL
    SELECT link.b, min(changed.component)
    FROM components changed
    JOIN both_ways link ON link.a = changed.id
    JOIN recurring.components known ON known.id = link.b
    WHERE changed.component < known.component GROUP BY link.b)"""


HEADLINE_WORDS_SQL = f"""{DISTINCT_HEADLINES_SQL},
headline_words AS {explode_words_sql("distinct_headlines", distinct=True)}"""
