"""Keyword blocks, digests and summaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledeline.functions.digests import INSTRUCTION, keyword_digest
from ledeline.jobs.summaries import PublishedSummaries
from ledeline.operators import keywords, summaries
from ledeline.operators.themes import build_thematic_summaries
from ledeline.operators.words import count_words
from ledeline.plans.common import (
    DIGEST_SQL,
    LANDED_SQL,
    explode_words_sql,
    split_whitespace_sql,
    rank_sql,
    read_headlines,
    read_stop_list,
    strip_sql,
)
from ledeline.plans.counts import TOP_WORDS_SQL
from ledeline.primitives.partitioning import spread
from ledeline.sources.inputs import read_input
from ledeline.sources.scratch import scratch_path
from ledeline.sources.text_service import get_configured_service, make_replay_handler
from ledeline.streaming.dashboard import LiveDashboard
from ledeline.streaming.replay import replay_by_day

_PROMPT_COLUMNS = ("keyword_count", "keyword_block", "prompt")

_PROMPT_SQL = f"""count(*)::INTEGER AS keyword_count,
    coalesce(string_agg('- ' || word || ': ' || count, chr(10) ORDER BY rank), '') AS keyword_block,
    '{INSTRUCTION}' || chr(10) || chr(10) || keyword_block AS prompt"""

_HOURLY_KEYWORDS_SQL = f"""{LANDED_SQL},
timed AS (SELECT date_trunc('hour', ts) AS hour_start, title FROM landed WHERE ts IS NOT NULL),
hourly_keywords AS (
    SELECT hour_start, word, count(*) AS count, {rank_sql("count(*) DESC, word", "hour_start")}
    FROM {explode_words_sql("timed")} GROUP BY hour_start, word QUALIFY rank <= 15)"""

_ANSWERS_SQL = """answers AS (
    SELECT call_id, list_transform(keywords, lambda keyword: keyword.word) AS words,
           CASE WHEN reply_shape = 'blocks' AND body IS NOT NULL
                THEN coalesce(array_to_string(body ->> '$.content[*].text', ''), '')
                WHEN reply_shape = 'choices'
                     AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                THEN body ->> '$.choices[0].message.content' END AS text
    FROM (SELECT *, CASE WHEN failure IS NULL AND json_valid(reply) AND trim(reply) LIKE '{%'
                         THEN reply END AS body
          FROM summary_calls))"""

_TRUNCATED_TEXT_SQL = f"""CASE WHEN len({split_whitespace_sql("text")}) > 80
    THEN rtrim(array_to_string({split_whitespace_sql("text")}[:80], ' '), ',.;:') || '.'
    ELSE {strip_sql("text")} END"""


def _get_all_time_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = read_stop_list(spark, data_dir)
    return keywords.build_keyword_lists(
        count_words(read_headlines(spark, data_dir), stop)
    )


def keyword_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the all-time top words as ``- word: count`` lines and build the summary prompt."""
    return keywords.with_prompts(_get_all_time_keywords(spark, data_dir)).select(
        *_PROMPT_COLUMNS
    )


KEYWORD_BLOCK_SQL = f"SELECT {_PROMPT_SQL} FROM ({TOP_WORDS_SQL})"


def keyword_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fallback digest of all-time top words, shown when no text service responds."""
    digest = keyword_digest(col("keywords")).alias("digest")
    return _get_all_time_keywords(spark, data_dir).select(digest)


KEYWORD_FALLBACK_SQL = f"SELECT {DIGEST_SQL} AS digest FROM ({TOP_WORDS_SQL})"


def keyword_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyword block and summary prompt from each event hour's top 15 words.

    The ``prompt`` column is ready to be sent to a text service.
    """
    title_counts = keywords.count_hourly_titles(read_headlines(spark, data_dir))
    hourly_keywords = keywords.get_hourly_keywords(
        title_counts, read_stop_list(spark, data_dir)
    )
    return keywords.with_prompts(hourly_keywords).select("hour_start", *_PROMPT_COLUMNS)


KEYWORD_PROMPTS_SQL = f"""
WITH {_HOURLY_KEYWORDS_SQL}
SELECT hour_start, {_PROMPT_SQL} FROM hourly_keywords GROUP BY hour_start
"""


def keyword_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three titles that best cover each event hour's top 15 words.

    A title's score is the sum of the counts of the keywords it contains. These titles give
    readers context for the keywords.
    """
    stop = read_stop_list(spark, data_dir)
    return keywords.keyword_headlines(read_headlines(spark, data_dir), stop)


KEYWORD_HEADLINES_SQL = f"""
WITH {_HOURLY_KEYWORDS_SQL},
titles AS (SELECT DISTINCT * FROM timed)
SELECT hour_start, {rank_sql("sum(count) DESC, title", "hour_start")}, title,
       count(*)::INTEGER AS matched, sum(count)::BIGINT AS score
FROM {explode_words_sql("titles", distinct=True)}
JOIN (SELECT hour_start, word, count FROM hourly_keywords) USING (hour_start, word)
GROUP BY hour_start, title QUALIFY rank <= 3
"""


def source_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-sentence digest of each registered feed's eight most frequent words.

    Feeds with no words get a placeholder sentence, so every feed appears in the output.
    """
    feeds = read_input(spark, data_dir, "feeds")
    stop = read_stop_list(spark, data_dir)
    return keywords.source_digests(feeds, read_headlines(spark, data_dir), stop)


SOURCE_DIGESTS_SQL = f"""
WITH top AS (
    SELECT source, word, {rank_sql("count(*) DESC, word", "source")}
    FROM {explode_words_sql("headlines")} GROUP BY source, word QUALIFY rank <= 8)
SELECT source, count(word)::INTEGER AS keyword_count, {DIGEST_SQL} AS digest
FROM feeds LEFT JOIN top USING (source) GROUP BY source
"""


def thematic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each event hour's storylines in a paragraph of at most 80 words.

    The text service configured on the session generates the summary from the hour's top 15 words.
    If there is no service or a call fails, a fallback is built from keywords that co-occur in
    titles. ``origin`` records which was used.
    """
    stop = read_stop_list(spark, data_dir)
    return build_thematic_summaries(
        read_headlines(spark, data_dir), stop, get_configured_service(spark)
    )


def finish_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a summary for each recorded text service call.

    The summary is the response text truncated to 80 words, with a keyword digest as the fallback
    so a service failure never leaves the page empty. Failed calls are stored with their reason.
    """
    summary_store = PublishedSummaries(spark, scratch_path(spark, "summaries"))
    summary_store.publish(spread(read_input(spark, data_dir, "summary_calls")))
    return summary_store.summaries()


FINISHED_SUMMARIES_SQL = f"""
WITH {_ANSWERS_SQL}
SELECT call_id,
       CASE WHEN coalesce(len(words), 0) = 0 THEN 'empty'
            WHEN text IS NOT NULL THEN 'reply' ELSE 'fallback' END AS origin,
       CASE origin WHEN 'empty' THEN 'No keywords yet.' WHEN 'reply' THEN {_TRUNCATED_TEXT_SQL}
            ELSE concat('Leading keywords: ', array_to_string(
                list_filter(words, lambda word: word IS NOT NULL)[:8], ', '), '.') END AS summary
FROM answers
"""


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming dashboard's totals, keywords and summary after each landing day.

    The stream exposes its counts to SQL by name, and each refresh reads only those counts. The
    text service is stubbed by replaying the day's last recorded call.
    """
    dashboard = LiveDashboard(spark, scratch_path(spark, "live-dashboard"))
    replay_handler = make_replay_handler(read_input(spark, data_dir, "summary_calls"))
    job = partial(
        dashboard.start, stop=read_stop_list(spark, data_dir), ask=replay_handler
    )
    replay_by_day(read_headlines(spark, data_dir).drop("batch_id", "url"), job)
    return dashboard.refreshes.read()


LIVE_DASHBOARD_SQL = f"""
WITH {LANDED_SQL}, {_ANSWERS_SQL},
so_far AS (
    SELECT * FROM (SELECT DISTINCT landed_at::DATE AS as_of FROM landed)
    JOIN landed ON landed_at::DATE <= as_of),
totals AS (
    SELECT as_of, count(*) AS total, count(DISTINCT source) AS sources,
           count(DISTINCT date_trunc('minute', ts)) AS minutes
    FROM so_far GROUP BY as_of),
ranked AS (
    SELECT as_of, word, {rank_sql("count(*) DESC, word", "as_of")}
    FROM {explode_words_sql("so_far")} GROUP BY as_of, word QUALIFY rank <= 15),
lists AS (
    SELECT as_of, string_agg(word, ', ' ORDER BY rank) AS listed, {DIGEST_SQL} AS digest
    FROM ranked GROUP BY as_of),
last_calls AS (
    SELECT (called_at AT TIME ZONE 'UTC')::DATE AS as_of, max(call_id) AS call_id
    FROM summary_calls GROUP BY ALL)
SELECT as_of, total, sources, minutes, coalesce(listed, '') AS keywords,
       CASE WHEN listed IS NULL THEN 'No keywords yet.'
            ELSE coalesce({_TRUNCATED_TEXT_SQL}, digest) END AS summary
FROM totals LEFT JOIN lists USING (as_of) LEFT JOIN last_calls USING (as_of)
LEFT JOIN answers USING (call_id)
"""


def summary_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each text service response against the prompt's rules.

    A response passes if it is a single plain paragraph of at most 80 words, contains no digits
    (any number would be hallucinated) and uses at least three of its keywords.
    """
    return summaries.summary_rule_check(
        spread(read_input(spark, data_dir, "summary_calls"))
    )


SUMMARY_RULE_CHECK_SQL = f"""
WITH {_ANSWERS_SQL}
SELECT call_id, len({split_whitespace_sql("text")})::INTEGER AS word_count,
       NOT contains(text, chr(10)) AND text[1] NOT IN ('-', '*', '#') AS plain_paragraph,
       regexp_matches(text, '[0-9]') AS has_digits,
       coalesce(len(list_intersect(words[:15], regexp_extract_all(lower(text), '[a-z]+'))), 0)
           ::INTEGER AS keywords_used,
       word_count <= 80 AND plain_paragraph AND NOT has_digits AND keywords_used >= 3 AS passes
FROM (SELECT call_id, words, {strip_sql("text")} AS text FROM answers) WHERE text <> ''
"""


def text_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text service calls by day, response format and outcome.

    Outages and rate limits are reported separately from responses that are unparseable, blank or
    too long, since each needs a different fix.
    """
    return summaries.text_service_health(
        spread(read_input(spark, data_dir, "summary_calls"))
    )


TEXT_SERVICE_HEALTH_SQL = f"""
WITH {_ANSWERS_SQL}
SELECT (called_at AT TIME ZONE 'UTC')::DATE AS day, reply_shape,
       CASE WHEN failure IS NOT NULL THEN failure WHEN text IS NULL THEN 'unreadable'
            WHEN {strip_sql("text")} = '' THEN 'blank'
            WHEN len({split_whitespace_sql("text")}) > 80 THEN 'too_long' ELSE 'good' END AS outcome,
       count(*) AS calls
FROM summary_calls JOIN answers USING (call_id)
WHERE len(words) > 0 AND reply_shape IS NOT NULL GROUP BY ALL
"""


def truncate_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and truncate it to the 80-word summary limit.

    Truncated text has its trailing punctuation removed and a period appended. Text within the
    limit only has surrounding whitespace stripped.
    """
    return summaries.truncate_words(spread(read_input(spark, data_dir, "documents")))


TRUNCATE_WORDS_SQL = f"""
SELECT doc_id, len({split_whitespace_sql("text")}) AS word_count, word_count > 80 AS truncated,
       {_TRUNCATED_TEXT_SQL} AS capped
FROM documents
"""
