"""Test that large-input code paths return the same results and use the intended query plans."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from ledeline.operators import source_profiles, word_graph, words
from ledeline.operators.words import StopList
from ledeline.plans import counts, graphs, sources
from ledeline.plans.catalog import QUERIES
from ledeline.plans.common import read_headlines, read_stop_list
from ledeline.sources.inputs import read_input
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def session(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def odd(folders) -> str:
    return folders["odd"]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_stop_list_above_inline_limit_uses_anti_join(session, odd):
    stop_words_df = read_input(session, odd, "stop_words")
    headlines_df = read_headlines(session, odd)
    short_list, long_list = (
        StopList.from_table(stop_words_df, name, max_inline=1)
        for name in ("short", "long")
    )
    top_words_df = words.top_words(headlines_df, long_list)
    assert "LeftAnti" in get_query_plan(top_words_df)
    assert_matches_sql(top_words_df.toArrow(), counts.TOP_WORDS_SQL, odd)
    tokens_df = words.title_tokens(headlines_df, short_list, long_list)
    assert_matches_sql(tokens_df.toArrow(), counts.TITLE_TOKENS_SQL, odd)


def test_source_similarity_aggregates_across_blocks(session, odd):
    headlines_df = read_headlines(session, odd)
    stop_list = read_stop_list(session, odd)
    result = source_profiles.source_similarity(
        headlines_df, stop_list, block_sources=3, block_words=20
    )
    assert_matches_sql(result.toArrow(), sources.SOURCE_SIMILARITY_SQL, odd)


def test_text_rank_matches_sql_above_broadcast_limit(session, odd):
    headlines_df = read_headlines(session, odd)
    stop_list = read_stop_list(session, odd)
    result = word_graph.keyword_rank(
        headlines_df, stop_list, broadcast_nodes=0, edges_per_part=4
    )
    assert_matches_sql(result.toArrow(), graphs.KEYWORD_RANK_SQL, odd)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("by_source", {"source"}),
        ("by_window", {"ts"}),
        ("top_words", {"title"}),
        ("keyword_prompts", {"title", "ts"}),
        ("trending_words", {"landed_at", "source", "title"}),
        ("volume_rollup", {"source", "title", "ts"}),
        ("feed_outages", {"poll_id", "source", "fetched_at", "payload"}),
        ("feed_document_scan", {"poll_id", "source", "payload"}),
    ],
)
def test_core_queries_use_one_pruned_scan_without_python_udfs_or_joins(
    session, odd, name, columns
):
    plan = get_query_plan(QUERIES[name](session, odd))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert not re.search("Python|Pandas|Arrow|Join|Cartesian", plan)
    assert plan.count("from_xml(") <= 1


def test_top_n_limit_is_applied_before_shuffle(session, odd):
    assert "TakeOrderedAndProject" in get_query_plan(QUERIES["top_words"](session, odd))
    assert "15, Partial" in get_query_plan(QUERIES["keyword_prompts"](session, odd))


def test_inline_stop_words_are_filtered_before_aggregation(session, odd):
    assert re.search(
        r"Filter \(\d+\)\s+\+- Generate",
        get_query_plan(QUERIES["top_words"](session, odd)),
    )
