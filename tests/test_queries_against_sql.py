"""Each built-in query that can be expressed in SQL matches its DuckDB reference query."""

import pytest

from ledeline.plans import (
    counts,
    digests,
    feeds,
    graphs,
    landing,
    maintenance,
    sources,
    streams,
    trends,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    "clean_entries": feeds.CLEAN_ENTRIES_SQL,
    "feed_churn": feeds.FEED_CHURN_SQL,
    "poll_intervals": feeds.POLL_INTERVALS_SQL,
    "feed_date_quality": feeds.FEED_DATE_QUALITY_SQL,
    "feed_freshness": feeds.FEED_FRESHNESS_SQL,
    "pickup_delay": feeds.PICKUP_DELAY_SQL,
    "live_counts": landing.LIVE_COUNTS_SQL,
    "batch_check": landing.BATCH_CHECK_SQL,
    "dashboard_refresh": landing.DASHBOARD_PANELS_SQL,
    "json_scan": landing.LANDED_RECORDS_SQL,
    "stream_json_scan": landing.LANDED_RECORDS_SQL,
    "tolerant_load": landing.TOLERANT_LOAD_SQL,
    "export_headlines": landing.HEADLINE_RECORDS_SQL,
    "compact_landing": landing.COMPACTED_INVENTORY_SQL,
    "landing_audit": landing.LANDING_AUDIT_SQL,
    "stream_dashboard_gap": landing.STREAM_DASHBOARD_GAP_SQL,
    "validate_headlines": landing.VALIDATION_REPORT_SQL,
    "headline_total": counts.HEADLINE_TOTAL_SQL,
    "sample_rows": counts.SAMPLE_ROWS_SQL,
    "by_source": counts.BY_SOURCE_SQL,
    "by_window": counts.BY_WINDOW_SQL,
    "top_words": counts.TOP_WORDS_SQL,
    "words_raw": counts.WORDS_RAW_SQL,
    "stop_filtered_words": counts.WORD_COUNTS_SQL,
    "title_tokens": counts.TITLE_TOKENS_SQL,
    "feed_coverage": counts.FEED_COVERAGE_SQL,
    "unregistered_sources": counts.UNREGISTERED_SOURCES_SQL,
    "volume_rollup": counts.VOLUME_ROLLUP_SQL,
    "keyword_block": digests.KEYWORD_BLOCK_SQL,
    "keyword_fallback": digests.KEYWORD_FALLBACK_SQL,
    "keyword_prompts": digests.KEYWORD_PROMPTS_SQL,
    "keyword_headlines": digests.KEYWORD_HEADLINES_SQL,
    "source_digests": digests.SOURCE_DIGESTS_SQL,
    "finish_summaries": digests.FINISHED_SUMMARIES_SQL,
    "summary_rule_check": digests.SUMMARY_RULE_CHECK_SQL,
    "text_service_health": digests.TEXT_SERVICE_HEALTH_SQL,
    "truncate_words": digests.TRUNCATE_WORDS_SQL,
    "stream_by_source": streams.SOURCE_COUNTS_SQL,
    "stream_by_window": streams.CLOSED_MINUTES_SQL,
    "stream_word_counts": counts.WORD_COUNTS_SQL,
    "stream_top_words": streams.WORD_BOARDS_SQL,
    "stream_source_hours": streams.SOURCE_HOURS_SQL,
    "stream_windowed_words": streams.WINDOWED_WORDS_SQL,
    "stream_last_hour_keywords": streams.LAST_HOUR_KEYWORDS_SQL,
    "stream_word_sessions": streams.WORD_BURSTS_SQL,
    "stream_new_headlines": streams.NEW_HEADLINES_SQL,
    "stream_pickups": streams.PICKUPS_SQL,
    "stream_breaking_words": streams.BREAKING_WORDS_SQL,
    "stream_title_edits": streams.TITLE_EDITS_SQL,
    "stream_silent_feeds": streams.SILENT_FEEDS_SQL,
    "article_upsert": maintenance.CURRENT_ARTICLES_SQL,
    "title_history": maintenance.TITLE_HISTORY_SQL,
    "merge_daily_words": maintenance.DAILY_WORDS_SQL,
    "window_backfill": maintenance.WINDOW_REPAIRS_SQL,
    "late_row_audit": maintenance.LATE_ROW_AUDIT_SQL,
    "live_dashboard": digests.LIVE_DASHBOARD_SQL,
    "lateness_tradeoff": maintenance.LATENESS_TRADEOFF_SQL,
    "fast_clocks": maintenance.FAST_CLOCKS_SQL,
    "distinct_top_words": trends.DISTINCT_TOP_WORDS_SQL,
    "trending_words": trends.TRENDING_WORDS_SQL,
    "keyword_movers": trends.KEYWORD_MOVERS_SQL,
    "word_lifecycle": trends.WORD_LIFECYCLE_SQL,
    "top_phrases": trends.TOP_PHRASES_SQL,
    "stop_word_candidates": trends.STOP_WORD_CANDIDATES_SQL,
    "volume_spikes": trends.VOLUME_SPIKES_SQL,
    "source_keywords": sources.SOURCE_KEYWORDS_SQL,
    "keyword_coverage": sources.KEYWORD_COVERAGE_SQL,
    "source_similarity": sources.SOURCE_SIMILARITY_SQL,
    "shared_headlines": sources.SHARED_HEADLINES_SQL,
    "source_lead_lag": sources.SOURCE_LEAD_LAG_SQL,
    "word_pairs": graphs.WORD_PAIRS_SQL,
    "keyword_rank": graphs.KEYWORD_RANK_SQL,
    "storylines": graphs.STORYLINES_SQL,
    "storyline_candidates": graphs.STORYLINE_CANDIDATES_SQL,
    "article_identity": graphs.ARTICLE_IDENTITY_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("data", ["odd", "small", "empty"])
def test_query_matches_reference_sql(result_of, folders, query, data):
    result = result_of(query, data)
    assert_matches_sql(result, SQL_BY_QUERY[query], folders[data])
    assert result.num_rows > 0 or data != "odd"
