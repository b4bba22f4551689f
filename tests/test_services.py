"""Tests for feed polling and summary requests. The feeds, the service and its API key are fake.

Test doubles are defined inside functions so that they are pickled by value for the executors.
"""

import json
import socket
from functools import partial
from urllib.error import HTTPError, URLError

import pytest

from ledeline.jobs.reporting import refresh_dashboard
from ledeline.jobs.summaries import PublishedSummaries, request_summary
from ledeline.operators.themes import build_thematic_summaries
from ledeline.operators.words import StopList
from ledeline.sources.polls import download, poll_feeds
from ledeline.sources.text_service import call_service, get_configured_service
from tests.compare import assert_rows_equal
from tests.tables import (
    timestamp_at,
    create_df,
    headline,
    make_json_line,
    to_records,
    make_rss_feed,
)


@pytest.fixture
def service():
    class FakeTextService:
        reply_shape = "blocks"

        def ask(self, prompt: str) -> str:
            word = prompt.split("\n- ")[1].partition(":")[0]
            if word == "outage":
                raise HTTPError("https://text.example", 429, "slow down", {}, None)
            bad_replies = {
                "endless": "endless on, " * 100,
                "silence": " ",
                "toll": "A toll of 12.",
            }
            return json.dumps(
                {"content": [{"text": bad_replies.get(word, f"All about {word}.")}]}
            )

    return FakeTextService()


def test_feed_failure_does_not_affect_other_feeds(spark):
    latin1_feed = "<?xml version='1.0' encoding='ISO-8859-1'?>" + make_rss_feed("café")
    responses = {
        "plain": make_rss_feed("café").encode(),
        "latin": latin1_feed.encode("latin-1"),
    }

    def fetch(url: str) -> bytes:
        if url not in responses:
            raise {"slow": TimeoutError(), "gone": URLError(socket.gaierror())}[url]
        return responses[url]

    feeds_df = create_df(
        spark, [(name, name) for name in ["plain", "latin", "slow", "gone"]], "feeds"
    )
    polls = to_records(poll_feeds(feeds_df, fetch, parallel_calls=2))
    assert len({poll.poll_id for poll in polls}) == 4
    assert {(poll.source, poll.failure, poll.payload) for poll in polls} == {
        ("plain", None, make_rss_feed("café")),
        ("latin", None, latin1_feed),
        ("slow", "timeout", None),
        ("gone", "dns", None),
    }


def test_download_rejects_local_file_urls():
    with pytest.raises(ValueError, match="not a web address"):
        download("file:///notes.txt")


def test_api_key_is_read_from_environment_at_call_time(spark, monkeypatch):
    session = spark.newSession()
    assert get_configured_service(session) is None
    config = {"url": "https://text.example", "model": "m", "reply_shape": "choices"}
    config["headers"] = {"Authorization": "Bearer $TEXT_KEY"}
    session.conf.set("spark.ledeline.textService", json.dumps(config))
    monkeypatch.setenv("TEXT_KEY", "made-up")
    request = get_configured_service(session).request("hello")
    assert request.get_header("Authorization") == "Bearer made-up"
    assert json.loads(request.data)["messages"] == [
        {"role": "user", "content": "hello"}
    ]


def test_hourly_summary_uses_capped_reply_or_fallback(spark, service):
    titles = ["storm", "endless", "outage", "silence", "toll"]
    headlines_df = create_df(
        spark,
        [headline(title, ts=timestamp_at(hours=n)) for n, title in enumerate(titles)],
    )
    expected = [
        ("storm", "All about storm.", "reply", None),
        ("endless", "endless on, " * 39 + "endless on.", "reply", None),
        ("outage", "The leading storyline turns on outage.", "fallback", "http_429"),
        (
            "silence",
            "The leading storyline turns on silence.",
            "fallback",
            "blank_reply",
        ),
        ("toll", "The leading storyline turns on toll.", "fallback", "broke_rules"),
    ]
    assert_rows_equal(
        build_thematic_summaries(headlines_df, StopList(), service).drop("hour_start"),
        expected,
    )


def test_groups_keywords_by_cooccurrence_without_service(spark):
    titles = ["storm floods coast"] * 4 + ["rates rise"] * 3 + ["cup final"] * 2
    titles.append("storm floods coast, rates rise, cup final")
    (record,) = to_records(
        build_thematic_summaries(create_df(spark, map(headline, titles)), StopList())
    )
    assert record.summary == (
        "The leading storyline turns on coast, floods, storm. "
        "A second one concerns rates, rise. A third involves cup, final."
    )


def test_publishes_summaries_and_logs_failures(spark, tmp_path, service):
    published = PublishedSummaries(spark, str(tmp_path))
    for words, text_service in [
        ("storm", service),
        ("outage", service),
        ("calm", None),
        ("", service),
    ]:
        counts_df = create_df(
            spark, [(word, 3) for word in words.split()], "word string, count bigint"
        )
        published.publish(request_summary(counts_df, text_service))
    expected = [
        ("reply", "All about storm."),
        ("fallback", "Leading keywords: outage."),
        ("fallback", "Leading keywords: calm."),
        ("empty", "No keywords yet."),
    ]
    assert_rows_equal(published.summaries().drop("call_id"), expected)
    assert_rows_equal(published.failure_log().select("problem"), [("http_429",)])


def test_dashboard_includes_service_summary(spark, tmp_path, service):
    (tmp_path / "batch_0.json").write_text(make_json_line("storm"))
    summarize = partial(call_service, service=service)
    panels_df = refresh_dashboard(
        spark, str(tmp_path), str(tmp_path / "panels"), StopList(), summarize
    )
    assert_rows_equal(
        panels_df.filter("panel = 'summary'").select("label"), [("All about storm.",)]
    )
