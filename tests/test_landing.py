"""Test on-disk landing directory I/O. All files, including corrupt ones, are synthetic."""

import json
import logging
import os
import re
import shutil
import time
from pathlib import Path

import pytest
from ledeline.jobs.ingest import ingest_polls, poll_log_table
from ledeline.jobs.reporting import (
    check_landing,
    panel_table,
    refresh_dashboard,
    run_feed_report,
)
from ledeline.operators.landing_archive import stream_dashboard_gap
from ledeline.operators.words import StopList
from ledeline.sources.inputs import append_input, stream_input
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import crash_at_commit
from tests.tables import timestamp_at, create_df, make_json_line, make_poll_row

NULL_RECORD = (None, None, None, None)
RECORDS = [("alpha", "one line", "", timestamp_at()), ("beta", "5", None, None)]
BACKFILL_RECORDS = [("gamma", None, None, None), ("delta", None, None, None)]


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        make_json_line("one line"),
        " ",
        '{"source": "cut',
        ' {"source": "beta", "title": 5}',
    ]
    (landing_dir / "batch_0.json").write_text(
        "\r\n".join(lines), encoding="utf-8", newline=""
    )
    (landing_dir / "batch_1.json").write_text("")
    (landing_dir / "backfill_0.json").write_text(
        '[{"source": "gamma"}, {"source": "delta", "ts": "?"}]'
    )
    for ignored_name in [
        "batch_2.json.tmp",
        ".batch_3.json",
        "_batch_4.json",
        "_a=b.json",
    ]:
        (landing_dir / ignored_name).write_text(make_json_line("never read"))
    return landing_dir


def read_landing_files(landing_dir: Path) -> dict[Path, str]:
    return {
        path: path.read_text(encoding="utf-8")
        for path in landing_dir.glob("load_*/batch_*.json")
    }


def test_ingest_logs_failed_and_empty_polls_without_writing_records(spark, tmp_path):
    polls = [
        make_poll_row(1),
        (2, 0, "beta", timestamp_at(), "dns", None),
        (3, 0, "gamma", timestamp_at(), None, "<html>"),
    ]
    assert ingest_polls(create_df(spark, polls, "feed_polls"), str(tmp_path)) == 3
    assert [path.name for path in tmp_path.iterdir()] == ["_poll_log"]
    log_df = poll_log_table(spark, str(tmp_path)).read().select("poll_id", "problem")
    assert_rows_equal(log_df, [(1, "no_entries"), (2, "dns"), (3, "not_a_feed")])


def test_check_landing_logs_sample_and_counts_stream_input_rows(spark, landing, caplog):
    with caplog.at_level(logging.INFO, "ledeline"):
        report = collect_rows(check_landing(spark, str(landing)))
    assert sum(message.startswith("sample") for message in caplog.messages) == 5
    assert {
        ("total", None, 5, None),
        ("source", None, 1, 5),
        ("word", "line", 1, 1),
    } < set(report)


def test_dashboard_refresh_is_atomic(spark, landing, tmp_path):
    empty_dir = tmp_path / "empty"
    output_dir = str(tmp_path / "panels")
    empty_dir.mkdir()
    empty_panels = [
        ("total", "0", None, 0, None),
        ("digest", "No keywords yet.", None, None, None),
    ]
    assert_rows_equal(
        refresh_dashboard(spark, str(empty_dir), output_dir, StopList()), empty_panels
    )
    with crash_at_commit():
        refresh_dashboard(spark, str(landing), output_dir, StopList())
    assert_rows_equal(panel_table(spark, output_dir).read(), empty_panels)
    expected = [
        ("total", "2", None, 2, None),
        ("source", "alpha", None, 1, None),
        ("source", "beta", None, 1, None),
        ("minute", None, timestamp_at(), 1, None),
        ("word", "line", None, 1, 1),
        ("digest", "Leading keywords: line.", None, None, None),
    ]
    assert_rows_equal(
        refresh_dashboard(spark, str(landing), output_dir, StopList.english()), expected
    )


def test_report_rerun_adds_only_new_polls(spark, tmp_path):
    feeds_df = create_df(spark, [("alpha", "a"), ("silent", "s")], "feeds")
    polls = [
        make_poll_row(1, "storm", "storm flood"),
        make_poll_row(2, "flood", "flood"),
    ]
    work_dir = str(tmp_path)
    for available_polls in (polls[:1], polls):
        report = run_feed_report(
            create_df(spark, available_polls, "feed_polls"),
            feeds_df,
            StopList(),
            work_dir,
        )
    expected = [
        ("source", "alpha", 4, None),
        ("source", "silent", 0, None),
        ("word", "flood", 3, 1),
        ("word", "storm", 2, 2),
        ("digest", "Leading keywords: flood, storm.", None, None),
    ]
    assert_rows_equal(report, expected)


def test_streaming_report_does_not_reread_processed_polls(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "home")
    payload = "<rss><channel><item><title>Storm</title></item></channel></rss>"
    for poll in [
        (1, 1, "dead", timestamp_at(), "dns", None),
        (2, 2, "alpha", timestamp_at(hours=1), None, payload),
    ]:
        for processed_file in tmp_path.glob("data/*/*.parquet"):
            processed_file.write_bytes(b"damage made up for the test")
        append_input(create_df(spark, [poll], "feed_polls"), data_dir, "feed_polls")
        polls_df = stream_input(spark, data_dir, "feed_polls")
        report = run_feed_report(
            polls_df, create_df(spark, [], "feeds"), StopList(), work_dir
        )
    counts_df = report.filter("section != 'digest'").select("label", "count")
    assert_rows_equal(counts_df, [("dead", 0), ("alpha", 1), ("storm", 1)])
