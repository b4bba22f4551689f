"""End-to-end tests for the CLI commands. Feeds are synthetic."""

import os
from argparse import ArgumentTypeError
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ledeline.cli import common
from ledeline.cli.main import COMMANDS, duration, main
from ledeline.jobs.storyline_tracking import StorylineTracker
from ledeline.plans.catalog import QUERIES
from ledeline.sources.table import Table
from tests.compare import assert_rows_equal
from tests.tables import create_arrow_table, timestamp_at, make_poll_row, make_rss_feed


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("home")


@pytest.fixture(scope="module")
def command(spark, home):
    """Return a CLI runner that expands ``~`` to a directory seeded with three headlines."""

    def run_command(command_line: str) -> None:
        main([arg.replace("~", str(home)) for arg in command_line.split()], spark)

    tables = {
        "stop_words": [("the", True), ("calm", False)],
        "feeds": [("beta", "no address")],
    }
    for subdir in ("data", "fetched"):
        (home / subdir).mkdir()
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, name), home / f"data/{name}.parquet")
    feed_with_link = make_rss_feed("The storm", "Storm ends", "Calm").replace(
        "</title>", "</title><link>u</link>", 1
    )
    (home / "fetched/alpha.xml").write_text(feed_with_link)
    os.utime(home / "fetched/alpha.xml", (0, timestamp_at().timestamp()))
    run_command("ingest-files --files ~/fetched --landing ~/landing")
    for file in home.glob("landing/load_*/*.json"):
        os.utime(file, (0, timestamp_at().timestamp()))
    run_command(
        "store --landing ~/landing --data ~/data --checkpoint ~/checkpoints/store"
    )
    return run_command


@pytest.fixture
def table(spark, home):
    return (
        lambda name, *columns: Table.open(spark, str(home / name))
        .read()
        .select(*columns)
    )


def test_landed_headlines_are_counted_displayed_and_summarised(command, table, capsys):
    command(
        "live --landing ~/landing --output ~/live --checkpoint ~/checkpoints/live --window 1h"
    )
    assert_rows_equal(
        table("live/top_words", "*"), [("storm", 2), ("ends", 1), ("calm", 1)]
    )
    command("summarise ~/live/top_words --data ~/data --output ~/summaries")
    command("publish --data ~/data --output ~/summaries")
    assert_rows_equal(
        table("summaries", "summary"), [("Leading keywords: storm, ends.",)]
    )
    command("dashboard --landing ~/landing --output ~/panels")
    command("live-dashboard --live ~/live --output ~/live-panels")
    for table_name in ("panels", "live-panels"):
        assert_rows_equal(
            table(table_name, "count").filter("panel IN ('total', 'source')"),
            [(3,), (3,)],
        )
        command(f"show ~/{table_name}")
        assert "Leading keywords: storm, calm, ends." in capsys.readouterr().out
    command("check --landing ~/landing")
    assert "|total  |NULL |3 " in capsys.readouterr().out


def test_stream_reads_stored_headlines(command, table):
    command(
        "stream source-hours --data ~/data --output ~/hours --checkpoint ~/checkpoints/hours"
    )
    assert_rows_equal(
        table("hours", "source", "hour_start", "count"), [("alpha", timestamp_at(), 3)]
    )
    with pytest.raises(SystemExit, match="no such window"):
        command(
            "stream pickups --data ~/data --output ~/x --checkpoint ~/y --window 1h"
        )


def test_archive_compact_and_load_are_idempotent(command, table):
    for _ in range(2):
        command("archive --landing ~/landing --data ~/data")
        command("compact --data ~/data --output ~/compacted")
        command("load --data ~/data --day 2025-03-05 --output ~/lines")
    for name in ("compacted", "lines"):
        assert_rows_equal(
            table(name, "title").dropna(), zip(["The storm", "Storm ends", "Calm"])
        )


def test_daily_jobs_process_only_the_requested_day(command, table):
    for job in ("validate", "merge-articles", "merge-words", "themes"):
        for day in ("2025-03-04", "2025-03-05"):
            command(f"{job} --data ~/data --day {day} --output ~/{job}")
    command("merge-titles --data ~/data --day 2025-03-05 --output ~/titles")
    command("fold ~/validate")
    assert_rows_equal(table("validate", "verdict"), [("accepted",)] * 3)
    assert_rows_equal(table("merge-articles", "url", "title"), [("u", "The storm")])
    assert_rows_equal(
        table("merge-words", "word", "count"), [("storm", 2), ("ends", 1)]
    )
    assert_rows_equal(
        table("themes", "hour_start", "keywords"), [(timestamp_at(), "storm, ends")]
    )
    assert_rows_equal(table("titles", "version_no", "title"), [(1, "The storm")])


def test_skips_open_windows_and_incomplete_days(spark, home, command, caplog):
    command("backfill ~/minutes --data ~/data")
    command("track --data ~/data --output ~/storylines")
    assert caplog.messages == ["repaired 0 windows", "the table is updated"]
    tracker = StorylineTracker(spark, str(home / "storylines"))
    assert tracker.arrivals.read().count() == 3
    assert tracker.assignments.read().isEmpty() and not tracker.words.loads()


def test_models_and_sketches_are_saved(spark, command, table, home):
    command("learn-topics --data ~/data --model ~/topics")
    command(
        "assign-topics --data ~/data --day 2025-03-05 --model ~/topics --output ~/assigned"
    )
    assigned_df = spark.read.parquet(str(home / "assigned")).dropna()
    assert_rows_equal(assigned_df.select("title"), [("The storm",), ("Storm ends",)])
    for name, artifact_dir in {
        "sources": "model",
        "spread": "model",
        "words": "vectors",
    }.items():
        command(f"learn-{name} --data ~/data --output ~/{name}")
        assert list((home / name / artifact_dir).rglob("*.parquet"))
    command("sketch --data ~/data --day 2025-03-05 --output ~/sketches")
    assert_rows_equal(table("sketches", "source", "row_count"), [("alpha", 1)])


def test_unreachable_feed_is_reported_with_zero_count(command, table):
    command("poll --data ~/data --landing ~/polled")
    assert_rows_equal(
        table("polled/_poll_log", "source", "problem"), [("beta", "bad_request")]
    )
    command("report --data ~/data --output ~/chain")
    assert_rows_equal(
        table("chain/report", "label", "count"),
        [("beta", 0), ("No keywords yet.", None)],
    )


def test_served_totals_include_retired_files(command, table, home):
    command("export --data ~/data --landing ~/served")
    for _ in range(2):
        command(
            "serve --landing ~/served --output ~/board --checkpoint ~/serving/board"
        )
        command(
            "retire --landing ~/served --checkpoint ~/serving --output ~/retired --keep 0s"
        )
        assert not list((home / "served").iterdir())
        command("export --data ~/data --landing ~/served")
    assert_rows_equal(table("board/refreshes", "total"), [(3,), (6,)])


def test_commands_and_queries_have_help_text(capsys):
    for name in [command.__name__.replace("_", "-") for command in COMMANDS]:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
    capsys.readouterr()
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["describe", "by_window"])
    assert "late rows" in capsys.readouterr().out


def test_duration_requires_unit():
    assert [duration("45s"), duration("2d")] == [
        timedelta(seconds=45),
        timedelta(days=2),
    ]
    with pytest.raises(ArgumentTypeError):
        duration("45")


def test_run_periodically_raises_only_after_max_consecutive_failures(spark):
    outcomes = (
        [False, True, False, False, True] + [False] * common.MAX_FAILURES + [True]
    )

    def run_flaky_step() -> None:
        if not outcomes.pop(0):
            raise OSError("failure staged by the test")

    with pytest.raises(OSError):
        common.run_periodically(spark, timedelta(0), run_flaky_step)
    assert outcomes == [True]
