"""Tests for streaming jobs across micro-batches and crash recovery. All data is synthetic."""

import os
from collections import Counter
from datetime import date
from fractions import Fraction
from functools import partial
from itertools import count, product

import pyarrow.parquet as pq
import pytest

from ledeline.functions.times import HOUR, MINUTE
from ledeline.operators.words import StopList
from ledeline.sources.inputs import stream_input
from ledeline.sources.table import Table
from ledeline.sources.text_service import call_service
from ledeline.streaming import alerts, arrivals, heavy_words, topic, totals, windows
from ledeline.streaming.dashboard import LiveDashboard
from ledeline.streaming.live import LiveCounts
from ledeline.streaming.runner import RunConfig, await_all
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import crash_at_commit
from tests.tables import create_arrow_table, timestamp_at, headline, make_json_line


@pytest.fixture
def run(tmp_path) -> RunConfig:
    return RunConfig(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path, run):
    """Return a function that appends rows to the headlines source and runs a job to completion."""
    source_dir = tmp_path / "headlines.parquet"
    file_ids = count()
    source_dir.mkdir()

    def append_and_process(job, *rows):
        if rows:
            pq.write_table(
                create_arrow_table(rows, "headlines"),
                source_dir / f"{next(file_ids)}.parquet",
            )
        query = job(stream_input(spark, str(tmp_path), "headlines"), run)
        await_all([query])
        return query

    return append_and_process


def test_live_job_drops_late_rows_only_from_closed_windows_and_resumes(
    spark, tmp_path, run, output
):
    landing_dir = tmp_path / "landing"
    job = LiveCounts(spark, output)
    landing_dir.mkdir()

    def write_batch(batch_id: int, *minutes: float) -> None:
        file = landing_dir / f"batch_{batch_id}.json"
        file.write_text(
            "\n".join(
                make_json_line("the storm", ts=timestamp_at(minutes=m)) for m in minutes
            )
        )
        os.utime(file, (batch_id + 1, batch_id + 1))

    write_batch(0, 5)
    write_batch(1, 6)
    write_batch(2, 0.5, 3.5, 6.2)
    job.run(str(landing_dir), run, StopList.english(), max_files=1)
    assert_rows_equal(
        job.by_window.read(), [(timestamp_at(minutes=3), timestamp_at(minutes=4), 1)]
    )
    assert_rows_equal(spark.table("by_source"), [("alpha", 5)])
    write_batch(3, 9)
    job.run(str(landing_dir), run, StopList.english(), max_files=1)

    closed_windows = [
        (timestamp_at(minutes=3), 1),
        (timestamp_at(minutes=5), 1),
        (timestamp_at(minutes=6), 2),
    ]
    assert_rows_equal(
        spark.sql("SELECT window_start, count FROM by_window"), closed_windows
    )
    assert_rows_equal(spark.table("by_source"), [("alpha", 6)])
    assert_rows_equal(spark.table("top_words"), [("storm", 6)])


def test_live_job_stops_all_queries_when_one_fails(spark, tmp_path, output):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "batch_0.json").write_text(make_json_line("storm"))
    polling_config = RunConfig(str(tmp_path / "checkpoint"), MINUTE, state_partitions=1)
    with crash_at_commit():
        LiveCounts(spark, output).run(
            str(tmp_path / "landing"), polling_config, StopList()
        )
    assert not spark.streams.active


@pytest.mark.parametrize(
    "open_table, start, closed",
    [
        (
            windows.window_count_table,
            partial(windows.start_window_counts, width=HOUR),
            1,
        ),
        (
            windows.window_word_table,
            partial(windows.start_window_words, stop=StopList()),
            1,
        ),
        (
            windows.recent_keyword_table,
            partial(windows.start_recent_keywords, stop=StopList()),
            4,
        ),
        (
            windows.word_burst_table,
            partial(windows.start_word_bursts, stop=StopList()),
            1,
        ),
    ],
    ids=["counts", "words", "keywords", "bursts"],
)
def test_closed_windows_are_written_once_and_evicted_from_state(
    spark, feed, output, open_table, start, closed
):
    table = open_table(spark, output)
    job = partial(start, table=table, lateness=2 * HOUR)
    with crash_at_commit(2, committed=True):
        feed(
            job, *[headline("storm", ts=timestamp_at(hours=hour)) for hour in (0, 2, 4)]
        )
    state_operators = feed(job).lastProgress.stateOperators
    assert table.read().count() == closed
    assert sum(operator.numRowsTotal for operator in state_operators) == 2


FOLLOW_UP_ROWS = [
    headline("storm", landed_at=timestamp_at(minutes=10)),
    headline("storm", "beta", landed_at=timestamp_at(minutes=20)),
    headline("storm", "gamma", landed_at=timestamp_at(minutes=60)),
    headline("calm", landed_at=timestamp_at(minutes=371)),
]
STREAMING_CASES = {
    "source counts": (
        totals.source_count_table,
        totals.start_source_counts,
        [("alpha", 3), ("beta", 1), ("gamma", 1)],
    ),
    "word board": (
        totals.word_board_table,
        partial(totals.start_word_board, stop=StopList(), k=1),
        [(0, date(2025, 3, 5), "storm", 1, 1), (1, date(2025, 3, 5), "storm", 4, 1)],
    ),
    "new headlines": (
        arrivals.new_headline_table,
        arrivals.start_new_headlines,
        [(*row[2:], row[1]) for row in [headline("storm"), *FOLLOW_UP_ROWS[1:]]],
    ),
    "pickups": (
        arrivals.pickup_table,
        partial(arrivals.start_pickups, within=30 * MINUTE),
        [("storm", "alpha", "beta", timestamp_at(), timestamp_at(minutes=20))],
    ),
    "breaking words": (
        arrivals.breaking_word_table,
        partial(arrivals.start_breaking_words, stop=StopList()),
        [("storm", "alpha", timestamp_at(), timestamp_at(minutes=60))],
    ),
    "title edits": (
        alerts.title_edit_table,
        alerts.start_title_edits,
        [
            (
                "alpha",
                "https://alpha.example/1",
                timestamp_at(minutes=371),
                "storm",
                "calm",
            )
        ],
    ),
    "silent feeds": (
        alerts.silence_table,
        alerts.start_silent_feeds,
        [("alpha", timestamp_at(minutes=10), timestamp_at(minutes=371))],
    ),
}


@pytest.mark.parametrize(
    "open_table, start, expected", STREAMING_CASES.values(), ids=STREAMING_CASES
)
def test_micro_batch_replay_after_committed_write_is_idempotent(
    spark, feed, output, open_table, start, expected
):
    table = open_table(spark, output)
    job = partial(start, table=table)
    feed(job, headline("storm"))
    with crash_at_commit(committed=True):
        feed(job, *FOLLOW_UP_ROWS)
    feed(job)
    assert_rows_equal(table.read(), expected)


def test_alerts_keep_one_state_row_per_word_or_article(spark, tmp_path, feed, run):
    jobs = {
        "words": STREAMING_CASES["breaking words"],
        "titles": STREAMING_CASES["title edits"],
    }
    for rows in (
        [headline("storm")],
        [*FOLLOW_UP_ROWS, headline("storm", "delta", landed_at=timestamp_at(days=1))],
    ):
        for name, (open_table, start, _) in jobs.items():
            job = partial(start, table=open_table(spark, str(tmp_path / name)))
            feed(
                lambda stream, run: job(stream, run.part(name)),
                *rows * (name == "words"),
            )
    word_state_df, title_state_df = (
        Table.open(spark, f"{run.checkpoint}/{name}/{name}").read() for name in jobs
    )
    assert_rows_equal(
        word_state_df.selectExpr("word", "size(arrivals)"), [("storm", 3), ("calm", 1)]
    )
    current_titles = {
        "alpha": "calm",
        "beta": "storm",
        "gamma": "storm",
        "delta": "storm",
    }
    assert_rows_equal(title_state_df.select("source", "title"), current_titles.items())


def test_dashboard_does_not_repeat_service_call_after_crash(spark, feed, output):
    dashboard = LiveDashboard(spark, output)
    service_calls = []

    def record_service_call(requests_df):
        service_calls.append(requests_df.head().keyword_block)
        return call_service(requests_df, None)

    job = partial(dashboard.start, stop=StopList(), ask=record_service_call)
    feed(job, headline("42"))
    assert_rows_equal(spark.table("by_source"), [("alpha", 1)])
    with crash_at_commit(4, committed=True):
        feed(job, *FOLLOW_UP_ROWS)
    feed(job)
    assert service_calls == ["- storm: 3\n- calm: 1"]
    assert_rows_equal(
        spark.table("by_source"), [("alpha", 3), ("beta", 1), ("gamma", 1)]
    )
    expected = [(1, 1, "No keywords yet."), (5, 3, "Leading keywords: storm, calm.")]
    assert_rows_equal(
        dashboard.refreshes.read().select("total", "sources", "summary"), expected
    )


def test_silent_feed_alert_opens_immediately_and_closes_when_feed_resumes(
    spark, feed, output
):
    table = alerts.silence_table(spark, output)
    job = partial(alerts.start_silent_feeds, table=table)
    feed(job, headline(), headline(source=None, landed_at=timestamp_at(hours=7)))
    assert_rows_equal(table.read(), [("alpha", timestamp_at(), None)])
    feed(job, headline(landed_at=timestamp_at(hours=8)))
    assert_rows_equal(table.read(), [("alpha", timestamp_at(), timestamp_at(hours=8))])


def test_word_reentering_top_k_keeps_cumulative_count(spark, feed, output):
    table = totals.word_board_table(spark, output)
    job = partial(totals.start_word_board, table=table, stop=StopList(), k=1)
    for title in ["calm calm", "storm storm storm", "calm calm", None]:
        feed(job, headline(title))
    assert_rows_equal(
        totals.get_latest_board(table.read()), [(3, date(2025, 3, 5), "calm", 4, 1)]
    )


def test_word_summary_respects_size_limit_and_error_bound(spark, feed, output):
    table = heavy_words.word_summary_table(spark, output)
    exact_counts = Counter()
    job = partial(
        heavy_words.start_word_summary, table=table, stop=StopList(), counters=10
    )
    for letters, frequent_word in [("abcd", "early"), ("efgh", "late")]:
        words = ["".join(word) for word in product(letters, repeat=3)] + [
            frequent_word
        ] * 50
        exact_counts.update(words)
        feed(job, *map(headline, words))
        assert table.read().filter("word IS NOT NULL").count() <= 10
    heavy_hitters = collect_rows(
        heavy_words.find_heavy_hitters(table.read(), Fraction(1, 5), counters=10)
    )
    assert {word for word, _, _ in heavy_hitters} == {"early", "late"}
    for word, estimate, total in heavy_hitters:
        assert (
            total == exact_counts.total()
            and 0 <= exact_counts[word] - estimate <= total / 11
        )


def test_redelivered_messages_are_deduplicated(spark, tmp_path, run, output):
    schema = "value binary, partition int, offset bigint"
    source_dir = tmp_path / "inbox"
    table = topic.headline_table(spark, output)
    payload = make_json_line("é").encode()
    batches = [
        [(payload, 0, 0), (payload, 0, 1), (payload, 0, 1), (b"\xff", 1, 0)],
        [(payload, 0, 1), (payload, 1, 1), (None, 2, 0)],
    ]
    source_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            create_arrow_table(batch, schema), source_dir / f"{batch_id}.parquet"
        )
        messages_df = spark.readStream.schema(schema).parquet(str(source_dir))
        with crash_at_commit(committed=True):
            await_all([topic.start_topic_ingest(messages_df, run, table)])
        await_all([topic.start_topic_ingest(messages_df, run, table)])
    assert_rows_equal(
        table.read(),
        [("alpha", "é", "", timestamp_at())] * 3 + [(None, None, None, None)] * 2,
    )
