"""Sliding keyword windows are aggregated from panes, each shuffled once. All data is synthetic."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import count, product

import pyarrow.parquet as pq
import pytest

from ledeline.functions.times import MINUTE
from ledeline.operators.words import StopList
from ledeline.sources.inputs import stream_input
from ledeline.sources.table import Table
from ledeline.streaming.runner import RunConfig, await_all
from ledeline.streaming.windows import recent_keyword_table, start_recent_keywords
from tests.compare import assert_rows_equal
from tests.faults import crash_at_commit
from tests.tables import create_arrow_table, timestamp_at, headline, tokenize_title
from tests.work import measured

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

LOADS = [
    [
        headline("storm", ts=EPOCH - 7 * MINUTE),
        *[headline("Storm, storm and calm", ts=timestamp_at(minutes=1))] * 2,
        headline("flood", ts=timestamp_at(minutes=15, microseconds=-1)),
        headline("flood flood quake", ts=timestamp_at(minutes=15)),
        headline("undated", ts=None),
        headline("", ts=timestamp_at(minutes=16)),
        headline(None, ts=timestamp_at(minutes=17)),
    ],
    [
        headline("late " * 9, ts=timestamp_at(minutes=3)),
        headline("flood quake quake", ts=timestamp_at(minutes=18)),
    ],
    [],
    [
        headline("calm calm calm", ts=timestamp_at(minutes=50)),
        headline("42", ts=timestamp_at(minutes=77)),
    ],
    [headline(None, ts=timestamp_at(hours=5))],
]


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends headlines, processes pending input and returns the keywords."""
    input_dir = tmp_path / "headlines.parquet"
    file_ids = count()
    input_dir.mkdir()
    table = recent_keyword_table(spark, str(tmp_path / "keywords"))

    def append_and_process(rows=None, **options):
        if rows is not None:
            pq.write_table(
                create_arrow_table(rows, "headlines"),
                input_dir / f"{next(file_ids)}.parquet",
            )
        stream_df = stream_input(spark, str(tmp_path), "headlines")
        config = RunConfig(f"{tmp_path}/checkpoint")
        await_all(
            [
                start_recent_keywords(
                    stream_df, config, table, StopList(["and"]), **options
                )
            ]
        )
        return table.read()

    return append_and_process


def compute_expected_keywords(
    loads: list[list[tuple]], width: int, slide: int, k: int
) -> list[tuple]:
    """Return the top ``k`` keywords of each closed window, excluding late rows.

    ``width`` and ``slide`` are in minutes.
    """
    pane_width, watermark, counts_by_window = (
        math.gcd(width, slide),
        -math.inf,
        defaultdict(Counter),
    )
    for load in loads:
        events = [(title, (ts - EPOCH) // MINUTE) for *_, title, _, ts in load if ts]
        for title, minute in events:
            if minute - minute % pane_width + pane_width > watermark:
                for start in range(minute - minute % slide, minute - width, -slide):
                    counts_by_window[start].update(tokenize_title(title, {"and"}))
        watermark = max([watermark, *(minute - 2 for _, minute in events)])
    return [
        (
            EPOCH + start * MINUTE,
            EPOCH + (start + width) * MINUTE,
            word,
            counts[word],
            rank,
        )
        for start, counts in counts_by_window.items()
        if start + width <= watermark
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word))[:k], 1
        )
    ]


def test_pane_counts_are_not_shuffled_per_window(spark, feed):
    words = ["".join(letters) for letters in product("bcdefghijk", repeat=3)]
    with measured(spark) as metrics:
        keywords_df = feed(
            [*map(headline, words), headline(None, ts=timestamp_at(hours=2))]
        )
    assert keywords_df.count() == 4 * 15
    assert len(words) <= metrics.shuffled_rows < 2.5 * len(words)


@pytest.mark.parametrize("width, slide", [(60, 15), (40, 15), (15, 15)])
def test_windows_close_at_watermark_across_restarts_gaps_and_edge_cases(
    feed, width, slide
):
    for num_loads, load in enumerate(LOADS, 1):
        keywords_df = feed(load, width=width * MINUTE, slide=slide * MINUTE, k=2)
        assert_rows_equal(
            keywords_df, compute_expected_keywords(LOADS[:num_loads], width, slide, k=2)
        )


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize("commit", [2, 3], ids=["keywords", "panes"])
def test_windows_are_emitted_exactly_once_after_crash(feed, commit, committed):
    first_load = LOADS[0]
    second_load = LOADS[3]
    last_load = LOADS[4]
    feed(first_load)
    with crash_at_commit(commit, committed):
        feed(second_load)
    feed()
    assert_rows_equal(
        feed(last_load),
        compute_expected_keywords([first_load, second_load, last_load], 60, 15, k=15),
    )


def test_retains_only_panes_of_open_windows(spark, tmp_path, feed):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    feed([headline("storm", ts=timestamp_at(minutes=minute)) for minute in (0, 15, 62)])
    pane_table = Table.open(spark, f"{tmp_path}/checkpoint/panes")
    assert_rows_equal(
        pane_table.read(),
        [(timestamp_at(minutes=15), timestamp_at(minutes=30), "storm", 1)],
    )
    feed([headline(None, ts=timestamp_at(hours=5))])
    assert_rows_equal(pane_table.read(), [])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_rejects_slide_longer_than_window(feed):
    with pytest.raises(ValueError, match="cannot slide"):
        feed(width=10 * MINUTE)
