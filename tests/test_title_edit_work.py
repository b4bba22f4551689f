"""Tests that title edit detection shuffles repeated article records once and never stores them."""

from functools import partial

import pytest

from ledeline.operators import articles
from ledeline.streaming import alerts
from ledeline.streaming.replay import replay_in_parts
from tests.compare import assert_rows_equal
from tests.tables import timestamp_at, create_df, headline
from tests.work import create_large_input_session, measured


def test_title_edit_detection_shuffles_duplicates_once(spark, tmp_path):
    session = create_large_input_session(spark)
    rows = [
        headline(
            "old" if hour < 80 else "new",
            url=f"u{n}",
            landed_at=timestamp_at(hours=hour),
        )
        for hour in range(100)
        for n in range(20)
    ]
    table = alerts.title_edit_table(session, str(tmp_path))
    with measured(session) as metrics:
        replay_in_parts(
            create_df(session, rows), partial(alerts.start_title_edits, table=table), 2
        )
    assert_rows_equal(
        table.read(),
        [("alpha", f"u{n}", timestamp_at(hours=80), "old", "new") for n in range(20)],
    )
    assert metrics.shuffled_rows < 1.5 * len(rows)


@pytest.mark.parametrize("per_task", [2, 100])
def test_skew_handling_does_not_affect_detected_title_changes(spark, per_task):
    titles = [
        (0, "a"),
        (0, "b"),
        (10, "b"),
        (10, "a"),
        (70, "b"),
        (80, "a"),
        (200, "b"),
    ]
    rows = [
        headline(title, url="busy", landed_at=timestamp_at(minutes=minute))
        for minute, title in titles
    ]
    landings_df = create_df(spark, [*rows, headline("c", url="quiet")]).drop(
        "batch_id", "ts"
    )
    changes_df = articles.filter_changed_titles(
        landings_df, articles.count_landings(landings_df), per_task
    )
    expected = [
        ("busy", timestamp_at(), None, "b"),
        ("busy", timestamp_at(minutes=80), "b", "a"),
        ("busy", timestamp_at(minutes=200), "a", "b"),
        ("quiet", timestamp_at(), None, "c"),
    ]
    assert_rows_equal(
        changes_df.select("url", "landed_at", "old_title", "title"), expected
    )
