"""Test table-writing jobs under crashes, reruns and out-of-order loads. All rows are synthetic."""

from datetime import date

import pytest

from ledeline.jobs import merges
from ledeline.jobs.backfill import repair_windows
from ledeline.jobs.compaction import CompactedLanding
from ledeline.jobs.quarantine import LoadedLines, ValidatedHeadlines
from ledeline.operators.words import StopList
from ledeline.sources.loads import filter_by_completed_day
from ledeline.sources.table import LoadId
from ledeline.streaming.windows import window_count_table
from tests.compare import assert_rows_equal
from tests.faults import crash_at_commit
from tests.tables import timestamp_at, create_df, headline, make_json_line


def test_article_merge_is_idempotent_and_order_independent(spark, tmp_path):
    rows = [
        headline("zeta", url="u", ts=None),
        headline(
            "newest", url="u", ts=timestamp_at(hours=5), landed_at=timestamp_at(days=1)
        ),
        headline(
            "also newest",
            url="u",
            ts=timestamp_at(hours=7),
            landed_at=timestamp_at(days=1),
        ),
        headline("other", url="v"),
    ]
    table = merges.article_table(spark, str(tmp_path))
    first_load, second_load = merges.build_article_loads(create_df(spark, rows))
    applied = [
        merges.merge_articles(table, *load)
        for load in (second_load, first_load, second_load)
    ]
    assert applied == [True, True, False]
    assert set(table.loads()) == {"2025-03-05", "2025-03-06"}
    expected = [
        (
            "alpha",
            "u",
            "newest",
            timestamp_at(),
            timestamp_at(days=1),
            timestamp_at(hours=5),
            3,
        ),
        ("alpha", "v", "other", timestamp_at(), timestamp_at(), timestamp_at(), 1),
    ]
    assert_rows_equal(table.read(), expected)


def test_late_arriving_rows_update_earlier_days_exactly_once(spark, tmp_path):
    rows = [
        headline("storm storm flood"),
        headline("storm", landed_at=timestamp_at(days=40)),
    ]
    table = merges.daily_word_table(spark, str(tmp_path))
    first_load, late_load = merges.build_daily_word_loads(
        create_df(spark, rows), StopList()
    )
    merges.merge_daily_words(table, *late_load)
    with crash_at_commit(committed=True):
        merges.merge_daily_words(table, *first_load)
    assert not merges.merge_daily_words(table, *first_load)
    day = date(2025, 3, 5)
    expected = [(day, "storm", 3, date(2025, 4, 14)), (day, "flood", 1, day)]
    assert_rows_equal(table.read().drop("month"), expected)


def test_rejects_incomplete_day_and_reload_with_extra_rows(spark, tmp_path):
    rows = [headline("storm"), headline("flood", landed_at=timestamp_at(hours=20))]
    table = merges.daily_word_table(spark, str(tmp_path))
    [partial_load], [complete_load] = (
        merges.build_daily_word_loads(create_df(spark, rows[:n]), StopList())
        for n in (1, 2)
    )
    merges.merge_daily_words(table, *partial_load)
    with pytest.raises(ValueError, match="with other rows"):
        merges.merge_daily_words(table, *complete_load)
    with pytest.raises(ValueError, match="not over yet"):
        filter_by_completed_day(create_df(spark, rows), "landed_at", date(9999, 1, 1))


def test_overlapping_loads_close_and_insert_title_versions(spark, tmp_path):
    rows = [
        headline(title, landed_at=timestamp_at(minutes=40 * n))
        for n, title in enumerate("aabba")
    ]
    table = merges.title_history_table(spark, str(tmp_path))
    applied = [
        merges.update_title_history(table, create_df(spark, rows[:n]))
        for n in (3, 4, 4, 5)
    ]
    assert applied == [True, True, False, True]
    expected = [
        (1, "a", timestamp_at(), timestamp_at(minutes=80), False),
        (2, "b", timestamp_at(minutes=80), timestamp_at(minutes=160), False),
        (3, "a", timestamp_at(minutes=160), None, True),
    ]
    assert_rows_equal(table.read().drop("source", "url"), expected)
    for late_row in (
        headline(url="new", landed_at=timestamp_at(minutes=160)),
        headline("b"),
    ):
        with pytest.raises(ValueError, match="too early"):
            merges.update_title_history(table, create_df(spark, [late_row]))


def test_incremental_load_does_not_read_closed_title_versions(spark, tmp_path):
    rows = [
        headline(title, landed_at=timestamp_at(hours=n))
        for n, title in enumerate("abcde")
    ]
    table = merges.title_history_table(spark, str(tmp_path))
    for load in (rows[:2], rows[2:4]):
        merges.update_title_history(table, create_df(spark, load))
    closed_version_files = list(tmp_path.glob("*/is_current=false/*.parquet"))
    for file in closed_version_files:
        file.write_bytes(b"damage made up for the test")
    assert len(closed_version_files) == 2 and merges.update_title_history(
        table, create_df(spark, rows[4:])
    )
    assert_rows_equal(
        table.read().filter("is_current").select("version_no", "title"), [(5, "e")]
    )


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, tmp_path):
    files = [
        (n, "a", f"batch_{n % 9}.json", timestamp_at(hours=n), make_json_line(str(n)))
        for n in range(48)
    ]
    archive_df = create_df(spark, files, "landing_files")
    compacted = CompactedLanding(spark, str(tmp_path))
    assert compacted.compact(archive_df.filter("file_id != 7"))
    assert len(list(tmp_path.glob("*/kind=record/landing_date=*/*.parquet"))) == 2
    with crash_at_commit():
        compacted.compact(archive_df)
    assert [compacted.compact(archive_df), compacted.compact(archive_df)] == [
        True,
        False,
    ]
    assert_rows_equal(
        compacted.records().select("file_id", "title"), [(n, str(n)) for n in range(48)]
    )


def test_malformed_lines_and_unreadable_files_are_quarantined(spark, tmp_path):
    files = [
        (
            1,
            "a",
            "batch_1.json",
            timestamp_at(),
            f'\n{{"cut\n{make_json_line("sound")}\n[]',
        ),
        (2, "a", "batch_2.json", timestamp_at(), None),
        (3, "a", "batch_3.json.tmp", timestamp_at(), "ignored"),
    ]
    lines = LoadedLines(spark, str(tmp_path))
    archive_df = create_df(spark, files, "landing_files")
    assert [
        lines.load(archive_df, LoadId("day")),
        lines.load(archive_df, LoadId("day")),
    ] == [True, False]
    assert_rows_equal(lines.records(), [(1, 3, "alpha", "sound", "", timestamp_at())])
    assert_rows_equal(lines.bad_lines(), [(1, 2, '{"cut'), (1, 4, "[]")])
    assert_rows_equal(lines.unreadable_files(), [(2,)])


def test_rejected_headlines_include_all_rejection_reasons(spark, tmp_path):
    valid_rows = [headline(url=None), headline(ts=timestamp_at(minutes=2))]
    invalid_rows = [
        headline("　", None, ts=None),
        headline(ts=timestamp_at(minutes=2, microseconds=1)),
    ]
    validated = ValidatedHeadlines(spark, str(tmp_path))
    validated.load(create_df(spark, valid_rows + invalid_rows))
    assert_rows_equal(validated.accepted(), valid_rows)
    expected_reasons = [["no_source", "no_title", "no_ts"], ["future_ts"]]
    assert_rows_equal(
        validated.rejected(),
        [(*row, reasons) for row, reasons in zip(invalid_rows, expected_reasons)],
    )


def test_backfill_is_idempotent_and_never_decreases_counts(spark, tmp_path):
    rows = [headline(ts=timestamp_at(minutes=minute)) for minute in (0, 0, 1, 2, 5)]
    table = window_count_table(spark, str(tmp_path))
    streamed_counts = [
        (timestamp_at(minutes=minute), timestamp_at(minutes=minute + 1), 1)
        for minute in (0, 2)
    ]
    table.add(create_df(spark, streamed_counts, table.schema.toDDL()))
    repairs = repair_windows(table, create_df(spark, rows))
    assert_rows_equal(
        repairs,
        [(timestamp_at(), 1, 2, "update"), (timestamp_at(minutes=1), 0, 1, "insert")],
    )
    assert_rows_equal(repair_windows(table, create_df(spark, rows)), [])
    with pytest.raises(RuntimeError, match="differs from the recount"):
        repair_windows(table, create_df(spark, rows[1:]))
