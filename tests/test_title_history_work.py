"""Tests that title history update cost depends more on title versions than on duplicate records."""

from ledeline.jobs import merges
from tests.compare import assert_rows_equal
from tests.tables import timestamp_at, create_df, headline
from tests.work import create_large_input_session, measured


def test_duplicates_are_shuffled_once_and_never_written(spark, tmp_path):
    session = create_large_input_session(spark)
    rows = [
        headline("old" if n < 800 else "new", landed_at=timestamp_at(hours=n))
        for n in range(1000)
    ]
    table = merges.title_history_table(session, str(tmp_path))
    with measured(session) as metrics:
        merges.update_title_history(table, create_df(session, rows))
    versions_df = table.read().select("version_no", "title", "valid_from", "valid_to")
    assert_rows_equal(
        versions_df,
        [
            (1, "old", timestamp_at(), timestamp_at(hours=800)),
            (2, "new", timestamp_at(hours=800), None),
        ],
    )
    assert metrics.shuffled_rows < 1.5 * len(rows) and metrics.written_rows < 10
