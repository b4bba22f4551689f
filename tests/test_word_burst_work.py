"""Tests that a file backlog is read in small partitions and word sessions merge across them."""

import pyarrow.parquet as pq

from ledeline.plans.streams import stream_word_sessions
from tests.compare import assert_rows_equal
from tests.tables import create_arrow_table, timestamp_at, headline
from tests.work import create_large_input_session, measured


def test_word_sessionization_splits_backlog_across_tasks(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], "stop_words"), tmp_path / "stop_words.parquet"
    )
    source_dir = tmp_path / "headlines.parquet"
    source_dir.mkdir()
    for minute in (0, 10, 20, 30, 40, 500):
        rows = [headline("storm", ts=timestamp_at(minutes=minute))] * 100
        pq.write_table(
            create_arrow_table(rows, "headlines"), source_dir / f"{minute}.parquet"
        )
    with measured(spark) as metrics:
        bursts_df = stream_word_sessions(
            create_large_input_session(spark), str(tmp_path)
        )
    assert_rows_equal(
        bursts_df, [("storm", timestamp_at(), timestamp_at(minutes=40), 500)]
    )
    assert 0 < metrics.most_rows_read <= 200
