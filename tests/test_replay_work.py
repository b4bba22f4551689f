"""Replay splits a large load across multiple tasks, regardless of its compressed size."""

from functools import partial

from pyspark.sql.functions import explode, lit, sequence

from ledeline.streaming import arrivals
from ledeline.streaming.replay import replay
from tests.compare import assert_rows_equal
from tests.tables import START_TIME, create_df, headline
from tests.work import create_large_input_session, measured


def test_large_load_is_not_sorted_in_single_task(spark, tmp_path):
    session = create_large_input_session(spark)
    copy_index = explode(sequence(lit(1), lit(750_000)))
    headlines_df = (
        create_df(session, [headline(url="u")])
        .withColumn("batch_id", copy_index)
        .drop("batch_id")
    )
    table = arrivals.new_headline_table(session, str(tmp_path))
    with measured(session) as metrics:
        replay(headlines_df, lit(1), partial(arrivals.start_new_headlines, table=table))
    assert_rows_equal(table.read(), [("alpha", "title", "u", START_TIME, START_TIME)])
    assert 0 < metrics.most_rows_read <= 500_000
