"""Tests that validation writes partitioned output without buffering rows for a sort."""

from ledeline.jobs.quarantine import ValidatedHeadlines
from tests.tables import create_df, headline
from tests.work import measured


def test_validation_does_not_buffer_rows_in_memory(spark, tmp_path):
    validated = ValidatedHeadlines(spark, str(tmp_path))
    with measured(spark) as metrics:
        validated.load(create_df(spark, [headline(), headline(None), headline()] * 100))
    assert (validated.accepted().count(), validated.rejected().count()) == (200, 100)
    assert metrics.tasks > 0 and metrics.most_memory == 0
