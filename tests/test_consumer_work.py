"""Test that the topic consumer tracks offsets efficiently. All messages are synthetic."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from ledeline.streaming import topic
from ledeline.streaming.runner import RunConfig, await_all
from tests.compare import assert_rows_equal
from tests.tables import create_arrow_table, make_json_line
from tests.work import measured

SCHEMA = "value binary, partition int, offset bigint"


def titles(positions: list[tuple]) -> list[tuple[str]]:
    return [(str(position),) for position in positions]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that ingests messages in one run and returns all stored titles.

    Each argument is a list of (partition, offset) pairs and is written to its own file.
    """
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()
    table = topic.headline_table(spark, str(tmp_path / "headlines"))

    def write_and_ingest(*files):
        for positions in files:
            rows = [
                (make_json_line(str(position)).encode(), *position)
                for position in positions
            ]
            pq.write_table(
                create_arrow_table(rows, SCHEMA),
                input_dir / f"{next(file_ids)}.parquet",
            )
        messages_df = spark.readStream.schema(SCHEMA).parquet(str(input_dir))
        await_all(
            [
                topic.start_topic_ingest(
                    messages_df, RunConfig(f"{tmp_path}/checkpoint"), table
                )
            ]
        )
        return table.read().select("title")

    return write_and_ingest


def test_individual_offsets_are_not_shuffled(spark, deliver):
    dense_positions = [(0, offset) for offset in range(70_000)]
    sparse_positions = [(1, 0), (1, 32_768), (1, 2**40)]
    with measured(spark) as metrics:
        stored_df = deliver(
            dense_positions[::2], dense_positions[1::2], sparse_positions
        )
    assert stored_df.count() == len(dense_positions + sparse_positions)
    assert metrics.shuffled_rows < 100


@pytest.mark.parametrize("offset", [-1, 0, 32_768, 2**63 - 1])
def test_deduplicates_single_repeated_offset_across_files(deliver, offset):
    positions = [(0, offset - 1), (0, offset), (1, offset)]
    assert_rows_equal(deliver(positions, [(0, offset)]), titles(positions))


def test_high_water_marks_persist_across_empty_batches_and_null_positions(deliver):
    initial = [(0, 5), (0, None), (1, 2**40), (2, None)]
    assert_rows_equal(deliver([(None, 3)]), [])
    assert_rows_equal(deliver([*initial, (None, 4)]), titles(initial))
    assert_rows_equal(deliver([]), titles(initial))
    stale = [(0, 4), (0, 5), (0, None), (1, 2**40), (None, 5)]
    new = [(0, 6), (2, None), (3, 0)]
    assert_rows_equal(deliver(stale + new), titles(initial + new))
