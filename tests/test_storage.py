"""Table writes are atomic and exactly-once, and scratch storage is shared and cleaned up."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from ledeline.sources import scratch
from ledeline.sources.loads import find_unprocessed_rows
from ledeline.sources.table import LoadId, Table
from tests.compare import assert_rows_equal
from tests.faults import crash_at_commit
from tests.tables import timestamp_at, create_df

SCHEMA = "key string, count bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, SCHEMA)


def test_keyed_table_upserts_and_skips_committed_loads(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"])
    assert_rows_equal(table.read(), [])
    assert table.add(rows(("a", 1), (None, 1), ("b", 1)), LoadId("stream", 0))
    assert table.add(rows(("a", None), (None, 2)), LoadId("stream", 1))
    assert not table.add(rows(("a", 9)), LoadId("stream", 0))
    assert not table.replace(rows(), LoadId("stream", 1))
    reopened = Table.open(spark, str(tmp_path))
    assert_rows_equal(reopened.read(), [("a", None), (None, 2), ("b", 1)])
    assert reopened.loads() == {"stream": 1}


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.add(rows(("a", 1)), LoadId("first"))
    with crash_at_commit():
        table.add(rows(("b", 2)), LoadId("second"))
    assert_rows_equal(table.read(), [("a", 1)])
    assert Table.open(spark, str(tmp_path)).add(rows(("b", 2)), LoadId("second"))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("key", [[], ["key"]])
def test_add_is_append_only_and_compaction_rewrites_only_small_dirs(
    spark, tmp_path, rows, key
):
    table = Table(spark, str(tmp_path), SCHEMA, key)
    base_rows = [(f"k{n}", n * 7919 % 10007) for n in range(9000)]
    new_rows = [(f"k{n % 4}", n) for n in range(14)]
    table.add(rows(*base_rows))
    base_files = set(table.read().inputFiles())
    for row in new_rows:
        table.add(rows(row))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 15
    assert [table.compact(small_bytes=20_000) for _ in range(2)] == [True, False]
    assert len(set(table.read().inputFiles()) ^ base_files) == 1
    assert_rows_equal(
        table.read(),
        dict(base_rows + new_rows).items() if key else base_rows + new_rows,
    )


def test_cleanup_deletes_only_current_run_files_without_breaking_readers(
    spark, tmp_path, rows
):
    Table(spark, str(tmp_path / "earlier"), SCHEMA).replace(rows(("earlier run", 0)))
    table_dir = shutil.copytree(tmp_path / "earlier", tmp_path / "table")
    (table_dir / "notes.txt").write_text("not the table's")
    preexisting_paths = set(table_dir.rglob("*"))
    for count in range(30):
        table = Table.open(spark, str(table_dir))
        table.replace(rows(("a", count)))
    snapshot_df = table.read()
    table.replace(rows(("a", 30)))
    assert_rows_equal(snapshot_df, [("a", 29)])
    assert preexisting_paths <= set(table_dir.rglob("*"))
    assert len(list(table_dir.glob("version=*"))) == 3


def test_concurrent_write_conflict_fails_without_data_loss(
    spark, tmp_path, rows, monkeypatch
):
    slow_writer, fast_writer = (
        Table(spark, str(tmp_path), SCHEMA, key=["key"]) for _ in range(2)
    )

    def match_after_concurrent_write(lookup_df):
        fast_writer.add(rows(("quick", 1)), LoadId("quick"))
        return fast_writer.matching(lookup_df)

    monkeypatch.setattr(slow_writer, "matching", match_after_concurrent_write)
    with pytest.raises(FileExistsError, match="another writer"):
        slow_writer.merge(rows(("slow", 1)), LoadId("slow"), when_matched={})
    assert_rows_equal(fast_writer.read(), [("quick", 1)])
    assert fast_writer.loads() == {"quick": 0}


def test_merge_reads_only_affected_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"], partition_by=["key"])
    table.add(rows(("a", 1), ("b", 2)))
    (unaffected_file,) = tmp_path.glob("*/key=b/*.parquet")
    backup_file = shutil.copy(unaffected_file, tmp_path / "sound")
    # Corrupt the file so that the merge fails if it reads this partition.
    unaffected_file.write_bytes(bytes(unaffected_file.stat().st_size))
    update_exprs = {"count": col("old.count") + col("new.count")}
    assert table.merge(
        rows(("a", 10), ("c", 3)), LoadId("day"), when_matched=update_exprs
    )
    shutil.copy(backup_file, unaffected_file)
    assert_rows_equal(table.read(), [("a", 11), ("b", 2), ("c", 3)])


def test_table_rejects_layout_mismatch_and_missing_dir(spark, tmp_path, rows):
    Table(spark, str(tmp_path), SCHEMA).add(rows())
    with pytest.raises(ValueError, match="holds"):
        Table(spark, str(tmp_path), SCHEMA, key=["key"]).read()
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path / "other"))


def test_unprocessed_rows_include_out_of_order_arrivals(spark):
    def make_df(*ids):
        return create_df(
            spark,
            [(n, timestamp_at(hours=n // 2)) for n in ids],
            "id int, at timestamp",
        )

    def find_unprocessed_ids(*processed_ids):
        return find_unprocessed_rows(
            make_df(*range(6)), make_df(*processed_ids), "id", "at"
        ).select("id")

    assert_rows_equal(find_unprocessed_ids(0, 1, 2, 3), [(4,), (5,)])
    assert_rows_equal(find_unprocessed_ids(0, 2, 3, 5), [(1,), (4,)])
    assert find_unprocessed_rows(make_df(1), make_df(0, 1), "id", "at") is None


def test_scratch_uses_checkpoint_dir_and_deletes_only_scoped_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = scratch.materialize(session.range(3))
    with scratch.scratch_scope(session):
        scoped_file = Path(
            urlparse(scratch.materialize(session.range(1)).inputFiles()[0]).path
        )
        assert scoped_file.is_relative_to(tmp_path) and scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default: None)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(session, "rows")
