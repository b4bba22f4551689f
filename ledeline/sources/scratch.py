"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from ledeline.session import is_local
from ledeline.sources.files import SharedPath

_RUN_FOLDER = f"ledeline-{uuid4().hex}"
_scope: ContextVar[SharedPath | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_run_folder(spark: SparkSession) -> SharedPath:
    folder = SharedPath(spark, _get_scratch_root(spark)) / _RUN_FOLDER
    if not folder.exists():
        folder.make_folder()
        folder.remove_on_exit()
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new location under ``spark.checkpoint.dir``.

    It lasts to the end of the enclosing ``scratch_scope``, or else of the application.
    """
    return f"{_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[SharedPath]:
    """Yield a new folder for all scratch data written in the block, and delete it on exit."""
    folder = SharedPath(spark, scratch_path(spark, "scope"))
    token = _scope.set(folder)
    try:
        yield folder
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage, or to a new ``path``, and read it back.

    This truncates the lineage in a way that survives executor loss, computes shared input only
    once, and gives the planner accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``id`` column, materialized so that task retries cannot change it.

    IDs are consecutive within each partition of ``df``.
    """
    return materialize(df.withColumn("id", monotonically_increasing_id()))
