"""Parquet tables with atomic, exactly-once writes.

Updating a plain Parquet folder in place exposes partial data to readers. Instead, each write
goes to a new ``version=N`` folder and becomes visible only once a small commit file references
it. The commit file also records the loads applied so far, which makes replays idempotent.
Commit files are numbered sequentially, so the second of two concurrent writers fails.

The write operations mirror those of standard table formats: ``add`` appends or upserts, ``merge``
is ``MERGE INTO`` and ``replace`` overwrites. Jobs write only through these, so migrating to such
a format requires changing only this module.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, max_by, struct, when
from pyspark.sql.types import StructType

from ledeline.session import session_settings
from ledeline.sources.files import SharedPath

# ``compact`` runs once this many of the latest version folders are below the size limit.
COMPACTION_THRESHOLD = 10
SMALL_FOLDER_BYTES = 32 << 20

_RETAINED_COMMITS = 100

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Versions and commits written by this process, by table path. Cleanup deletes only these.
_own_versions: defaultdict[str, set[int]] = defaultdict(set)
_own_commits: defaultdict[str, list[int]] = defaultdict(list)


class LoadId(NamedTuple):
    """Idempotency key for a write: a name, or a stream name and its increasing batch number."""

    name: str
    number: int = 0


class _Commit(NamedTuple):
    """A table snapshot: its version folders, oldest first, and the applied loads."""

    number: int
    layout: dict
    versions: list[int]
    loads: dict[str, int]

    def has(self, load_id: LoadId) -> bool:
        return load_id.name in self.loads and self.loads[load_id.name] >= load_id.number


def _read_latest_commit(folder: SharedPath) -> _Commit | None:
    commits_folder = folder / "_commits"
    filenames = [name for name in commits_folder.names() if name.endswith(".json")]
    if not filenames:
        return None
    metadata = json.loads((commits_folder / filenames[-1]).read_text())
    commit_number = filenames[-1].removesuffix(".json")
    return _Commit(
        int(commit_number), metadata["layout"], metadata["versions"], metadata["loads"]
    )


def write_partitioned(
    rows: DataFrame, path: str, by: Sequence[str], **options: int
) -> None:
    """Write Parquet to a new folder, partitioned by the ``by`` columns.

    By default, each task first sorts its rows by partition. This uses concurrent file writers
    instead, up to 16 unless the session overrides it, and sorts only above that limit.
    """
    spark = rows.sparkSession
    with session_settings(
        spark,
        (
            {_MAX_FILE_WRITERS_KEY: spark.conf.get(_MAX_FILE_WRITERS_KEY, "16")}
            if by
            else {}
        ),
    ):
        rows.write.options(**options).partitionBy(list(by)).parquet(path)


class Table:
    """A versioned Parquet table with a declared schema.

    With a ``key``, added rows (one per key) are upserted using merge-on-read: only the changes
    are written, and readers select the latest row for each key. ``add`` never rewrites existing
    files; ``compact`` does that as a separate step.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._layout = {
            "schema": self.schema.simpleString(),
            "key": self.key,
            "partition_by": self._partition_by,
        }
        self._folder = SharedPath(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open the existing table at ``path``."""
        commit = _read_latest_commit(SharedPath(spark, path))
        if commit is None:
            raise FileNotFoundError(f"there is no table in {path}")
        return cls(spark, path, **commit.layout)

    def loads(self) -> dict[str, int]:
        """Return the highest applied load number for each load name."""
        return self._last().loads

    def has(self, load_id: LoadId) -> bool:
        """Return whether a load has been applied."""
        return self._last().has(load_id)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. The result is empty before the first write."""
        versions = self._last().versions
        return self._newest(self._scan(versions), len(versions))

    def matching(
        self, rows: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return stored rows that match ``rows`` on ``join_keys`` (by default, the table key).

        Null keys never match. Partitions without matching rows are pruned.
        """
        join_keys = list(join_keys or self.key)
        versions = self._last().versions
        existing_df = self._scan(versions)
        for name in set(join_keys).intersection(self._partition_by):
            partition_values = rows.agg(collect_set(name)).scalar()
            existing_df = existing_df.filter(
                array_contains(partition_values, col(name))
            )
        return self._newest(
            existing_df.join(rows, join_keys, "left_semi"), len(versions)
        )

    def add(self, rows: DataFrame, load_id: LoadId | None = None) -> bool:
        """Append rows, or upsert into a keyed table. Return False for an already applied load."""
        last_commit = self._last()
        return self._commit(rows, load_id, last_commit, keep=len(last_commit.versions))

    def merge(
        self, rows: DataFrame, load_id: LoadId, when_matched: Mapping[str, Column]
    ) -> bool:
        """Insert unmatched rows and update matched ones. Return False for an already applied load.

        Update expressions can refer to the stored row as ``old`` and the incoming row as ``new``.
        """
        last_commit = self._last()
        if last_commit.has(load_id):
            return False
        existing_df = self.matching(rows).select(*self.key, struct("*").alias("old"))
        joined_df = rows.withColumn("new", struct("*")).join(
            existing_df, self.key, "left"
        )
        updates = {
            name: when(col("old").isNull(), col(name)).otherwise(update)
            for name, update in when_matched.items()
        }
        return self._commit(
            joined_df.withColumns(updates),
            load_id,
            last_commit,
            keep=len(last_commit.versions),
        )

    def replace(self, rows: DataFrame, load_id: LoadId | None = None) -> bool:
        """Overwrite the table with ``rows``. Return False for an already applied load."""
        return self._commit(rows, load_id, self._last(), keep=0)

    def compact(
        self,
        fold_at: int = COMPACTION_THRESHOLD,
        small_bytes: float = SMALL_FOLDER_BYTES,
    ) -> bool:
        """Compact the latest small version folders into one.

        Return False if there are fewer than ``fold_at`` of them. Larger folders are not
        rewritten, so the cost does not grow with the table.
        """
        last_commit = self._last()
        if len(last_commit.versions) < fold_at:
            return False
        newest_first = reversed(last_commit.versions)
        small_versions = list(
            takewhile(lambda v: self._version(v).size() < small_bytes, newest_first)
        )
        if len(small_versions) < fold_at:
            return False
        compacted_df = self._newest(
            self._scan(small_versions), len(small_versions)
        ).hint("rebalance", *self._partition_by)
        return self._commit(
            compacted_df,
            None,
            last_commit,
            keep=len(last_commit.versions) - len(small_versions),
        )

    def _last(self) -> _Commit:
        commit = _read_latest_commit(self._folder) or _Commit(0, self._layout, [], {})
        if commit.layout != self._layout:
            raise ValueError(f"{self.path} holds {commit.layout}, not {self._layout}")
        return commit

    def _version(self, version: int) -> SharedPath:
        return self._folder / f"version={version}"

    def _record(self, commit_number: int) -> SharedPath:
        return self._folder / f"_commits/{commit_number:012d}.json"

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        schema = StructType(self.schema.fields[:]).add("version", "long")
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        folders = [str(self._version(version)) for version in versions]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _newest(self, rows: DataFrame, num_versions: int) -> DataFrame:
        if self.key and num_versions > 1:
            value_cols = [name for name in self.schema.names if name not in self.key]
            rows = rows.groupBy(*self.key).agg(
                *[max_by(name, "version").alias(name) for name in value_cols]
            )
        return rows.select(*self.schema.names)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _commit(
        self, rows: DataFrame, load_id: LoadId | None, last_commit: _Commit, keep: int
    ) -> bool:
        """Commit ``rows`` as a new version on top of the ``keep`` oldest versions."""
        if load_id and last_commit.has(load_id):
            return False
        new_version = max(last_commit.versions, default=0) + 1
        # Skip uncommitted folders left by interrupted writes.
        while self._version(new_version).exists():
            new_version += 1
        write_partitioned(
            self._typed(rows), str(self._version(new_version)), self._partition_by
        )
        metadata = {
            "layout": self._layout,
            "versions": [*last_commit.versions[:keep], new_version],
            "loads": last_commit.loads | dict([load_id] if load_id else []),
        }
        if self._last().number != last_commit.number:
            raise FileExistsError(f"another writer has changed {self.path}")
        self._record(last_commit.number + 1).publish_text(json.dumps(metadata))

        # Retain the versions this commit replaced until the next overwrite or compaction,
        # because readers may still be using them.
        own_versions = _own_versions[self.path]
        own_commits = _own_commits[self.path]
        if keep < len(last_commit.versions):
            for stale_version in own_versions.difference(
                last_commit.versions, [new_version]
            ):
                self._version(stale_version).remove()
                own_versions.remove(stale_version)
        if len(own_commits) > _RETAINED_COMMITS and own_commits[0] < last_commit.number:
            self._record(own_commits.pop(0)).remove()
        own_versions.add(new_version)
        own_commits.append(last_commit.number + 1)
        return True
