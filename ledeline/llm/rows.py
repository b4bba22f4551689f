"""Helpers for keying, filtering and materialising corpus rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from ledeline.primitives.ordered import Ordering, sum_before
from ledeline.session import session_settings
from ledeline.sources.scratch import materialize, with_ids

# Maximum number of keys to broadcast (32 MB of ids). Larger key sets use a sort-merge join.
BROADCAST_KEYS = 2_000_000

# Sort key for null ids, so that they sort last.
MAX_ID = 2**63 - 1

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Run ``materialize`` with zstd compression and shuffle file cleanup, for corpus-sized data."""
    with session_settings(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows, path)


def text_size(text: Column | str = "text") -> Column:
    """Return the text's length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def id_sort_key(doc_id: Column | str = "doc_id") -> Column:
    """Return a non-null sort key for an id, replacing null with ``MAX_ID``."""
    return coalesce(doc_id, lit(MAX_ID))


def add_copy_index(docs: DataFrame) -> DataFrame:
    """Give each row the unique key (``doc_id``, ``copy``) and nest its columns in ``record``.

    ``copy`` is a 0-based index among rows with the same id, in an order determined only by content.
    Only rows with duplicate ids are shuffled, so a corpus with unique ids costs one scan of its ids.
    """
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("record"))
    first_copy = lit(0).cast("bigint").alias("copy")
    duplicate_keys = (
        rows.groupBy(id_sort_key().alias("key"))
        .count()
        .filter("count > 1")
        .select("key")
    )
    if duplicate_keys.isEmpty():
        return rows.select("doc_id", first_copy, "record")

    keyed_rows = rows.withColumn("key", id_sort_key())
    duplicate_keys = store(duplicate_keys)
    content_hash = xxhash64(to_json("record"))
    duplicates = with_ids(
        semi_join_keys(keyed_rows, duplicate_keys).withColumn("content", content_hash)
    )
    ranked = Ordering(["key"], ["content", "id"]).accumulate(
        duplicates, copy=sum_before(lit(1))
    )
    indexed = store(ranked.select("doc_id", "copy", "record").fillna({"copy": 0}))
    return (
        anti_join_keys(keyed_rows, duplicate_keys)
        .select("doc_id", first_copy, "record")
        .union(indexed)
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys``, which holds a few integer key columns."""
    return _join_keys(rows, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join_keys``."""
    return _join_keys(rows, keys, "left_anti")


def _join_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in keys.columns
    ]
    strategy = "broadcast" if keys.count() <= BROADCAST_KEYS else "merge"
    return rows.alias("rows").join(
        keys.hint(strategy).alias("keys"), reduce(and_, conditions), how
    )
