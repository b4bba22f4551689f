"""Candidate generation for a Jaccard similarity join on word shingles.

1. Prefilter: count the segments of all texts (see ``segments``). Most texts have too many unique
   segments to match any other and are pruned. The remaining texts are deduplicated.
2. Index: build posting lists for the segments and their single-deletion neighbours, and select
   each text's probes.
3. Group: merge posting lists with the same lowest probing text id into a candidate group (the
   ``circle`` column). Each of a text's matches is in a group in which that text probes. Groups too
   large for one task are split into tiles.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from ledeline.llm.blocks import SHARED_HASH_QUERY, compare_blocks
from ledeline.llm.rows import add_copy_index, store, text_size
from ledeline.llm.segments import POSTING_LIST_LENGTH_QUERY, IndexBlock, PrefilterBlock
from ledeline.llm.shingles import Similarity
from ledeline.primitives.partitioning import look_up

# Approximate cap on the texts in one partition of a candidate group, however short they are.
_TEXTS_PER_PARTITION = 1024


class Candidates(NamedTuple):
    """Similarity join candidates that still need verification.

    ``rows`` holds each row's ``doc_id``, ``copy`` and ``n_shingles``, plus its text's ``digest`` if
    it may have a match. ``texts`` holds the distinct candidate texts: ``id``, ``digest``, ``size``
    and ``text``. ``circles`` holds the members of each candidate group: the group id ``circle``,
    ``id``, ``size`` and the ``probes`` flag.
    """

    rows: DataFrame
    texts: DataFrame
    circles: DataFrame


def find_candidates(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> Candidates:
    """Prefilter, index and group the texts in ``docs``, with no false negatives."""
    prefiltered = _prefilter(docs, similarity, block_bytes)
    digest = unhex(sha2("text", 256)).alias("digest")
    text_id = monotonically_increasing_id().alias("id")
    size = text_size().alias("size")
    texts = store(
        prefiltered.select("text")
        .dropna()
        .distinct()
        .select(text_id, digest, size, "text")
    )
    # Deletion neighbours roughly triple the number of signatures per text.
    groups = _build_candidate_groups(texts, similarity, max(block_bytes // 3, 1))
    rows = store(prefiltered.select("doc_id", "copy", "n_shingles", digest))
    return Candidates(rows, texts, groups)


def count_partitions(
    members: DataFrame, key: list[str], partition_bytes: int
) -> DataFrame:
    """Count the partitions of about ``partition_bytes`` that each ``key`` needs, as ``parts``."""
    weight = greatest("size", lit(partition_bytes // _TEXTS_PER_PARTITION))
    n_partitions = least(ceil(F.sum(weight) / partition_bytes), count("*"))
    return members.groupBy(key).agg(n_partitions.alias("parts"))


def assigned_partition(count_col: str) -> Column:
    """Return a single-element array with the partition that a group member hashes to."""
    return array(pmod(xxhash64("circle", "id"), col(count_col)))


def all_partitions(count_col: str) -> Column:
    """Return an array of all partition indices."""
    return sequence(lit(0), col(count_col) - 1)


def build_tiles(
    left: DataFrame, right: DataFrame, key: list[str], partition_bytes: int
) -> DataFrame:
    """Pair every ``left_part`` with every ``right_part`` per ``key``, flagging each row's side."""
    left_counts = count_partitions(left, key, partition_bytes).withColumnRenamed(
        "parts", "lefts"
    )
    right_counts = count_partitions(right, key, partition_bytes).withColumnRenamed(
        "parts", "rights"
    )
    grid = store(left_counts.join(right_counts, key))

    def replicate(
        df: DataFrame, left_parts: Column, right_parts: Column, is_left: bool
    ) -> DataFrame:
        return (
            df.join(grid, key)
            .withColumn("left_part", explode(left_parts))
            .withColumn("right_part", explode(right_parts))
            .withColumns({"is_left": lit(is_left), "is_right": lit(not is_left)})
        )

    probe_side = replicate(
        left, assigned_partition("lefts"), all_partitions("rights"), is_left=True
    )
    return probe_side.unionByName(
        replicate(
            right, all_partitions("lefts"), assigned_partition("rights"), is_left=False
        )
    )


def group_texts_by_tile(
    tiles: DataFrame, tile_key: list[str], texts: DataFrame
) -> GroupedData:
    """Group members by ``tile_key``, with their ``id``, side flags and ``text``."""
    members = tiles.select(*tile_key, "id", "is_left", "is_right").join(
        texts["id", "text"], "id"
    )
    return members.groupBy(tile_key)


def side_indices(members: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's left members and of its right members."""
    return [
        np.flatnonzero(members[side].to_numpy()) for side in ("is_left", "is_right")
    ]


def _prefilter(docs: DataFrame, similarity: Similarity, block_bytes: int) -> DataFrame:
    df = add_copy_index(docs).select("doc_id", "copy", "record.text")
    key = ["doc_id", "copy"]
    schema = "doc_id bigint, copy bigint, n_shingles bigint, text string"
    make_processor = partial(PrefilterBlock, similarity)
    return store(
        compare_blocks(df, key, make_processor, SHARED_HASH_QUERY, schema, block_bytes)
    )


def _build_candidate_groups(
    texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    df = texts.select("id", "text")
    make_processor = partial(IndexBlock, similarity)
    schema = "list bigint, id bigint, probes boolean"
    index = store(
        compare_blocks(
            df, ["id"], make_processor, POSTING_LIST_LENGTH_QUERY, schema, block_bytes
        )
    )
    min_probe_ids = (
        index.filter("probes").groupBy("list").agg(F.min("id").alias("circle"))
    )
    groups = store(_aggregate_members(look_up(index, min_probe_ids, ["list"])))
    # Near-duplicates produce many groups with almost the same members. To compare them only once,
    # merge each group into the lowest-numbered group that contains its first probing text.
    targets = (
        groups.groupBy("id")
        .agg(F.min("circle").alias("host"))
        .withColumnRenamed("id", "circle")
    )
    merged = look_up(groups, targets, ["circle"]).withColumn("circle", col("host"))
    return store(_aggregate_members(merged).join(texts["id", "size"], "id"))


def _aggregate_members(entries: DataFrame) -> DataFrame:
    return entries.groupBy("circle", "id").agg(F.max("probes").alias("probes"))
