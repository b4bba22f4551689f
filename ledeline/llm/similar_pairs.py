"""Jaccard similarity join on word shingles that lists every pair, to audit or weight a corpus.

The join scales with its output, which is quadratic in the size of each near-duplicate group.
Deduplication needs only the groups, which ``near_duplicates`` finds without enumerating pairs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from ledeline.llm.blocks import BLOCK_BYTES
from ledeline.llm.circles import (
    Candidates,
    find_candidates,
    build_tiles,
    side_indices,
    group_texts_by_tile,
)
from ledeline.llm.rows import id_sort_key, store
from ledeline.llm.shingles import (
    Similarity,
    exact_shingle_sets,
    intersection_union_sizes,
)
from ledeline.primitives.partitioning import look_up
from ledeline.sources.scratch import scratch_path, scratch_scope


class SimilarTexts(NamedTuple):
    """Similar pairs of distinct texts, each keyed by the ``doc_id`` and ``copy`` of its first row.

    ``pairs`` has one row per pair: the earlier text ``a``, the later ``b``, and the set sizes
    ``n_shared`` and ``n_union``. ``members`` has every input row's ``doc_id`` and ``copy``, the
    ``representative`` of its text, and ``n_links``, the number of other rows it matches,
    including exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def join_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarTexts:
    """Find all similar text pairs in ``docs``, using the criteria of ``group_near_duplicates``.

    Identical texts are deduplicated before pairs are generated. A row whose text is null or has
    no words is its own representative and has no matches.
    """
    similarity = Similarity.of(shingle_words, threshold)
    spark = docs.sparkSession
    pairs_path = scratch_path(spark, "pairs")
    members_path = scratch_path(spark, "members")
    row_key = struct("doc_id", "copy")
    with scratch_scope(spark):
        candidates = find_candidates(docs, similarity, block_bytes)
        candidate_rows = candidates.rows.filter(col("digest").isNotNull())
        first_row = F.min(struct(id_sort_key(), row_key.alias("row")))["row"].alias(
            "representative"
        )
        by_digest = candidate_rows.groupBy("digest").agg(
            first_row, count("*").alias("n_rows")
        )
        distinct_texts = store(
            by_digest.join(candidates.texts["digest", "id"], "digest")
        )
        representatives = distinct_texts["id", "representative", "n_rows"]
        pairs = store(
            store(_verify_links(candidates, similarity, max(block_bytes // 2, 1)))
            .join(representatives.toDF("one_id", "one", "one_rows"), "one_id")
            .join(representatives.toDF("other_id", "other", "other_rows"), "other_id"),
            pairs_path,
        )
        singletons = candidates.rows.filter(col("digest").isNull()).select(
            "doc_id", "copy", row_key, lit(0)
        )
        enriched = look_up(
            candidate_rows, _with_link_counts(distinct_texts, pairs), ["digest"]
        )
        members = enriched.select("doc_id", "copy", "representative", "n_links").union(
            singletons
        )
        return SimilarTexts(_canonicalise_pairs(pairs), store(members, members_path))


def _verify_links(
    candidates: Candidates, similarity: Similarity, part_bytes: int
) -> DataFrame:
    def verify_tile(members: pa.Table) -> pa.Table:
        (left, right), ids = side_indices(members), members["id"].to_numpy()
        n_shared, n_union = intersection_union_sizes(
            exact_shingle_sets(members["text"], similarity.shingle_words), left, right
        )
        # Matching is symmetric, so keep only one direction of each pair.
        matches = np.nonzero(
            similarity.holds(n_shared, n_union) & (ids[left, None] < ids[right])
        )
        pair_ids = {"one_id": ids[left[matches[0]]], "other_id": ids[right[matches[1]]]}
        return pa.table(
            pair_ids | {"n_shared": n_shared[matches], "n_union": n_union[matches]}
        )

    tiles = build_tiles(
        candidates.circles.filter("probes"), candidates.circles, ["circle"], part_bytes
    )
    by_tile = group_texts_by_tile(
        tiles, ["circle", "left_part", "right_part"], candidates.texts
    )
    schema = "one_id bigint, other_id bigint, n_shared bigint, n_union bigint"
    return by_tile.applyInArrow(verify_tile, schema).distinct()


def _with_link_counts(distinct_texts: DataFrame, pairs: DataFrame) -> DataFrame:
    edges = (
        pairs["one_id", "other_rows"]
        .union(pairs["other_id", "one_rows"])
        .toDF("id", "rows")
    )
    match_counts = edges.groupBy("id").agg(F.sum("rows").alias("partners"))
    n_links = col("n_rows") - 1 + coalesce("partners", lit(0))
    return distinct_texts.join(match_counts, "id", "left").withColumn(
        "n_links", n_links
    )


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    left, right = (
        struct(id_sort_key(f"{side}.doc_id").alias("rank"), col(side).alias("row"))
        for side in ("one", "other")
    )
    a = least(left, right)["row"]
    b = greatest(left, right)["row"]
    return pairs.select(a.alias("a"), b.alias("b"), "n_shared", "n_union")
