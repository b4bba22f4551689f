"""Near-duplicate grouping with an exact Jaccard similarity join on word shingles.

The pigeonhole index produces candidate groups (``circles``) of possibly similar texts. A task
compares the texts in a group exactly and emits only enough edges to span each connected component.

No step enumerates all pairs. A candidate group too large for one task is partitioned. Partitions
are verified individually first, then against each other only for texts not yet known to be
connected. A large group of near duplicates therefore takes linear time; only near misses cost more.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from ledeline.llm.blocks import BLOCK_BYTES
from ledeline.llm.circles import (
    all_partitions,
    count_partitions,
    find_candidates,
    build_tiles,
    assigned_partition,
    side_indices,
    group_texts_by_tile,
)
from ledeline.llm.rows import anti_join_keys, id_sort_key, add_copy_index, store
from ledeline.llm.shingles import (
    Similarity,
    exact_shingle_sets,
    intersection_union_sizes,
)
from ledeline.primitives.components import connected_components
from ledeline.primitives.partitioning import look_up
from ledeline.sources.scratch import scratch_path, scratch_scope


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group rows into the connected components of the text similarity graph.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's set holds its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. Two texts are linked
    if the Jaccard similarity of their sets is at least ``threshold``. Texts that are null or have
    no words are never linked, even to each other, and sharing an id does not link rows.

    Returns one row per input row: ``doc_id`` and ``copy`` (see ``add_copy_index``), the set size
    ``n_shingles``, the group's smallest id as ``component_id``, and ``is_first``, which is true for
    one row with that id.
    """
    similarity = Similarity.of(shingle_words, threshold)
    spark = docs.sparkSession
    output_path = scratch_path(spark, "groups")
    with scratch_scope(spark):
        rows, texts, candidates = find_candidates(docs, similarity, block_bytes)
        components = _find_components(
            candidates, texts, similarity, max(block_bytes // 2, 1)
        )
        return store(_assign_group_ids(rows, texts, components), output_path)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``group_near_duplicates``."""
    groups = group_near_duplicates(docs, shingle_words, threshold)
    duplicate_keys = groups.filter(~col("is_first")).select("doc_id", "copy")
    return anti_join_keys(add_copy_index(docs), duplicate_keys).select("record.*")


def _find_components(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    partition_bytes: int,
) -> DataFrame:
    """Return the connected ``component`` of each ``id`` that has at least one edge."""
    partition_counts = store(count_partitions(candidates, ["circle"], partition_bytes))
    # Replicate each group's representative text to all of its partitions to connect them.
    partitions = when(col("id") == col("circle"), all_partitions("parts")).otherwise(
        assigned_partition("parts")
    )
    tiles = candidates.join(partition_counts, "circle").withColumn(
        "part", explode(partitions)
    )
    with_sides = tiles.withColumns({"is_left": col("probes"), "is_right": lit(True)})
    components = connected_components(
        _verify_links(with_sides, ["circle", "part"], texts, similarity)
    )

    split_groups = partition_counts.filter("parts > 1")
    if split_groups.isEmpty():
        return components
    members = store(
        _with_components(
            candidates.join(split_groups, "circle", "left_semi"), components
        )
    )
    tile_keys = ["circle", "from_main", "left_part", "right_part"]
    cross_edges = store(
        _verify_links(
            _cross_component_tiles(members, partition_bytes),
            tile_keys,
            texts,
            similarity,
        )
    )
    return connected_components(cross_edges.union(components.toDF("a", "b")))


def _cross_component_tiles(members: DataFrame, partition_bytes: int) -> DataFrame:
    """Tile each group's probe texts against its members, unless both are in its largest component."""
    sizes = members.groupBy("circle", "component").count()
    main_components = sizes.groupBy("circle").agg(
        F.max(struct("count", "component")).alias("main")
    )
    in_main = col("component") == col("main.component")
    flagged = store(
        look_up(members, main_components, ["circle"]).withColumn("in_main", in_main)
    )

    left = flagged.filter("probes").withColumn("from_main", col("in_main"))
    from_main_values = when(col("in_main"), lit([False])).otherwise(lit([False, True]))
    right = flagged.withColumn("from_main", explode(from_main_values))
    return build_tiles(left, right, ["circle", "from_main"], partition_bytes)


def _verify_links(
    tiles: DataFrame, tile_keys: list[str], texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each tile's left and right texts and emit a spanning forest (fewer edges than texts)."""

    def find_spanning_edges(members: pa.Table) -> pa.Table:
        left, right = side_indices(members)
        roots = np.arange(members.num_rows)
        ids = members["id"].to_numpy()
        sets = exact_shingle_sets(members["text"], similarity.shingle_words)
        for left_index, is_similar in zip(
            left, similarity.holds(*intersection_union_sizes(sets, left, right))
        ):
            should_merge = np.zeros(len(roots), bool)
            should_merge[roots[right[is_similar]]] = True
            roots[should_merge[roots]] = roots[left_index]
        is_child = ids != ids[roots]
        return pa.table({"a": ids[is_child], "b": ids[roots][is_child]})

    return group_texts_by_tile(tiles, tile_keys, texts).applyInArrow(
        find_spanning_edges, "a bigint, b bigint"
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "id", "left")
    return labelled.withColumn("component", coalesce("component", "id"))


def _assign_group_ids(
    rows: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    doc_columns = ["doc_id", "copy", "n_shingles"]
    empty_docs = rows.filter(col("digest").isNull()).select(
        *doc_columns, col("doc_id").alias("component_id"), lit(True).alias("is_first")
    )
    labels = _with_components(texts["id", "digest"], components)
    members = store(rows.join(labels, "digest").select(*doc_columns, "component"))
    sort_key = struct(id_sort_key().alias("rank"), "copy", "doc_id")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    joined = look_up(members, representatives, ["component"])
    return empty_docs.union(
        joined.select(*doc_columns, "first.doc_id", sort_key == col("first"))
    )
