"""Test that shards are balanced, contain each row exactly once and are shuffled reproducibly."""

import struct
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql.functions import col, lit

from ledeline.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    numbered,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)


def compute_reference_permutation(size: int, seed: int) -> list[int]:
    seed_hash = xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
    elements = list(range(size))
    for i in range(size):
        random_value = int.from_bytes(
            xxhash.xxh64_digest(struct.pack("<i", i), seed_hash), signed=True
        )
        j = random_value % (i + 1)
        elements[i], elements[j] = elements[j], elements[i]
    return np.argsort(elements).tolist()


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_fisher_yates_matches_in_place_reference(spark):
    size = (col("id") * col("id") / 2 + 1).cast("int")
    for seed, positions in (
        spark.range(80).select("id", fisher_yates(size, col("id"))).collect()
    ):
        assert positions == compute_reference_permutation(seed * seed // 2 + 1, seed)


def test_permutations_are_uniformly_distributed(spark):
    permutations = spark.range(24_000).select(
        fisher_yates(lit(4), col("id")).alias("places")
    )
    counts = [count for _, count in permutations.groupBy("places").count().collect()]
    assert len(counts) == 24
    assert sum((count - 1000) ** 2 / 1000 for count in counts) < 50


def test_shuffle_depends_on_seed_but_not_input_order(spark):
    rows = [(doc_id, "same text") for doc_id in range(2000)]

    def get_positions(docs, seed: int) -> list[int]:
        shuffled = shuffle_into_shards(docs, 4, seed, bucket_bytes=60_000).collect()
        return [row.shard * 500 + row.slot for row in sorted(shuffled)]

    baseline = get_positions(create_df(spark, rows), seed=1)
    assert sorted(baseline) == list(range(2000))
    assert (
        get_positions(create_df(spark, rows[::-1]).repartition(5), seed=1) == baseline
    )
    other_orders = [
        range(2000),
        np.roll(baseline, 1),
        get_positions(create_df(spark, rows), seed=2),
    ]
    assert all(abs(np.corrcoef(baseline, order)[0, 1]) < 0.08 for order in other_orders)


def test_write_shards_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = (
        with_duplicate_and_null_ids(numbered([*EDGE_CASE_TEXTS, "long " * 200_000]))
        + [(7777, "copy")] * 300
    )
    docs = with_conflicting_columns(create_df(spark, rows))
    written = write_shards(
        docs, str(tmp_path / "shards"), 5, bucket_bytes=100_000
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in written) == to_multiset(rows)
    assert_shards_balanced_and_contiguous(written, 5)
    assert all(
        row.record == "record" and row["with.dot"] == {"k": 1} for row in written
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    shuffled = shuffle_into_shards(create_df(spark, numbered("abc")), 16).collect()
    assert_shards_balanced_and_contiguous(shuffled, 16)
    assert Counter(row.slot for row in shuffled) == {0: 3}
    assert shuffle_into_shards(create_df(spark, []), 16).collect() == []
