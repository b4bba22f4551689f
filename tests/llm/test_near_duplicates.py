"""Test the Jaccard similarity join and duplicate groups against a brute-force reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledeline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ledeline.llm.segments import IndexBlock, PrefilterBlock, Segments
from ledeline.llm.shingles import Similarity, hashed_shingle_sets
from ledeline.llm.similar_pairs import join_similar
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    create_df,
    numbered,
    generate_words,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)

NO_REPLIES = dict.fromkeys(["slot", "whole", "cut"], np.empty(0, np.int32))


def shingle_set(text: str | None, length: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length, 0) + 1) if words else []
    return {tuple(words[start : start + length]) for start in starts}


def find_similar_pairs(
    texts: list, length: int, threshold: Fraction
) -> list[tuple[int, int]]:
    shingles = enumerate(shingle_set(text, length) for text in texts)
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles, 2)
        if (overlap := len(set_a & set_b))
        and overlap >= threshold * (len(set_a) + len(set_b) - overlap)
    ]


def brute_force_duplicate_groups(
    rows: list, length: int, threshold: Fraction
) -> list[tuple]:
    groups = [{index} for index in range(len(rows))]
    for a, b in find_similar_pairs([text for _, text in rows], length, threshold):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (id_, len(shingle_set(text, length)), min_id)
        for (id_, text), min_id in zip(rows, min_ids)
    ]


def make_borderline_texts() -> list[list[str]]:
    """Build text pairs at and just below the 0.8 threshold, including pairs that span size bands."""
    return [
        generate_words(1000 * size + gap, size + 4)[:n_words]
        for size in (5, 10, 15, 20, 35, 40, 65, 70, 130, 155, 260, 515)
        for gap in (0, 1)
        for n_words in (size + 4, size * 4 // 5 + 4 - gap)
    ]


@pytest.mark.parametrize(
    "length, threshold", [(1, "0.8"), (1, "0.3"), (2, "0.55"), (5, "1")]
)
def test_prefilter_and_index_have_no_false_negatives(length, threshold):
    similarity = Similarity(length, Fraction(threshold))
    bases = [
        generate_words(size, size, vocabulary=400)
        for size in (6, 8, 15, 17, 31, 33, 62, 130)
    ]
    texts = [
        " ".join(apply_random_edits(b, n, n % (len(b) // 3)))
        for b in bases
        for n in range(40)
    ]
    ids = np.arange(len(texts))
    table = pa.table({"id": ids, "doc_id": ids, "copy": ids, "text": texts})
    candidates = (
        PrefilterBlock(similarity, table).conclude(NO_REPLIES)["text"].to_pylist()
    )
    probed_lists = [set() for _ in texts]
    posting_lists = [set() for _ in texts]
    for row in IndexBlock(similarity, table).conclude(NO_REPLIES).to_pylist():
        posting_lists[row["id"]].add(row["list"])
        if row["probes"]:
            probed_lists[row["id"]].add(row["list"])
    pairs = find_similar_pairs(texts, *similarity)
    assert len(pairs) > 500
    for a, b in pairs:
        assert candidates[a] and candidates[b]
        assert probed_lists[a] & posting_lists[b] and probed_lists[b] & posting_lists[a]


def test_allocates_probes_to_lowest_cost_segments():
    segments = Segments(
        hashed_shingle_sets(pa.array([" ".join(generate_words(1, 20))]), 1),
        Fraction(4, 5),
    )
    assert (segments.n_segments.tolist(), segments.probes_needed.tolist()) == (
        [10],
        [6],
    )
    first_probe_costs = np.array([0, 900, 1, 900, 900, 2, 900, 5, 900, 900])
    second_probe_costs = np.array([0, 0, 3] + [50] * 7)
    assert segments.allocate(first_probe_costs, second_probe_costs).tolist() == [
        2,
        0,
        2,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
    ]


def test_prefilter_prunes_texts_that_only_share_a_passage():
    texts = [
        " ".join(generate_words(0, 40) + generate_words(seed, 100))
        for seed in range(1, 200)
    ]
    table = pa.table({"doc_id": range(199), "copy": [0] * 199, "text": texts})
    prefiltered = PrefilterBlock(Similarity(5, Fraction(4, 5)), table).conclude(
        NO_REPLIES
    )
    assert prefiltered["text"].null_count == 199


def test_groups_match_brute_force_when_large_clusters_are_split(spark):
    chain_words = generate_words(1, 400)
    cluster_base = generate_words(2, 150)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_borderline_texts(),
        *(chain_words[start : start + 100] for start in range(0, 300, 9)),
        *(apply_random_edits(cluster_base, seed, seed % 9) for seed in range(260)),
        *[generate_words(3, 30)] * 50,
        *[
            "one two three",
            "ONE  two\nthree",
            "one two",
            "one two three four",
            "É",
            "é",
        ],
    ]
    rows = with_duplicate_and_null_ids(numbered(texts))
    docs = with_conflicting_columns(create_df(spark, rows))
    groups = group_near_duplicates(docs, block_bytes=60_000)
    expected = brute_force_duplicate_groups(rows, 5, Fraction(4, 5))
    assert to_multiset(groups["doc_id", "n_shingles", "component_id"]) == to_multiset(
        expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    long_text = " ".join(generate_words(1, 200_000))
    short_text = " ".join(generate_words(2, 40))
    expected = [
        (2, long_text),
        (7, short_text),
        (7, "a different text"),
        (None, "no id"),
        (8, None),
        (9, None),
    ]
    duplicates = [
        (5, long_text + " more"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(create_df(spark, duplicates + expected))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated["doc_id", "text", "copy"]) == to_multiset(
        (*row, "copy") for row in expected
    )


def test_similarity_join_returns_each_pair_of_distinct_texts_once(spark):
    variants = [
        apply_random_edits(generate_words(2, 150), seed, seed % 7) for seed in range(90)
    ]
    rows = with_duplicate_and_null_ids(
        numbered(
            [*EDGE_CASE_TEXTS * 2, *make_borderline_texts(), *variants, *variants[:20]]
        )
    )
    rows.append((None, " ".join([*variants[0], "more"])))
    result = join_similar(
        with_conflicting_columns(create_df(spark, rows)), block_bytes=40_000
    )

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    ids, texts = zip(*rows)
    shingles = [shingle_set(text, 5) for text in texts]
    pairs = find_similar_pairs(texts, 5, Fraction(4, 5))
    representatives = [
        texts.index(text) if shingles[n] else n for n, text in enumerate(texts)
    ]
    assert to_multiset(
        result.pairs["a.doc_id", "b.doc_id", "n_shared", "n_union"]
    ) == to_multiset(
        (ids[a], ids[b], len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
        if (representatives[a], representatives[b]) == (a, b)
    )
    degrees = Counter(node for pair in pairs for node in pair)
    expected = [
        (ids[n], ids[representative], degrees[n])
        for n, representative in enumerate(representatives)
    ]
    assert to_multiset(
        result.members["doc_id", "representative.doc_id", "n_links"]
    ) == to_multiset(expected)


def test_similarity_join_handles_empty_input(spark):
    assert [df.count() for df in join_similar(create_df(spark, []))] == [0, 0]


def test_groups_match_brute_force_when_block_count_triggers_relays(spark):
    rows = numbered(
        apply_random_edits(generate_words(seed % 40, 60), seed, seed % 3)
        for seed in range(120)
    )
    groups = group_near_duplicates(create_df(spark, rows), block_bytes=1500)
    expected = brute_force_duplicate_groups(rows, 5, Fraction(4, 5))
    assert to_multiset(groups["doc_id", "n_shingles", "component_id"]) == to_multiset(
        expected
    )
