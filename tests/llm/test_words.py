"""Test the array helpers against plain Python equivalents."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledeline.llm import blocks
from ledeline.llm.arrays import group_by, chunk_slices, stable_argsort
from ledeline.llm.segments import POSTING_LIST_LENGTH_QUERY
from ledeline.llm.words import (
    ALPHANUMERIC,
    ALPHANUMERIC_OR_PUNCTUATION,
    NON_WHITESPACE,
    split_words,
    compute_rolling_hashes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
keys = st.integers(0, 7) | st.integers(2**63, 2**63 + 7) | st.integers(0, 2**64 - 1)


@deterministic_settings
@given(st.lists(keys))
def test_argsort_is_stable_for_keys_differing_in_low_bits(values):
    order = stable_argsort(np.array(values, np.uint64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


@deterministic_settings
@given(st.lists(st.tuples(keys, keys)))
def test_group_by_groups_rows_with_equal_keys(pairs):
    groups = group_by(*np.array(pairs, np.uint64).reshape(-1, 2).T)
    assert groups.firsts().tolist() == [
        pairs.index(pair) for pair in sorted(set(pairs))
    ]
    assert groups.to_rows(groups.sizes).tolist() == [
        pairs.count(pair) for pair in pairs
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 30)))
def test_chunk_slices_cover_input_with_bounded_chunks(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in chunk_slices(np.array(sizes, np.int64), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


@pytest.mark.parametrize(
    "classes, pattern",
    [
        (NON_WHITESPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[0-9A-Za-z\x80-\xff]+"),
        (
            ALPHANUMERIC_OR_PUNCTUATION,
            rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff \t-\r]+",
        ),
    ],
)
def test_split_words_matches_regex_tokenization(classes, pattern):
    texts = [*EDGE_CASE_TEXTS, "it's 5%, -ok?!"]
    words = split_words(pa.array(texts), classes)
    word_ids, vocabulary = words.numbered()
    actual = [
        vocabulary.take(ids).to_pylist()
        for ids in np.split(word_ids, words.bounds[1:-1])
    ]
    assert actual == [re.findall(pattern, (text or "").encode()) for text in texts]


def test_word_hashes_depend_on_every_byte_and_length():
    distinct_words = {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(26)
    }
    distinct_words |= {"\x00" * size for size in range(1, 26)} | {
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    }
    hashes = split_words(
        pa.array([" ".join(distinct_words), "\n".join(distinct_words)])
    ).hashes()
    assert len(set(hashes)) == len(distinct_words)


@pytest.mark.parametrize("length", [1, 2, 5, 7, 20, 5000])
def test_rolling_hashes_are_equal_iff_windows_are_equal(length):
    words = generate_words(1, 3000, vocabulary=2)
    hashes = compute_rolling_hashes(
        split_words(pa.array([" ".join(words)])).hashes(), length
    )
    windows = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_bucket_overflow_does_not_change_responses():
    def make_request(block: int) -> dict:
        tags = [-1, block // 2, block + 10**6]
        whole_counts = [int(block < 5000), block % 2, 1]
        cut_counts = [1 - count for count in whole_counts]
        return {
            "block": block,
            "first_slot": 7,
            "tag": tags,
            "whole": whole_counts,
            "cut": cut_counts,
        }

    column_types = dict.fromkeys(["block", "first_slot"], pa.int64())
    column_types |= dict.fromkeys(["tag", "whole", "cut"], pa.list_(pa.int32()))
    requests = pa.Table.from_pylist(
        list(map(make_request, range(2 * blocks.HOT_HASH_THRESHOLD))),
        pa.schema(column_types),
    )

    def collect_responses(capacity: int) -> dict:
        responses_by_block = defaultdict(list)
        for batch in blocks.process_bucket(
            iter(requests.to_batches(99)), POSTING_LIST_LENGTH_QUERY, capacity
        ):
            for row in batch.to_pylist():
                responses_by_block[row["block"]] += zip(
                    row["slot"], row["whole"], row["cut"]
                )
        return {
            block: sorted(responses) for block, responses in responses_by_block.items()
        }

    without_overflow = collect_responses(10**9)
    assert without_overflow[4] == [(7, 1 << 29, 1 << 29), (8, 1, 1)]
    assert collect_responses(500) == without_overflow
