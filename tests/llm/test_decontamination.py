"""Test suffix array decontamination against a brute-force reference implementation."""

import re
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledeline.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    count_matched_words,
)
from ledeline.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    numbered,
    generate_words,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_words(1, 30)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items: list, min_words: int) -> tuple:
    words, matches = tokenize(text), []
    for item_id, item_text in set(items):
        item_words = tokenize(item_text)
        for pos, item_pos in np.ndindex(len(words), len(item_words)):
            if (
                words[pos] != item_words[item_pos]
                or pos
                and item_pos
                and words[pos - 1] == item_words[item_pos - 1]
            ):
                continue
            length = len(
                commonprefix(
                    [words[pos : pos + len(item_words)], item_words[item_pos:]]
                )
            )
            if length >= min(min_words, len(item_words)):
                matches.append((pos, length, item_id, item_pos))
    matched_positions = {
        pos + offset for pos, length, *_ in matches for offset in range(length)
    }
    return len(words), len(matched_positions), frozenset(to_multiset(matches).items())


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffix_array_sorts_suffixes_and_finds_patterns(alphabet):
    rng = np.random.default_rng(alphabet)
    symbols = np.append(rng.integers(0, alphabet, 600), 99)
    patterns = rng.integers(0, 3, 200)
    text = symbols.tolist()
    assert SuffixArray(symbols, 601).order.tolist() == sorted(
        range(601), key=lambda pos: text[pos:]
    )

    shallow_index = SuffixArray(symbols, 6)
    starts = np.arange(190)
    lengths = np.arange(190) % 6 + 1
    match_ranges = shallow_index.find(patterns, starts, lengths)
    for start, length, first, count in zip(starts, lengths, *match_ranges):
        pattern = patterns[start : start + length].tolist()
        expected = [pos for pos in range(601) if text[pos : pos + length] == pattern]
        assert sorted(shallow_index.order[first : first + count]) == expected


@pytest.mark.parametrize("min_words, benchmark_bytes", [(10, 10**6), (7, 400)])
def test_finds_all_maximal_matches(spark, min_words, benchmark_bytes):
    texts = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM[5:25],
        "Two, words!",
        "la " * 12,
        generate_words(2, 40, 2),
        "?!",
        "",
        None,
    ]
    items = (
        numbered(texts)
        + [(77, "日本語のテキスト")] * 2
        + [(77, "line two"), (None, "word")]
    )
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(
                generate_words(n, n % 4)
                + BENCHMARK_ITEM[3 : 3 + n]
                + generate_words(9, n % 3)
                for n in range(5, 13)
            ),
            *(generate_words(seed, 500, vocabulary=2) for seed in range(3, 6)),
            "\n--".join(BENCHMARK_ITEM).upper(),
            BENCHMARK_ITEM[:12] + ["other"] + BENCHMARK_ITEM[12:] + BENCHMARK_ITEM,
            BENCHMARK_ITEM[:6],
            BENCHMARK_ITEM[6:12],
        ]
    )
    rows = with_duplicate_and_null_ids(rows)
    docs = with_conflicting_columns(create_df(spark, rows))
    benchmark = create_df(spark, items, "item_id")
    overlaps_df = find_overlaps(
        docs, benchmark, min_words, 700, benchmark_bytes
    ).select("doc_id", "n_words", count_matched_words(col("matches")), "matches")
    assert to_multiset(
        (*row[:3], frozenset(to_multiset(row.matches).items()))
        for row in overlaps_df.collect()
    ) == to_multiset(
        (doc_id, *brute_force_contamination(text, items, min_words))
        for doc_id, text in rows
    )


def test_drops_contaminated_rows_and_preserves_columns(spark):
    clean_rows = with_duplicate_and_null_ids(
        numbered([*EDGE_CASE_TEXTS, BENCHMARK_ITEM[:9]])
    )
    contaminated_rows = [
        (-500, " ".join(generate_words(7, 400_000) + BENCHMARK_ITEM[20:]))
    ] * 2
    docs = with_conflicting_columns(create_df(spark, clean_rows + contaminated_rows))
    result_df = drop_contaminated(
        docs, create_df(spark, numbered([BENCHMARK_ITEM]), "item_id")
    )
    assert result_df.dtypes == docs.dtypes
    assert to_multiset(result_df["doc_id", "text", "matches"]) == to_multiset(
        (*row, "matches") for row in clean_rows
    )
    assert drop_contaminated(docs, create_df(spark, [], "item_id")).count() == len(
        clean_rows + contaminated_rows
    )
