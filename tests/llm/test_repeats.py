"""Test substring deduplication against a brute-force sliding-window reference."""

import re

import pytest

from ledeline.llm.repeats import remove_repeats, window_lengths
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


def brute_force_repeated_passages(rows: list, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        word_space_pairs = re.findall(r"(\S+)(\s*)", text or "", re.ASCII)
        words, removed = [word for word, _ in word_space_pairs], set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_text = "".join(
            "".join(pair) for i, pair in enumerate(word_space_pairs) if i not in removed
        )
        deduplicated_text = (
            text and re.match(r"\s*", text, re.ASCII)[0] + remaining_text
        )
        results.append((doc_id, deduplicated_text, len(words), len(removed)))
    return results


def test_window_lengths_double_up_to_target_size():
    assert [window_lengths(n) for n in (1, 8, 20, 50)] == [
        [1],
        [8],
        [5, 10, 20],
        [7, 13, 25, 50],
    ]


@pytest.mark.parametrize("window", [20, 13, 1])
def test_removes_repeats_after_first_occurrence(spark, window):
    passage = generate_words(1, 60)
    base = generate_words(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_words(10 + n, 30) + passage[:n] + generate_words(50 + n, n % 3)
            for n in range(12, 24)
        ),
        *(apply_random_edits(base, seed, 8) for seed in range(12)),
        *(generate_words(seed, 900, vocabulary=2) for seed in range(4)),
        *[passage] * 40,
        "\n " + " \t".join(passage) + "\n\nand more\n",
        generate_words(3, 25) * 3,
        generate_words(4, 10),
        generate_words(4, 20)[10:],
        generate_words(4, 20),
        generate_words(5, 60_000) * 2,
    ]
    rows = with_duplicate_and_null_ids(numbered(texts))
    result = remove_repeats(
        with_conflicting_columns(create_df(spark, rows)), window, block_bytes=40_000
    )
    assert to_multiset(result) == to_multiset(
        brute_force_repeated_passages(rows, window)
    )


def test_texts_without_repeats_are_unchanged(spark):
    rows = numbered(generate_words(seed, 50) for seed in range(5))
    assert to_multiset(remove_repeats(create_df(spark, rows))) == to_multiset(
        (*row, 50, 0) for row in rows
    )


def test_matches_brute_force_when_block_count_triggers_relays(spark):
    texts = (
        apply_random_edits(generate_words(seed % 40, 60), seed, seed % 3)
        for seed in range(120)
    )
    rows = with_duplicate_and_null_ids(numbered([*texts, *EDGE_CASE_TEXTS]))
    assert to_multiset(
        remove_repeats(create_df(spark, rows), block_bytes=1000)
    ) == to_multiset(brute_force_repeated_passages(rows, 20))
