"""Storyline operations avoid shuffling one row per word or word pair. All titles are synthetic."""

from collections import Counter
from itertools import combinations, product
from random import Random

from ledeline.jobs import storyline_tracking
from ledeline.operators.word_graph import (
    compute_document_frequency,
    find_frequent_pairs,
)
from tests.compare import assert_rows_equal
from tests.tables import START_TIME, create_df
from tests.work import create_large_input_session, measured

WORDS = ["".join(letters) for letters in product("bcdefgh", repeat=3)]
WORD_SETS = [
    (n, n % 2, ["aaa", *sorted(Random(n).sample(WORDS, 20 if n % 50 else 60))])
    for n in range(300)
]
WORD_SET_SCHEMA = "id bigint, day int, words array<string>"
PAIR_COUNTS = Counter(
    (day, *pair) for _, day, words in WORD_SETS for pair in combinations(words, 2)
)
FREQUENT_PAIRS = [(*pair, count) for pair, count in PAIR_COUNTS.items() if count >= 3]


def test_infrequent_pairs_are_not_shuffled(spark):
    df = create_df(create_large_input_session(spark), WORD_SETS, WORD_SET_SCHEMA)
    with measured(spark) as metrics:
        assert_rows_equal(
            find_frequent_pairs(
                df, compute_document_frequency(df, ["day"]), 3, ["day"]
            ),
            FREQUENT_PAIRS,
        )
    assert metrics.shuffled_rows < len(PAIR_COUNTS) / 3


def test_pair_counts_aggregate_across_partitions_with_skewed_word(spark):
    df = create_df(spark, WORD_SETS, WORD_SET_SCHEMA)
    doc_freq_df = compute_document_frequency(df, ["day"])
    assert_rows_equal(
        find_frequent_pairs(df, doc_freq_df, 3, ["day"], pairs_per_part=3_000),
        FREQUENT_PAIRS,
    )


def test_assigns_multi_partition_period_without_shuffling_words(spark, monkeypatch):
    monkeypatch.setattr(storyline_tracking, "TITLES_PER_PART", 200, raising=False)
    session = create_large_input_session(spark)
    story_words = WORDS[:3]
    titles = ["42", *map(" ".join, combinations(WORDS[:12], 6))]
    title_rows = [(START_TIME, title) for title in titles]
    word_rows = [(START_TIME, "story", word, 5) for word in story_words]
    word_schema = (
        "period_start timestamp, storyline_id string, word string, count bigint"
    )
    with measured(session) as metrics:
        assigned_df = storyline_tracking._assign_storylines(
            create_df(session, title_rows, "period_start timestamp, title string"),
            create_df(session, word_rows, word_schema),
        )
        result = assigned_df.select("title", "storyline_id").toArrow()
    overlap_by_title = {
        title: len(set(story_words) & set(title.split())) for title in titles
    }
    assert_rows_equal(
        result,
        [(title, "story" if n >= 2 else None) for title, n in overlap_by_title.items()],
    )
    assert metrics.shuffled_rows < 2 * len(titles)
