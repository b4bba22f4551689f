"""Tests that topic assignment does not shuffle individual title words. Titles are synthetic."""

from itertools import combinations

from ledeline.models import topics
from tests.compare import assert_rows_equal
from tests.tables import create_df
from tests.work import create_large_input_session, measured


def test_assign_shuffles_each_title_once_and_returns_nearest_topic(spark, monkeypatch):
    monkeypatch.setattr(topics, "TITLES_PER_BLOCK", 500, raising=False)
    session = create_large_input_session(spark)
    vocabulary = [letter * 3 for letter in "abcdefghijklmn"]
    weights = {
        (topic, word): ord(word[0]) * topic % 7
        for topic in range(12)
        for word in vocabulary
    }
    rows = [(*key, weight) for key, weight in weights.items()]
    model = topics.TopicModel(
        create_df(session, rows, "topic int, word string, weight bigint")
    )
    titles = [
        (" ".join(title_words), title_words)
        for title_words in combinations(vocabulary, 6)
    ]
    with measured(session) as metrics:
        word_sets_df = create_df(session, titles, "title string, words array<string>")
        assignments = model.assign(word_sets_df).drop("words").toArrow()

    def find_nearest_topic(title_words: tuple[str, ...]) -> int:
        return max(
            range(12),
            key=lambda topic: sum(weights[topic, word] for word in title_words),
        )

    assert_rows_equal(
        assignments,
        [(title, find_nearest_topic(title_words)) for title, title_words in titles],
    )
    assert metrics.shuffled_rows < 2 * len(titles)
