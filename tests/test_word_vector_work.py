"""Tests that cosine similarities are exact and aggregated within each word's partition."""

import numpy as np

from ledeline.models import word_vectors
from tests.compare import assert_rows_equal
from tests.tables import create_df
from tests.work import create_large_input_session, measured


def test_nearest_words_are_exact_without_shuffling_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "ENTRIES_PER_BLOCK", 5_000, raising=False)
    session = create_large_input_session(spark)
    matrix = np.random.default_rng(1).random((1000, 10))
    rows = [
        (f"w{word_idx}", f"c{context_idx}", value)
        for (word_idx, context_idx), value in np.ndenumerate(matrix)
    ]
    vectors_df = create_df(session, rows, "word string, context string, value double")
    keywords_df = create_df(
        session, [(f"w{word_idx}",) for word_idx in range(50)], "word string"
    )
    with measured(session) as metrics:
        nearest_words = (
            word_vectors.find_nearest_words(vectors_df, keywords_df, 2)
            .drop("similarity")
            .toArrow()
        )
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -1)
    expected_neighbors = np.ndenumerate(np.argsort(-dot_products[:50])[:, :2])
    assert_rows_equal(
        nearest_words,
        [
            (f"w{keyword_idx}", f"w{word_idx}", rank + 1)
            for (keyword_idx, rank), word_idx in expected_neighbors
        ],
    )
    assert metrics.shuffled_rows < 1.5 * len(rows)
