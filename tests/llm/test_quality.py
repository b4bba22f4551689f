"""Test quality metrics against hand-computed values, and quality filtering on unlabelled texts."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledeline.llm.quality import assess_quality, drop_low_quality, fit_log_ratios
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    numbered,
    generate_words,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [
    " ".join(generate_words(seed, 80, vocabulary=300)) for seed in range(200)
]

# Synthetic low-quality test data.
LOW_QUALITY_TEXTS = [
    separator.join(generate_words(seed, 60, 300))
    for seed in range(8)
    for separator in (" | ", "%%% ", "!! ")
]


def run_quality_assessment(spark, texts: list, log_ratios: np.ndarray) -> list:
    docs = create_df(spark, list(enumerate(texts)))
    rows = docs.select("doc_id", assess_quality(col("text"), log_ratios)).collect()
    return [result for _, result in sorted(rows)]


def test_base_metrics_at_threshold_boundaries(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(
            [*"abcdefghijklmno"[:n_repeated]] * 2 + [str(n) for n in range(n_unique)]
        )

    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n\n \n ": (0, 0, 0, 0, 0, True),
        "é🙂 <a> #\n|\n|\n|\r\n\n\n|": (6, 11, 7, 2, 0, True),
        make_text(0, 19): (19, 28, 0, 0, 0, True),
        make_text(0, 20): (20, 30, 0, 0, 0, False),
        make_text(7, 6): (20, 20, 0, 0, 0, False),
        make_text(9, 42): (60, 92, 0, 0, 18, False),
        make_text(9, 41): (59, 90, 0, 0, 18, True),
        "a " * 8: (8, 8, 0, 0, 0, True),
        "a " * 9: (9, 9, 0, 0, 9, True),
        "ab\n" * 400_000: (400_000, 800_000, 0, 399_999, 400_000, True),
    }
    results = run_quality_assessment(spark, list(expected), np.zeros(4))
    assert [(*row[:5], row.base_failed) for row in results] == list(expected.values())
    assert all(row.kept != row.base_failed for row in results)


def test_hashed_log_ratio_matches_exact_ngram_ratio_with_enough_buckets(spark):
    def extract_ngrams(*texts: str) -> list:
        token_lists = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
        return [
            ngram for tokens in token_lists for ngram in [*tokens, *pairwise(tokens)]
        ]

    texts = ["The cat sat. " * 9000, "the dog, the cat " * 5000, "$$ buy! " * 7000]
    n_buckets = 1 << 16
    raw_counts = Counter(extract_ngrams(*texts))
    target_counts = Counter(extract_ngrams(*texts[:2]))

    def compute_log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        smoothing = n_buckets + target_counts.total() * (
            1 - len(target_counts) / n_buckets
        )
        return math.log(
            (target_counts[ngram] / raw_prob + smoothing)
            / (target_counts.total() + smoothing)
        )

    docs = create_df(spark, numbered(texts))
    trusted = create_df(spark, numbered(texts[:2]))
    results = run_quality_assessment(
        spark, texts, fit_log_ratios(docs, trusted, n_buckets)
    )
    expected = [
        np.mean([compute_log_ratio(ngram) for ngram in extract_ngrams(text)])
        for text in texts
    ]
    assert [row.log_ratio for row in results] == pytest.approx(expected)


def test_keeps_only_high_quality_texts_whether_trusted_or_not(spark):
    rows = (
        numbered([*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS, *EDGE_CASE_TEXTS])
        + [(None, HIGH_QUALITY_TEXTS[150]), (1, LOW_QUALITY_TEXTS[0])] * 2
    )
    docs = with_conflicting_columns(create_df(spark, rows))
    filtered = drop_low_quality(
        docs, create_df(spark, numbered(HIGH_QUALITY_TEXTS[:100] * 5))
    )
    assert filtered.schema == docs.schema
    assert to_multiset(filtered["doc_id", "text"]) == to_multiset(
        r for r in rows if r[1] not in LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS
    )


def test_applies_only_base_rules_without_trusted_texts(spark):
    rows = numbered([*HIGH_QUALITY_TEXTS[:3], *LOW_QUALITY_TEXTS, "too short"])
    assert to_multiset(
        drop_low_quality(create_df(spark, rows), create_df(spark, []))
    ) == to_multiset(rows[:-1])
