"""Text quality filtering using heuristic rules and similarity to trusted text.

Similarity is the length-normalised importance weight of Xie et al. (NeurIPS 2023): the mean log
ratio of a text's n-grams under two multinomials, fitted to trusted text and to the raw corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledeline.llm.arrays import group_by, to_struct_array
from ledeline.llm.expressions import let
from ledeline.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    SECONDARY_BASE,
    encode_utf8,
    iter_chunks,
    split_words,
    make_text_udf,
    compute_rolling_hashes,
)

N_BUCKETS = 1 << 14

# Reject a text if its average n-gram is over 25% less likely in trusted text than in the corpus.
MIN_LOG_RATIO = math.log(0.75)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = b"#*$%&|<>"

# ASCII whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_MEASURES_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, log_ratio double"
)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return the log probability ratio of ``trusted`` to ``docs`` for each n-gram hash bucket.

    Both inputs are counted without sampling. Trusted counts are smoothed towards the corpus
    distribution, more strongly when more buckets are empty, because a few texts are weak evidence
    however often they are repeated. All log ratios are 0 if there is no trusted text.
    """
    raw_counts = _count_ngrams(docs, n_buckets)
    target_counts = _count_ngrams(trusted, n_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    smoothing = n_buckets + target_counts.sum() * np.mean(target_counts == 0)
    target_probs = (target_counts + smoothing * raw_probs) / (
        target_counts.sum() + smoothing
    )
    return np.log(target_probs / raw_probs)


def assess_quality(
    text: Column, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return a struct of quality metrics and filter flags. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``
        Number of words and their total length in code points.
    ``n_symbols``
        Number of ``# * $ % & | < >`` characters.
    ``n_dup_lines``
        Number of non-blank lines that duplicate an earlier line.
    ``n_repeat_words``
        Number of words covered by 8-word windows that occur more than once in the text.
    ``log_ratio``
        Mean of ``log_ratios`` over the n-grams, or 0 if there are none.
    ``base_failed``
        True if the text is null, has fewer than 20 words, or over 30% of its words are repeated.
    ``kept``
        True if the base rules pass and ``log_ratio`` is at least ``min_log_ratio``.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        text_indices, buckets = _hash_ngrams(texts, len(log_ratios))
        totals = np.bincount(text_indices, log_ratios[buckets], len(texts))
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        return to_struct_array(
            _base_measures(texts) | {"log_ratio": totals / np.maximum(ngram_counts, 1)}
        )

    def add_filter_flags(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        passes_filter = ~base_failed & (metrics["log_ratio"] >= min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField(
            "kept", passes_filter
        )

    return let(make_text_udf(compute_metrics, _MEASURES_SCHEMA)(text), add_filter_flags)


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass ``assess_quality``. Identical texts always get the same result."""
    return docs.filter(
        assess_quality(col("text"), fit_log_ratios(docs, trusted), min_log_ratio)[
            "kept"
        ]
    )


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each unigram and bigram. Punctuation runs are tokens too."""
    tokens = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION, lower=True)
    text_indices = tokens.owners()
    unigrams = tokens.hashes()
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate(
        [unigrams, compute_rolling_hashes(unigrams, 2)[bigram_starts]]
    )
    buckets = ((hashes >> 32) * n_buckets) >> 32
    return np.concatenate([text_indices, text_indices[bigram_starts]]), buckets.view(
        np.int64
    )


def _count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                _, buckets = _hash_ngrams(batch["text"][chunk], n_buckets)
                counts += np.bincount(buckets, minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _base_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    encoded = encode_utf8(texts)
    starts = words.window_starts(REPEAT_WINDOW)
    text_indices = words.owners()[starts]
    hashes = compute_rolling_hashes(words.hashes(), REPEAT_WINDOW)[starts]
    window_groups = group_by(hashes + text_indices.view(np.uint64) * SECONDARY_BASE)
    is_repeated = window_groups.to_rows(window_groups.sizes > 1)
    newly_covered = np.minimum(
        np.diff(starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return {
        "n_words": words.counts(),
        "word_chars": np.array(
            [len(t.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for t in encoded]
        ),
        "n_symbols": np.array(
            [len(t) - len(t.translate(None, _SYMBOLS)) for t in encoded]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": np.bincount(
            text_indices[is_repeated], newly_covered, len(texts)
        ).astype(np.int64),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
