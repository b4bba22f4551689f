"""Toxic span tagging with a conditional random field (CRF), and document scoring based on it."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from ledeline.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    find_run_starts,
    to_struct_array,
)
from ledeline.llm.crf import Crf, fit_crf
from ledeline.llm.near_copies import deduplicate_examples
from ledeline.llm.rows import store, text_size
from ledeline.llm.toxic_cues import Tokens, find_cues, tag_tokens
from ledeline.llm.words import TokenizedTexts, iter_chunks, make_text_udf
from ledeline.primitives.ordered import Ordering, sum_before
from ledeline.sources.scratch import scratch_scope

SAMPLE_BYTES = 8 << 20

# Context window radius around tokens with a feature. Training skips other tokens as redundant.
_CONTEXT = 3

_SPAN_BYTES = 16

_ASSESSMENT_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


class ToxicSpanTagger(NamedTuple):
    """A CRF that tags tokens as clean or toxic, using words and stems as its ``features``."""

    features: pa.Array
    crf: Crf

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is toxic, given its whole text."""
        emissions = self.crf.emissions(tokens.feature_numbers(self.features))[
            tokens.numbers
        ]
        return self.crf.marginals(
            emissions, _sequence_start_mask(tokens.words.owners())
        )


class ToxicityModel(NamedTuple):
    """A span tagger and the logistic coefficients (``scale``) that score a text's marginals."""

    tagger: ToxicSpanTagger
    scale: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        crf = self.tagger.crf
        arrays = {
            "weights": crf.weights,
            "transitions": crf.transitions,
            "scale": self.scale,
        }
        row = {name: [values.ravel()] for name, values in arrays.items()}
        features = pa.array([self.tagger.features.to_pylist()], pa.list_(pa.string()))
        spark.createDataFrame(pa.table(row | {"features": features})).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        crf = Crf(np.array(row.weights), np.reshape(row.transitions, (-1, 2)))
        return cls(
            ToxicSpanTagger(pa.array(row.features, pa.string()), crf),
            np.array(row.scale),
        )


def learn_toxicity(
    labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Train a model on ``text`` and ``toxic`` (0 or 1), ignoring rows where either is null.

    Exact and near duplicates with the same label count once. Token labels come from cues counted
    over all rows. The CRF is then fitted to a sample of at most ``sample_bytes`` of whole texts,
    with half the budget for each label. The sample depends only on the texts. If there are no
    toxic rows, the model classifies everything as clean.
    """
    text = make_valid_utf8("text").alias("text")
    toxic = col("toxic").cast("boolean")
    with scratch_scope(labelled.sparkSession):
        distinct = store(labelled.select(text, toxic).dropna().distinct())
        examples = deduplicate_examples(distinct, "toxic")
        sample = _stratified_sample(
            examples, xxhash64("text"), text_size() + 1, sample_bytes // 2
        )
        tokens = Tokens(sample["text"].combine_chunks())
        cues = find_cues(examples, tokens)
    return _fit_model(
        sample, tokens, tag_tokens(tokens, sample["toxic"].to_numpy(), cues)
    )


def learn_from_spans(
    annotated: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Train a model on ``text`` and its toxic ``spans``, sampled as in ``learn_toxicity``.

    Spans use the same ``start`` and ``end`` offsets as ``assess_toxicity``, and a word is toxic if
    any span overlaps it. Spans may overlap each other; those that cover no text are skipped. A
    text without spans is clean. Rows with a null in either column are ignored.
    """

    def cast_offsets(span: Column) -> Column:
        return struct(
            *(span[field].cast("bigint").alias(field) for field in ("start", "end"))
        )

    def overlaps_text(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return (start < end) & (start < length("text")) & (end > 0)

    spans = transform(F.filter("spans", overlaps_text), cast_offsets).alias("spans")
    distinct = (
        annotated.select(make_valid_utf8("text").alias("text"), spans)
        .dropna()
        .distinct()
    )
    row_bytes = text_size() + 1 + _SPAN_BYTES * size("spans")
    with scratch_scope(annotated.sparkSession):
        examples = store(distinct.withColumn("toxic", size("spans") > 0))
        sample = _stratified_sample(
            examples, xxhash64("text", "spans"), row_bytes, sample_bytes // 2
        )
    tokens = Tokens(sample["text"].combine_chunks())
    return _fit_model(
        sample,
        tokens,
        _flag_words_in_spans(tokens.words, sample["spans"].combine_chunks()),
    )


def fit_tagger(tokens: Tokens, tags: np.ndarray) -> ToxicSpanTagger:
    """Fit a CRF to tokens labelled with ``tags``, using only the features of the toxic tokens."""
    toxic_word_ids = np.unique(tokens.numbers[tags])
    toxic_features = pa.concat_arrays(
        [values.take(toxic_word_ids) for values in tokens.features()]
    )
    features = pc.unique(toxic_features).drop_null()
    feature_ids = tokens.feature_numbers(features)
    match_indices = np.flatnonzero((feature_ids >= 0).any(axis=0)[tokens.numbers])
    context = np.unique(match_indices[:, None] + np.arange(-_CONTEXT, _CONTEXT + 1))
    context = context[(context >= 0) & (context < len(tags))]
    is_start = _sequence_start_mask(tokens.words.owners()[context])
    crf = fit_crf(
        feature_ids[:, tokens.numbers[context]], len(features), is_start, tags[context]
    )
    return ToxicSpanTagger(features, crf)


def assess_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of a text's ``score`` (0 to 1, toxic if >= 0.5) and its toxic ``spans``.

    A span is a run of words with toxic probability above 0.5. It has zero-based ``start`` and
    exclusive ``end`` offsets in code points, and the maximum ``probability`` of its words. A text
    that is null or has no words gets no spans and the same score as a text with no toxic words.
    """

    def assess(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        marginals = model.tagger.marginals(tokens)
        score = _logistic(_document_features(tokens.words, marginals) @ model.scale)
        # Round off floating-point noise, which varies with a text's position in its batch.
        return to_struct_array(
            {"score": score.round(9), "spans": _extract_spans(tokens.words, marginals)}
        )

    return make_text_udf(assess, _ASSESSMENT_SCHEMA)(make_valid_utf8(text))


def _fit_model(sample: pa.Table, tokens: Tokens, tags: np.ndarray) -> ToxicityModel:
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    tagger = fit_tagger(tokens, tags)
    batches = (Tokens(texts[chunk]) for chunk in iter_chunks(texts))
    features = [
        _document_features(batch.words, tagger.marginals(batch)) for batch in batches
    ]
    return ToxicityModel(
        tagger, _fit_calibration(np.vstack([np.empty((0, 3)), *features]), is_toxic)
    )


def _stratified_sample(
    examples: DataFrame, row_hash: Column, row_bytes: Column, bytes_per_label: int
) -> pa.Table:
    """For each label, collect the rows with the lowest ``row_hash``, up to ``bytes_per_label``."""
    hashed = examples.filter(row_bytes <= bytes_per_label).withColumn("draw", row_hash)
    hash_order = Ordering(["toxic"], ["draw"], slices=shiftright("draw", 52))
    sizes = hashed.groupBy("toxic", "draw").agg(F.sum(row_bytes).alias("size"))
    cumulative = hash_order.accumulate(sizes, ahead=sum_before(col("size"))).fillna(
        {"ahead": 0}
    )
    within_budget = cumulative.filter(col("ahead") + col("size") <= bytes_per_label)
    is_sampled = lit(False)
    for toxic, max_hash in within_budget.groupBy("toxic").agg(F.max("draw")).take(2):
        is_sampled |= (col("toxic") == toxic) & (col("draw") <= max_hash)
    return (
        hashed.filter(is_sampled)
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )


def _sequence_start_mask(text_indices: np.ndarray) -> np.ndarray:
    return np.diff(text_indices, prepend=-1) != 0


def _document_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return each text's intercept term, and its log-scaled toxic word count and rate per 100 words.

    The marginals are squared so that low probabilities do not accumulate over a long text.
    """
    n_words = words.counts()
    soft_count = np.bincount(words.owners(), marginals**2, len(n_words))
    rate = 100 * soft_count / (n_words + 100)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(soft_count), np.log1p(rate)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic regression by damped Newton steps. Under the prior, one toxic word suffices."""
    prior = np.array([-2.0, 3.0, 1.0])
    coefficients = prior.copy()
    for _ in range(60):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (is_toxic - predicted) - (coefficients - prior)
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        )
        coefficients += 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients


def _code_point_offsets(words: TokenizedTexts) -> np.ndarray:
    """Map each byte offset in the texts to the number of code points that start before it."""
    return sizes_to_offsets(np.frombuffer(words.data, np.uint8) >> 6 != 0b10)


def _flag_words_in_spans(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap a span of their text by at least one code point."""
    char_offsets = _code_point_offsets(words)
    text_indices = pc.list_parent_indices(spans).to_numpy()
    text_starts = char_offsets[words.offsets[text_indices]]
    text_ends = char_offsets[words.offsets[text_indices + 1]]
    deltas = np.zeros(char_offsets[-1], np.int64)
    for field, delta in (("start", 1), ("end", -1)):
        span_offsets = np.clip(
            spans.flatten().field(field).to_numpy(), 0, text_ends - text_starts
        )
        np.add.at(deltas, text_starts + span_offsets, delta)
    covered_cumsum = sizes_to_offsets(np.cumsum(deltas) > 0)
    return (
        covered_cumsum[char_offsets[words.ends]]
        > covered_cumsum[char_offsets[words.starts]]
    )


def _extract_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    text_indices = words.owners()[toxic_indices]
    run_starts = find_run_starts(
        toxic_indices - np.arange(len(toxic_indices)), text_indices
    )
    first_word = toxic_indices[run_starts]
    text_indices = text_indices[run_starts]
    last_word = first_word + np.diff(run_starts, append=len(toxic_indices)) - 1
    char_offsets = _code_point_offsets(words)
    text_starts = char_offsets[words.offsets[text_indices]]
    spans = {
        "start": char_offsets[words.starts[first_word]] - text_starts,
        "end": char_offsets[words.ends[last_word]] - text_starts,
        "probability": np.maximum.reduceat(marginals[toxic_indices], run_starts).round(
            9
        ),
    }
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(words.bounds))),
        to_struct_array(spans),
    )
