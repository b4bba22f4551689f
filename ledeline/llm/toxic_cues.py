"""Derive token-level toxicity labels from document-level labels (weak supervision).

A cue is a word or a word stem that is far more common in toxic documents than in clean ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    when,
)

from ledeline.llm.arrays import group_by, to_list_array
from ledeline.llm.rows import store
from ledeline.llm.words import ALPHANUMERIC, TokenizedTexts, split_words, make_text_udf

# A word's features are its prefixes of these lengths, plus the whole word followed by a space.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Minimum log-likelihood ratio against chance, and minimum lift (toxic rate / clean rate), for a cue.
_MIN_EVIDENCE = 8.0
_MIN_LIFT = 20.0


class Tokens:
    """The lower-cased words of a batch of texts, with ``numbers`` indexing into ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        self.words: TokenizedTexts = split_words(texts, ALPHANUMERIC)
        word_ids, raw_vocabulary = self.words.numbered()
        lowered = pc.utf8_lower(raw_vocabulary.cast(pa.string())).dictionary_encode()
        self.numbers = lowered.indices.to_numpy()[word_ids]
        self.vocabulary = lowered.dictionary

    def features(self) -> list[pa.Array]:
        """Return one array per feature type, holding each vocabulary word's feature or null."""
        lengths = pc.utf8_length(self.vocabulary)
        stems = [
            pc.if_else(
                pc.greater_equal(lengths, size),
                pc.utf8_slice_codeunits(self.vocabulary, 0, size),
                None,
            )
            for size in STEM_LENGTHS
        ]
        return [pc.binary_join_element_wise(self.vocabulary, "", " "), *stems]

    def feature_numbers(self, known_features: pa.Array) -> np.ndarray:
        """Return ``features`` as a matrix of indices into ``known_features``, or -1 if unknown."""
        features = self.features()
        indices = (
            pc.index_in(pa.concat_arrays(features), known_features)
            .fill_null(-1)
            .to_numpy()
        )
        return indices.reshape(len(features), len(self.vocabulary))


def find_cues(examples: DataFrame, tokens: Tokens) -> pa.Array:
    """Return the cues present in ``tokens``, strongest first. Other cues cannot affect tagging.

    Cues are counted over all ``examples``, which must have ``text`` and boolean ``toxic`` columns.
    """
    distinct_words = make_text_udf(_distinct_words, "array<string>")("text")
    occurrences = examples.select("toxic", explode(distinct_words).alias("word"))
    toxic, word = col("toxic"), col("word")
    counts = count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean")
    by_word = store(occurrences.groupBy("word").agg(*counts))
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    total_toxic, total_clean = (total or 1 for total in by_word.agg(*sums).first())

    stems = [when(length(word) >= size, left(word, lit(size))) for size in STEM_LENGTHS]
    features = array_compact(array(concat(word, lit(" ")), *stems))
    by_cue = by_word.withColumn("cue", explode(features)).groupBy("cue").agg(*sums)
    clean = col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)

    def llr_term(count: Column, expected_rate: float) -> Column:
        ratio = count / ((toxic + clean) * expected_rate)
        return when(count > 0, count * log(ratio)).otherwise(0.0)

    llr = llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate)
    is_cue = (llr >= _MIN_EVIDENCE) & (
        toxic / total_toxic >= _MIN_LIFT * clean / total_clean
    )
    token_features = pc.unique(pa.concat_arrays(tokens.features())).drop_null()
    token_features_df = examples.sparkSession.createDataFrame(
        pa.table({"cue": token_features})
    )
    cues = by_cue.filter(is_cue).join(token_features_df, "cue", "left_semi")
    scored = cues.select("cue", llr.alias("evidence")).toArrow()
    ranked = scored.sort_by([("evidence", "descending"), ("cue", "descending")])
    return ranked["cue"].combine_chunks()


def tag_tokens(tokens: Tokens, is_toxic: np.ndarray, cues: pa.Array) -> np.ndarray:
    """Return a mask of the tokens in toxic texts that match the cues best covering those texts.

    Rare words in a heavily duplicated toxic text also look like cues. To compensate, each bigram
    (previous word, word) counts only once, cues are selected greedily, and a text is down-weighted
    as more of its tokens are covered.
    """
    text_indices = tokens.words.owners()
    word_ids = tokens.numbers
    n_texts = len(is_toxic)
    word_cues = tokens.feature_numbers(cues)
    candidates = np.flatnonzero(
        is_toxic[text_indices] & (word_cues >= 0).any(axis=0)[word_ids]
    )
    cue_ids = word_cues[:, word_ids[candidates]].astype(np.int64)
    candidate_texts = text_indices[candidates]
    is_new_bigram = np.zeros(len(candidates), bool)
    is_new_bigram[group_by(word_ids[candidates - 1], word_ids[candidates]).firsts()] = (
        True
    )
    is_covered = np.zeros(len(candidates), bool)
    min_gain = max(1.0, np.sqrt(is_toxic.sum()) / 8)
    while True:
        n_covered = np.bincount(candidate_texts[is_covered], minlength=n_texts)
        pair_keys = np.unique(
            (cue_ids * n_texts + candidate_texts)[
                (cue_ids >= 0) & is_new_bigram & ~is_covered
            ]
        )
        gains = np.bincount(
            pair_keys // n_texts, 1 / (1 + n_covered[pair_keys % n_texts]), 1
        )
        if gains.max() < min_gain:
            break
        is_covered |= (cue_ids == gains.argmax()).any(axis=0)
    tags = np.zeros(len(text_indices), bool)
    tags[candidates[is_covered]] = True
    return tags


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens = Tokens(texts)
    text_indices = tokens.words.owners()
    first_indices = group_by(
        text_indices * len(tokens.vocabulary) + tokens.numbers
    ).firsts()
    offsets = np.searchsorted(text_indices[first_indices], np.arange(len(texts) + 1))
    return to_list_array(offsets, tokens.vocabulary.take(tokens.numbers[first_indices]))
