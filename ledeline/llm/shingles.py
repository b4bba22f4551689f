"""Word shingle sets for a batch of texts, and their exact intersection and union sizes."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledeline.llm.arrays import (
    sizes_to_offsets,
    group_by,
    mix64,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from ledeline.llm.words import (
    TokenizedTexts,
    slice_bytes,
    split_words,
    compute_rolling_hashes,
)

# Size limit, in cells, for the binary incidence matrices used to count intersections.
_MATRIX_CELLS = 1 << 22


class Similarity(NamedTuple):
    """Match criterion: a Jaccard ``threshold`` on sets of ``shingle_words``-word shingles."""

    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "Similarity":
        """Validate the parameters and convert the threshold's decimal value to an exact fraction."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold above 0 and at most 1"
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(10**6))

    def holds(self, n_shared: np.ndarray, n_union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return (
            n_shared * self.threshold.denominator >= n_union * self.threshold.numerator
        )


class ShingleSets(NamedTuple):
    """The distinct ``shingles`` of each text in one flat array, with the per-text ``sizes``."""

    shingles: np.ndarray
    sizes: np.ndarray


def hashed_shingle_sets(texts: pa.Array, length: int) -> ShingleSets:
    """Return shingle sets as 64-bit hashes that are comparable across batches."""
    words = split_words(texts, lower=True)
    padded, starts, counts = _pad_and_locate_shingles(words, words.hashes(), length)
    return _deduplicate_shingles(
        mix64(compute_rolling_hashes(padded, length)[starts]), counts
    )


def exact_shingle_sets(texts: pa.Array, length: int) -> ShingleSets:
    """Return shingle sets as collision-free ids that are valid only within this batch."""
    words = split_words(texts, lower=True)
    padded, starts, counts = _pad_and_locate_shingles(
        words, words.numbered()[0] + 1, length
    )
    shingles = padded[starts[:, None] + np.arange(length)]
    byte_offsets = np.arange(len(starts) + 1) * length * shingles.itemsize
    shingle_ids = (
        slice_bytes(shingles.tobytes(), byte_offsets).dictionary_encode().indices
    )
    return _deduplicate_shingles(shingle_ids.to_numpy().copy(), counts)


def intersection_union_sizes(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the ``left`` and ``right`` sets."""
    groups = group_by(sets.shingles)
    is_shared = groups.sizes > 1
    text_indices = parent_indices(sets.sizes)[
        groups.order[np.repeat(is_shared, groups.sizes)]
    ]
    columns = parent_indices(groups.sizes[is_shared])
    n_columns = np.count_nonzero(is_shared)

    n_shared = np.zeros((len(left), len(right)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sets.sizes) + 1
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets.sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    return n_shared, sets.sizes[left, None] + sets.sizes[right] - n_shared


def _pad_and_locate_shingles(
    words: TokenizedTexts, values: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts to one shingle; return the values, shingle starts and counts per text."""
    n_words = words.counts()
    padding = np.where(n_words > 0, np.maximum(length - n_words, 0), 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(n_words + padding - length + 1, 0)
    return (
        padded,
        concat_ranges(sizes_to_offsets(n_words + padding)[:-1], counts),
        counts,
    )


def _deduplicate_shingles(shingles: np.ndarray, counts: np.ndarray) -> ShingleSets:
    for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    run_starts = find_run_starts(shingles, parent_indices(counts))
    return ShingleSets(
        shingles[run_starts],
        np.diff(np.searchsorted(run_starts, sizes_to_offsets(counts))),
    )
