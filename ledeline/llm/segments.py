"""Partition-based (pigeonhole) set similarity filter of Deng, Li, Wen and Feng (VLDB 2015).

Two similar sets differ in at most H elements. Elements are hash-partitioned into segments, and a
set probes for candidates that match one of its segments exactly (1 probe) or to within one element
(2 probes). Any allocation of H + 1 probes finds every similar set, because H differences cannot
make all of them miss. Each set can therefore choose the probes that return the fewest candidates.

The number of segments must grow with set size, so it is fixed per size band, with band boundaries
at powers of two. Two sets are compared in the band of the larger one.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledeline.llm.arrays import (
    Groups,
    sizes_to_offsets,
    group_by,
    mix64,
    parent_indices,
    concat_ranges,
)
from ledeline.llm.blocks import HOT_HASH_THRESHOLD, Columns, HashQuery
from ledeline.llm.shingles import ShingleSets, Similarity, hashed_shingle_sets

# Segments per required probe in a band. The surplus allows frequent segments to be skipped.
_SEGMENTS_PER_PROBE = 1.3


class Segments:
    """Sets partitioned into segments, with one entry per set and band in which it could match."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self._sets = sets
        self._threshold = threshold
        max_match_size = sets.sizes * threshold.denominator // threshold.numerator
        first_band = np.frexp(sets.sizes)[1]
        last_band = np.frexp(max_match_size)[1]
        n_bands = np.where(sets.sizes > 0, last_band - first_band + 1, 0)
        self.set_of_entry = parent_indices(n_bands)
        bands = concat_ranges(first_band, n_bands)
        self._sizes = sets.sizes[self.set_of_entry]
        band_max_size = (1 << bands) - 1
        match_size = np.minimum(max_match_size[self.set_of_entry], band_max_size)
        self.probes_needed = self._most_differences(self._sizes, match_size) + 1

        max_probes = self._most_differences(band_max_size, band_max_size) + 1
        self.n_segments = np.ceil(_SEGMENTS_PER_PROBE * max_probes).astype(np.int64)
        self.entry_of_segment = parent_indices(self.n_segments)
        self.signatures = mix64(
            concat_ranges(bands << 40, self.n_segments).view(np.uint64)
        )
        self._elements, self.segment_of_element = self._deal()
        np.add.at(self.signatures, self.segment_of_element, self._elements)

    def deletions(self) -> np.ndarray:
        """Return, for each element, the signature of its segment with that element removed."""
        return self.signatures[self.segment_of_element] - self._elements

    def allocate(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Greedily allocate each entry's probes by lowest cost, giving each segment 0, 1 or 2."""
        costs = np.concatenate([first_cost, np.maximum(first_cost, second_cost)])
        by_cost = group_by(np.tile(self.entry_of_segment, 2), costs).order
        selected = by_cost[
            concat_ranges(
                2 * sizes_to_offsets(self.n_segments)[:-1], self.probes_needed
            )
        ]
        return np.bincount(
            selected % max(len(first_cost), 1), minlength=len(first_cost)
        )

    def _most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        ratio = (1 - self._threshold) / (1 + self._threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def _deal(self) -> tuple[np.ndarray, np.ndarray]:
        set_starts = sizes_to_offsets(self._sets.sizes)[self.set_of_entry]
        elements = self._sets.shingles[concat_ranges(set_starts, self._sizes)]
        local_idx = (elements >> 33).view(np.int64) * np.repeat(
            self.n_segments, self._sizes
        ) >> 31
        return (
            elements,
            np.repeat(sizes_to_offsets(self.n_segments)[:-1], self._sizes) + local_idx,
        )


class PrefilterBlock:
    """Prunes texts whose probes can all be allocated to segments that are unique in the corpus."""

    def __init__(self, similarity: Similarity, docs: pa.Table):
        self._docs = docs
        self._sets = hashed_shingle_sets(docs["text"], similarity.shingle_words)
        self._segments = Segments(self._sets, similarity.threshold)
        self._equal = group_by(self._segments.signatures)
        self.hashes = self._segments.signatures[self._equal.firsts()]
        self.facts = {}

    def conclude(self, responses: Columns) -> pa.Table:
        """Return each row's key, shingle count and text, with null text if it cannot match."""
        segments = self._segments
        is_unique = self._equal.sizes == 1
        is_unique[responses["slot"]] = False
        n_unique_segments = np.bincount(
            segments.entry_of_segment, self._equal.to_rows(is_unique)
        )
        is_candidate = np.zeros(self._docs.num_rows, bool)
        is_candidate[
            segments.set_of_entry[n_unique_segments < segments.probes_needed]
        ] = True
        text = pc.if_else(is_candidate, self._docs["text"], None)
        keys = {name: self._docs[name] for name in ("doc_id", "copy")}
        return pa.table(keys | {"n_shingles": self._sets.sizes, "text": text})


class IndexBlock:
    """Adds texts to the inverted index and selects their probes by posting list length.

    Each signature has two posting lists: ``whole`` for texts that have it as a full segment, and
    ``cut`` for texts that have it after one element is deleted from a segment.
    """

    def __init__(self, similarity: Similarity, texts: pa.Table):
        self._ids = texts["id"].to_numpy()
        sets = hashed_shingle_sets(texts["text"], similarity.shingle_words)
        self._segments = Segments(sets, similarity.threshold)
        self._signatures = np.concatenate(
            [self._segments.signatures, self._segments.deletions()]
        )
        self._equal = group_by(self._signatures)
        self._is_whole = np.arange(len(self._signatures)) < len(
            self._segments.signatures
        )
        n_whole = self._equal.reduce(np.add, self._is_whole.astype(np.int32)).astype(
            np.int32
        )
        self.hashes = self._signatures[self._equal.firsts()]
        self.facts = {
            "whole": n_whole,
            "cut": self._equal.sizes.astype(np.int32) - n_whole,
        }

    def conclude(self, responses: Columns) -> pa.Table:
        """Return a row per posting ``list`` a text is in or ``probes``, if a match is possible."""
        segments = self._segments
        n_segments = len(self._segments.signatures)
        parent = segments.segment_of_element
        n_whole, n_cut = (self._in_corpus(name, responses) for name in ("whole", "cut"))
        n_exact = n_whole[:n_segments] - 1
        n_supersets = n_cut[:n_segments]
        n_subsets = n_whole[n_segments:]
        n_near_matches = n_supersets + np.bincount(
            parent, n_subsets, n_segments
        ).astype(np.int64)
        probes = segments.allocate(n_exact, n_near_matches)

        segment_sigs = self._signatures[:n_segments]
        deletion_sigs = self._signatures[n_segments:]
        entry = segments.entry_of_segment
        parent_entry = segments.entry_of_segment[parent]
        probed = [
            (segment_sigs, entry, (probes >= 1) & (n_exact > 0)),
            (~segment_sigs, entry, (probes == 2) & (n_supersets > 0)),
            (deletion_sigs, parent_entry, (probes[parent] == 2) & (n_subsets > 0)),
        ]
        # Matching is symmetric, so an entry whose probes find no candidates need not be indexed.
        is_active = np.zeros(len(segments.set_of_entry), bool)
        for _, entries, mask in probed:
            is_active[entries[mask]] = True
        indexed = [
            (
                segment_sigs,
                entry,
                is_active[entry] & (n_exact + n_supersets > 0) & ~probed[0][2],
            ),
            (~deletion_sigs, parent_entry, is_active[parent_entry] & (n_subsets > 0)),
        ]
        return pa.concat_tables(
            [self._rows(*part, probes=True) for part in probed]
            + [self._rows(*part, probes=False) for part in indexed]
        )

    def _in_corpus(self, name: str, responses: Columns) -> np.ndarray:
        lengths = self.facts[name].copy()
        lengths[responses["slot"]] = responses[name]
        return self._equal.to_rows(lengths)

    def _rows(
        self, list_keys: np.ndarray, entries: np.ndarray, mask: np.ndarray, probes: bool
    ) -> pa.Table:
        ids = self._ids[self._segments.set_of_entry[entries[mask]]]
        flags = np.full(len(ids), probes)
        return pa.table(
            {"list": list_keys[mask].view(np.int64), "id": ids, "probes": flags}
        )


def _sum_posting_list_lengths(
    facts: Columns, holders: Groups
) -> tuple[np.ndarray, Columns]:
    """Sum posting list lengths across blocks. Both lists of a hot signature get the maximum."""
    max_length, lengths = 1 << 29, {}
    for name in ("whole", "cut"):
        totals = np.minimum(
            holders.reduce(np.add, facts[name].astype(np.int64)), max_length
        )
        totals[holders.sizes >= HOT_HASH_THRESHOLD] = max_length
        lengths[name] = holders.to_rows(totals.astype(np.int32))
    return holders.to_rows(holders.sizes > 1) & (lengths["whole"] > 0), lengths


_COUNT_FIELDS = {"whole": "int", "cut": "int"}
POSTING_LIST_LENGTH_QUERY = HashQuery(
    _sum_posting_list_lengths, facts=_COUNT_FIELDS, answers=_COUNT_FIELDS
)
