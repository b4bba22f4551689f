"""Detection of benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is read once and never
shuffled, so neither duplicates nor common passages can cause skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledeline.llm.arrays import (
    to_list_array,
    chunk_slices,
    concat_ranges,
    to_struct_array,
)
from ledeline.llm.rows import store, text_size
from ledeline.llm.suffix_array import SuffixArray
from ledeline.llm.words import ALPHANUMERIC, split_words, make_text_udf

SHARD_BYTES = 2 << 20

# Approximate benchmark size sent to tasks per pass. Larger benchmarks take multiple passes.
BENCHMARK_BYTES = 16 << 20

_OCCURRENCES_PER_BATCH = 1 << 20


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Add each row's ``n_words`` and its verbatim ``matches`` with ``benchmark`` items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Matches are
    maximal and span at least ``min_words`` words or a whole item. Each has a ``length``, an
    ``item_id`` and zero-based start positions in the text (``first_word``) and the item
    (``item_word``). Null texts and items without words never match. Duplicate items count once,
    and items with a null id match like any other.
    """
    if min_words < 1:
        raise ValueError("a match needs at least one word")
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    match_type = f"struct<first_word: bigint, length: bigint, item_id: {id_type}, item_word: bigint>"
    for pass_index, items in enumerate(
        _iter_benchmark_partitions(benchmark, benchmark_bytes)
    ):
        search = _EncodedBenchmark(items, min_words).search
        result = make_text_udf(
            search, f"n_words bigint, matches array<{match_type}>", shard_bytes
        )("text")
        matches = result["matches"]
        if pass_index:
            docs = store(docs)
            matches = concat("matches", matches)
        docs = docs.withColumns(
            {"n_words": result["n_words"], "matches": sort_array(matches)}
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """Drop rows for which ``find_overlaps`` finds a benchmark match."""
    packed = docs.select(struct("*").alias("record"), "text")
    clean = find_overlaps(packed, benchmark, min_words).filter(size("matches") == 0)
    return clean.select("record.*")


def count_matched_words(matches: Column) -> Column:
    """Count the words in a text that are covered by at least one of its ``matches``."""

    def make_state(count: Column, max_end: Column) -> Column:
        return struct(
            count.cast("bigint").alias("count"), max_end.cast("bigint").alias("reach")
        )

    def add_match(acc: Column, match: Column) -> Column:
        start = greatest(acc["reach"], match["first_word"])
        end = greatest(acc["reach"], match["first_word"] + match["length"])
        return make_state(acc["count"] + end - start, end)

    return aggregate(matches, make_state(lit(0), lit(0)), add_match)["count"]


def _iter_benchmark_partitions(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select("item_id", "text").filter(text_size() > 0).distinct()
    n_partitions = max(
        1, math.ceil((items.agg(F.sum(text_size())).first()[0] or 0) / partition_bytes)
    )
    for i in range(n_partitions):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == i
        ).toArrow()


class _EncodedBenchmark:
    """Benchmark items encoded as one sequence of word ids, each item terminated by -1."""

    def __init__(self, items: pa.Table, min_words: int):
        words = split_words(items["text"], ALPHANUMERIC, lower=True)
        word_ids, self._vocabulary = words.numbered()
        self._ids = items["item_id"].combine_chunks()
        self._numbers = np.insert(word_ids, words.bounds[1:], -1)
        self._bounds = words.bounds + np.arange(len(words.bounds))
        min_lengths = np.clip(words.counts(), 1, min_words)
        n_suffixes = words.counts() - min_lengths + 1
        self._suffixes = concat_ranges(self._bounds[:-1], n_suffixes)
        self._needed = np.repeat(min_lengths, n_suffixes)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count and benchmark matches for each text in a shard."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        word_ids, vocabulary = words.numbered()
        terminators = len(vocabulary) + np.arange(len(texts))
        symbols = np.insert(word_ids, words.bounds[1:], terminators)
        shard = SuffixArray(symbols, self._needed.max(initial=1))
        shard_word_ids = (
            pc.index_in(self._vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        starts, item_starts, lengths = self._longest_matches(
            shard, np.append(shard_word_ids, -1)[self._numbers]
        )

        offsets = words.bounds + np.arange(len(words.bounds))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        item_indices = np.searchsorted(self._bounds, item_starts, "right") - 1
        matches = {
            "first_word": starts - offsets[text_indices],
            "length": lengths,
            "item_id": self._ids.take(item_indices),
            "item_word": item_starts - self._bounds[item_indices],
        }
        matches_by_text = to_list_array(
            np.searchsorted(starts, offsets), to_struct_array(matches)
        )
        return to_struct_array({"n_words": words.counts(), "matches": matches_by_text})

    def _longest_matches(self, shard: SuffixArray, items: np.ndarray) -> np.ndarray:
        """Return maximal matches as three rows: shard starts (ascending), item starts and lengths.

        A long match produces one hit per suffix. Only two hits are kept: the one that cannot be
        extended to the left and the one that cannot be extended to the right.
        """
        lower_bounds, counts = shard.find(items, self._suffixes, self._needed)
        match_starts = [np.empty((2, 0), np.int64)]
        match_ends = [np.empty((2, 0), np.int64)]
        for chunk in chunk_slices(counts, _OCCURRENCES_PER_BATCH):
            shard_positions = shard.order[
                concat_ranges(lower_bounds[chunk], counts[chunk])
            ]
            starts = np.stack(
                [shard_positions, np.repeat(self._suffixes[chunk], counts[chunk])]
            )
            ends = starts + np.repeat(self._needed[chunk], counts[chunk])
            match_starts.append(
                starts[:, shard.symbols[starts[0] - 1] != items[starts[1] - 1]]
            )
            match_ends.append(ends[:, shard.symbols[ends[0]] != items[ends[1]]])
        starts = _sort_by_diagonal(match_starts)
        ends = _sort_by_diagonal(match_ends)
        return np.vstack([starts, ends[0] - starts[0]])[:, np.argsort(starts[0])]


def _sort_by_diagonal(chunks: list[np.ndarray]) -> np.ndarray:
    """Sort position pairs by diagonal so that match starts and ends come in the same order."""
    pairs = np.hstack(chunks)
    return pairs[:, np.lexsort([pairs[0], pairs[0] - pairs[1]])]
