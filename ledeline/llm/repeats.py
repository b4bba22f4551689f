"""Passage deduplication across a corpus, doubling the window length on each pass.

Every substring of a repeated window is also repeated. Short windows are therefore counted first,
and only passages made up of repeated windows remain candidates for the next pass. The expensive
final comparison, which also identifies the first occurrence, runs only on the remaining candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from ledeline.llm.arrays import Groups, group_by, find_run_starts
from ledeline.llm.blocks import (
    BLOCK_BYTES,
    SHARED_HASH_QUERY,
    Columns,
    HashQuery,
    compare_blocks,
)
from ledeline.llm.expressions import SPACE, let
from ledeline.llm.rows import MAX_ID, id_sort_key, add_copy_index, store
from ledeline.llm.words import SECONDARY_BASE, split_words, compute_rolling_hashes
from ledeline.sources.scratch import scratch_path, scratch_scope

# Shorter windows repeat by chance too often to prune candidates effectively.
MIN_WINDOW_LENGTH = 5

_DOCUMENT_KEY = ["rank", "copy"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "first_word"]
_PASSAGE_SCHEMA = (
    "rank bigint, copy bigint, first_word bigint, end_word bigint, text binary"
)


def remove_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document
    id, then by position. All windows are evaluated against the original input and identified by
    96 hash bits in addition to those used for bucketing.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words`` and
    ``n_removed``. Words are removed with their trailing whitespace. Texts that are null or shorter
    than a window are unchanged. Among duplicate rows, one is treated as the first occurrence.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = add_copy_index(docs).select(
        "doc_id", id_sort_key().alias("rank"), "copy", "record.text"
    )
    spans = _find_repeated_spans(texts.drop("doc_id"), window, block_bytes)
    deduplicated = _remove_spans(col("text"), col("spans"))
    # Sort-merge join: spans grow with the corpus, and compressed size understates broadcast cost.
    with_spans = texts.join(spans.hint("merge"), _DOCUMENT_KEY, "left")
    return with_spans.select("doc_id", inline(array(deduplicated)))


def window_lengths(window: int) -> list[int]:
    """Return the window length for each pass, such as 5, 10, 20. Halving rounds up."""
    half = (window + 1) // 2
    return [*window_lengths(half), window] if half >= MIN_WINDOW_LENGTH else [window]


def _find_repeated_spans(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    spark = texts.sparkSession
    output_path = scratch_path(spark, "repeats")
    passages = texts.withColumn("first_word", lit(0).cast("bigint"))
    with scratch_scope(spark):
        for length in window_lengths(window):
            if length < window:
                make_block, query = (
                    partial(_SharedWindowBlock, length, window),
                    SHARED_HASH_QUERY,
                )
            else:
                make_block, query = (
                    partial(_DuplicateWindowBlock, window),
                    _EARLIER_OCCURRENCE_QUERY,
                )
            candidates = passages.select(*_PASSAGE_KEY, "text")
            passages = store(
                compare_blocks(
                    candidates,
                    _DOCUMENT_KEY,
                    make_block,
                    query,
                    _PASSAGE_SCHEMA,
                    block_bytes,
                )
            )
            if passages.isEmpty():
                break
        spans = sort_array(collect_list(struct("first_word", "end_word")))
        return store(
            passages.groupBy(_DOCUMENT_KEY).agg(spans.alias("spans")), output_path
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans``, which may overlap but must not be nested."""

    def build_result(remaining_text: Column, n_words: Column, n_kept: Column) -> Column:
        counts = {"n_words": n_words, "n_removed": n_words - n_kept}
        return struct(
            remaining_text.alias("text"),
            *(n.cast("bigint").alias(name) for name, n in counts.items()),
        )

    def drop_covered_words(words: Column) -> Column:
        n_words = size(words)
        indent = regexp_extract(text, f"^[{SPACE}]*", 0)
        remaining_slices = zip_with(
            array_prepend(spans["end_word"].cast("array<int>"), 0),
            array_append(spans["first_word"].cast("array<int>"), n_words),
            lambda start, end: F.slice(words, start + 1, greatest(end - start, lit(0))),
        )
        deduplicated = let(
            flatten(remaining_slices),
            lambda remaining: build_result(
                concat(indent, array_join(remaining, "")), n_words, size(remaining)
            ),
        )
        return when(spans.isNull(), build_result(text, n_words, n_words)).otherwise(
            deduplicated
        )

    word_pattern = lit(f"[^{SPACE}]+[{SPACE}]*")
    return let(
        regexp_extract_all(coalesce(text, lit("")), word_pattern, 0), drop_covered_words
    )


class _WindowBlock:
    """All sliding windows of a given length in a block of passages."""

    def __init__(self, length: int, passages: pa.Table):
        self.length = length
        self.passages = passages
        self.words = split_words(passages["text"])
        self.starts = self.words.window_starts(length)

    def stretches(self, mask: np.ndarray, min_words: int) -> pa.Table:
        """Merge consecutive windows selected by ``mask``, keeping passages of at least ``min_words``."""
        words, starts = self.words, self.starts[mask]
        row_indices = words.owners()[starts]
        run_starts = find_run_starts(starts - np.arange(len(starts)), row_indices)
        sizes = np.diff(run_starts, append=len(starts)) + self.length - 1
        run_starts = run_starts[sizes >= min_words]
        sizes = sizes[sizes >= min_words]
        span_starts, row_indices = starts[run_starts], row_indices[run_starts]
        first_word = (
            self.passages["first_word"].to_numpy()[row_indices]
            + span_starts
            - words.bounds[row_indices]
        )
        byte_ranges = zip(
            words.starts[span_starts].tolist(),
            words.ends[span_starts + sizes - 1].tolist(),
        )
        return pa.table(
            {name: self.passages[name].take(row_indices) for name in _DOCUMENT_KEY}
            | {"first_word": first_word, "end_word": first_word + sizes}
            | {
                "text": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                )
            }
        )


class _SharedWindowBlock(_WindowBlock):
    """Block for a pruning pass. Hash collisions only produce extra candidates for the next pass."""

    def __init__(self, length: int, full_length: int, passages: pa.Table):
        super().__init__(length, passages)
        self.full_length = full_length
        hashes = compute_rolling_hashes(self.words.hashes(), length)[self.starts]
        self.equal = group_by(hashes)
        self.hashes = hashes[self.equal.firsts()]
        self.facts = {}

    def conclude(self, replies: Columns) -> pa.Table:
        is_repeated = self.equal.sizes > 1
        is_repeated[replies["slot"]] = True
        return self.stretches(self.equal.to_rows(is_repeated), self.full_length)


class _DuplicateWindowBlock(_WindowBlock):
    """Block for the final pass, which flags all but a window's first occurrence in the corpus."""

    def __init__(self, length: int, passages: pa.Table):
        super().__init__(
            length, passages.sort_by([(name, "ascending") for name in _PASSAGE_KEY])
        )
        word_hashes = self.words.hashes()
        hashes = compute_rolling_hashes(word_hashes, length)[self.starts]
        secondary_hashes = compute_rolling_hashes(word_hashes, length, SECONDARY_BASE)[
            self.starts
        ]
        self.firsts = group_by(hashes, secondary_hashes).firsts()
        self.hashes = hashes[self.firsts]
        row_indices = self.words.owners()[self.starts[self.firsts]]
        self.facts = {
            name: self.passages[name].to_numpy()[row_indices] for name in _DOCUMENT_KEY
        }
        self.facts["check"] = secondary_hashes[self.firsts].view(np.int64)

    def conclude(self, replies: Columns) -> pa.Table:
        is_duplicate = np.ones(len(self.starts), bool)
        is_duplicate[np.delete(self.firsts, replies["slot"])] = False
        return self.stretches(is_duplicate, self.length)


def _mark_later_occurrences(
    facts: Columns, holders: Groups
) -> tuple[np.ndarray, Columns]:
    is_duplicate = np.zeros(len(holders.order), bool)
    for name in _DOCUMENT_KEY:
        values = np.where(is_duplicate, MAX_ID, facts[name])
        is_duplicate |= values > holders.to_rows(holders.reduce(np.minimum, values))
    return is_duplicate, {}


_EARLIER_OCCURRENCE_QUERY = HashQuery(
    _mark_later_occurrences, dict.fromkeys([*_DOCUMENT_KEY, "check"], "bigint")
)
