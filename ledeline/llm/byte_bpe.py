"""Byte-level BPE encoding and decoding, with merges applied by Spark's higher-order functions.

The first pass extracts the corpus's distinct words as byte arrays, encodes the repeated ones and
broadcasts the result as a lookup table. The second pass looks up the token ids of each text's words
and encodes the few remaining words inline. The texts are never shuffled.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    flatten,
    floor,
    get,
    lit,
    log2,
    raise_error,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    zip_with,
)

from ledeline.llm.arrays import sizes_to_offsets, to_list_array
from ledeline.llm.expressions import large_literal, let, map_adjacent_pairs
from ledeline.llm.merging import merge_pairs
from ledeline.llm.rows import store
from ledeline.llm.words import encode_utf8, iter_chunks, slice_bytes

# Pre-tokenization pattern used by GPT-2 and compatible vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BATCH_BYTES = 1 << 20

# The most frequent words, up to this many bytes in total, are broadcast with their token ids.
COMMON_WORD_BYTES = 10 << 20

# Encoding in Spark is quadratic in word length, so longer words are first split at their final
# token boundaries.
MAX_FOLD_WORD_BYTES = 256

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))

_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))

# Spark map lookups are linear scans, so the rank map is sharded into a prime number of small maps.
_N_RANK_MAPS = 32749

_SEGMENTS_SCHEMA = (
    "doc_id bigint, known array<array<int>>, unknown array<array<tinyint>>"
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching tiktoken's ``encode_ordinary``.

    Null and empty texts produce no ids. Special token strings are treated as ordinary text.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    spark = docs.sparkSession
    rank_maps = _build_rank_maps(spark, ranks)
    rank_maps_col = col("rank_maps")
    common_words = (
        _find_common_words(docs, ranks, batch_bytes)
        .withColumn("rank_maps", rank_maps)
        .select(
            "word",
            let(
                rank_maps_col, lambda maps: _bpe_encode_word(col("word"), ranks, maps)
            ).alias("ids"),
        )
    )
    word_lookup = spark.sparkContext.broadcast(
        _build_word_lookup(ranks, common_words.toArrow())
    )

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], batch_bytes):
                yield _segment_texts(batch[chunk], ranks, word_lookup.value)

    def encode_unknown_words(maps: Column) -> Column:
        return zip_with(
            "known",
            "unknown",
            lambda ids, word: when(
                size(word) > 0, _bpe_encode_word(word, ranks, maps)
            ).otherwise(ids),
        )

    segments = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        look_up_words, _SEGMENTS_SCHEMA
    )
    ids = flatten(let(rank_maps_col, encode_unknown_words))
    return segments.withColumn("rank_maps", rank_maps).select(
        "doc_id", ids.alias("ids")
    )


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null returns null; an unknown id raises an error."""
    tokens = {rank: b64encode(token).decode() for token, rank in ranks.items()}
    tokens_by_id = large_literal(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], "array<binary>"
    )
    # array_join only accepts strings. The casts preserve the bytes, even if they are invalid UTF-8.
    token_strings = tokens_by_id.cast("array<string>")
    unknown_id_error = raise_error("unknown token id")
    decoded = transform(
        ids, lambda id_: coalesce(get(token_strings, id_), unknown_id_error)
    )
    return array_join(decoded, "").cast("binary")


def _sentinel_rank(ranks: Mapping[bytes, int]) -> int:
    return max(ranks.values()) + 1


def _build_rank_maps(spark: SparkSession, ranks: Mapping[bytes, int]) -> Column:
    """Map each mergeable token pair to its rank, keyed as ``_bpe_encode_word`` expects.

    The maps are returned as a scalar subquery over a local table. An inline literal would add
    megabytes to every plan description that Spark prints and retains.
    """
    sentinel = _sentinel_rank(ranks)
    maps = [{} for _ in range(_N_RANK_MAPS)]
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                key = (
                    ((ranks[token[:split]] + sentinel) << 32)
                    + ranks[token[split:]]
                    + sentinel
                )
                maps[key % _N_RANK_MAPS][key] = rank
    maps_array = pa.array([maps], pa.list_(pa.map_(pa.int64(), pa.int32())))
    return spark.createDataFrame(pa.table({"maps": maps_array})).scalar()


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays. Inside a lambda, this is several times faster than ``concat``."""
    return flatten(array(*arrays))


def _bpe_encode_word(
    word: Column, ranks: Mapping[bytes, int], rank_maps: Column
) -> Column:
    """Encode a word to token ids by merging its leftmost lowest-ranked pair until none remains.

    The state is a single array in which tokens alternate with the merge ranks of adjacent pairs.
    Token ids are offset above all ranks, so the array's minimum is the next merge. Both ends are
    padded with a token that never merges.
    """
    sentinel = _sentinel_rank(ranks)
    padding = array(lit(2 * sentinel))
    signed_bytes = [bytes([byte % 256]) for byte in range(-128, 128)]
    byte_tokens = large_literal(
        [ranks[byte] + sentinel for byte in signed_bytes], "array<int>"
    )

    def get_rank(left: Column, right: Column) -> Column:
        key = shiftleft(left.cast("bigint"), 32) + right
        return coalesce(rank_maps[key % _N_RANK_MAPS][key], lit(sentinel))

    def init_state(tokens: Column) -> Column:
        pairs = map_adjacent_pairs(
            tokens, lambda left, right: array(get_rank(left, right), right)
        )
        return _concat_arrays(padding, flatten(pairs))

    def merge_at(state: Column, pos: Column) -> Column:
        token = state[pos - 1] + sentinel
        middle = array(
            get_rank(state[pos - 4], token), token, get_rank(token, state[pos + 2])
        )
        merged = _concat_arrays(
            F.slice(state, 1, pos - 3), middle, F.slice(state, pos + 3, size(state))
        )
        return when(state[pos - 1] < sentinel, merged).otherwise(state)

    def merge_best_pair(state: Column, _: Column) -> Column:
        min_rank_pos = array_position(state, array_min(state)).cast("int")
        return let(min_rank_pos, lambda pos: merge_at(state, pos))

    def extract_ids(state: Column) -> Column:
        positions = sequence(lit(2), size(state) - 3, lit(2))
        return transform(positions, lambda pos: state[pos] - sentinel)

    tokens = _concat_arrays(
        padding, transform(word, lambda byte: byte_tokens[byte + 128]), padding
    )
    return aggregate(word, let(tokens, init_state), merge_best_pair, extract_ids)


def _find_common_words(
    docs: DataFrame, ranks: Mapping[bytes, int], batch_bytes: int
) -> DataFrame:
    """Return the most frequent repeated words that are not tokens, up to ``COMMON_WORD_BYTES``."""
    tokens = pa.array(ranks, pa.large_binary())

    def count_chunk(texts: pa.Array) -> pa.Table:
        words, word_indices, _ = _pretokenize(texts, ranks)
        return pa.table({"word": words, "count": np.bincount(word_indices)})

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            partials = pa.concat_tables(
                count_chunk(texts[chunk]) for chunk in iter_chunks(texts, batch_bytes)
            )
            words = partials["word"].combine_chunks().dictionary_encode()
            counts = np.bincount(words.indices, partials["count"]).astype(np.int64)
            result = pa.record_batch(
                {"word": _to_byte_arrays(words.dictionary), "count": counts}
            )
            yield result.filter(pc.invert(pc.is_in(words.dictionary, tokens)))

    batch_counts = docs.select("text").mapInArrow(
        count_words, "word array<tinyint>, count bigint"
    )
    word_counts = store(
        batch_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    tier = floor(8 * log2("count"))
    sizes = (
        word_counts.groupBy(tier.alias("tier"))
        .agg(F.sum(size("word")).alias("size"))
        .toArrow()
    )
    sizes = sizes.sort_by([("tier", "descending")])
    excluded_tiers = sizes["tier"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > COMMON_WORD_BYTES
    ]
    common_words = word_counts.filter(tier > int(excluded_tiers.max(initial=0))).select(
        "word"
    )
    return common_words.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def _build_word_lookup(ranks: Mapping[bytes, int], encoded_words: pa.Table) -> pa.Table:
    """Map ``word`` to ``ids`` for vocabulary tokens and, without copying, ``encoded_words``."""
    token_ids = to_list_array(
        np.arange(len(ranks) + 1), pa.array(ranks.values(), pa.int32())
    )
    tables = [pa.table({"word": pa.array(ranks, pa.large_binary()), "ids": token_ids})]
    for batch in encoded_words.to_batches():
        words = slice_bytes(
            batch["word"].values.to_numpy().data, batch["word"].offsets.to_numpy()
        )
        tables.append(
            pa.table({"word": words, "ids": batch["ids"].cast(token_ids.type)})
        )
    return pa.concat_tables(tables)


def _segment_texts(
    docs: pa.RecordBatch, ranks: Mapping[bytes, int], word_lookup: pa.Table
) -> pa.RecordBatch:
    """Split each text into segments holding either the ids of known words or one unknown word."""
    words, word_indices, text_offsets = _pretokenize(docs["text"], ranks)
    batch_indices = pc.index_in(word_lookup["word"], words).combine_chunks()
    lookup_indices = pc.inverse_permutation(batch_indices, max_index=len(words))[:-1]
    is_unknown = lookup_indices.is_null().to_numpy(zero_copy_only=False)
    ids = word_lookup["ids"].take(lookup_indices).combine_chunks().take(word_indices)
    unknown_positions = np.flatnonzero(is_unknown[word_indices])
    boundaries = np.unique(
        np.concatenate([text_offsets, unknown_positions, unknown_positions + 1])
    )
    unknown_words = _to_byte_arrays(
        pc.if_else(is_unknown, words, b"").take(word_indices[boundaries[:-1]])
    )
    row_offsets = np.searchsorted(boundaries, text_offsets)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "known": to_list_array(
                row_offsets, to_list_array(ids.offsets.take(boundaries), ids.values)
            ),
            "unknown": to_list_array(row_offsets, unknown_words),
        }
    )


def _to_byte_arrays(words: pa.Array) -> pa.ListArray:
    offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
    return to_list_array(
        offsets, np.frombuffer(words.buffers()[2] or b"", np.int8, offsets[-1])
    )


def _pretokenize(
    texts: pa.Array, ranks: Mapping[bytes, int]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's index into them, and per-text word offsets."""
    runs, run_offsets = _find_runs(texts)
    distinct_runs = runs.dictionary
    indices = np.arange(len(runs.dictionary) + 1)
    is_single_word = pc.match_substring_regex(
        distinct_runs.view(pa.large_string()), r"^ ?\pL+$"
    )
    is_long = pc.binary_length(distinct_runs).to_numpy() > MAX_FOLD_WORD_BYTES
    to_split = np.flatnonzero(is_long | ~is_single_word.to_numpy(zero_copy_only=False))
    run_words = pa.concat_arrays(
        [
            to_list_array(indices, distinct_runs),
            _split_runs(distinct_runs.take(to_split), ranks),
        ]
    )
    indices[to_split] = len(distinct_runs) + np.arange(len(to_split))
    run_words = run_words.take(indices[:-1])
    words = run_words.values.dictionary_encode()
    word_indices = to_list_array(run_words.offsets, words.indices).take(runs.indices)
    return (
        words.dictionary,
        word_indices.values.to_numpy(),
        word_indices.offsets.to_numpy()[run_offsets],
    )


def _find_runs(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed word boundaries and return the runs and per-text run offsets.

    Splits occur before the last space in a whitespace sequence and at any ASCII character that ends
    a run of ASCII letters and digits. The regex then only needs to be applied to distinct runs.
    """
    encoded = encode_utf8(texts)
    data = b"".join(encoded)
    offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
    values = np.frombuffer(data, np.uint8)
    is_alphanumeric = np.frombuffer(data.translate(_IS_ALPHANUMERIC), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (values[1:] < 0x80)
    )
    spaces = np.flatnonzero(values[:-1] == ord(" "))
    is_boundary[spaces[~_MAY_BE_SPACE[values[1:][spaces]]]] = is_boundary[offsets] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    return slice_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _split_runs(runs: pa.Array, ranks: Mapping[bytes, int]) -> pa.ListArray:
    find_words = regex.compile(WORD_PATTERN).findall

    def split_long_word(word: bytes) -> list[bytes]:
        symbols = [word[i : i + 1] for i in range(len(word))]
        merge_pairs(symbols, lambda pair: ranks.get(b"".join(pair)))
        return list(filter(None, symbols))

    def split_run(run: bytes) -> list[bytes]:
        words = []
        for match in find_words(run.decode(errors="surrogateescape")):
            word = match.encode(errors="surrogateescape")
            is_long = len(word) > MAX_FOLD_WORD_BYTES and word not in ranks
            words += split_long_word(word) if is_long else [word]
        return words

    return pa.array(map(split_run, runs.to_pylist()), pa.list_(pa.large_binary()))
