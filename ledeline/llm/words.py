"""Vectorized tokenization that represents words as offsets into a single UTF-8 buffer."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledeline.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    chunk_slices,
    concat_ranges,
)

# Texts are processed in chunks of this size to bound memory usage per task.
CHUNK_BYTES = 1 << 20

# Odd multipliers with irregular bit patterns, used for hashing.
BASE = 0x9E3779B97F4A7C15
SECONDARY_BASE = 0xD1342543DE82EF95


def _build_byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Three tokenization schemes. In each, a word is a maximal run of bytes of the same nonzero class.
NON_WHITESPACE = _build_byte_classes(rb"\S")
ALPHANUMERIC = _build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")
ALPHANUMERIC_OR_PUNCTUATION = _build_byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"\S")


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``offsets[t]`` and spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts())

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary as bytes."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = slice_bytes(self.data, boundaries)
        encoded = words_and_gaps.take(
            np.arange(len(self.starts)) * 2
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            nbytes = (ends - starts).view(np.uint64)
            return mix64(
                (uint64_view[starts] << (64 - 8 * np.minimum(nbytes, 8)))
                + nbytes * BASE
            )

        hashes = hash_block(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        starts = self.starts[word_indices] + 8 * concat_ranges(1, extra_blocks)
        np.add.at(hashes, word_indices, hash_block(starts, self.ends[word_indices]))
        return hashes


def slice_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(
    texts: pa.Array, classes: bytes = NON_WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Tokenize a batch of texts, lowercasing ASCII letters if ``lower`` is set."""
    encoded = encode_utf8(texts)
    data = b" ".join([b"", *encoded, b" " * 8])
    offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1) + 1
    class_ids = np.frombuffer(data.translate(classes), np.uint8)
    transitions = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    start_indices = np.flatnonzero(class_ids[transitions] != 0)
    starts = transitions[start_indices]
    ends = transitions[start_indices + 1]
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data.lower() if lower else data, offsets, starts, ends, bounds
    )


def compute_rolling_hashes(
    hashes: np.ndarray, length: int, base: int = BASE
) -> np.ndarray:
    """Compute a polynomial hash of each window of ``length`` word hashes by recursive doubling."""
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = compute_rolling_hashes(hashes, half, base)
    combined = half_hashes[:-half] * pow(base, half, 1 << 64) + half_hashes[half:]
    return combined[:-1] * base + hashes[length - 1 :] if length % 2 else combined


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``chunk_bytes`` bytes, keeping each text intact."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one result per text, in an Arrow UDF that runs it in chunks."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return apply_in_chunks
