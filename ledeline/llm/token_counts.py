"""Token counting for BPE vocabularies with an end-of-word suffix, without producing token ids.

A word's token count is its length in bytes minus the number of merges applied to it.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ledeline.llm.merging import merge_pairs
from ledeline.llm.words import encode_utf8, iter_chunks

# Maximum entries in each per-task token count cache (one for raw words, one for normalised words).
REMEMBERED_WORDS = 600_000

# Preprocessing steps of the supported tokenizers, as they appear in the tokenizer JSON file.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {"type": "Split", "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Byte-level vocabularies represent each byte as its Latin-1 character, except that non-printable
# bytes are mapped to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

_FIRST_COMBINING_MARK = "\u0300"


def count_tokens(text: Column, tokenizer_file: str | Path) -> Column:
    """Count a text's tokens as the ``tokenizers`` library would, without adding special tokens.

    The file must define a lower-casing byte-level BPE that uses an end-of-word suffix and drops
    whitespace. A special token in the text counts as one token, and a null text counts as zero.
    """
    vocabulary = _Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))

    @arrow_udf("bigint")
    def count_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = vocabulary.counter()
        for texts in batches:
            counts = [
                count(text)
                for chunk in iter_chunks(texts)
                for text in encode_utf8(texts[chunk])
            ]
            yield pa.array(counts, pa.int64())

    return count_all(text)


class _BoundedCache(dict):
    """Caches a function's results, evicting all entries when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        result = self[key] = self._function(key)
        return result


class _Vocabulary:
    """The parts of a tokenizer config needed for counting: word splitting rules and merge ranks."""

    def __init__(self, description: str):
        config = json.loads(description)
        if not _is_supported(config):
            raise ValueError(
                "expected a lower-casing byte-level BPE tokenizer with word ends"
            )
        tokenizer = Tokenizer.from_str(description)
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        split_config = config["pre_tokenizer"]["pretokenizers"][0]
        self._word = regex.compile(split_config["pattern"]["Regex"])
        self._word_end = config["model"]["end_of_word_suffix"]
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile(
            ("|".join(map(re.escape, special_tokens)) or "(?!)").encode()
        )

    def counter(self) -> Callable[[bytes], int]:
        """Return a function that counts a text's tokens, caching the count for each word."""
        count_word = _BoundedCache(self._count_word).__getitem__
        count_run = _BoundedCache(
            lambda run: sum(map(count_word, self._words(run)))
        ).__getitem__

        def count(text: bytes) -> int:
            plain_text, n_special = self._special.subn(b" ", text)
            return n_special + sum(map(count_run, plain_text.split()))

        return count

    def _words(self, run: bytes) -> list[str]:
        """Split a run with no ASCII whitespace into normalised words, one character per byte."""
        if run.isalpha():
            return [run.decode().lower()]
        text = run.decode(errors="replace")
        if max(text) < _FIRST_COMBINING_MARK:
            words = self._word.findall(text.lower())
            return [
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                for word in words
            ]
        # Fall back to the library for non-Latin text, where results depend on its Unicode tables.
        normalised = self._normaliser.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(normalised)]

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        return len(symbols) - merge_pairs(symbols, self._ranks.get)


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and len(steps) == len(_PRE_TOKENIZERS)
        and all(
            expected.items() <= step.items()
            for expected, step in zip(_PRE_TOKENIZERS, steps)
        )
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
