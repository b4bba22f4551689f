"""Test encoding, decoding and token counting against tiktoken and Hugging Face tokenizers."""

import random

import pytest
import tiktoken
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ledeline.llm import byte_bpe, token_counts
from ledeline.llm.inputs import BYTE_BPE_FILE, WORD_BPE_FILE, tokenizer_file
from ledeline.llm.merging import merge_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    numbered,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aaeeinnostTHΣσİıßéÉ\u0301\u0308日本語한글🙂٣²0127.,!?-<|>'’\x00\x1c\x1f\ufeff\u200b",
    *"    \n\n\t\r\v\f\u0085\u00a0\u1680\u180e\u2003\u2028\u3000",
    *["'s", "'ll", "'RE", " the", "ing", " Привет", " €", " ひら"],
    *["<|endoftext|>", "<|startoftext|>"],
]


def make_edge_case_rows() -> list:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
    long_words = [
        "ab" * 50_000,
        "".join(rng.choices("etaoinshr", k=30_000)),
        "語" * 999,
        " " * 999,
    ]
    unicode_text = " ".join(f"A{chr(code_point)}1" for code_point in range(0x3400))
    special_token_texts = [
        "<|ENDOFTEXT|>",
        "a<|endoftext|>b",
        "<|endoftext<|endoftext|>|>",
    ]
    return with_duplicate_and_null_ids(
        numbered(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *long_words,
                unicode_text,
                *special_token_texts,
            ]
        )
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    symbols = list("aaabc")
    ranks = {("b", "c"): 0, ("a", "a"): 1, ("a", "b"): 2, ("a", "bc"): 3}
    assert merge_pairs(symbols, ranks.get) == 3
    assert symbols == ["aa", None, "abc", None, None]
    assert merge_pairs([], ranks.get) == merge_pairs(["a"], ranks.get) == 0


def assert_round_trip(spark, rows: list, ranks: dict) -> None:
    pattern = byte_bpe.WORD_PATTERN
    tokenizer = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = byte_bpe.encode(
        with_conflicting_columns(create_df(spark, rows)), ranks, batch_bytes=20_000
    )
    actual = encoded.select(
        "doc_id", "ids", byte_bpe.decode(col("ids"), ranks)
    ).collect()
    assert to_multiset(
        (doc_id, tuple(ids), text.decode()) for doc_id, ids, text in actual
    ) == to_multiset(
        (doc_id, tuple(tokenizer.encode_ordinary(text or "")), text or "")
        for doc_id, text in rows
    )


def test_token_ids_match_tiktoken_and_round_trip(spark):
    assert_round_trip(
        spark, make_edge_case_rows(), byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_FILE))
    )


def test_round_trip_with_unreachable_tokens_and_out_of_order_ranks(spark):
    tokens = [
        b"aab",
        b"xyz",
        *(bytes([byte]) for byte in range(256)),
        b"aa",
        b"ba",
        b"aaba",
    ]
    texts = ["xyz", "xyzx", "aaaaa", "aabaab", "baabaaba aab", "aab" * 200]
    assert_round_trip(
        spark, numbered(texts), {token: rank for rank, token in enumerate(tokens)}
    )


def test_handles_null_and_empty_input_and_rejects_unknown_token_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    assert_round_trip(spark, [(1, None), (2, "")], ranks)
    ids = spark.createDataFrame([([255, 0],), (None,), ([256],)], "ids array<int>")
    decoded = byte_bpe.decode(col("ids"), ranks)
    valid_ids = ids.filter("ids IS NULL OR size(ids) = 2")
    assert to_multiset(valid_ids.select(decoded)) == to_multiset([[b"\xff\0"], [None]])
    with pytest.raises(SparkRuntimeException, match="unknown token id"):
        ids.select(decoded).collect()


def test_token_counts_match_huggingface_with_small_cache(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 50)
    rows = make_edge_case_rows()
    tokenizer_path = tokenizer_file(WORD_BPE_FILE)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    counts = create_df(spark, rows).select(
        "text", token_counts.count_tokens(col("text"), tokenizer_path)
    )
    assert to_multiset(counts) == to_multiset(
        (text, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for _, text in rows
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        token_counts.count_tokens(col("text"), tokenizer_file("byte_bpe_50k.json"))
