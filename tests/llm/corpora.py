"""Helpers to build small test corpora with edge cases. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "Word",
    "  two\twords\n",
    "a\x00b \x00 \x1c\x1f c\u00a0d\u2003e\u0085f",
    "Ünïcödé ÜNÏCÖDÉ 日本語のテキスト 🙂🙂 İstanbul ΟΔΟΣ e\u0301",
    "la " * 70,
    "x" * 3000 + " " + "x" * 2999 + "y",
    "line one\nline one\n\n \n \nline one\r\nline two\nline one",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket component content copy count digest first_word id key matches member n_words "
    "place pseudonyms rank record shard size slot spans start toxic word words"
).split()


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words deterministically from a seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(n_words)]


def apply_random_edits(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng.random(), rng.randrange(2)
        )
    return words


def numbered(texts: Iterable[str | Sequence[str] | None], seed: int = 0) -> list[Row]:
    """Build rows from texts or word lists, assigning unique random IDs that may be negative."""
    joined_texts = [
        text if text is None or isinstance(text, str) else " ".join(text)
        for text in texts
    ]
    ids = random.Random(seed).sample(
        range(-len(joined_texts), 3 * len(joined_texts)), len(joined_texts)
    )
    return list(zip(ids, joined_texts))


def with_duplicate_and_null_ids(rows: Sequence[Row]) -> list[Row]:
    """Return ``rows`` plus exact duplicates, a row with a duplicate ID and rows with null IDs."""
    duplicate_text, conflicting_text, null_id_text = (
        " ".join(generate_words(seed, 40)) for seed in (901, 902, 903)
    )
    return [
        *rows,
        *[(10**6, duplicate_text)] * 3,
        (10**6, conflicting_text),
        *[(None, null_id_text)] * 2,
        *[(None, None)] * 2,
    ]


def create_df(
    spark: SparkSession, rows: Sequence[Row], key: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(id, text)`` rows."""
    ids, texts = ([row[column] for row in rows] for column in (0, 1))
    table = pa.table(
        {key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3, "text")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that conflict with internal names, plus a map column with a dot in its name."""
    conflicting_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs.select(
        "*", *conflicting_columns, create_map(lit("k"), lit(1)).alias("with.dot")
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def passes_luhn(card_number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(card_number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
