"""Expressions for stripping, tokenising and truncating text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    rtrim,
    size,
    transform,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Token regex for lowercased titles, the summary word limit, and the punctuation stripped from
# the end of a truncated summary.
TOKEN_PATTERN = "[a-z]{3,}"
SUMMARY_WORDS = 80
TRAILING_PUNCTUATION = ",.;:"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    # A left trim stops at the first non-whitespace character; a right trim scans the whole string.
    return coalesce(ltrim(text, lit(WHITE_SPACE)) == "", lit(True))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def tokens(title: Column | str) -> Column:
    """Tokenise the lowercased title into runs of three or more letters (a-z), in order."""
    return regexp_extract_all(lower(title), lit(TOKEN_PATTERN), 0)


def ngrams(words: Column, n: int) -> Column:
    """Return the n-grams of a word array as space-separated strings."""

    def build_ngram(word: Column, index: Column) -> Column:
        return concat_ws(" ", word, *[words[index + offset] for offset in range(1, n)])

    return transform(
        F.slice(words, 1, greatest(size(words) - n + 1, lit(0))), build_ngram
    )


def split_on_whitespace(text: Column | str) -> Column:
    """Split the text on Unicode whitespace, omitting empty strings."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def cap_words(
    text: Column | str, limit: int = SUMMARY_WORDS, split_words: Column | None = None
) -> Column:
    """Truncate text to ``limit`` words and add a full stop; text within the limit is only stripped.

    Pass ``split_words`` if the text has already been split.
    """
    words = split_on_whitespace(text) if split_words is None else split_words
    truncated = rtrim(
        array_join(F.slice(words, 1, limit), " "), lit(TRAILING_PUNCTUATION)
    )
    return when(size(words) > limit, concat(truncated, lit("."))).otherwise(strip(text))
