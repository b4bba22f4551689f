"""Expressions for formatting keyword lists and extracting text from text service responses.

A keyword list is an ``array<struct<word, count>>`` in rank order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledeline.functions.json_lines import parse_single_object
from ledeline.functions.text import SUMMARY_WORDS

# Number of keywords in a summary request and in the fallback digest, respectively.
TOP_KEYWORDS = 15
DIGEST_KEYWORDS = 8

EMPTY_DIGEST = "No keywords yet."

INSTRUCTION = (
    "Below are the most frequent words in one hour of news headlines, each with its count. "
    f"Sum up the hour in one paragraph of at most {SUMMARY_WORDS} words, naming at least three "
    "storylines. Keep every statement grounded in the keywords, and add no names, places or "
    "figures of your own. Answer in plain prose, without a list, a heading or an introduction."
)


def collect_keywords() -> Column:
    """Aggregate a group's top-k rows (``rank``, ``word``, ``count``) into a keyword list."""
    ranked = sort_array(collect_list(struct("rank", "word", "count")))
    return transform(ranked, lambda keyword: keyword.dropFields("rank"))


def keyword_block(keywords: Column) -> Column:
    """Format the top keywords as ``- word: count`` lines."""
    lines = transform(
        F.slice(keywords, 1, TOP_KEYWORDS),
        lambda keyword: concat(lit("- "), keyword["word"], lit(": "), keyword["count"]),
    )
    return array_join(lines, "\n")


def summary_prompt(block: Column) -> Column:
    """Build the summarisation prompt for a keyword block."""
    return concat(lit(f"{INSTRUCTION}\n\n"), block)


def format_top_keywords(keywords: Column) -> Column:
    """Format the first ``DIGEST_KEYWORDS`` non-null words as a comma-separated string."""
    return array_join(
        F.slice(array_compact(keywords["word"]), 1, DIGEST_KEYWORDS), ", "
    )


def keyword_digest(keywords: Column) -> Column:
    """Build the fallback sentence used when no text service summary is available."""
    sentence = concat(
        lit("Leading keywords: "), format_top_keywords(keywords), lit(".")
    )
    return when(size(keywords) > 0, sentence).otherwise(EMPTY_DIGEST)


def extract_reply_text(reply: Column, reply_format: Column) -> Column:
    """Extract the text from a ``blocks`` or ``choices`` JSON response; null if unparseable."""

    def extract_blocks_text(body: Column) -> Column:
        return concat_ws("", body["content"]["text"])

    def extract_choices_text(body: Column) -> Column:
        content = get(body["choices"], 0)["message"]["content"]
        return when(schema_of_variant(content) == "STRING", content.cast("string"))

    blocks = parse_single_object(reply, "content array<struct<text: string>>")
    choices = parse_single_object(
        reply, "choices array<struct<message: struct<content: variant>>>"
    )
    return when(
        reply_format == "blocks", get(transform(blocks, extract_blocks_text), 0)
    ).when(reply_format == "choices", get(transform(choices, extract_choices_text), 0))
