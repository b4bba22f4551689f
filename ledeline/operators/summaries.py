"""Convert text service replies into published summaries and validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from ledeline.functions.digests import TOP_KEYWORDS, keyword_digest, extract_reply_text
from ledeline.functions.evaluation import pushdown_barrier
from ledeline.functions.text import SUMMARY_WORDS, cap_words, split_on_whitespace, strip
from ledeline.functions.times import utc_date

MIN_KEYWORDS_USED = 3


def _extract_answer() -> Column:
    return when(
        col("failure").isNull(), extract_reply_text(col("reply"), col("reply_shape"))
    )


def finish_summaries(calls: DataFrame) -> DataFrame:
    """Add each call's ``summary``, its ``origin``, and the fallback reason (``problem``).

    The origin is ``empty`` if there are no keywords, ``reply`` if the reply could be parsed, and
    otherwise ``fallback``, which publishes the keyword-only digest.
    """
    origin = (
        when(coalesce(array_size("keywords"), lit(0)) == 0, "empty")
        .when(col("answer").isNotNull(), "reply")
        .otherwise("fallback")
    )
    summary = when(col("origin") == "reply", cap_words("answer")).otherwise(
        keyword_digest(col("keywords"))
    )
    is_unreadable = (col("origin") == "fallback") & col("reply_shape").isNotNull()
    fallback_reason = coalesce("failure", when(is_unreadable, "unreadable_reply"))
    return (
        calls.withColumn("answer", _extract_answer())
        .withColumn("origin", origin)
        .withColumns({"summary": summary, "problem": fallback_reason})
        .drop("answer")
    )


def _build_rule_metrics(text: Column) -> dict[str, Column]:
    keywords = array_compact(F.slice("keywords.word", 1, TOP_KEYWORDS))
    matches = array_intersect(
        keywords, regexp_extract_all(lower(text), lit("[a-z]+"), 0)
    )
    return {
        "word_count": size(split_on_whitespace(text)),
        "plain_paragraph": ~text.rlike(r"\A[-*#]|\n"),
        "has_digits": text.rlike("[0-9]"),
        "keywords_used": coalesce(array_size(matches), lit(0)),
    }


def follows_rules(
    text: Column, min_keywords: Column | int = MIN_KEYWORDS_USED
) -> Column:
    """Check that ``text`` is one short plain paragraph with no digits and enough ``keywords``."""
    metrics = _build_rule_metrics(text)
    return (
        (metrics["word_count"] <= SUMMARY_WORDS)
        & metrics["plain_paragraph"]
        & ~metrics["has_digits"]
        & (metrics["keywords_used"] >= min_keywords)
    )


def summary_rule_check(calls: DataFrame) -> DataFrame:
    """Return the validation metrics and a ``passes`` flag for each non-blank reply."""
    text = col("text")
    checks = _build_rule_metrics(text) | {"passes": follows_rules(text)}
    replies = calls.withColumn(
        "text", pushdown_barrier(strip(_extract_answer()))
    ).filter(text != "")
    return replies.withColumns(checks).select("call_id", *checks)


def text_service_health(calls: DataFrame) -> DataFrame:
    """Count calls with keywords and a configured service by day, reply shape and ``outcome``.

    The outcome is the failure type, or else ``unreadable``, ``blank``, ``too_long`` or ``good``.
    """
    word_count = col("length")
    reply_status = (
        when(word_count.isNull(), "unreadable")
        .when(word_count == 0, "blank")
        .when(word_count > SUMMARY_WORDS, "too_long")
        .otherwise("good")
    )
    return (
        calls.filter((size("keywords") > 0) & col("reply_shape").isNotNull())
        .withColumn("length", array_size(split_on_whitespace(_extract_answer())))
        .withColumns(
            {"day": utc_date("called_at"), "outcome": coalesce("failure", reply_status)}
        )
        .groupBy("day", "reply_shape", "outcome")
        .agg(count("*").alias("calls"))
    )


def truncate_words(texts: DataFrame, limit: int = SUMMARY_WORDS) -> DataFrame:
    """Replace ``text`` with its ``word_count``, a ``truncated`` flag and the ``capped`` text."""
    word_count = array_size("pieces").cast("long")
    return (
        texts.withColumn("pieces", split_on_whitespace("text"))
        .withColumns(
            {
                "word_count": word_count,
                "truncated": word_count > limit,
                "capped": cap_words("text", limit, col("pieces")),
            }
        )
        .drop("text", "pieces")
    )
