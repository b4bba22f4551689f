"""Hourly one-paragraph summaries of the storylines behind the top keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledeline.functions.digests import collect_keywords
from ledeline.operators.keywords import (
    get_hourly_keywords,
    count_hourly_titles,
    score_titles,
    with_prompts,
)
from ledeline.operators.summaries import (
    MIN_KEYWORDS_USED,
    finish_summaries,
    follows_rules,
)
from ledeline.operators.words import StopList
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize
from ledeline.sources.text_service import TextService, call_service

_OPENINGS = (
    "The leading storyline turns on",
    "A second one concerns",
    "A third involves",
    "Another is about",
    "One more touches on",
)


def build_thematic_summaries(
    headlines: DataFrame, stop: StopList, service: TextService | None = None
) -> DataFrame:
    """Return each hour's ``keywords`` and a ``summary`` of at most 80 words.

    ``origin`` is ``reply`` if the service's language model generated the summary and it passed
    validation against the prompt's rules. If there is no service, or the call has a ``problem``,
    ``origin`` is ``fallback`` and the summary is built from keywords that co-occur in titles.
    """
    title_counts = materialize(count_hourly_titles(headlines))
    hourly_keywords = materialize(get_hourly_keywords(title_counts, stop))
    hourly_summaries = hourly_keywords.join(
        _build_storyline_paragraphs(title_counts, hourly_keywords), "hour_start"
    )
    if service is None:
        valid_summary = lit(None).cast("string")
        failure_reason = lit(None).cast("string")
    else:
        hourly_summaries = finish_summaries(
            call_service(with_prompts(hourly_summaries), service)
        )
        summary = col("summary")
        min_keywords = least("keyword_count", lit(MIN_KEYWORDS_USED))
        failure_reason = coalesce(
            "problem",
            when(summary == "", "blank_reply"),
            when(~follows_rules(summary, min_keywords), "broke_rules"),
        )
        valid_summary = when(failure_reason.isNull(), summary)
    return hourly_summaries.select(
        "hour_start",
        array_join("keywords.word", ", ").alias("keywords"),
        coalesce(valid_summary, "paragraph").alias("summary"),
        when(valid_summary.isNull(), "fallback").otherwise("reply").alias("origin"),
        failure_reason.alias("problem"),
    )


def _build_storyline_paragraphs(
    title_counts: DataFrame, hourly_keywords: DataFrame
) -> DataFrame:
    """Build each hour's fallback paragraph, with one sentence per storyline.

    Keywords are grouped into storylines by the title that contributed the most mentions of each.
    """
    keyword_matches = (
        score_titles(title_counts, hourly_keywords)
        .withColumnRenamed("count", "landings")
        .select("*", posexplode("held").alias("place", "keyword"))
        .select("hour_start", "title", "landings", "score", "place", "keyword.*")
    )
    storylines = (
        top_k(
            keyword_matches,
            1,
            [desc("landings"), desc("score"), "title"],
            ["hour_start", "word"],
        )
        .withColumn("rank", col("place"))
        .groupBy("hour_start", "title")
        .agg(F.sum("count").alias("weight"), collect_keywords()["word"].alias("words"))
    )
    opening = element_at(lit(list(_OPENINGS)), col("rank"))
    sentence = concat(opening, lit(" "), array_join("words", ", "), lit("."))
    sentences = sort_array(collect_list(struct("rank", sentence.alias("text"))))["text"]
    return (
        top_k(storylines, len(_OPENINGS), [desc("weight"), "title"], ["hour_start"])
        .groupBy("hour_start")
        .agg(array_join(sentences, " ").alias("paragraph"))
    )
