"""Reports that union several small results into one table, each scanning its input once."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledeline.functions.digests import keyword_digest, collect_keywords
from ledeline.functions.times import MINUTE, floor_time
from ledeline.operators.counts import compute_grand_total, rank_sources
from ledeline.operators.words import StopList, leading, sum_word_counts
from ledeline.sources.scratch import materialize

_COLUMNS = ("label", "window_start", "count", "rank")


def union_sections(section_col: str, **sections: DataFrame) -> DataFrame:
    """Union the sections, storing each one's name in ``section_col``; missing columns are null.

    A ``source`` or ``word`` column is renamed to ``label``.
    """
    renames = {"source": "label", "word": "label"}
    labelled = [
        df.withColumnsRenamed(renames).withColumn(section_col, lit(name))
        for name, df in sections.items()
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
    return combined.select(
        section_col, *[name for name in _COLUMNS if name in combined.columns]
    )


def _sum_by(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("count").alias("count"))


def _build_word_sections(word_counts: DataFrame) -> dict[str, DataFrame]:
    ranked = materialize(leading(word_counts))
    return {
        "word": ranked,
        "digest": ranked.agg(keyword_digest(collect_keywords()).alias("label")),
    }


def build_batch_report(records: DataFrame) -> DataFrame:
    """Total, source counts and raw top words. If these look right, bad data is not the fault."""
    counts = materialize(records.groupBy("source", "title").count())
    return union_sections(
        "section",
        total=compute_grand_total(counts).drop("label"),
        source=rank_sources(_sum_by(counts, "source")),
        word=leading(sum_word_counts(counts, StopList())),
    )


def panels(
    source_counts: DataFrame, minute_counts: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Combine the dashboard panels: total, source counts, minute counts, top words and digest."""
    return union_sections(
        "panel",
        total=compute_grand_total(source_counts),
        source=source_counts.dropna(),
        minute=minute_counts.dropna(),
        **_build_word_sections(word_counts),
    )


def build_dashboard_panels(records: DataFrame, stop: StopList) -> DataFrame:
    """Aggregate records into the dashboard ``panels``."""
    minute = floor_time("ts", MINUTE).alias("window_start")
    counts = materialize(records.groupBy("source", minute, "title").count())
    by_source, by_minute = (_sum_by(counts, key) for key in ("source", "window_start"))
    return panels(by_source, by_minute, sum_word_counts(counts, stop))


def build_feed_report(
    sources: DataFrame, source_counts: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Report a count for each of ``sources`` (0 if it has no rows), the top words and a digest."""
    zero_counts = sources.select("source", lit(0).alias("count"))
    return union_sections(
        "section",
        source=_sum_by(source_counts.unionByName(zero_counts), "source"),
        **_build_word_sections(word_counts),
    )
