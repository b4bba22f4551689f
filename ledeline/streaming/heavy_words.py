"""Track the all-time most frequent words (heavy hitters) with bounded state.

The state is a Misra-Gries summary, merged as in "Mergeable Summaries" (Agarwal et al., 2012).
With ``k`` counters and ``N`` occurrences, each count is underestimated by at most
``N / (k + 1)``, regardless of row order.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledeline.operators.words import StopList, count_words
from ledeline.primitives.ranking import top_k
from ledeline.sources.table import LoadId, Table
from ledeline.streaming.runner import RunConfig, for_each_batch

MAX_COUNTERS = 2_000


def word_summary_table(spark: SparkSession, path: str) -> Table:
    """Return the table of estimated word counts. The row with a null word holds the exact total."""
    return Table(spark, path, "word string, count bigint")


def start_word_summary(
    headlines: DataFrame,
    run: RunConfig,
    table: Table,
    stop: StopList,
    counters: int = MAX_COUNTERS,
) -> StreamingQuery:
    """Merge each micro-batch's exact word counts into a summary of at most ``counters`` words."""

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        word_and_total = explode(array("word", lit(None))).alias("word")
        counts_df = count_words(batch_df, stop).select(word_and_total, "count")
        merged_df = (
            counts_df.union(table.read())
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        table.replace(_decrement_counters(merged_df, counters), load_id)

    return for_each_batch(headlines, process_batch, run)


def _decrement_counters(counts_df: DataFrame, counters: int) -> DataFrame:
    """Decrement every word by the count ranked ``counters + 1`` and keep positive counts."""
    is_word = col("word").isNotNull()
    cutoff_rank = counters + 2
    decrement = F.sum(when(col("rank") == cutoff_rank, col("count")).otherwise(0))
    return (
        top_k(counts_df, cutoff_rank, [is_word, desc("count"), "word"])
        .withColumn(
            "cut", when(is_word, decrement.over(Window.partitionBy())).otherwise(0)
        )
        .select("word", (col("count") - col("cut")).alias("count"))
        .filter(col("count") > 0)
    )


def find_heavy_hitters(
    summary_df: DataFrame,
    min_share: Fraction = Fraction(1, 500),
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Return every word that accounts for at least ``min_share`` of all occurrences.

    The result may include false positives just below the threshold.
    """
    min_estimated_share = min_share - Fraction(1, counters)
    if min_estimated_share < 0:
        raise ValueError(f"{counters} counters cannot find a share of {min_share}")
    total = summary_df.filter(col("word").isNull()).select("count").scalar()
    return (
        summary_df.filter(col("word").isNotNull())
        .select("word", col("count").alias("count_estimate"), total.alias("total"))
        .filter(
            col("count_estimate") * min_estimated_share.denominator
            >= col("total") * min_estimated_share.numerator
        )
    )
