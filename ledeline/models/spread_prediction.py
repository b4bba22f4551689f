"""Predict, when a wording first lands, whether another source will soon publish it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    split,
)

from ledeline.functions.times import DAY, HOUR, floor_time, add_duration
from ledeline.operators.syndication import get_first_wording_arrivals
from ledeline.operators.words import StopList
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize

# Smoothing pseudo-counts: the sample size at which observed data and the prior have equal weight.
_SOURCE_PRIOR = 1
_WORD_PRIOR = 50


def build_spread_labels(
    headlines: DataFrame, stop: StopList, within: timedelta
) -> DataFrame:
    """Return each wording's ``start``, ``first_source`` and ``spread`` label.

    ``spread`` is true if the wording arrived from a second source by ``start + within``.
    """
    first_two = top_k(
        get_first_wording_arrivals(headlines, stop),
        2,
        ["arrived_at", "source"],
        ["wording"],
    )
    start = F.min("arrived_at")
    return first_two.groupBy("wording").agg(
        start.alias("start"),
        min_by("source", "rank").alias("first_source"),
        (
            (count("*") == 2) & (F.max("arrived_at") <= add_duration(start, within))
        ).alias("spread"),
    )


@dataclass(frozen=True)
class SpreadModel:
    """Model spread probability as the first source's spread rate plus the mean word effect.

    In ``rates``, the row with a null source holds the overall rate, used for unseen sources.
    """

    rates: DataFrame
    effects: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> SpreadModel:
        """Train on ``build_spread_labels`` output and save to the new directory ``path``."""
        label = col("spread").cast("double")
        overall = examples.agg(coalesce(avg(label), lit(0.0)).alias("rate"))
        smoothed = (col("hits") + _SOURCE_PRIOR * overall.scalar()) / (
            col("n") + _SOURCE_PRIOR
        )
        rates = materialize(
            examples.groupBy("first_source")
            .agg(F.sum(label).alias("hits"), count("*").alias("n"))
            .select("first_source", smoothed.alias("rate"))
            .unionByName(overall, allowMissingColumns=True),
            f"{path}/rates",
        )
        effects = (
            _explode_words(examples.join(rates, "first_source"))
            .groupBy("word")
            .agg(
                (F.sum(label - col("rate")) / (count("*") + _WORD_PRIOR)).alias(
                    "effect"
                )
            )
        )
        return cls(rates, materialize(effects, f"{path}/effects"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpreadModel:
        """Load a saved model from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/rates"), spark.read.parquet(f"{path}/effects")
        )

    def predict(self, wordings: DataFrame) -> DataFrame:
        """Add ``probability`` to distinct rows with ``wording`` and ``first_source``."""
        overall_rate = (
            self.rates.filter(col("first_source").isNull()).select("rate").scalar()
        )
        raw_score = coalesce("rate", overall_rate) + col("effect")
        return (
            _explode_words(wordings)
            .join(self.effects, "word", "left")
            .groupBy(*wordings.columns)
            .agg(avg(coalesce("effect", lit(0))).alias("effect"))
            .join(self.rates, "first_source", "left")
            .withColumn("probability", least(greatest(raw_score, lit(0)), lit(1)))
            .select(*wordings.columns, "probability")
        )


def _explode_words(wordings: DataFrame) -> DataFrame:
    return wordings.withColumn("word", explode(split("wording", " ")))


def backtest(
    headlines: DataFrame, stop: StopList, model_path: str, within: timedelta = 6 * HOUR
) -> DataFrame:
    """Return predictions and labels for wordings first seen the day before the last landing day.

    The model is trained only on wordings whose label was final before the test day began.
    """
    test_day = headlines.agg(
        add_duration(floor_time(F.max("landed_at"), DAY), -DAY)
    ).scalar()
    examples = build_spread_labels(headlines, stop, within)
    examples = materialize(examples.withColumn("test_day", test_day))
    train_set = examples.filter(add_duration("start", within) < col("test_day"))
    model = SpreadModel.train(train_set, model_path)
    test_set = examples.filter(floor_time("start", DAY) == col("test_day"))
    return model.predict(test_set.select("wording", "first_source", "spread"))
