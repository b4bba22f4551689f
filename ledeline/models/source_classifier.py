"""Predict a title's source using multinomial naive Bayes with add-one smoothing.

The model is stored as two tables and scored with a join, so the vocabulary does not have to fit
on one machine, as it would for MLlib's dense matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    struct,
)

from ledeline.functions.times import DAY, floor_time
from ledeline.operators.sightings import deduplicate_headlines
from ledeline.operators.words import StopList, explode_words
from ledeline.primitives.blocks import BLOCK, Blocks
from ledeline.primitives.ranking import top_k
from ledeline.sources.scratch import materialize, with_ids

# Approximate maximum number of (title, source) pairs scored per task.
SCORES_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class SourceClassifier:
    """A title's log-probability is ``prior + length * unseen`` plus a ``boost`` for each word.

    ``sources`` holds each source's ``prior`` and ``unseen``. ``words`` denormalizes those columns
    alongside the ``boost`` of every word that the source has used.
    """

    sources: DataFrame
    words: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, stop: StopList, path: str) -> SourceClassifier:
        """Train on ``source`` and ``title``, and save the model to the new directory ``path``."""
        word_counts = materialize(
            explode_words(examples, stop).groupBy("source", "word").count()
        )
        vocab_size = word_counts.agg(greatest(count_distinct("word"), lit(1))).scalar()
        source_totals = word_counts.groupBy("source").agg(
            F.sum("count").alias("volume")
        )
        sources = materialize(
            examples.groupBy("source")
            .agg(log(count("*")).alias("prior"))
            .join(source_totals, "source", "left")
            .fillna({"volume": 0})
            .select(
                "source", "prior", (-log(col("volume") + vocab_size)).alias("unseen")
            ),
            f"{path}/sources",
        )
        words = (
            word_counts.join(sources, "source")
            .withColumn("boost", log1p("count"))
            .drop("count")
        )
        return cls(sources, materialize(words, f"{path}/words"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SourceClassifier:
        """Load a saved model from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/sources"), spark.read.parquet(f"{path}/words")
        )

    def predict(self, df: DataFrame, stop: StopList) -> DataFrame:
        """Add ``predicted_source`` to rows with a ``title``, ignoring out-of-vocabulary words.

        A title is scored only against sources that have used one of its words. The only other
        possible winner is the source with the highest base score for the title's length.
        """
        indexed = with_ids(df)
        titles = indexed.select("id", "title").dropna()
        known_words = materialize(
            explode_words(titles, stop)
            .join(self.words, "word", "left_semi")
            .withColumn("length", count("*").over(Window.partitionBy("id")))
        )
        base_score = col("prior") + col("length") * col("unseen")
        boosts = self._boosts(known_words, indexed.count())
        scored = boosts.withColumn("score", base_score + col("boost"))
        candidates = _select_top_source(scored, "id", BLOCK).select(
            "id", "source", "score"
        )
        lengths = known_words.agg(
            array_append(collect_set("length"), lit(0).cast("long"))
        ).scalar()
        by_length = self.sources.withColumn("length", explode(lengths))
        defaults = materialize(
            _select_top_source(by_length.withColumn("score", base_score), "length")
        )
        fallbacks = (
            titles.join(known_words.select("id", "length").distinct(), "id", "left")
            .fillna({"length": 0})
            .join(defaults, "length")
        )
        best = _select_top_source(
            candidates.union(fallbacks.select(candidates.columns)), "id"
        )
        predictions = materialize(
            best.select("id", col("source").alias("predicted_source"))
        )
        return indexed.join(predictions, "id", "left").drop("id")

    def _boosts(self, known_words: DataFrame, n_titles: int) -> DataFrame:
        """Sum ``boost`` per title and source. All rows for a title are produced in one block."""
        sources = with_ids(self.sources).withColumnRenamed("id", "source_id")
        boosts_by_word = (
            self.words.join(broadcast(sources.select("source", "source_id")), "source")
            .groupBy("word")
            .agg(collect_list(struct("source_id", "boost")).alias("users"))
            .select("word", "users.source_id", "users.boost")
            .toDF("word", "source_ids", "boosts")
        )
        blocks = Blocks.sized(
            known_words.sparkSession, n_titles * sources.count(), SCORES_PER_BLOCK
        )
        return (
            blocks.look_up(known_words, "id", boosts_by_word, "word")
            .select("*", posexplode("source_ids").alias("pos", "source_id"))
            .groupBy(BLOCK, "id", "length", "source_id")
            .agg(F.sum(get("boosts", "pos")).alias("boost"))
            .join(broadcast(sources), "source_id")
        )


def _select_top_source(scores: DataFrame, *per: str) -> DataFrame:
    # Round to nine decimals so that tie-breaking is deterministic regardless of summation order.
    return top_k(scores, 1, [rint(col("score") * 1e9).desc(), "source"], per)


def predict_sources(headlines: DataFrame, stop: StopList, output_dir: str) -> DataFrame:
    """Train on all landing days but the last, and return predictions for that day's headlines.

    The model is saved to ``output_dir/model``. Predictions for titles that landed without a
    source are written to ``output_dir/attributed``.
    """
    last_day = headlines.agg(floor_time(F.max("landed_at"), DAY)).scalar()
    examples = materialize(
        deduplicate_headlines(headlines).withColumn(
            "held_out", col("first_at") >= last_day
        )
    )
    model = SourceClassifier.train(
        examples.filter(~col("held_out")), stop, f"{output_dir}/model"
    )
    unlabelled = headlines.filter(col("source").isNull() & col("title").isNotNull())
    test_set = examples.filter("held_out").select("source", "title")
    predictions = model.predict(
        test_set.union(unlabelled.select("source", "title").distinct()), stop
    )
    predictions.filter(col("source").isNull()).drop("source").write.parquet(
        f"{output_dir}/attributed"
    )
    return predictions.filter(col("source").isNotNull())
