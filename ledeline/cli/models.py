"""Commands that save models and sketches for later use."""

from datetime import date

from pyspark.sql import SparkSession

from ledeline.models import source_classifier, spread_prediction, topics, word_vectors
from ledeline.operators import sketches
from ledeline.plans.common import read_headlines, read_stop_list
from ledeline.sources.loads import filter_by_day, filter_by_completed_day
from ledeline.sources.table import LoadId


def learn_topics(spark: SparkSession, *, data: str, model: str) -> None:
    """Train a topic model on all titles."""
    titles = topics.build_title_word_sets(
        read_headlines(spark, data), read_stop_list(spark, data)
    )
    topics.TopicModel.train(titles).save(model)


def assign_topics(
    spark: SparkSession, *, data: str, day: date, model: str, output: str
) -> None:
    """Assign a topic to each title from one landing day using a saved model."""
    headlines = filter_by_day(read_headlines(spark, data), "landed_at", day)
    titles = topics.build_title_word_sets(headlines, read_stop_list(spark, data))
    topics.TopicModel.load(spark, model).assign(titles).drop("words").write.parquet(
        output
    )


def learn_sources(spark: SparkSession, *, data: str, output: str) -> None:
    """Train a source classifier on title words and predict the source where it is missing.

    Writes model/, attributed/ and backtest/ under the output folder.
    """
    headlines = read_headlines(spark, data)
    stop_words = read_stop_list(spark, data)
    backtest = source_classifier.predict_sources(headlines, stop_words, output)
    backtest.write.parquet(f"{output}/backtest")


def learn_spread(spark: SparkSession, *, data: str, output: str) -> None:
    """Train a model to predict which headlines other sources will soon pick up.

    Writes model/ and backtest/ under the output folder.
    """
    headlines = read_headlines(spark, data)
    stop_words = read_stop_list(spark, data)
    backtest = spread_prediction.backtest(headlines, stop_words, f"{output}/model")
    backtest.write.parquet(f"{output}/backtest")


def learn_words(spark: SparkSession, *, data: str, output: str) -> None:
    """Train word vectors and find the nearest neighbours of each top keyword.

    Writes vectors/ and nearest/ under the output folder.
    """
    headlines = read_headlines(spark, data)
    stop_words = read_stop_list(spark, data)
    neighbours = word_vectors.related_words(headlines, stop_words, f"{output}/vectors")
    neighbours.write.parquet(f"{output}/nearest")


def sketch(spark: SparkSession, *, data: str, day: date, output: str) -> None:
    """Store per-source URL sketches for one landing day, unless that day is already loaded."""
    headlines = filter_by_completed_day(read_headlines(spark, data), "landed_at", day)
    sketches.url_sketch_table(spark, output).add(
        sketches.build_url_sketches(headlines), LoadId(str(day))
    )


COMMANDS = (
    learn_topics,
    assign_topics,
    learn_sources,
    learn_spread,
    learn_words,
    sketch,
)
