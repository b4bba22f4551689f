"""Sketch-based estimates and ML models, evaluated by error bounds and holdout accuracy."""

from pyspark.sql import DataFrame, SparkSession

from ledeline.models import spread_prediction as spread_model
from ledeline.models import topics, word_vectors
from ledeline.models import volume_forecast as forecast_model
from ledeline.models.source_classifier import predict_sources
from ledeline.operators import sketches
from ledeline.plans.common import read_headlines, read_stop_list
from ledeline.sources.scratch import scratch_path


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs by source and landing day, with subtotals for each and a grand total.

    One small sketch is stored per source and day. All totals come from merging these sketches, so
    a URL that lands on several days is counted once and no row is read twice.
    """
    table = sketches.url_sketch_table(spark, scratch_path(spark, "url-sketches"))
    table.add(sketches.build_url_sketches(read_headlines(spark, data_dir)))
    return sketches.estimate_distinct_urls(table.read())


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct word counts by landing hour.

    The streaming word count keeps one state row per word not in the short stop list, so the
    cumulative count tracks the size of its state.
    """
    stop_words = read_stop_list(spark, data_dir, "short")
    return sketches.estimate_vocabulary_growth(
        read_headlines(spark, data_dir), stop_words
    )


def approx_row_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 row age at landing time for each source.

    The allowed lateness of a windowed count has to cover these ages.
    """
    return sketches.estimate_row_age_quantiles(read_headlines(spark, data_dir))


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title to one of twelve topics and return it with the topic's top keywords.

    The topic model is unsupervised. It is saved so that later titles can be assigned to the same
    topics.
    """
    stop_words = read_stop_list(spark, data_dir)
    titles = topics.build_title_word_sets(read_headlines(spark, data_dir), stop_words)
    model = topics.TopicModel.train(titles)
    model.save(scratch_path(spark, "topic-model"))
    return topics.describe_topics(model.assign(titles)).select(
        "title", "topic", "keywords"
    )


def source_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted source for headlines from the last landing day.

    The model is trained on each source's vocabulary from earlier days. It is saved along with a
    predicted source for every title that landed without one. The returned holdout results show how
    reliable those predictions are.
    """
    stop_words = read_stop_list(spark, data_dir)
    output_path = scratch_path(spark, "source-classifier")
    return predict_sources(read_headlines(spark, data_dir), stop_words, output_path)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's forecast and actual new headlines per hour of the last landing day.

    The forecast sees only the earlier days. It is a baseline for capacity plans and for alerts on
    missing traffic.
    """
    return forecast_model.backtest(read_headlines(spark, data_dir))


def spread_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a second source publishes a normalized title within six hours.

    Returns predictions and actual outcomes for titles first seen on the day before the last
    landing day. The saved model is trained only on outcomes that were final before that day.
    """
    stop_words = read_stop_list(spark, data_dir)
    model_path = scratch_path(spark, "spread-model")
    return spread_model.backtest(
        read_headlines(spark, data_dir), stop_words, model_path
    )


def related_words(spark: SparkSession, data_dir: str, keywords: int = 50) -> DataFrame:
    """Return the ten nearest neighbours of each of the ``keywords`` most frequent words.

    Word vectors are trained on all titles. Words used in similar contexts have similar vectors, so
    a keyword's neighbours expand it into a topic.
    """
    stop_words = read_stop_list(spark, data_dir)
    vectors_path = scratch_path(spark, "word-vectors")
    return word_vectors.related_words(
        read_headlines(spark, data_dir), stop_words, vectors_path, keywords
    )
