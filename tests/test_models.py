"""Test that saved models recover known patterns in their training data. All titles are synthetic."""

from itertools import combinations

import pytest

from ledeline.functions.times import HOUR
from ledeline.models import volume_forecast
from ledeline.models.source_classifier import SourceClassifier, predict_sources
from ledeline.models.spread_prediction import SpreadModel, build_spread_labels
from ledeline.models.topics import TopicModel, build_title_word_sets
from ledeline.operators.words import StopList
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import timestamp_at, create_df, headline, to_records

THEMES = {
    "weather": ["storm", "flood", "wind", "rain", "frost"],
    "finance": ["bank", "rates", "loans", "bonds", "debt"],
}
ROWS = [
    headline(" ".join([theme, *words]), source=theme)
    for theme, vocabulary in THEMES.items()
    for words in combinations(vocabulary, 2)
]


def test_saved_topic_model_assigns_topics_to_new_titles(spark, tmp_path):
    trained_model = TopicModel.train(
        build_title_word_sets(create_df(spark, ROWS), StopList()), topics=2
    )
    trained_model.save(str(tmp_path / "model"))
    test_df = create_df(
        spark, map(headline, ["Frost tonight", "debt, bonds and rain", "42"])
    )
    model = TopicModel.load(spark, str(tmp_path / "model"))
    assignments_df = model.assign(build_title_word_sets(test_df, StopList()))
    assert_rows_equal(
        assignments_df.drop("words"),
        [("debt, bonds and rain", 0), ("Frost tonight", 1)],
    )


def test_topic_model_covers_training_vocabulary_and_returns_null_for_unseen_words(
    spark,
):
    train_df = build_title_word_sets(
        create_df(spark, [*ROWS[1:], headline("lonely remark")]), StopList()
    )
    model = TopicModel.train(train_df, topics=2)
    assert model.centres.count() == 14
    test_df = build_title_word_sets(
        create_df(spark, map(headline, ["remark", "unheard"])), StopList()
    )
    assert_rows_equal(
        model.assign(test_df).drop("words"), [("remark", 1), ("unheard", None)]
    )


def test_saved_classifier_predicts_missing_sources(spark, tmp_path):
    held_out_row = headline(
        "unheard of debt", "newcomer", landed_at=timestamp_at(days=1)
    )
    headlines_df = create_df(
        spark, [*ROWS, held_out_row, headline("frost", None), headline("frost", None)]
    )
    predictions_df = predict_sources(headlines_df, StopList(), str(tmp_path))
    assert_rows_equal(predictions_df, [("newcomer", "unheard of debt", "finance")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "attributed")), [("frost", "weather")]
    )
    model = SourceClassifier.load(spark, str(tmp_path / "model"))
    test_df = create_df(spark, [("Wind and rain",), (None,)], "title string")
    assert_rows_equal(
        model.predict(test_df, StopList()), [("Wind and rain", "weather"), (None, None)]
    )


def test_saved_spread_model_distinguishes_copied_from_uncopied_sources(spark, tmp_path):
    copies = [
        headline(row[3], "echo", landed_at=timestamp_at(hours=1))
        for row in ROWS
        if "finance" in row
    ]
    labels_df = build_spread_labels(
        create_df(spark, ROWS + copies), StopList(), within=HOUR
    )
    SpreadModel.train(labels_df, str(tmp_path))
    test_rows = [("news", source) for source in ("finance", "weather", "unknown")]
    model = SpreadModel.load(spark, str(tmp_path))
    predictions_df = model.predict(
        create_df(spark, test_rows, "wording string, first_source string")
    )
    probabilities = dict(collect_rows(predictions_df.drop("wording")))
    assert (
        0 < probabilities["weather"] < 0.1
        and probabilities["unknown"] == 0.5
        and probabilities["finance"] > 0.9
    )


def test_forecast_learns_daily_seasonality_without_leaking_held_out_day(spark):
    rows = [
        headline(f"{day} {n}", landed_at=timestamp_at(days=day, hours=hour))
        for day, hour, count in [(0, 9, 6), (1, 9, 6), (2, 9, 6), (3, 20, 50)]
        for n in range(count)
    ]
    forecasts = sorted(to_records(volume_forecast.backtest(create_df(spark, rows))))
    assert [row.forecast for row in forecasts] == pytest.approx(
        [0] * 9 + [6] + [0] * 14
    )
    assert [row.actual for row in forecasts] == [0] * 20 + [50] + [0] * 3
