"""Test that prediction does not shuffle per-(title, source) scores. Titles are synthetic."""

from itertools import combinations

from ledeline.models.source_classifier import SourceClassifier
from ledeline.operators.words import StopList
from tests.compare import assert_rows_equal
from tests.tables import create_df, headline
from tests.work import create_large_input_session, measured


def test_predict_does_not_shuffle_title_source_cross_product(spark, tmp_path):
    session = create_large_input_session(spark)
    words = [letter * 3 for letter in "abcdefghijklmn"]
    examples = [
        headline(" ".join([*words, repeated_word]), f"{repeated_word} {n}")
        for repeated_word in words
        for n in range(10)
    ]
    model = SourceClassifier.train(
        create_df(session, examples), StopList(), str(tmp_path)
    )
    titles = [(" ".join(title_words),) for title_words in combinations(words, 4)]
    with measured(session) as metrics:
        predictions = model.predict(
            create_df(session, titles, "title string"), StopList()
        ).toArrow()
    assert_rows_equal(predictions, [(title, f"{title[:3]} 0") for (title,) in titles])
    assert metrics.shuffled_rows < len(titles) * len(examples) / 4
