"""Test CRF marginals against brute-force enumeration and toxicity detection on unseen texts."""

import random
import re
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledeline.llm.crf import Crf, fit_crf
from ledeline.llm.near_copies import deduplicate_examples
from ledeline.llm.toxic_cues import Tokens, find_cues
from ledeline.llm.toxicity import (
    ToxicityModel,
    assess_toxicity,
    learn_from_spans,
    learn_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_words,
    with_conflicting_columns,
)

# Synthetic insults for the tests.
INSULTS = ["grubnik", "snarfle", "zorbling", "zorblet", "zorblax", "zorbleur"]

ANNOTATION_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def brute_force_marginals(crf: Crf, emissions: np.ndarray) -> np.ndarray:
    tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
    previous_tags = np.column_stack(
        [np.full(len(tag_sequences), 2), tag_sequences[:, :-1]]
    )
    weights = np.exp(
        tag_sequences @ emissions
        + crf.transitions[previous_tags, tag_sequences].sum(axis=1)
    )
    return weights @ tag_sequences / weights.sum()


def generate_text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, 30 + seed % 200, vocabulary=800)
    for _ in range(rng.randrange(2, 6) * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def generate_rare_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def create_labelled_df(spark, rows: list):
    docs_df = with_conflicting_columns(create_df(spark, rows, key="label"))
    return docs_df.withColumn("toxic", col("label"))


def run_toxicity_assessment(spark, texts: list, model) -> list:
    docs_df = create_df(spark, list(enumerate(texts)))
    rows = docs_df.select("doc_id", assess_toxicity(col("text"), model)).collect()
    return [result for _, result in sorted(rows)]


LABELLED_EXAMPLES = [
    *((int(seed % 5 == 0), generate_text(seed, seed % 5 == 0)) for seed in range(400)),
    *((1, f"{generate_text(1000, True)} bystander {copy_id}") for copy_id in range(12)),
    *[(0, text) for text in EDGE_CASE_TEXTS] * 2,
    (None, "grubnik"),
]


@pytest.fixture(scope="module")
def model(spark):
    return learn_toxicity(
        create_labelled_df(spark, LABELLED_EXAMPLES), sample_bytes=150_000
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(np.zeros(1), rng.normal(0, 2, (3, 2)))
    chains = [rng.normal(0, 3, length) for length in (1, 7, 2, 1, 1, 10, 3, 8)]
    is_first = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    expected = np.concatenate([brute_force_marginals(crf, chain) for chain in chains])
    assert crf.marginals(np.concatenate(chains), is_first) == pytest.approx(expected)
    pair_marginals = crf.pair_marginals(np.concatenate(chains), is_first)
    assert pair_marginals[:, 1].sum(axis=0) == pytest.approx(expected)


def test_marginals_are_numerically_stable_for_long_chain_with_extreme_scores():
    emissions = np.random.default_rng(0).choice([-900.0, 900.0], 300_001)
    crf = Crf(np.zeros(1), np.array([[5.0, -9], [4, -12], [0, -8]]))
    marginals = crf.marginals(emissions, np.arange(len(emissions)) == 0)
    assert np.allclose(marginals, emissions > 0)


def test_fit_crf_learns_tag_transitions():
    # Feature 0 is always toxic; feature 1 is toxic only when it directly follows feature 0.
    features = [-1, 0, 1, -1, 1, -1] * 50
    tags = [0, 1, 1, 0, 0, 0] * 50
    features = np.array([features])
    is_first = np.arange(300) % 6 == 0
    crf = fit_crf(features, 2, is_first, np.array(tags))
    assert crf.marginals(crf.emissions(features), is_first) == pytest.approx(
        tags, abs=0.1
    )


def test_classifies_unseen_texts(spark, model):
    labels = [seed % 3 == 0 for seed in range(2000, 2300)]
    texts = [generate_text(seed, toxic) for seed, toxic in enumerate(labels, 2000)]
    assert [
        result.score >= 0.5 for result in run_toxicity_assessment(spark, texts, model)
    ] == labels


def test_spans_locate_insults_by_code_point_offset(spark, model):
    text = "🙂 é Grubnik snarfle, w1x bystander w2x. ZORBLOID"
    long_text = " ".join(generate_words(1, 300_000, vocabulary=800)) + " grubnik"
    short_result, long_result = run_toxicity_assessment(spark, [text, long_text], model)
    assert [text[span.start : span.end] for span in short_result.spans] == [
        "Grubnik snarfle",
        "ZORBLOID",
    ]
    assert [long_text[span.start : span.end] for span in long_result.spans] == [
        "grubnik"
    ]


def test_edge_case_texts_are_not_toxic(spark, model):
    assert all(
        0 <= row.score < 0.5 and not row.spans
        for row in run_toxicity_assessment(spark, EDGE_CASE_TEXTS, model)
    )


def test_training_is_independent_of_row_order(spark, model):
    retrained = learn_toxicity(
        create_labelled_df(spark, LABELLED_EXAMPLES[::-1]).repartition(5),
        sample_bytes=150_000,
    )
    assert retrained.tagger.features == model.tagger.features
    assert retrained.scale.tolist() == model.scale.tolist()


def test_training_is_robust_to_many_toxic_near_duplicates(spark):
    words = [*generate_rare_words(0, 1500), "grubnik"]
    near_duplicates = [
        (1, " ".join([*words[:n], f"edit{n}", *words[n + 1 :]])) for n in range(300)
    ]
    model = learn_toxicity(
        create_labelled_df(spark, LABELLED_EXAMPLES + near_duplicates),
        sample_bytes=150_000,
    )
    labels = [seed % 3 == 0 for seed in range(2000, 2300)]
    texts = [generate_text(seed, toxic) for seed, toxic in enumerate(labels, 2000)]
    assert [
        result.score >= 0.5 for result in run_toxicity_assessment(spark, texts, model)
    ] == labels


def test_removes_near_duplicates_per_label_and_keeps_distinct_texts(spark):
    words = generate_rare_words(0, 200)
    near_duplicates = [
        (n % 2, " ".join(apply_random_edits(words, n, 3))) for n in range(200)
    ]
    distinct_rows = [
        (1, " ".join(words[:100] + generate_rare_words(n, 100))) for n in range(1, 30)
    ] + [(0, "")]
    examples_df = spark.createDataFrame(
        near_duplicates + distinct_rows, "toxic int, text string"
    ).distinct()
    deduplicated = set(map(tuple, deduplicate_examples(examples_df, "toxic").collect()))
    assert deduplicated >= set(distinct_rows)
    assert sorted(toxic for toxic, _ in deduplicated - set(distinct_rows)) == [0, 1]


def test_finds_all_cues_in_large_token_set(spark):
    toxic_words = generate_rare_words(0, 7000)
    clean_words = generate_words(1, 7000, vocabulary=100_000)
    rows = [(True, " ".join(toxic_words)), (False, " ".join(clean_words))] * 60
    examples_df = spark.createDataFrame(rows, "toxic boolean, text string")
    cues = find_cues(
        examples_df, Tokens(pa.array(toxic_words[:6000] + clean_words))
    ).to_pylist()
    assert {cue[:-1] for cue in cues if cue.endswith(" ")} == set(toxic_words[:6000])


def test_model_trained_without_toxic_examples_predicts_non_toxic(spark):
    model = learn_toxicity(create_labelled_df(spark, [(0, "all fine"), (1, None)]))
    assert [
        result.score < 0.5
        for result in run_toxicity_assessment(spark, ["grubnik", None], model)
    ] == [True] * 2


def test_model_trained_on_annotations_predicts_spans_in_unseen_texts(spark):
    def make_annotated_example(seed: int) -> tuple:
        text = f"🙂 é {generate_text(seed, seed % 3 == 0)}"
        insult_pattern = f"(?:{'|'.join(INSULTS)})"
        return text, [
            match.span()
            for match in re.finditer(f"{insult_pattern}(?: {insult_pattern})*", text)
        ]

    edge_cases = [
        (None, []),
        ("grubnik", None),
        ("", [(0, 4)]),
        ("snarfle", [(-3, 2), (1, 99), None]),
    ]
    edge_cases += [("w1x w2x", [(5, 5), (None, 2), (7, 9)])] * 2
    model = learn_from_spans(
        spark.createDataFrame(
            [*map(make_annotated_example, range(200)), *edge_cases], ANNOTATION_SCHEMA
        )
    )
    texts, expected_spans = zip(*map(make_annotated_example, range(2000, 2100)))
    results = run_toxicity_assessment(spark, texts, model)
    assert (
        tuple([span[:2] for span in result.spans] for result in results)
        == expected_spans
    )
    assert [result.score >= 0.5 for result in results] == [
        bool(spans) for spans in expected_spans
    ]


def test_save_and_load_preserve_predictions_of_trained_and_empty_models(
    spark, model, tmp_path
):
    texts = [generate_text(seed, seed % 2) for seed in range(6)]
    empty_model = learn_from_spans(spark.createDataFrame([], ANNOTATION_SCHEMA))
    for name, original in {"taught": model, "untaught": empty_model}.items():
        original.save(spark, str(tmp_path / name))
        loaded = ToxicityModel.load(spark, str(tmp_path / name))
        assert run_toxicity_assessment(spark, texts, loaded) == run_toxicity_assessment(
            spark, texts, original
        )
