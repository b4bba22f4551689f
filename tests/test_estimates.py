"""Test that sketches stay within error bounds and models match baselines on held-out days."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.tables import read_table, to_records, stop_words, tokenize_title

pytestmark = pytest.mark.parametrize("data", ["odd", "sample", "empty"])


@pytest.fixture
def rows(folders, data) -> list:
    return read_table(folders[data], "headlines")


@pytest.fixture
def stop(folders, data) -> set[str]:
    return stop_words(folders[data])


@pytest.fixture
def short_stop(folders, data) -> set[str]:
    return stop_words(folders[data], short=True)


@pytest.fixture
def result(result_of, query, data) -> list:
    return to_records(result_of(query, data))


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def get_landing_days(rows: list) -> list[datetime]:
    return sorted({truncate_to_hour(row.landed_at).replace(hour=0) for row in rows})


def get_first_landing_times(rows: list) -> dict[tuple[str, str], datetime]:
    valid_rows = [
        row for row in rows if row.source is not None and row.title is not None
    ]
    latest_first = sorted(valid_rows, key=lambda row: row.landed_at, reverse=True)
    return {(row.source, row.title): row.landed_at for row in latest_first}


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("query", ["approx_distinct_articles"])
def test_distinct_url_estimates_are_within_tolerance_at_every_grouping_level(
    result, rows
):
    urls = defaultdict(list, {(None, None): []})
    for row in rows:
        if row.source is not None and row.url:
            for group in product([row.source, None], [row.landed_at.date(), None]):
                urls[group].append(row.url)
    assert Counter((group.source, group.day) for group in result) == Counter(
        urls.keys()
    )
    for source, day, row_count, estimate in result:
        assert row_count == len(urls[source, day])
        assert is_close(estimate, len(set(urls[source, day])))


@pytest.mark.parametrize("query", ["approx_vocabulary_growth"])
def test_vocabulary_estimate_is_within_tolerance_and_monotonic(
    result, rows, short_stop
):
    words_by_hour = defaultdict(list)
    for row in rows:
        for word in tokenize_title(row.title, short_stop):
            words_by_hour[truncate_to_hour(row.landed_at)].append(word)
    assert sorted(hour.hour_start for hour in result) == sorted(words_by_hour)
    seen, previous_total = set(), 0
    for hour_start, occurrences, hour_words, total_words in sorted(result):
        seen.update(words_by_hour[hour_start])
        assert occurrences == len(words_by_hour[hour_start])
        assert is_close(hour_words, len(set(words_by_hour[hour_start])))
        assert is_close(total_words, len(seen)) and total_words >= previous_total
        previous_total = total_words


@pytest.mark.parametrize("query", ["approx_row_age"])
def test_age_quantiles_are_within_rank_tolerance(result, rows):
    ages = defaultdict(list)
    for row in rows:
        if row.ts is not None:
            ages[row.source].append((row.landed_at - row.ts).total_seconds())
    assert Counter(row.source for row in result) == Counter(ages.keys())
    for source, row_count, *estimates in result:
        source_ages = sorted(ages[source])
        assert row_count == len(source_ages) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(source_ages, estimate) + 1
            max_rank = bisect_right(source_ages, estimate)
            tolerance = 0.005 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


@pytest.mark.parametrize("query", ["stream_heavy_words"])
def test_heavy_hitters_are_within_error_bounds(result, rows, short_stop):
    counts = Counter(
        word for row in rows for word in tokenize_title(row.title, short_stop)
    )
    total = counts.total()
    assert {word for word in counts if counts[word] * 500 >= total} <= {
        row.word for row in result
    }
    for word, estimate, reported_total in result:
        assert reported_total == total and counts[word] * 1_000 >= total
        assert abs(estimate - counts[word]) * 2_000 <= total


def cohesion(word_sets: list[set[str]]) -> float:
    vector_sum = Counter()
    for words in word_sets:
        vector_sum.update(dict.fromkeys(words, len(words) ** -0.5))
    return math.hypot(*vector_sum.values())


@pytest.mark.parametrize("query", ["headline_topics"])
def test_topics_are_cohesive_and_labeled_with_top_words(result, rows, stop, data):
    title_words = {row.title: set(tokenize_title(row.title, stop)) for row in rows}
    assert sorted(row.title for row in result) == sorted(
        title for title in title_words if title_words[title]
    )
    clusters = defaultdict(list)
    topic_by_word_set = {}
    for title, topic, keywords in result:
        clusters[topic, keywords].append(title_words[title])
        assert (
            topic_by_word_set.setdefault(frozenset(title_words[title]), topic) == topic
            and 0 <= topic < 12
        )
    for (_, keywords), word_sets in clusters.items():
        counts = Counter(word for words in word_sets for word in words)
        assert keywords == ", ".join(
            sorted(counts, key=lambda word: (-counts[word], word))[:8]
        )
    if data == "sample":
        baseline_cohesion = cohesion([words for words in title_words.values() if words])
        assert sum(map(cohesion, clusters.values())) >= 2 * baseline_cohesion
        assert max(map(len, clusters.values())) <= len(result) / 2


@pytest.mark.parametrize("query", ["source_classifier"])
def test_classifier_predicts_most_likely_source(result, rows, stop):
    first_landing_times = get_first_landing_times(rows)
    last_day = max(get_landing_days(rows), default=None)
    headline_counts = Counter()
    word_counts = defaultdict(Counter)
    for (source, title), landed_at in first_landing_times.items():
        if landed_at < last_day:
            headline_counts[source] += 1
            word_counts[source].update(tokenize_title(title, stop))
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        source: word_counts[source].total() + len(vocabulary) for source in word_counts
    }

    def joint_log_likelihood(source: str, words: list[str]) -> float:
        word_probs = [
            (word_counts[source][word] + 1) / smoothed_totals[source] for word in words
        ]
        return sum(map(math.log, [headline_counts[source], *word_probs]))

    held_out = [
        headline
        for headline, landed_at in first_landing_times.items()
        if landed_at >= last_day
    ]
    assert sorted(row[:2] for row in result) == sorted(held_out)
    for _, title, predicted in result:
        words = [word for word in tokenize_title(title, stop) if word in vocabulary]
        best_score = max(
            joint_log_likelihood(source, words) for source in headline_counts
        )
        assert joint_log_likelihood(predicted, words) == pytest.approx(
            best_score, abs=1e-6
        )


@pytest.mark.parametrize("query", ["volume_forecast"])
def test_forecast_is_no_worse_than_mean_baselines(result, rows, data):
    counts = Counter(
        (key[0], truncate_to_hour(landed_at))
        for key, landed_at in get_first_landing_times(rows).items()
    )
    days = get_landing_days(rows)
    hourly_means = defaultdict(lambda: np.zeros(24))
    for (source, hour), count in counts.items():
        if hour < days[-1]:
            hourly_means[source][hour.hour] += count / (days[-1] - days[0]).days
    source_hours = [
        (source, days[-1] + timedelta(hours=n))
        for source in hourly_means
        for n in range(24)
    ]
    assert sorted(row[:3] for row in result) == sorted(
        (*key, counts[key]) for key in source_hours
    )
    assert all(0 <= row.forecast < math.inf for row in result)
    if data == "sample":
        actual = [row.actual for row in result]
        overall_mean_error = math.dist(
            actual, [hourly_means[row.source].mean() for row in result]
        )
        hourly_mean_error = math.dist(
            actual, [hourly_means[row.source][row.hour_start.hour] for row in result]
        )
        assert math.dist(actual, [row.forecast for row in result]) <= 1.05 * min(
            overall_mean_error, hourly_mean_error
        )


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


@pytest.mark.parametrize("query", ["spread_prediction"])
def test_spread_model_is_no_worse_than_source_rate_baseline(result, rows, stop, data):
    landings_by_wording = defaultdict(list)
    horizon = timedelta(hours=6)
    for (source, title), landed_at in get_first_landing_times(rows).items():
        if words := tokenize_title(title, stop):
            landings_by_wording[" ".join(words)].append((landed_at, source))
    test_rows = []
    train_labels = defaultdict(list)
    days = get_landing_days(rows)
    for wording, landings in landings_by_wording.items():
        (start, first_source), test_day = min(landings), days[-1] - timedelta(days=1)
        spread = any(
            source != first_source and landed_at <= start + horizon
            for landed_at, source in landings
        )
        if start.date() == test_day.date():
            test_rows.append((wording, first_source, spread))
        elif start + horizon < test_day:
            train_labels[first_source].append(spread)
            train_labels[None].append(spread)
    assert sorted(row[:3] for row in result) == sorted(test_rows)
    assert all(0 <= row.probability <= 1 for row in result)
    if data == "sample":
        labels = [row.spread for row in result]
        source_rates = [
            np.mean(train_labels.get(row.first_source, train_labels[None]))
            for row in result
        ]
        model_auc = compute_roc_auc([row.probability for row in result], labels)
        assert model_auc >= compute_roc_auc(source_rates, labels) - 0.02


@pytest.mark.parametrize("query", ["related_words"])
def test_related_words_match_dense_cosine_similarity(
    result_of, rows, stop, query, data
):
    tokenized_titles = [
        tokenize_title(title, stop) for title in {row.title for row in rows}
    ]
    counts = Counter(word for words in tokenized_titles for word in set(words))
    pair_counts = Counter(
        pair
        for words in tokenized_titles
        for i, word in enumerate(words)
        for context in words[i + 1 : i + 6]
        for pair in [(word, context), (context, word)]
        if word != context
    )
    keywords = sorted(counts, key=lambda word: (-counts[word], word))[:50]
    vocabulary = sorted({word for word, _ in pair_counts}.union(keywords))
    index = {word: i for i, word in enumerate(vocabulary)}
    cooccurrence = np.zeros((len(index), len(index)))
    for (word, context), count in pair_counts.items():
        cooccurrence[index[word], index[context]] = count
    totals = cooccurrence.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        context_probs = totals**0.75 / (totals**0.75).sum()
        vectors = (
            np.fmax(np.log(cooccurrence / totals[:, None] / context_probs), 0)
            * cooccurrence
            / (cooccurrence + 1)
        )
        vectors = np.nan_to_num(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
    expected = []
    for keyword in keywords:
        similarities = np.round(vectors @ vectors[index[keyword]], 9)
        similarities[index[keyword]] = 0
        nearest = [
            i for i in np.argsort(-similarities, kind="stable")[:10] if similarities[i]
        ]
        expected += [
            (keyword, vocabulary[i], float(similarities[i]), rank)
            for rank, i in enumerate(nearest, 1)
        ]
    assert_rows_equal(result_of(query, data), expected)


@pytest.mark.parametrize("query", ["thematic_summary"])
def test_hourly_summary_is_one_short_paragraph_using_top_keywords(result, rows, stop):
    counts_by_hour = defaultdict(Counter)
    for row in rows:
        for word in tokenize_title(row.title, stop) if row.ts else []:
            counts_by_hour[truncate_to_hour(row.ts)][word] += 1
    assert sorted(hour.hour_start for hour in result) == sorted(counts_by_hour)
    for hour in result:
        counts = counts_by_hour[hour.hour_start]
        keywords = sorted(counts, key=lambda word: (-counts[word], word))[:15]
        mentioned_words = re.findall("([a-z]+)[,.]", hour.summary)
        assert hour.keywords == ", ".join(keywords)
        assert mentioned_words and Counter(mentioned_words) <= Counter(keywords)
        assert len(hour.summary.split()) <= 80 and "\n" not in hour.summary
